"""Error rate trends: day-over-day regressions, outages and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.bitmaps import bit_mask, bit_mask_from, word_index
from faultline.functions.clock import MINUTE, period_number, utc_day
from faultline.functions.numbers import TOLERANCE, rate
from faultline.operators.counts import (
    calibration_rates,
    count_by_entity,
    with_error_rate,
)
from faultline.operators.ordered import with_previous
from faultline.operators.parsing import filter_non_empty
from faultline.policy import GLOBAL, MIN_SERVER_ERROR_STATUS, URL
from faultline.sources.scratch import materialize
from faultline.sources.topics import RECORD_ORDER

SIGNIFICANT_Z = 2.33
"""Critical z-score for a one-sided test at the 1% significance level."""

MIN_OUTAGE_FAILURES = 3
BASELINE_MINUTES = 30
MIN_BASELINE_MINUTES = 10
SPIKE_DEVIATIONS = 3


def detect_daily_regressions(
    requests: DataFrame, min_z: float = SIGNIFICANT_Z
) -> DataFrame:
    """Find significant day-over-day increases in each URL's error rate using a two-proportion z-test."""
    daily_rates = calibration_rates(
        count_by_entity(
            requests.withColumn("day", utc_day("record_time")), ["day"], [URL]
        )
    )
    previous = F.lag(F.struct("day", "total", "errors", "error_rate")).over(
        Window.partitionBy("entity").orderBy("day")
    )
    total = F.col("total")
    previous_total = F.col("before.total")
    pooled_rate = rate(F.col("errors") + F.col("before.errors"), total + previous_total)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / total + 1 / previous_total)
    )
    return (
        daily_rates.withColumn("before", previous)
        .filter(F.date_diff("day", "before.day") == 1)
        .select(
            F.col("entity").alias("url"),
            "day",
            total,
            "error_rate",
            previous_total.alias("previous_total"),
            F.col("before.error_rate").alias("previous_rate"),
            F.try_divide(
                F.col("error_rate") - F.col("before.error_rate"), standard_error
            ).alias("z_score"),
        )
        .filter(F.col("z_score") > min_z)
    )


def detect_outages(
    requests: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find runs of consecutive server errors per URL, with affected client counts and recovery times.

    All failures in an outage share the same next successful response, so it serves as the grouping key.
    """
    is_server_error = F.col("status") >= MIN_SERVER_ERROR_STATUS
    failures = filter_non_empty(requests.filter(is_server_error), "url").select(
        "url", *RECORD_ORDER, F.col("ip").alias("failed_ip")
    )
    failures = materialize(failures.distinct())
    recoveries = _find_recovery_candidates(requests.filter(~is_server_error), failures)
    responses = materialize(failures.unionByName(recoveries, allowMissingColumns=True))

    is_failure = F.col("failed_ip").isNotNull()
    sort_key = F.struct(*RECORD_ORDER)
    newest_first = [F.desc(name) for name in RECORD_ORDER]
    outages = (
        with_previous(
            responses, ["url"], newest_first, F.when(~is_failure, sort_key), "recovery"
        )
        .filter(is_failure)
        .groupBy("url", "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            F.max("record_time").alias("last_error_at"),
            F.count("*").alias("failures"),
            F.count_distinct("failed_ip").alias("clients"),
        )
    )
    return outages.filter(F.col("failures") >= min_failures).select(
        "first.record_partition",
        "first.record_offset",
        "url",
        F.col("first.record_time").alias("started_at"),
        "last_error_at",
        F.col("recovery.record_time").alias("recovered_at"),
        "failures",
        "clients",
    )


def _find_recovery_candidates(successes: DataFrame, failures: DataFrame) -> DataFrame:
    """Return successes that could end an outage. Between a URL's failing minutes, only the first success can."""
    minute = period_number("record_time", MINUTE)
    failure_bitmaps = failures.groupBy("url", word_index(minute).alias("word")).agg(
        F.bit_or(bit_mask(minute)).alias("minutes")
    )
    failure_bitmaps = materialize(failure_bitmaps)
    candidates = (
        filter_non_empty(successes, "url")
        .join(failure_bitmaps, "url", "left_semi")
        .withColumn("word", word_index(minute))
    )

    sort_key = F.struct(*RECORD_ORDER)
    failing_minutes = F.col("minutes")
    key_if_failing_minute = F.when(
        failing_minutes.bitwiseAND(bit_mask(minute)) != 0, sort_key
    )
    return (
        candidates.join(failure_bitmaps, ["url", "word"], "left")
        .groupBy(
            "url",
            "word",
            failing_minutes.bitwiseAND(bit_mask_from(minute)),
            key_if_failing_minute,
        )
        .agg(F.min(sort_key).alias("first"))
        .select("url", "first.*")
    )


def detect_spikes(requests: DataFrame) -> DataFrame:
    """Compare each minute's error rate with the mean and standard deviation of the preceding 30 minutes.

    Each rate is exploded to the minutes whose baseline includes it, then aggregated. Unlike an
    unpartitioned rolling window, this avoids processing the whole series in a single task.
    """
    minute_counts = count_by_entity(
        requests.withColumn("minute", period_number("record_time", MINUTE)),
        ["minute"],
        [GLOBAL],
    )
    exploded_rates = with_error_rate(minute_counts).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_MINUTES)))
    )
    is_current_minute = F.col("ahead") == 0
    baseline_rate = F.when(~is_current_minute, F.col("error_rate"))
    has_enough_history = F.count(baseline_rate) >= MIN_BASELINE_MINUTES
    spike_threshold = F.col("baseline_mean") + SPIKE_DEVIATIONS * F.col("baseline_sd")
    return (
        exploded_rates.groupBy(
            F.timestamp_seconds((F.col("minute") + F.col("ahead")) * MINUTE).alias(
                "minute_start"
            )
        )
        .agg(
            F.max(F.when(is_current_minute, F.col("total"))).alias("total"),
            F.max(F.when(is_current_minute, F.col("error_rate"))).alias("error_rate"),
            F.count(baseline_rate).cast("int").alias("baseline_minutes"),
            F.when(has_enough_history, F.avg(baseline_rate)).alias("baseline_mean"),
            F.when(has_enough_history, F.stddev_pop(baseline_rate)).alias(
                "baseline_sd"
            ),
        )
        .filter(F.col("total").isNotNull())
        .withColumn(
            "spike",
            F.coalesce(F.col("error_rate") > spike_threshold + TOLERANCE, F.lit(False)),
        )
    )
