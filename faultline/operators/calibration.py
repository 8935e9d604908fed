"""Threshold calibration from entity counts, and backtesting against the same counts.

The global threshold is a fifth of the global error rate. The client and URL thresholds are the 99th
percentile of their error rates, so that about 1% of them alert. Each threshold has a floor, and a
default for when there is insufficient data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import DAY, period_number, utc_day
from faultline.functions.numbers import TOLERANCE, rate, round_half_even
from faultline.functions.reuse import built_once
from faultline.operators.alerts import get_eligible_checks, with_thresholds
from faultline.operators.counts import (
    ENTITY_KEY,
    MEASURES,
    count_by_entity,
    with_error_rate,
)
from faultline.operators.quantiles import with_cumulative_weights, interpolated_quantile
from faultline.policy import (
    CALIBRATION_PERCENTILE,
    ENTITY_RULES,
    GLOBAL,
    GLOBAL_RATE_SHARE,
    IP,
    PERIOD_SECONDS,
    RULES,
    URL,
    Rule,
    Thresholds,
    by_dimension,
    is_dimension,
    rule_value,
)
from faultline.sources.scratch import materialize

# Calibration methods, as named in saved documents.
PERCENTILE = "percentile_99"
INSUFFICIENT_DATA = "insufficient_data"
DEFAULT_VALUES = "default_values"
ERROR_FALLBACK = "error_fallback"

THRESHOLD_COLUMNS = {rule.dimension: f"{rule.dimension}_threshold" for rule in RULES}
HISTORY_COLUMNS = ("total_logs_analyzed", "method", *THRESHOLD_COLUMNS.values())
"""The columns stored for each calibration in a history table."""


def dimension_threshold() -> Column:
    """Select the threshold column for the row's ``dimension``, falling back to its default if null."""
    threshold = by_dimension(
        {dimension: F.col(name) for dimension, name in THRESHOLD_COLUMNS.items()}
    )
    return F.coalesce(threshold, rule_value("default_threshold"))


def floor_or_default(
    estimate: Column, floor: Column | float, default: Column | float
) -> Column:
    """Return the greater of ``estimate`` and ``floor``, or ``default`` if the estimate is null."""
    return F.when(estimate.isNull(), default).otherwise(
        F.greatest(estimate, F.lit(floor))
    )


def _eligible_rates(counts: DataFrame) -> DataFrame:
    """Return the global counts and those of entities with enough requests to calibrate, with their ``error_rate``."""
    has_min_requests = F.col("total") >= rule_value("min_requests_to_calibrate")
    return with_error_rate(counts.filter(is_dimension(GLOBAL) | has_min_requests))


def _build_histogram(rates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in MEASURES)
    return rates.groupBy(*group_cols, "dimension", "error_rate").agg(
        F.count("*").alias("weight"), *sums
    )


def _thresholds_from_histogram(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        with_cumulative_weights(histogram, [*group_cols, "dimension"], "error_rate")
        .groupBy(*group_cols)
        .agg(*_calibration_aggregates())
    )


@built_once
def _calibration_aggregates() -> tuple[Column, ...]:
    def sum_measure(rule: Rule, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(is_dimension(rule), F.col(measure))), F.lit(0))

    def rate_percentile(rule: Rule) -> Column:
        return interpolated_quantile(
            F.when(is_dimension(rule), F.col("error_rate")), CALIBRATION_PERCENTILE
        )

    records, requests, errors = (sum_measure(GLOBAL, measure) for measure in MEASURES)
    has_min_requests = requests >= GLOBAL.min_requests_to_calibrate
    estimates = {
        GLOBAL: rate(errors, requests) * GLOBAL_RATE_SHARE,
        IP: rate_percentile(IP),
        URL: rate_percentile(URL),
    }
    thresholds = [
        floor_or_default(
            F.when(has_min_requests, estimate),
            rule.threshold_floor,
            rule.default_threshold,
        ).alias(THRESHOLD_COLUMNS[rule.dimension])
        for rule, estimate in estimates.items()
    ]
    method = (
        F.when(has_min_requests, PERCENTILE)
        .when(records > 0, INSUFFICIENT_DATA)
        .otherwise(DEFAULT_VALUES)
    )
    return (
        *thresholds,
        method.alias("method"),
        requests.alias("total_logs_analyzed"),
        errors.alias("total_errors"),
        *(
            sum_measure(rule, "weight").alias(f"{rule.dimension}s_analyzed")
            for rule in ENTITY_RULES
        ),
    )


def derive_thresholds(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the three unrounded thresholds, their ``method`` and the underlying counts.

    Without ``group_cols`` there is exactly one row, even for empty input.
    """
    return _thresholds_from_histogram(
        _build_histogram(_eligible_rates(counts), group_cols), group_cols
    )


def round_calibration(calibration: DataFrame) -> DataFrame:
    """Round a calibration to its stored precision and add its ``global_error_rate``."""
    columns = {
        name: round_half_even(F.col(name), 3) for name in THRESHOLD_COLUMNS.values()
    }
    columns["global_error_rate"] = round_half_even(
        rate("total_errors", "total_logs_analyzed"), 4
    )
    return calibration.withColumns(columns)


def _count_alerts(
    checks: DataFrame, group_cols: Sequence[str], margin: float
) -> DataFrame:
    exceeds_threshold = F.col("error_rate") > F.col("threshold") + margin
    return checks.groupBy(*group_cols).agg(
        F.sum(F.when(is_dimension(GLOBAL), F.col("total"))).alias("total_requests"),
        F.bool_or(is_dimension(GLOBAL) & exceeds_threshold).alias("global_alert"),
        *(
            F.count_if(is_dimension(rule) & exceeds_threshold).alias(
                f"{rule.dimension}_alerts"
            )
            for rule in ENTITY_RULES
        ),
    )


def backtest_thresholds(counts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count the alerts that ``thresholds`` raise on counts treated as one batch. Return no rows without requests.

    ``alert_rate_pct`` is the number of alerts per hundred requests, multiplied by 100.
    """
    alerts = _count_alerts(
        with_thresholds(get_eligible_checks(counts), thresholds), (), margin=0.0
    )
    total_alerts = (
        F.col("global_alert").cast("bigint") + F.col("ip_alerts") + F.col("url_alerts")
    )
    requests_in_hundreds = F.greatest(F.col("total_requests") / 100, F.lit(1.0))
    return alerts.filter(F.col("total_requests") > 0).select(
        *(
            F.lit(float(thresholds[dimension])).alias(name)
            for dimension, name in THRESHOLD_COLUMNS.items()
        ),
        "*",
        total_alerts.alias("total_alerts"),
        (100 * total_alerts / requests_in_hundreds).alias("alert_rate_pct"),
    )


def thresholds_by_period(
    parsed: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Derive thresholds independently for every period from the first to the last, filling gaps with defaults."""
    counts = count_by_entity(
        parsed.withColumn("period", period_number("record_time", period_seconds)),
        ["period"],
    )
    observed = derive_thresholds(counts, ["period"])
    observed = materialize(observed.select("period", *HISTORY_COLUMNS))

    # Stepping by days first keeps each generated array short, however long the history is.
    step = max(DAY // period_seconds, 1)
    period_spine = (
        observed.agg(F.min("period").alias("first"), F.max("period").alias("last"))
        .withColumn("first", F.explode(F.sequence("first", "last", F.lit(step))))
        .select(
            F.explode(
                F.sequence("first", F.least(F.col("first") + step - 1, "last"))
            ).alias("period")
        )
    )
    default_thresholds = {
        THRESHOLD_COLUMNS[rule.dimension]: rule.default_threshold for rule in RULES
    }
    return (
        period_spine.join(observed, "period", "left")
        .fillna(
            {"total_logs_analyzed": 0, "method": DEFAULT_VALUES, **default_thresholds}
        )
        .withColumn("period", F.timestamp_seconds(F.col("period") * period_seconds))
        .withColumnRenamed("period", "period_start")
    )


def backtest_walk_forward(requests: DataFrame) -> DataFrame:
    """Count each UTC day's alerts using thresholds derived from all earlier days.

    An entity's running totals are valid from one of its active days to the next. Entities with the
    same rate and validity interval are aggregated before the interval is exploded into days, so
    the work doesn't scale with entities times days.
    """
    daily = materialize(
        count_by_entity(requests.withColumn("day", utc_day("record_time")), ["day"])
    )
    days = daily.filter(is_dimension(GLOBAL)).select("day")
    calendar = F.lit(days.agg(F.collect_list("day")).first()[0]).cast("array<date>")

    entity_window = Window.partitionBy(*ENTITY_KEY).orderBy("day")
    running_totals = daily.select(
        "dimension",
        F.col("day").alias("after"),
        F.lead("day").over(entity_window).alias("through"),
        *(F.sum(name).over(entity_window).alias(name) for name in MEASURES),
    )
    interval_days = F.filter(
        calendar,
        lambda day: (day > F.col("after")) & (day <= F.coalesce("through", day)),
    )
    histogram = _build_histogram(
        _eligible_rates(running_totals), ["after", "through"]
    ).withColumn("day", F.explode(interval_days))
    thresholds = _thresholds_from_histogram(histogram, ["day"]).select(
        "day", *THRESHOLD_COLUMNS.values()
    )

    # Safe to broadcast: the thresholds have one row per day.
    default_thresholds = {
        THRESHOLD_COLUMNS[rule.dimension]: rule.default_threshold for rule in RULES
    }
    checks = (
        get_eligible_checks(daily)
        .join(F.broadcast(thresholds), "day", "left")
        .fillna(default_thresholds)
    )
    return _count_alerts(
        checks.withColumn("threshold", dimension_threshold()),
        thresholds.columns,
        TOLERANCE,
    )
