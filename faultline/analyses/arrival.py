"""Ingestion quality checks for the log topic: missing offsets, unparseable lines and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.bitmaps import bit_mask, set_bit_ranges, word_index
from faultline.functions.clock import HOUR, MICROS_PER_SECOND, period_start
from faultline.functions.lines import line_time
from faultline.operators.ordered import with_previous
from faultline.operators.parsing import with_line_time
from faultline.operators.quantiles import with_cumulative_weights, discrete_percentile
from faultline.sources.scratch import materialize
from faultline.sources.topics import RECORD_ID

MAX_LATENESS_SECONDS = 600
"""Maximum absolute difference between event time and ingestion time for a line to count as timely."""

TIMELY = "timely"
LATE = "late"
EARLY = "early"
UNDATED = "undated"


def with_timeliness(requests: DataFrame) -> DataFrame:
    """Add ``line_time`` and ``timeliness``: timely, late, early or undated."""
    lag_micros = F.unix_micros("record_time") - F.unix_micros("line_time")
    limit = MAX_LATENESS_SECONDS * MICROS_PER_SECOND
    timeliness = (
        F.when(lag_micros.isNull(), UNDATED)
        .when(lag_micros > limit, LATE)
        .when(lag_micros < -limit, EARLY)
    )
    return with_line_time(requests).withColumn(
        "timeliness", timeliness.otherwise(TIMELY)
    )


def profile_ingestion_lag(requests: DataFrame) -> DataFrame:
    """Summarize lag in whole seconds per ingestion hour, excluding lines without an event time."""
    lag = F.col("lag")
    histogram = (
        with_line_time(requests)
        .withColumn("lag", F.unix_seconds("record_time") - F.unix_seconds("line_time"))
        .filter(lag.isNotNull())
        .groupBy(period_start("record_time", HOUR).alias("hour_start"), lag)
        .agg(F.count("*").alias("weight"))
    )

    def count_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    return (
        with_cumulative_weights(histogram, ["hour_start"], "lag")
        .groupBy("hour_start")
        .agg(
            F.sum("weight").alias("requests"),
            count_requests_if(lag < 0).alias("ahead"),
            count_requests_if(lag > MAX_LATENESS_SECONDS).alias("late"),
            discrete_percentile(lag, 50).alias("lag_p50"),
            discrete_percentile(lag, 99).alias("lag_p99"),
            F.max(lag).alias("lag_max"),
        )
    )


def summarize_parse_quality(parsed: DataFrame) -> DataFrame:
    """Count dropped, partially parsed and duplicate records per ingestion hour."""
    is_null = F.col("record_value").isNull()
    is_request = F.col("status").isNotNull()
    quality_checks = {
        "null_values": is_null,
        "no_status": ~is_null & ~is_request,
        "requests": is_request,
        "empty_ip": F.col("ip") == "",
        "empty_url": F.col("url") == "",
        "null_size": is_request & F.col("size").isNull(),
        "unreadable_time": is_request & line_time("log_line").isNull(),
    }
    # Detect duplicates with an offset bitmap, which shuffles one row for up to 64 records.
    hour_start = period_start("record_time", HOUR).alias("hour_start")
    return (
        parsed.groupBy(hour_start, "record_partition", word_index("record_offset"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
            (F.count("*") - F.bit_count(F.bit_or(bit_mask("record_offset")))).alias(
                "repeated_rows"
            ),
        )
        .groupBy("hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", *quality_checks, "repeated_rows")
            )
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the records of each partition.

    Gaps are detected with an offset bitmap, which shuffles one row for up to 64 records. A second scan
    fetches the timestamps on either side. The gaps are materialized first, so Spark knows their size and
    shuffles the records only if there are too many gaps to broadcast.
    """
    bitmap_words = records.groupBy(
        "record_partition", word_index("record_offset").alias("word")
    ).agg(F.bit_or(bit_mask("record_offset")).alias("bits"))
    offset_ranges = bitmap_words.select(
        "record_partition", F.inline(set_bit_ranges(F.col("word"), F.col("bits")))
    )
    ranges_with_previous = with_previous(
        offset_ranges, ["record_partition"], ["first"], F.col("last"), "below"
    )
    prev_offset = F.col("below")
    next_offset = F.col("first")
    offset = F.col("record_offset")
    gaps = materialize(
        ranges_with_previous.filter(prev_offset + 1 < next_offset).drop("last")
    )

    gap_boundaries = gaps.withColumn(
        "record_offset", F.explode(F.array(prev_offset, next_offset))
    )
    return (
        records.select(*RECORD_ID, "record_time")
        .join(gap_boundaries, list(RECORD_ID))
        .groupBy(
            "record_partition",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing"),
        )
        .agg(
            F.max(F.when(offset == prev_offset, F.col("record_time"))).alias(
                "time_before"
            ),
            F.max(F.when(offset == next_offset, F.col("record_time"))).alias(
                "time_after"
            ),
        )
    )
