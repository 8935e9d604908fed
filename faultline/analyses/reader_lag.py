"""Hourly consumer lag for the log topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.bitmaps import bit_mask, word_index
from faultline.functions.clock import HOUR, period_number
from faultline.operators.ordered import with_previous
from faultline.sources.scratch import materialize

_PARTITION = "record_partition"


def compute_lag_history(parsed: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each consumer's committed offset and backlog per partition at the end of every hour with records.

    Committed offsets split a partition into ranges. Records are pre-aggregated by range and hour before
    joining to the offsets, so the join grows with the time span and not with traffic. Duplicates count once.
    """
    committed_offsets = materialize(_get_hourly_offsets(commits, parsed))
    is_unread = (F.col("stretch") >= F.col("next_offset")) & (
        F.col("arrived") <= F.col("hour")
    )
    offset_ranges = _aggregate_offset_ranges(
        parsed, committed_offsets
    ).withColumnRenamed(_PARTITION, "in_partition")
    return (
        committed_offsets.join(
            offset_ranges,
            (F.col(_PARTITION) == F.col("in_partition")) & is_unread,
            "left",
        )
        .groupBy(
            "reader",
            _PARTITION,
            F.timestamp_seconds(F.col("hour") * HOUR).alias("checked_at"),
            "next_offset",
        )
        .agg(
            F.zeroifnull(F.sum("records")).alias("unread_records"),
            F.zeroifnull(F.sum("errors")).alias("unread_errors"),
            F.min("oldest").alias("oldest_unread_at"),
        )
    )


def _next_hour(time_col: str) -> Column:
    return period_number(time_col, HOUR) + 1


def _get_hourly_offsets(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each consumer's ``next_offset`` per partition at the start of each ``hour`` following one with records."""
    latest_offset = F.max_by(
        "next_offset", F.struct("committed_at", "commit_id")
    ).alias("next_offset")
    hourly_commits = commits.groupBy(
        "reader", _PARTITION, _next_hour("committed_at").alias("since")
    ).agg(latest_offset)
    valid_until = F.lead("since").over(
        Window.partitionBy("reader", _PARTITION).orderBy("since")
    )
    hours = records.agg(F.collect_set(_next_hour("record_time"))).scalar()
    valid_hours = F.filter(
        "hours",
        lambda hour: (hour >= F.col("since"))
        & F.coalesce(hour < F.col("until"), F.lit(True)),
    )
    validity_intervals = hourly_commits.withColumns(
        {"until": valid_until, "hours": hours}
    )
    return validity_intervals.select(
        "reader", _PARTITION, "next_offset", F.explode(valid_hours).alias("hour")
    )


def _aggregate_offset_ranges(
    parsed: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Aggregate records, errors and the oldest timestamp by ``arrived`` hour and range between committed offsets."""
    boundaries = committed_offsets.select(
        _PARTITION, F.col("next_offset").alias("place")
    ).distinct()
    boundary_words = boundaries.select(
        _PARTITION, word_index("place").alias("word"), F.lit(True).alias("is_cut")
    ).distinct()

    # Aggregate each 64-offset bitmap word into one row, unless it contains a committed offset.
    offset = F.col("record_offset")
    partial_counts = (
        parsed.withColumn("word", word_index(offset))
        .join(materialize(boundary_words), [_PARTITION, "word"], "left")
        .groupBy(
            _PARTITION,
            "word",
            F.when(F.col("is_cut"), offset),
            _next_hour("record_time").alias("arrived"),
        )
        .agg(
            F.min(offset).alias("place"),
            F.bit_count(F.bit_or(bit_mask(offset))).alias("records"),
            F.bit_count(F.bit_or(F.when(F.col("is_error"), bit_mask(offset)))).alias(
                "errors"
            ),
            F.min("record_time").alias("oldest"),
        )
        .select(_PARTITION, "place", "arrived", "records", "errors", "oldest")
    )
    combined = partial_counts.unionByName(boundaries, allowMissingColumns=True)
    boundary = F.when(F.col("arrived").isNull(), F.col("place"))
    range_counts = with_previous(
        combined, [_PARTITION], ["place", "arrived"], boundary, "stretch"
    ).dropna(subset="arrived")
    return range_counts.groupBy(_PARTITION, "stretch", "arrived").agg(
        F.sum("records").alias("records"),
        F.sum("errors").alias("errors"),
        F.min("oldest").alias("oldest"),
    )
