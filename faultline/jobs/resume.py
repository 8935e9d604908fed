"""Resume stopped readers of the log topic from their committed offsets."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.bitmaps import bit_mask, bit_mask_from, word_index
from faultline.operators.ordered import with_running_sums
from faultline.operators.parsing import parse_records
from faultline.sources.scratch import materialize
from faultline.sources.tables import KeyedTable

log = logging.getLogger(__name__)

READER_KEY = ("reader", "record_partition")
_COUNT_COLUMNS = ("records", "requests", "errors")


def resume_readers(
    records: DataFrame, commits: DataFrame, offset_table: KeyedTable
) -> DataFrame:
    """Resume every reader on every partition, commit the new offsets, and return counts of what was read.

    A reader with no commit for a partition starts at the end offset. If its offset has expired, it starts
    at the earliest record and a warning is logged. ``offset_table`` has the same columns as ``commits``
    and stores the new offsets as additional commits, so a rerun reads nothing.
    """
    start_offsets = materialize(
        _resolve_start_offsets(records, commits.unionByName(offset_table.read()))
    )
    num_expired_commits, num_expired_offsets = start_offsets.agg(
        F.count_if(F.col("expired_offsets") > 0), F.try_sum("expired_offsets")
    ).first()
    if num_expired_commits:
        log.warning(
            "%d saved positions no longer exist; going on without %s expired offsets",
            num_expired_commits,
            num_expired_offsets,
        )

    report = materialize(_count_from_offsets(records, start_offsets))
    new_commits = start_offsets.select(
        F.coalesce(F.col("commit_id") + 1, F.lit(0)).alias("commit_id"),
        *READER_KEY,
        F.greatest("start_offset", "end_offset").alias("next_offset"),
        F.greatest("committed_at", F.current_timestamp()).alias("committed_at"),
    )
    offset_table.upsert(new_commits, READER_KEY)
    return report


def _resolve_start_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    offset_ranges = materialize(
        records.groupBy("record_partition").agg(
            F.min("record_offset").alias("first_offset"),
            (F.max("record_offset") + 1).alias("end_offset"),
        )
    )
    # Safe to collect: partition IDs are topic metadata that every consumer already holds in memory.
    partitions = F.lit(
        offset_ranges.agg(F.collect_list("record_partition")).first()[0]
    ).cast("array<bigint>")
    assignments = (
        commits.select("reader")
        .distinct()
        .withColumn("record_partition", F.explode(partitions))
    )

    latest_commit_expr = F.max(
        F.struct("committed_at", "commit_id", "next_offset")
    ).alias("newest")
    latest_commits = (
        commits.groupBy(*READER_KEY)
        .agg(latest_commit_expr)
        .select(*READER_KEY, "newest.*")
    )
    requested_offset = F.coalesce("next_offset", "end_offset")
    return (
        assignments.join(latest_commits, list(READER_KEY), "left")
        .join(offset_ranges, "record_partition")
        .withColumn("start_offset", F.greatest(requested_offset, "first_offset"))
        .withColumn("expired_offsets", F.col("start_offset") - requested_offset)
    )


def _count_from_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Count records, requests and errors at or after each start offset, in one scan for all readers.

    Every 64 offsets are packed into one row of bitmaps, which also deduplicates records. A reader's
    count is the popcount of its first word from the start offset on, plus a running sum over all later words.
    """
    # The broadcast side has one row per topic partition.
    earliest_offsets = F.broadcast(
        start_offsets.groupBy("record_partition").agg(
            F.min("start_offset").alias("earliest")
        )
    )
    unread_df = records.join(earliest_offsets, "record_partition").filter(
        F.col("record_offset") >= F.col("earliest")
    )
    offset_bit = bit_mask("record_offset")
    conditions = {
        "records": F.lit(True),
        "requests": F.col("status").isNotNull(),
        "errors": F.col("is_error"),
    }
    bitmaps = materialize(
        parse_records(unread_df)
        .groupBy("record_partition", word_index("record_offset").alias("word"))
        .agg(
            *(
                F.bit_or(F.when(condition, offset_bit).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )

    start_mask = bit_mask_from("start_offset")
    readers = start_offsets.select(
        *READER_KEY,
        "start_offset",
        "expired_offsets",
        word_index("start_offset").alias("word"),
    )
    first_word_counts = readers.join(
        bitmaps, ["record_partition", "word"], "left"
    ).select(
        *readers.columns,
        *(
            F.bit_count(F.zeroifnull(name).bitwiseAND(start_mask)).alias(
                f"{name}_in_word"
            )
            for name in _COUNT_COLUMNS
        ),
    )
    full_word_counts = bitmaps.withColumns(
        {name: F.bit_count(name) for name in _COUNT_COLUMNS}
    )
    combined_counts = full_word_counts.unionByName(
        first_word_counts, allowMissingColumns=True
    )
    running_sums = with_running_sums(
        combined_counts,
        ["record_partition"],
        [F.desc("word"), F.asc_nulls_last("reader")],
        _COUNT_COLUMNS,
    )
    return running_sums.filter(F.col("reader").isNotNull()).select(
        *READER_KEY,
        "start_offset",
        "expired_offsets",
        *(
            (F.col(f"{name}_before") + F.col(f"{name}_in_word")).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
