"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each pass splits the groups by their next bytes, the *digit*. A document
is resolved once its group is a singleton or its text is exhausted. Texts are compared byte for byte, so
no hash collision can drop a document. The digit width grows each pass, so long texts need few passes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import document_id, stepwise, valid_utf8_text
from faultline.sources.scratch import materialize

_DIGIT_GROWTH = 32
_MAX_DIGIT_WIDTH = 2**22
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space. Null becomes an empty string."""
    return F.regexp_replace(valid_utf8_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


@stepwise
def mark_exact_copies(
    docs: DataFrame, columns: Sequence[Column | str] = ("*",), first_digit: int = 256
) -> DataFrame:
    """Select ``columns`` and add ``keep_id``, ``group_size`` and ``kept`` for each row's duplicate group.

    Texts are compared by ``normalised_text``, so null equals empty. Exactly one row per group is kept:
    the one with the smallest ``doc_id`` (nulls last, ties broken arbitrarily). The new columns replace
    existing columns of the same names, and empty input produces empty output. ``first_digit`` is the
    number of bytes compared in the first pass; it does not affect the result.
    """
    if first_digit < 1:
        raise ValueError("a digit must have at least one byte")
    pending_df = docs.select(
        F.struct(*columns).alias("carried"),
        document_id(),
        F.lit(0).cast("long").alias("row"),
        F.lit(0).cast("long").alias("group"),
        normalised_text().cast("binary").alias("rest"),
    )
    resolved_dfs: list[DataFrame] = []
    digit_width = first_digit
    while not resolved_dfs or not pending_df.isEmpty():
        # Row IDs are only assigned on materialization, so groups can't pick a row to keep in the first pass.
        refined_df = _refine_groups(pending_df, digit_width, may_end=bool(resolved_dfs))
        resolved_dfs.append(refined_df.filter(F.col("group").isNull()))
        pending_df = refined_df.filter(F.col("group").isNotNull()).drop(*_DEDUP_COLUMNS)
        digit_width = min(digit_width * _DIGIT_GROWTH, _MAX_DIGIT_WIDTH)

    column_names = docs.select(*columns).drop(*_DEDUP_COLUMNS).columns
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        *(F.col("carried")[n].alias(n) for n in column_names), *_DEDUP_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``mark_exact_copies``, with all columns unchanged."""
    return (
        mark_exact_copies(docs, [F.struct("*").alias("document")])
        .filter("kept")
        .select("document.*")
    )


def _refine_groups(df: DataFrame, digit_width: int, may_end: bool) -> DataFrame:
    """Run one radix pass. Pending rows get a new ``group`` and shorter ``rest``; resolved rows get their result.

    Skewed groups are partially aggregated within each task. The counts are materialized, so adaptive
    query execution can split those groups in the join.
    """
    df = df.withColumns(
        {
            "digit": F.substring("rest", 1, digit_width),
            "rest": F.substr("rest", F.lit(digit_width + 1)),
        }
    )
    subgroups = df.groupBy("group", "digit").agg(
        F.count("*").alias("members"),
        F.min("doc_id").alias("first_id"),
        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row"),
    )
    candidate_groups = materialize(
        subgroups.filter(F.col("members") > 1).withColumn(
            "subgroup", F.monotonically_increasing_id()
        )
    )

    is_singleton = F.col("members").isNull()
    is_exhausted = F.lit(may_end) & (F.octet_length("digit") < digit_width)
    is_pending = ~is_singleton & ~is_exhausted
    return materialize(
        df.join(candidate_groups, ["group", "digit"], "left").select(
            "carried",
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.when(is_pending, F.col("subgroup")).alias("group"),
            F.when(is_pending, F.col("rest")).alias("rest"),
            F.when(is_singleton, F.col("doc_id"))
            .otherwise(F.col("first_id"))
            .alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            (is_singleton | (F.col("row") == F.col("first_row"))).alias("kept"),
        )
    )
