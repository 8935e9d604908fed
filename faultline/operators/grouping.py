"""Skew-resistant aggregations for groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Aggregator = Callable[[Column | str], Column]
"""An aggregate function that can also merge its own partial results: ``sum``, ``min`` or ``max``."""

NUM_SALTS = 512


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Aggregator, Column | str]],
) -> DataFrame:
    """Add group-level aggregates to every row, as an unordered window would.

    Groups are salted by a hash of ``salt_by``. Only a group's partial aggregates go to a single task,
    and results are joined back on key and salt. ``df`` is scanned twice, so it should be cheap to read.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def instant_span(time_col: str) -> list[Column]:
    """Convert a timestamp to the ``start`` and ``end`` of a zero-length span, in epoch microseconds."""
    return [F.unix_micros(time_col).alias(name) for name in ("start", "end")]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Merge each key's spans (integer ``start`` and ``end``) that are at most ``max_gap`` apart.

    Other columns are combined by ``aggregators``, so the result can be merged again with newer spans.
    Spans that start in the same bucket of width ``max_gap`` always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, even for a hot key.
    """
    agg_exprs = [
        agg_fn(name).alias(name)
        for name, agg_fn in {"start": F.min, "end": F.max, **aggregators}.items()
    ]
    bucket_start = F.col("start") - F.pmod("start", F.lit(max_gap))
    buckets = spans.groupBy(*keys, bucket_start.alias("_cell")).agg(*agg_exprs)

    key_window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.coalesce(
        F.try_subtract("start", max_previous_end) <= max_gap, F.lit(False)
    )
    sessionized = buckets.withColumn("_opens", ~within_gap).withColumn(
        "_chain", F.count_if("_opens").over(key_window)
    )
    return sessionized.groupBy(*keys, "_chain").agg(*agg_exprs).drop("_chain")
