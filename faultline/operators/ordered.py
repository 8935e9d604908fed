"""Running sums, ranks and as-of joins over groups of any size.

A window function sends each group to one task. To avoid skew, these operators first range-partition
the rows into sorted slices of similar size, so a group with a third of all rows spreads over a third
of the tasks. Each slice then gets one *seed* row per group that aggregates the group's preceding
slices, and the window runs only within a slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"
_POSITION = "_position"


def _assign_slices(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Assign slice IDs and row positions, materialized because range bounds come from a random sample."""
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        partitioned.withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_rows_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the slice's preceding rows. The seed row has a null position, so it sorts first."""
    return (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_scan(
    sliced: DataFrame, seeds: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    seeded = sliced.unionByName(seeds, allowMissingColumns=True)
    return (
        seeded.withColumns(window_exprs)
        .filter(F.col(_POSITION).isNotNull())
        .drop(_SLICE, _POSITION)
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Sequence[str]
) -> DataFrame:
    """For each measure ``m``, add ``m_before`` (sum of the group's preceding rows) and ``m_in_group`` (group total)."""
    sliced = _assign_slices(df, keys, order_by)
    per_slice = sliced.groupBy(*keys, _SLICE).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    group_window = _preceding_slices_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    seed_values, window_exprs = [], {}
    for name in measures:
        seed_values.append(
            F.coalesce(
                F.sum(name).over(_preceding_slices_window(keys)), F.lit(0)
            ).alias(name)
        )
        seed_values.append(F.sum(name).over(group_window).alias(f"{name}_in_group"))
        window_exprs[f"{name}_before"] = F.sum(name).over(_preceding_rows_window(keys))
        window_exprs[f"{name}_in_group"] = F.first(f"{name}_in_group").over(
            _preceding_rows_window(keys)
        )
    return _prefix_scan(
        sliced, per_slice.select(*keys, _SLICE, *seed_values), window_exprs
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_sums(
        df.withColumn("_rows", F.lit(1)), keys, order_by, ["_rows"]
    )
    return counted.select(
        *df.columns, (F.col("_rows_before") + 1).cast("int").alias(output_col)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows, or null if there is none."""
    sliced = _assign_slices(df, keys, order_by).withColumn(output_col, value)
    last_in_slice = F.max_by(
        output_col, F.when(F.col(output_col).isNotNull(), F.col(_POSITION))
    )
    last_non_null = F.last(output_col, ignorenulls=True)
    per_slice = sliced.groupBy(*keys, _SLICE).agg(last_in_slice.alias(output_col))
    seeds = per_slice.withColumn(
        output_col, last_non_null.over(_preceding_slices_window(keys))
    )
    return _prefix_scan(
        sliced, seeds, {output_col: last_non_null.over(_preceding_rows_window(keys))}
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank``.

    Up to ``windowGroupLimitThreshold`` (1,000 by default), Spark applies the limit in every task before
    the shuffle. Above it, a whole group would go to one task, so the rows are ranked in slices instead.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(df, keys, order_by, "rank").filter(F.col("rank") <= limit)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
