"""Exact quantiles from histograms.

Spark's ``percentile`` collects all distinct values of a group in one task. Here the histogram stays
distributed: each row gets the cumulative weight of lower values, and an aggregate selects the quantile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.ordered import with_running_sums


def rate_histogram(rates: DataFrame) -> DataFrame:
    """Count rows per ``dimension`` and ``error_rate``, returning the count as ``weight``."""
    return rates.groupBy("dimension", "error_rate").agg(F.count("*").alias("weight"))


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ``weight_before`` and ``weight_in_group`` columns required by the aggregates below."""
    return with_running_sums(histogram, keys, [value_col], ["weight"])


def interpolated_quantile(value: Column, quantile: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile of the group in which ``value`` is non-null."""
    position = (F.col("weight_in_group") - 1) * quantile
    lower = F.max(F.when(F.col("weight_before") <= F.floor(position), value))
    upper = F.max(F.when(F.col("weight_before") <= F.ceil(position), value))
    fraction = F.max(F.when(value.isNotNull(), position - F.floor(position)))
    return lower + (upper - lower) * fraction


def covers_percent(percent: Column | int) -> Column:
    """Check whether at least ``percent`` of the group's weight is at or below this row's value."""
    return (F.col("weight_before") + F.col("weight")) * 100 >= F.col(
        "weight_in_group"
    ) * percent


def discrete_percentile(value: Column, percent: Column | int) -> Column:
    """Build an aggregate for the lowest value with at least ``percent`` of the weight at or below it."""
    return F.min(F.when(covers_percent(percent), value))


def value_at_rank(value: Column, rank: Column) -> Column:
    """Build an aggregate for the group's ``rank``-th lowest value (1-based), or null if out of range."""
    return F.max(
        F.when((rank - F.col("weight_before")).between(1, F.col("weight")), value)
    )
