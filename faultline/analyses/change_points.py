"""Change point detection for error rates, using binary segmentation with a binomial likelihood."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import MINUTE, period_number
from faultline.operators.counts import ENTITY_KEY, count_by_entity
from faultline.policy import GLOBAL, URL

MIN_GAIN = 10.0
"""The log-likelihood gain that a split must exceed."""

_TIE_TOLERANCE = 1e-6
_SEGMENT_SCHEMA = "dimension string, entity string, first_minute bigint, last_minute bigint, total bigint, errors bigint"

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def segment_error_rates(requests: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return constant-error-rate segments for each site-wide or per-URL series that has a change point.

    Each series is segmented in a single task, but has at most one row per minute regardless of traffic.
    """
    bucketed_requests = requests.withColumn(
        "minute", period_number("record_time", MINUTE)
    )
    series = count_by_entity(bucketed_requests, ["minute"], [GLOBAL, URL]).drop(
        "records"
    )

    # The gain of a perfect fit is an upper bound for any split, which prunes nearly all URLs up front.
    total, errors = (
        F.sum(name).over(Window.partitionBy(*ENTITY_KEY))
        for name in ("total", "errors")
    )
    max_gain = -sum(count * F.log(count / total) for count in (errors, total - errors))
    candidates = series.withColumn("best_possible", max_gain).filter(
        F.col("best_possible") > min_gain - _TIE_TOLERANCE
    )

    def segment_group(table: pa.Table) -> pa.Table:
        return _segment_series(table, min_gain)

    segments = (
        candidates.drop("best_possible")
        .groupBy(*ENTITY_KEY)
        .applyInArrow(segment_group, _SEGMENT_SCHEMA)
    )
    boundary_cols = ("first_minute", "last_minute")
    return segments.withColumns(
        {name: F.timestamp_seconds(F.col(name) * MINUTE) for name in boundary_cols}
    )


def _segment_series(table: pa.Table, min_gain: float) -> pa.Table:
    table = table.sort_by("minute")
    minute, total, errors = (
        table[name].to_numpy() for name in ("minute", "total", "errors")
    )
    running_total, running_errors = (
        np.concatenate(([0], np.cumsum(counts))) for counts in (total, errors)
    )
    change_points = sorted(_find_change_points(running_total, running_errors, min_gain))
    bounds = np.array([0, *change_points, len(minute)] if change_points else [0])
    return pa.table(
        {
            **{
                name: table[name][: len(bounds) - 1] for name in ("dimension", "entity")
            },
            "first_minute": minute[bounds[:-1]],
            "last_minute": minute[bounds[1:] - 1],
            "total": np.diff(running_total[bounds]),
            "errors": np.diff(running_errors[bounds]),
        }
    )


def _find_change_points(
    running_total: np.ndarray, running_errors: np.ndarray, min_gain: float
) -> Iterator[int]:
    """Yield the indexes at which a new segment starts, given the prefix sums of a series."""

    def log_likelihood(start, end):
        total = running_total[end] - running_total[start]
        errors = running_errors[end] - running_errors[start]
        return sum(
            count * np.log(np.maximum(count, 1) / total)
            for count in (errors, total - errors)
        )

    pending_segments = [(0, len(running_total) - 1)]
    while pending_segments:
        start, end = pending_segments.pop()
        splits = np.arange(start + 1, end)
        gains = (
            log_likelihood(start, splits)
            + log_likelihood(splits, end)
            - log_likelihood(start, end)
        )
        if len(splits) and gains.max() > min_gain:
            best_split = int(splits[np.argmax(gains >= gains.max() - _TIE_TOLERANCE)])
            pending_segments += [(start, best_split), (best_split, end)]
            yield best_split
