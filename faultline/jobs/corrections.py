"""Per-minute metrics that are published on time and corrected for late-arriving log lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.analyses.arrival import LATE, TIMELY, with_timeliness
from faultline.functions.clock import DAY, MINUTE, period_number, period_start
from faultline.functions.numbers import rate
from faultline.policy import GLOBAL
from faultline.sources.tables import KeyedTable

_METRIC_COLUMNS = ("requests", "errors", "late_requests", "late_errors")
MINUTES_SCHEMA = "minute_start timestamp, " + ", ".join(
    f"{name} bigint" for name in _METRIC_COLUMNS
)


def count_by_minute(requests: DataFrame) -> DataFrame:
    """Count on-time and late requests and errors per event-time minute, as input for ``MinuteMetricsTable``."""
    return (
        with_timeliness(requests)
        .filter(F.col("timeliness").isin(TIMELY, LATE))
        .groupBy(period_start("line_time", MINUTE).alias("minute_start"), "timeliness")
        .agg(F.count("*").alias("requests"), F.count_if("is_error").alias("errors"))
    )


class MinuteMetricsTable:
    """Published per-minute request and error counts, including how many arrived late.

    Updates are idempotent: each is identified by its ``load`` and applied only once.
    An update rewrites only the day partitions it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, MINUTES_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self._table.read()

    def publish(self, minute_counts: DataFrame, load: str) -> bool:
        """Merge a load's on-time counts into the table."""
        timely_df = minute_counts.filter(F.col("timeliness") == TIMELY)
        return self._add(
            timely_df.withColumns({"late_requests": F.lit(0), "late_errors": F.lit(0)}),
            f"timely:{load}",
        )

    def correct(self, minute_counts: DataFrame, load: str) -> bool:
        """Merge a load's late counts into new or existing minutes, leaving other minutes unchanged."""
        late_df = minute_counts.filter(F.col("timeliness") == LATE)
        late_df = late_df.withColumns(
            {"late_requests": F.col("requests"), "late_errors": F.col("errors")}
        )
        return self._add(late_df, f"late:{load}")

    def changes(self, threshold: float = GLOBAL.default_threshold) -> DataFrame:
        """Return before and after counts for corrected minutes, flagging error rates above ``threshold``."""

        def build_version_columns(
            suffix: str, requests: Column, errors: Column
        ) -> list[Column]:
            alert = rate(errors, requests) > threshold
            return [
                requests.alias(f"requests_{suffix}"),
                errors.alias(f"errors_{suffix}"),
                alert.alias(f"alert_{suffix}"),
            ]

        requests, errors, late_requests, late_errors = (
            F.col(name) for name in _METRIC_COLUMNS
        )
        corrected_df = self.read().filter(late_requests > 0)
        return corrected_df.select(
            "minute_start",
            *build_version_columns(
                "before", requests - late_requests, errors - late_errors
            ),
            *build_version_columns("after", requests, errors),
        )

    def _add(self, metrics: DataFrame, load: str) -> bool:
        def sum_by_minute(df: DataFrame) -> DataFrame:
            return df.groupBy("minute_start").agg(
                *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
            )

        day = period_number("minute_start", DAY)
        return self._table.merge(
            metrics.select("minute_start", *_METRIC_COLUMNS),
            sum_by_minute,
            load,
            part=day,
        )
