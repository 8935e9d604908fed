"""Threshold policies for streaming monitors."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import batch_number, batch_start, period_start
from faultline.functions.numbers import TOLERANCE
from faultline.operators.alerts import with_thresholds
from faultline.operators.calibration import (
    HISTORY_COLUMNS,
    THRESHOLD_COLUMNS,
    derive_thresholds,
    dimension_threshold,
)
from faultline.operators.counts import merge_counts
from faultline.operators.documents import with_effective_version
from faultline.policy import BATCH_SECONDS, PERIOD_SECONDS, Thresholds, rule_value
from faultline.sources.catalog import SCHEMAS
from faultline.sources.history import TICK, TickRanges, seconds_to_ticks, upsert_by_day
from faultline.sources.tables import read_or_empty
from faultline.sources.threshold_file import InvalidThresholdFile, load_thresholds
from faultline.streaming.revising import Delivery

log = logging.getLogger(__name__)


class ThresholdPolicy(ABC):
    """Determines which threshold applies to each batch."""

    margin = 0.0
    """The amount by which a rate must exceed its threshold to raise an alert."""

    def take_in(self, delivery: Delivery) -> TickRanges:
        """Update the policy for a micro-batch of entity counts. Return ranges whose thresholds change retroactively."""
        return TickRanges()

    @abstractmethod
    def apply(self, checks: DataFrame, tick_ranges: TickRanges) -> DataFrame:
        """Add a ``threshold`` column to ``checks``, whose batches fall within ``tick_ranges``."""


class FixedThresholds(ThresholdPolicy):
    """Applies the same thresholds for the lifetime of the monitor."""

    def __init__(self, thresholds: Thresholds):
        self.thresholds = thresholds

    def apply(self, checks: DataFrame, tick_ranges: TickRanges) -> DataFrame:
        return with_thresholds(checks, self.thresholds)


class WatchedFile(FixedThresholds):
    """Reloads a threshold file on each micro-batch, keeping the last valid thresholds if the file is invalid."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(load_thresholds(spark, path))
        self.spark = spark
        self.path = path

    def take_in(self, delivery: Delivery) -> TickRanges:
        try:
            self.thresholds = load_thresholds(self.spark, self.path)
        except InvalidThresholdFile as error:
            log.warning("Keeping the thresholds %s: %s", self.thresholds, error)
        return TickRanges()


class SavedVersions(ThresholdPolicy):
    """Looks up thresholds in a table of threshold file versions, reloaded on each micro-batch.

    Each batch is evaluated against the latest valid version as of its start time, so a monitor that is
    catching up raises the same alerts as one that ran continuously.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def apply(self, checks: DataFrame, tick_ranges: TickRanges) -> DataFrame:
        versions = read_or_empty(self.spark, self.path, SCHEMAS["threshold_files"])
        checks = with_effective_version(
            checks, batch_start(F.col("batch_id")), "entity", versions
        )
        return checks.withColumn(
            "threshold", F.coalesce("saved_threshold", rule_value("default_threshold"))
        )


class PreviousPeriod(ThresholdPolicy):
    """Derives each batch's thresholds from the previous period, using the defaults if it had too little traffic.

    Each period's thresholds are stored in the table at ``history``. When a period receives more records,
    its thresholds are recomputed and the following period is re-evaluated.
    """

    margin = TOLERANCE

    def __init__(self, history_path: str, period_seconds: int = PERIOD_SECONDS):
        if period_seconds % BATCH_SECONDS:
            raise ValueError(
                f"a period must be made of whole batches of {BATCH_SECONDS} seconds"
            )
        self.history = history_path
        self.period_seconds = period_seconds
        self._ticks = seconds_to_ticks(period_seconds)

    def take_in(self, delivery: Delivery) -> TickRanges:
        period_ranges = delivery.touched.aligned(self._ticks)
        counts = merge_counts(
            self._with_period(delivery.so_far(period_ranges)), ["period_start"]
        )
        derived_thresholds = derive_thresholds(counts, ["period_start"]).select(
            "period_start", *HISTORY_COLUMNS
        )
        upsert_by_day(
            derived_thresholds.withColumn(TICK, batch_number("period_start")),
            self.history,
            period_ranges,
        )
        return period_ranges.widened(before=-self._ticks, after=self._ticks)

    def apply(self, checks: DataFrame, tick_ranges: TickRanges) -> DataFrame:
        schema = f"day bigint, {TICK} bigint, " + ", ".join(
            f"{name} double" for name in THRESHOLD_COLUMNS.values()
        )
        threshold_history = read_or_empty(checks.sparkSession, self.history, schema)
        effective_thresholds = threshold_history.filter(
            tick_ranges.widened(before=2 * self._ticks).holds_day()
        ).select(
            batch_start(F.col(TICK) + self._ticks).alias("period_start"),
            *THRESHOLD_COLUMNS.values(),
        )
        return (
            self._with_period(checks)
            .join(effective_thresholds, "period_start", "left")
            .withColumn("threshold", dimension_threshold())
        )

    def _with_period(self, counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "period_start", period_start(batch_start(F.col(TICK)), self.period_seconds)
        )
