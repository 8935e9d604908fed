"""Jobs that aggregate each micro-batch into a compact summary, with results independent of input order."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import MICROS_PER_SECOND, MINUTE
from faultline.operators.counts import ENTITY_KEY, explode_by_dimension
from faultline.operators.grouping import merge_spans, instant_span
from faultline.operators.ordered import top_per_group
from faultline.operators.parsing import parse_requests
from faultline.policy import GLOBAL, is_dimension
from faultline.sources.snapshots import Snapshot
from faultline.sources.tables import KeyedTable, empty_frame
from faultline.streaming.job import StreamJob

_COUNTER_SCHEMA = "dimension string, entity string, errors bigint"
_ACTIVITY_SCHEMA = "record_partition bigint, start bigint, `end` bigint"


@dataclass(kw_only=True)
class ErrorHeavyHitters(StreamJob):
    """Tracks the clients and URLs with the most errors in a fixed-size summary at ``output``.

    This is the mergeable form of the Misra-Gries summary (Agarwal et al., 2012) with k = ``counters``:
    add a micro-batch's counts, then subtract the k-th largest count from every counter. It never
    overestimates, and underestimates by at most 1/k of the total error count.
    """

    output: str
    counters: int = 1_000
    share: float = 0.005
    """Every entity with at least this share of all errors is reported."""

    def prepare(self, records: DataFrame) -> DataFrame:
        return explode_by_dimension(parse_requests(records).filter("is_error"), [])

    def deliver(self, rows: DataFrame, delivery_id: int) -> None:
        if delivery_id <= self._summary.note.get("delivery_id", -1):
            return
        errors = F.col("errors")
        counts_df = rows.withColumn("errors", F.lit(1)).unionByName(self.summary())
        counts_df = counts_df.groupBy(*ENTITY_KEY).agg(F.sum(errors).alias("errors"))
        top_k_df = top_per_group(
            counts_df, ["dimension"], [errors.desc(), "entity"], self.counters
        )
        kth = F.max(F.when(F.col("rank") == self.counters, errors).otherwise(0)).over(
            Window.partitionBy("dimension")
        )
        decremented_df = top_k_df.select(
            *ENTITY_KEY, (errors - kth).alias("errors")
        ).filter(errors > 0)
        self._summary.commit({"counters": decremented_df}, {"delivery_id": delivery_id})

    def summary(self) -> DataFrame:
        """Return the counters. The global dimension has a single entity, so its count is exact."""
        counts_df = self._summary.read("counters")
        return (
            empty_frame(self.spark, _COUNTER_SCHEMA) if counts_df is None else counts_df
        )

    def result(self) -> DataFrame:
        """Return the entities that may account for at least ``share`` of all errors, given the error bound."""
        counts_df = self.summary()
        all_errors = (
            counts_df.filter(is_dimension(GLOBAL))
            .agg(F.zeroifnull(F.sum("errors")))
            .first()[0]
        )
        is_candidate = (
            F.try_divide(
                F.col("errors") + all_errors // self.counters, F.lit(all_errors)
            )
            >= self.share
        )
        return counts_df.filter(~is_dimension(GLOBAL) & is_candidate).select(
            *ENTITY_KEY,
            F.col("errors").alias("estimated_errors"),
            F.lit(all_errors).cast("bigint").alias("all_errors"),
        )

    @cached_property
    def _summary(self) -> Snapshot:
        return Snapshot(self.spark, self.output)


@dataclass(kw_only=True)
class SilenceAlerts(StreamJob):
    """Maintains a table at ``output`` of periods when a partition was idle for more than ``silence_seconds``.

    The state holds one row per activity interval. A partition that is idle while others advance
    has a row with a null ``resumed_at``, which is set when its next record arrives.
    """

    output: str
    silence_seconds: int = 5 * MINUTE

    schema = "record_partition bigint, silent_since timestamp, resumed_at timestamp"

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select("record_partition", *instant_span("record_time"))

    def deliver(self, rows: DataFrame, delivery_id: int) -> None:
        max_gap_micros = self.silence_seconds * MICROS_PER_SECOND
        self._activity.merge(
            rows,
            lambda spans: merge_spans(spans, ["record_partition"], max_gap_micros, {}),
        )

        activity_df = self._activity.read()
        max_event_time = activity_df.agg(F.max("end")).first()[0]
        next_start = F.lead("start").over(
            Window.partitionBy("record_partition").orderBy("start")
        )
        gap_micros = F.coalesce("resumed", F.lit(max_event_time)) - F.col("end")
        gaps_df = activity_df.withColumn("resumed", next_start).filter(
            gap_micros > max_gap_micros
        )
        self._silences.replace(
            gaps_df.select(
                "record_partition",
                F.timestamp_micros("end").alias("silent_since"),
                F.timestamp_micros("resumed").alias("resumed_at"),
            )
        )

    def result(self) -> DataFrame:
        """Return all idle periods detected so far."""
        return self._silences.read()

    @cached_property
    def _activity(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.progress}/activity", _ACTIVITY_SCHEMA)

    @cached_property
    def _silences(self) -> KeyedTable:
        return KeyedTable(self.spark, self.output, self.schema)
