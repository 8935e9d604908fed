"""Streaming jobs that emit results immediately and revise them as more records arrive.

Late records are never dropped or waited for. Each micro-batch (a ``Delivery``) is reduced to summary
rows, which are appended to a time-partitioned table. The job then recomputes the affected time ranges
as a batch query and appends the differences to a change log. After each micro-batch, the results
reflect all records received so far, regardless of arrival order or micro-batch boundaries.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faultline.sources import files
from faultline.sources.history import DELIVERY, TICK, DeliveryTable, TickRanges
from faultline.sources.scratch import materialize
from faultline.sources.tables import read_or_empty
from faultline.streaming.job import StreamJob

RAISED = "raised"
REVISED = "revised"
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class Delivery:
    """A micro-batch: its ``records``, stored summary ``rows``, their ``ticks`` and the ``touched`` tick ranges."""

    number: int
    records: DataFrame
    rows: DataFrame
    ticks: DataFrame
    touched: TickRanges
    summaries: DeliveryTable

    def earlier(self, tick_ranges: TickRanges) -> DataFrame:
        """Return the summary rows in ``tick_ranges`` from earlier micro-batches."""
        return self.summaries.read_before(self.number, tick_ranges).drop(DELIVERY)

    def so_far(self, tick_ranges: TickRanges) -> DataFrame:
        """Return current and earlier summary rows in ``tick_ranges``, which must cover ``touched``."""
        return self.rows.union(self.earlier(tick_ranges))


@dataclass(frozen=True)
class ChangeLog:
    """A result table stored as a change log, where each row has an ``action`` and a ``delivery`` ID."""

    table: DeliveryTable
    key: Sequence[str]

    def standing(
        self,
        delivery: Delivery,
        tick_ranges: TickRanges,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return a snapshot of the results in ``tick_ranges`` before the given micro-batch.

        ``predicate`` is an optional filter that must match either all of a key's changes or none of them.
        """
        changes = self.table.read_before(delivery.number, tick_ranges)
        return resolve_changes(
            changes if predicate is None else changes.filter(predicate), self.key
        )

    def revise(
        self,
        delivery: Delivery,
        existing: DataFrame,
        current: DataFrame,
        stands: Column | None = None,
    ) -> DataFrame:
        """Diff ``current`` against ``existing``, then append and return the changes.

        A current row where ``stands`` is false is not a result; it only supplies the values for a withdrawal.
        """
        row_struct = F.struct(*existing.columns)
        stands = F.lit(True) if stands is None else stands
        new_rows = current.select(
            *self.key, row_struct.alias("new"), stands.alias("stands")
        )
        joined = new_rows.join(
            existing.select(*self.key, row_struct.alias("old")), list(self.key), "full"
        )
        action = (
            F.when(F.col("old").isNull(), F.when(F.col("stands"), RAISED))
            .when(~F.col("stands").eqNullSafe(True), WITHDRAWN)
            .when(F.col("old") != F.col("new"), REVISED)
        )
        changes = joined.select(
            F.coalesce("new", "old").alias("row"), action.alias("action")
        ).dropna(subset="action")
        return self.table.append(changes.select("row.*", "action"), delivery.number)


def resolve_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each key in a change log, excluding withdrawn results."""
    latest_first = Window.partitionBy(*key_columns).orderBy(F.desc(DELIVERY))
    latest = changes.withColumn("_rank", F.rank().over(latest_first)).filter(
        F.col("_rank") == 1
    )
    return latest.filter(F.col("action") != WITHDRAWN).drop("_rank", "action", DELIVERY)


@dataclass(kw_only=True)
class RevisingJob(StreamJob):
    """A job that stores a summary of each micro-batch under ``progress``."""

    summary_order: ClassVar[Sequence[str]] = ()

    @abstractmethod
    def summarize(self, records: DataFrame) -> DataFrame:
        """Reduce records to summary rows that have a ``tick`` and can be merged across micro-batches."""

    @abstractmethod
    def revise(self, delivery: Delivery) -> None:
        """Update the outputs. A retry must overwrite anything written by a failed attempt."""

    def ticks_of(self, summary: DataFrame) -> AbstractContextManager[DataFrame]:
        """Provide the summary's ticks, possibly with duplicates, for the duration of the micro-batch."""
        return nullcontext(summary.select(TICK))

    def deliver(self, batch_df: DataFrame, delivery_id: int) -> None:
        summary = self.summarize(batch_df)
        summary_table = DeliveryTable(
            self.spark, f"{self.progress}/summaries", summary.schema.toNullable()
        )
        stored_summary = summary_table.append(summary, delivery_id, self.summary_order)
        with self.ticks_of(stored_summary) as ticks:
            self.revise(
                Delivery(
                    delivery_id,
                    batch_df,
                    stored_summary,
                    ticks,
                    TickRanges.of(ticks),
                    summary_table,
                )
            )

    def change_log(
        self, path: str, schema_ddl: str, key_columns: Sequence[str]
    ) -> ChangeLog:
        """Return the change log at ``path`` for results with the given schema plus a ``tick`` column."""
        schema = StructType.fromDDL(f"{schema_ddl}, {TICK} bigint, action string")
        return ChangeLog(DeliveryTable(self.spark, path, schema), key_columns)


@dataclass(kw_only=True)
class ReportingJob(RevisingJob):
    """A revising job that writes its results as a change log at ``output``."""

    output: str

    schema: ClassVar[str]
    key: ClassVar[Sequence[str]]

    @property
    def results(self) -> ChangeLog:
        """The change log at ``output``."""
        return self.change_log(self.output, self.schema, self.key)

    def start(self, trigger_seconds: int | None = None) -> list[StreamingQuery]:
        # A different stream would restart micro-batch IDs at 0 and overwrite the existing output.
        owner = files.read_text(self.spark, f"{self.output}/_stream")
        if owner not in (None, self.stream_name):
            raise ValueError(
                f"{self.output} was written by a job with other progress than {self.progress}"
            )
        files.write_text(self.spark, f"{self.output}/_stream", self.stream_name)
        return super().start(trigger_seconds)

    def report(
        self, delivery: Delivery, tick_ranges: TickRanges, current: DataFrame
    ) -> None:
        """Replace the results in ``tick_ranges`` with the rows of ``current`` in those ranges."""
        self.results.revise(
            delivery,
            self.results.standing(delivery, tick_ranges),
            current.filter(tick_ranges.holds()),
        )

    def changes(self) -> DataFrame:
        """Return the change log of raised, revised and withdrawn results, each with its ``delivery`` ID."""
        return self.results.table.read().drop(TICK)

    def result(self) -> DataFrame:
        """Return the current results for all records processed so far."""
        return resolve_changes(self.changes(), self.key)


@dataclass(kw_only=True)
class StateTrackingJob(ReportingJob):
    """A job that tracks state per ``subject`` key by applying its *steps* (state updates) in batch order.

    Each step is stored with its ``before`` and ``after`` state. Late data is replayed from the first
    affected batch, so older history is not read. A key has at most one step per batch, so its step
    count does not grow with traffic volume.
    """

    subject: ClassVar[Sequence[str]] = ("alert_type", "entity")
    key = (*subject, "batch_id")

    step_schema: ClassVar[str]
    state_type: ClassVar[str]

    @abstractmethod
    def steps(self, summaries: DataFrame) -> DataFrame:
        """Build the steps for the batches covered by these summary rows."""

    @abstractmethod
    def fold(self, steps: DataFrame, initial_states: DataFrame) -> DataFrame:
        """Add ``before`` and ``after`` to each step, starting from the key's initial ``state`` if it has one."""

    @abstractmethod
    def reported(self, steps_with_state: DataFrame) -> DataFrame:
        """Select the result rows from the output of ``fold``."""

    @abstractmethod
    def outlasts_memory(self, state: Column) -> Column:
        """Check whether a state still differs from the empty state after ``memory_ticks`` have elapsed."""

    @property
    def memory_ticks(self) -> int:
        """The minimum state retention, in ticks."""
        return 0

    def revise(self, delivery: Delivery) -> None:
        schema_ddl = (
            f"{self.step_schema}, before {self.state_type}, after {self.state_type}"
        )
        step_log = self.change_log(f"{self.progress}/steps", schema_ddl, self.key)
        replay_ranges = delivery.touched.widened(before=self.memory_ticks).onwards()
        existing_steps = step_log.standing(delivery, replay_ranges)

        # Alternate state snapshots between two directories so that a retry can still read the previous one.
        previous_path, current_path = (
            f"{self.progress}/states/{delivery_id % 2}"
            for delivery_id in (delivery.number - 1, delivery.number)
        )
        replay_states = self._state_of(existing_steps, F.min_by, "before")
        snapshot_states = read_or_empty(
            self.spark, previous_path, replay_states.schema
        ).join(replay_states, list(self.subject), "left_anti")

        unaffected_steps = existing_steps.filter(~delivery.touched.holds()).drop(
            "before", "after"
        )
        steps = unaffected_steps.union(
            self.steps(delivery.so_far(delivery.touched)).select(
                unaffected_steps.columns
            )
        )
        steps_with_state = materialize(
            self.fold(
                steps, replay_states.union(snapshot_states).dropna(subset="state")
            )
        )
        step_log.revise(delivery, existing_steps, steps_with_state)
        self.report(delivery, replay_ranges, self.reported(steps_with_state))

        final_states = self._state_of(steps_with_state, F.max_by, "after").union(
            snapshot_states.join(steps_with_state, list(self.subject), "left_anti")
        )
        final_states.filter(self.outlasts_memory(F.col("state"))).write.parquet(
            current_path, mode="overwrite"
        )

    def _state_of(
        self,
        steps: DataFrame,
        agg_func: Callable[[str, str], Column],
        state_column: str,
    ) -> DataFrame:
        return steps.groupBy(*self.subject).agg(
            agg_func(state_column, TICK).alias("state")
        )
