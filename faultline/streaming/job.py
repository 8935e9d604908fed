"""Shared lifecycle for streaming jobs: starting, awaiting termination, stopping cleanly and resuming."""

import uuid
from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass, field
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultline.sources import files
from faultline.sources.scratch import scratch_scope
from faultline.sources.topics import RECORD_ID, Source

_POLL_SECONDS = 1
_CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


@dataclass
class StreamJob(ABC):
    """Base class for jobs that pass each micro-batch of a source, called a *delivery*, to ``deliver``.

    Checkpoints and other recovery state are stored under ``progress``. If ``deliver`` raises, the query fails
    and the same micro-batch is replayed after a restart, so ``deliver`` must be idempotent.
    """

    spark: SparkSession
    source: Source
    _: KW_ONLY
    progress: str
    _stop_requested: bool = field(default=False, init=False)

    output_mode: ClassVar[str] = "append"

    @cached_property
    def stream_name(self) -> str:
        """A name that is stable across restarts and identifies this job's deliveries in a shared sink."""
        path = f"{self.progress}/name"
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, uuid.uuid4().hex[:12])
        return files.read_text(self.spark, path)

    def prepare(self, records: DataFrame) -> DataFrame:
        """Build the streaming plan upstream of ``deliver``. Column pruning only reaches the scan from here."""
        return records.select(*RECORD_ID, "record_time", "record_value")

    @abstractmethod
    def deliver(self, rows: DataFrame, delivery_id: int) -> None:
        """Process one micro-batch of prepared rows."""

    def start(self, trigger_seconds: int | None = None) -> list[StreamingQuery]:
        """Start in the background, triggering every ``trigger_seconds``, or with ``availableNow`` if it is None."""
        records = self.source.read_stream(self.spark, self.progress)
        writer = self.prepare(records).writeStream.outputMode(self.output_mode)
        return [
            self._start(
                writer.foreachBatch(self._deliver_and_tidy),
                "checkpoint",
                trigger_seconds,
            )
        ]

    def run(self, trigger_seconds: int | None = None) -> Self:
        """Start the queries and await termination. Always stop them on exit, even on ``stop``, error or interrupt."""
        queries = self.start(trigger_seconds)
        try:
            active_queries = queries
            while active_queries and not self._stop_requested:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self

    def stop(self) -> None:
        """Make ``run`` return, from another thread or a signal handler. An interrupted micro-batch is replayed."""
        self._stop_requested = True

    def drain(self) -> Self:
        """Process all available records, then stop. A later run resumes from the checkpoint."""
        return self.run()

    def _start(
        self,
        writer: DataStreamWriter,
        checkpoint_name: str,
        trigger_seconds: int | None,
    ) -> StreamingQuery:
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.option(
            "checkpointLocation", f"{self.progress}/{checkpoint_name}"
        ).start()

    def _deliver_and_tidy(self, rows: DataFrame, delivery_id: int) -> None:
        # Let AQE choose the partition count of a cached micro-batch. This only affects the stream's cloned session.
        rows.sparkSession.conf.set(_CACHED_PLAN_PARTITIONING_SETTING, "true")
        with scratch_scope(self.spark):
            self.deliver(rows, delivery_id)
