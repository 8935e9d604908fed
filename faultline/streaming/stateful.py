"""Jobs built on Spark's native streaming aggregations, whose state store is saved with the checkpoint.

They run in update mode and revise their output, so the input can be unbounded and out of order.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.analyses.arrival import TIMELY, with_timeliness
from faultline.functions.clock import batch_number
from faultline.operators.alerts import severity_level
from faultline.operators.counts import with_error_rate
from faultline.operators.parsing import parse_requests, filter_non_empty
from faultline.policy import GLOBAL
from faultline.sources.history import TICK, TickRanges, upsert_by_day
from faultline.sources.scratch import materialize
from faultline.sources.tables import read_or_empty
from faultline.sources.topics import RECORD_ORDER
from faultline.streaming.job import StreamJob

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = Lock()

_UNTIMELY_SCHEMA = "record_time timestamp, record_partition bigint, record_offset bigint, log_line string, timeliness string"
_FIRST_SEEN_SCHEMA = (
    "url string, status int, first struct<record_time: timestamp, record_partition: bigint, "
    "record_offset: bigint, ip: string>"
)


@contextmanager
def _override_setting(
    spark: SparkSession, setting: str, value: str | int
) -> Iterator[None]:
    """Temporarily override a Spark setting. Queries started in the block keep it because they clone the session."""
    with _QUERY_START_LOCK:
        previous_value = spark.conf.get(setting, None)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, previous_value)


@dataclass(kw_only=True)
class EventTimeRates(StreamJob):
    """Writes error rates per minute of event time to the ``minutes`` table under ``output``.

    Late, early and undated requests go to the ``untimely`` side output. There is no watermark, so a
    timely request is counted regardless of processing delay.
    """

    output: str
    threshold: float = GLOBAL.default_threshold
    state_partitions: int = 8
    """The state has one row per minute, so it needs few partitions regardless of cluster size."""

    schema = "minute_start timestamp, total bigint, errors bigint, error_rate double, level string"
    output_mode = "update"

    def prepare(self, records: DataFrame) -> DataFrame:
        timely = with_timeliness(parse_requests(records)).filter(
            F.col("timeliness") == TIMELY
        )
        timely = timely.select("line_time", "is_error")
        minute_counts = timely.groupBy(F.window("line_time", "1 minute")).agg(
            F.count("*").alias("total"), F.count_if("is_error").alias("errors")
        )
        rates = with_error_rate(
            minute_counts.select(
                F.col("window.start").alias("minute_start"), "total", "errors"
            )
        )
        return rates.withColumn(
            "level",
            severity_level(
                F.col("error_rate"), self.threshold, GLOBAL.high_severity_above
            ),
        )

    def deliver(self, batch_df: DataFrame, delivery_id: int) -> None:
        updates = materialize(batch_df.withColumn(TICK, batch_number("minute_start")))
        upsert_by_day(updates, f"{self.output}/minutes", TickRanges.of(updates))

    def start(self, trigger_seconds: int | None = None) -> list[StreamingQuery]:
        requests = with_timeliness(
            parse_requests(self.source.read_stream(self.spark, self.progress))
        )
        untimely = requests.filter(F.col("timeliness") != TIMELY).select(
            *RECORD_ORDER, "log_line", "timeliness"
        )
        side_output = untimely.writeStream.format("parquet").option(
            "path", f"{self.output}/untimely"
        )
        with _override_setting(
            self.spark, "spark.sql.shuffle.partitions", self.state_partitions
        ):
            return [
                *super().start(trigger_seconds),
                self._start(side_output, "untimely_checkpoint", trigger_seconds),
            ]

    def result(self) -> DataFrame:
        """Return the current metrics for each minute, including open windows."""
        return read_or_empty(self.spark, f"{self.output}/minutes", self.schema)

    def untimely(self) -> DataFrame:
        """Return the requests excluded from the aggregation, with the reason for each."""
        return read_or_empty(self.spark, f"{self.output}/untimely", _UNTIMELY_SCHEMA)


@dataclass(kw_only=True)
class FirstSeenErrors(StreamJob):
    """Reports the first occurrence of each error status per URL, and whether the URL had succeeded before.

    State is never evicted, so it is kept in RocksDB unless the session configures another state store.
    A row is appended to ``output`` whenever a URL's earliest success, or earliest error per status, is found.
    """

    output: str

    output_mode = "update"

    def prepare(self, records: DataFrame) -> DataFrame:
        # Include the micro-batch timestamp to distinguish a new first occurrence from one already emitted.
        return (
            filter_non_empty(parse_requests(records), "url")
            .withColumn("found_at", F.current_timestamp())
            .groupBy("url", F.when(F.col("is_error"), F.col("status")).alias("status"))
            .agg(
                F.min(F.struct(*RECORD_ORDER, "ip", "found_at")).alias("first"),
                F.max("found_at").alias("now"),
            )
            .filter(F.col("first.found_at") == F.col("now"))
            .drop("now")
        )

    def deliver(self, batch_df: DataFrame, delivery_id: int) -> None:
        batch_df.write.parquet(self.output, mode="append")

    def start(self, trigger_seconds: int | None = None) -> list[StreamingQuery]:
        with _override_setting(
            self.spark,
            _STATE_STORE_SETTING,
            self.spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER),
        ):
            return super().start(trigger_seconds)

    def result(self) -> DataFrame:
        """Return the earliest row per URL and error status, which also deduplicates retried micro-batches."""
        occurrences = read_or_empty(self.spark, self.output, _FIRST_SEEN_SCHEMA)
        first_occurrences = (
            occurrences.repartition("url")
            .groupBy("url", "status")
            .agg(F.min("first").alias("first"))
        )
        seen_at = F.col("first.record_time")
        is_success = F.col("status").isNull()
        first_success_at = F.min(F.when(is_success, seen_at)).over(
            Window.partitionBy("url")
        )
        return first_occurrences.select(
            "url",
            "status",
            seen_at.alias("first_seen"),
            F.col("first.ip").alias("first_ip"),
            F.coalesce(first_success_at < seen_at, F.lit(False)).alias("worked_before"),
        ).filter(~is_success)
