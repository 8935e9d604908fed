"""Record sources and sinks: a Kafka topic, its Parquet archive, or a directory of text files.

Sources return rows with ``RECORD_SCHEMA``. Sinks accept *messages*: rows with a string ``key``, a string
``value`` and a ``sent_at`` timestamp. Every ``send`` takes a delivery name, so that a sink can distinguish
a retry from new messages.
"""

import json
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources import files
from faultline.sources.tables import delivery_folder

RECORD_SCHEMA = (
    "record_offset bigint, record_partition bigint, topic string, record_time timestamp, "
    "timestamp_type int, record_key binary, record_value binary"
)
RECORD_ID = ("record_partition", "record_offset")
"""A record's unique key. Rows that match on these columns are duplicates."""

RECORD_ORDER = ("record_time", *RECORD_ID)

_TIMESTAMP_TYPE_CREATE_TIME = 0
_ROW_NUMBER_BITS = 33


class Source(Protocol):
    """A record source that supports batch and streaming reads."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records."""

    def read_stream(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        """Read the records as an unbounded stream, for a consumer that saves its progress in ``progress_dir``."""


class Sink(Protocol):
    """An append-only destination for messages."""

    def send(self, messages: DataFrame, delivery: str) -> None:
        """Append ``messages``, or raise if not all of them could be written."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    A new stream starts at the latest offsets, and a resumed one continues even if its offsets have expired.
    Writes are at-least-once: a retried delivery resends its messages with the same keys.
    ``options`` are passed through to the connector, for example ``startingOffsets`` or credentials.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return connector options for a batch read of the whole topic."""
        return self._options(
            subscribe=self.name, startingOffsets="earliest", endingOffsets="latest"
        )

    def stream_options(self) -> dict[str, str]:
        """Return connector options for a streaming read."""
        return self._options(
            subscribe=self.name, startingOffsets="latest", failOnDataLoss="false"
        )

    def write_options(self) -> dict[str, str]:
        """Return connector options for writes acknowledged by all in-sync replicas."""
        return self._options(topic=self.name, **{"kafka.acks": "all"})

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_stream(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**self.stream_options()).load()
        )

    def send(self, messages: DataFrame, delivery: str) -> None:
        messages.select("key", "value").write.format("kafka").options(
            **self.write_options()
        ).save(mode="append")

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``RECORD_SCHEMA``."""
    return df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("bigint").alias("record_partition"),
        "topic",
        F.col("timestamp").alias("record_time"),
        F.col("timestampType").alias("timestamp_type"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


@dataclass(frozen=True)
class TopicArchive:
    """A topic's records in a Parquet file or directory, optionally filtered to ``[since, until)``.

    When streaming, each micro-batch reads all new files, or at most ``files_per_delivery``. Files need not
    be in event-time order. With ``start_at_latest``, a stream skips the records that existed when
    it first started: those up to each partition's highest offset at that time.
    """

    path: str
    since: datetime | None = None
    until: datetime | None = None
    files_per_delivery: int | None = None
    start_at_latest: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return self._in_range(spark.read.schema(RECORD_SCHEMA).parquet(self.path))

    def read_stream(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        # Declare the partition column up front: delivery directories may only appear after the stream starts.
        reader = spark.readStream.schema(f"{RECORD_SCHEMA}, delivery string")
        if self.files_per_delivery is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_delivery)
        path = self.path
        if files.is_file(spark, path):
            # The streaming file source requires a directory or glob, so match the single file with a glob.
            parent_dir, filename = posixpath.split(path)
            path = posixpath.join(parent_dir, f"{{{filename}}}")
        df = self._in_range(reader.parquet(path))
        return (
            self._after_first_start(df, f"{progress_dir}/start_offsets.json")
            if self.start_at_latest
            else df
        )

    def send(self, messages: DataFrame, delivery: str) -> None:
        """Write the delivery to a numbered directory with its own offset range. A retry reuses both."""
        dir_names = files.list_names(messages.sparkSession, self.path)
        existing_deliveries = [
            name.partition("-")[2] for name in dir_names if name.startswith("delivery=")
        ]
        delivery_index = [*existing_deliveries, delivery].index(delivery)
        row_number = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
        messages.select(
            (row_number + (delivery_index << _ROW_NUMBER_BITS)).alias("record_offset"),
            F.spark_partition_id().cast("bigint").alias("record_partition"),
            F.lit(posixpath.basename(self.path.rstrip("/"))).alias("topic"),
            F.col("sent_at").alias("record_time"),
            F.lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("timestamp_type"),
            F.col("key").cast("binary").alias("record_key"),
            F.col("value").cast("binary").alias("record_value"),
        ).write.parquet(
            delivery_folder(self.path, f"{delivery_index:09d}-{delivery}"),
            mode="overwrite",
        )

    def _after_first_start(self, records: DataFrame, path: str) -> DataFrame:
        """Filter to records after the per-partition offsets saved at ``path``, saving them on the first start."""
        spark = records.sparkSession
        if not files.exists(spark, path):
            max_offsets_df = (
                self.read(spark).groupBy("record_partition").agg(F.max("record_offset"))
            )
            files.write_text(spark, path, json.dumps(dict(max_offsets_df.collect())))
        offsets = F.from_json(
            F.lit(files.read_text(spark, path)), "map<string, bigint>"
        ).cast("map<bigint, bigint>")
        last_skipped_offset = F.try_element_at(offsets, "record_partition")
        return records.filter(
            F.coalesce(F.col("record_offset") > last_skipped_offset, F.lit(True))
        )

    def _in_range(self, records: DataFrame) -> DataFrame:
        if self.since is not None:
            records = records.filter(F.col("record_time") >= F.lit(self.since))
        if self.until is not None:
            records = records.filter(F.col("record_time") < F.lit(self.until))
        return records.drop("delivery")


@dataclass(frozen=True)
class TextFolder:
    """A sink that writes each message's value as one line of text, such as JSON Lines."""

    path: str

    def send(self, messages: DataFrame, delivery: str) -> None:
        """Write the delivery to its own directory, which a retry overwrites."""
        messages.select("value").write.mode("overwrite").text(
            delivery_folder(self.path, delivery)
        )
