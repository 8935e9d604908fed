"""Ingest the log and alert topics into tables. These jobs deduplicate by key, so reruns are idempotent."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.analyses.alert_history import SUBJECT
from faultline.functions.clock import DAY, HOUR, batch_number, period_number, utc_day
from faultline.operators.alerts import ALERT_KEY
from faultline.operators.parsing import REQUEST_FIELDS, parse_records
from faultline.operators.payloads import (
    DECODED_FIELDS,
    SEND_ORDER,
    decode_alerts,
    deduplicate_alerts,
    extract_valid_alerts,
)
from faultline.policy import BATCH_SECONDS
from faultline.sources.scratch import materialize
from faultline.sources.tables import AppendOnlyTable, KeyedTable, overwrite_partitions
from faultline.sources.topics import RECORD_ID, RECORD_ORDER
from faultline.streaming.job import StreamJob

STORED = "stored"

_RECORD_METADATA_SCHEMA = (
    "record_partition bigint, record_offset bigint, record_time timestamp"
)
_LOG_SCHEMA = (
    f"{_RECORD_METADATA_SCHEMA}, batch_id bigint, processed_at timestamp, log_line string, ip string, method string, "
    "url string, status int, size int, is_error boolean, record_value binary, outcome string, day date, hour int"
)
_ALERT_SCHEMA = (
    "record_partition bigint, record_offset bigint, alert_time timestamp, batch_id bigint, alert_type string, "
    "entity string, severity string, error_rate double, threshold double, total_requests bigint, bucket int"
)
_INVALID_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, record_value binary"
_LEDGER_SCHEMA = (
    "batch_id bigint, alert_type string, entity string, counted_in int, bucket int"
)
_STATE_SCHEMA = (
    "alert_type string, entity string, first_batch_id bigint, alerts bigint, last struct<batch_id: bigint, "
    "alert_time: timestamp, record_partition: bigint, record_offset: bigint, severity: string, error_rate: double>"
)

_BATCHES_PER_BUCKET = DAY // BATCH_SECONDS
_NUM_BUCKETS = 1024


def _bucket() -> Column:
    """Return an alert's table partition. Batches are bucketed by day, so a micro-batch touches few partitions."""
    return (
        F.pmod(F.floor(F.col("batch_id") / _BATCHES_PER_BUCKET), F.lit(_NUM_BUCKETS))
        .cast("int")
        .alias("bucket")
    )


@dataclass(kw_only=True)
class LogIngest(StreamJob):
    """Parses the log topic into a table partitioned by ``outcome``, UTC day and hour.

    Valid requests go to ``outcome=stored``. The other outcomes, ``null_value`` and ``no_status``, form the
    quarantine and keep the raw bytes. A single write covers both, so each micro-batch is parsed once.
    """

    output: str

    def deliver(self, rows: DataFrame, delivery_id: int) -> None:
        is_request = F.col("status").isNotNull()
        value = F.col("record_value")
        outcome = (
            F.when(is_request, STORED)
            .when(value.isNull(), "null_value")
            .otherwise("no_status")
        )
        # A single shuffle co-locates duplicates and limits each task to a few hours, so it writes few files.
        deduplicated_df = rows.repartitionByRange(*RECORD_ORDER).dropDuplicates(
            RECORD_ORDER
        )
        output_df = parse_records(deduplicated_df).select(
            *RECORD_ID,
            "record_time",
            batch_number("record_time").alias("batch_id"),
            F.current_timestamp().alias("processed_at"),
            *(F.when(is_request, F.col(name)).alias(name) for name in REQUEST_FIELDS),
            F.when(~is_request, value).alias("record_value"),
            outcome.alias("outcome"),
            utc_day("record_time").alias("day"),
            F.pmod(period_number("record_time", HOUR), F.lit(DAY // HOUR))
            .cast("int")
            .alias("hour"),
        )
        self._table.insert_missing(output_df)

    def requests(self) -> DataFrame:
        """Return the stored requests."""
        return (
            self._table.read()
            .filter(F.col("outcome") == STORED)
            .drop("outcome", "record_value")
        )

    def quarantine(self) -> DataFrame:
        """Return the records that failed to parse as requests, with their raw bytes and rejection reason."""
        rejected_df = self._table.read().filter(F.col("outcome") != STORED)
        return rejected_df.drop(*REQUEST_FIELDS).withColumnRenamed("outcome", "reason")

    def result(self) -> DataFrame:
        """Return counts per day and outcome, to reconcile the table with the topic."""
        return (
            self._table.read()
            .groupBy("day", "outcome")
            .agg(
                F.count("*").alias("records"),
                F.count_if("is_error").alias("errors"),
                F.count_distinct("ip").alias("ips"),
                F.count_distinct("url").alias("urls"),
                F.zeroifnull(F.sum("size")).alias("size_sum"),
            )
        )

    @property
    def _table(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            self.output,
            _LOG_SCHEMA,
            RECORD_ID,
            ["outcome", "day", "hour"],
            "batch_id",
        )


@dataclass(kw_only=True)
class AlertIngest(StreamJob):
    """Loads the alert topic into three tables under ``output``.

    ``quarantine`` holds invalid records and ``received`` all valid ones. ``alerts`` keeps the earliest-sent
    record per batch, type and entity. New alerts are appended to it. In the rare case that
    an original arrives after its retry, that partition is rebuilt from ``received``.
    """

    output: str

    def __post_init__(self) -> None:
        def make_alert_table(name: str, keys: tuple[str, ...]) -> AppendOnlyTable:
            return AppendOnlyTable(
                self.spark,
                f"{self.output}/{name}",
                _ALERT_SCHEMA,
                keys,
                ["bucket"],
                "batch_id",
            )

        self._received = make_alert_table("received", RECORD_ID)
        self._alerts = make_alert_table("alerts", ALERT_KEY)
        self._quarantine = AppendOnlyTable(
            self.spark,
            f"{self.output}/quarantine",
            _INVALID_SCHEMA,
            RECORD_ID,
            [],
            "record_offset",
        )

    def deliver(self, rows: DataFrame, delivery_id: int) -> None:
        raw_if_invalid = F.when(~F.col("valid"), F.col("record_value"))
        decoded_df = materialize(
            decode_alerts(rows).withColumn("record_value", raw_if_invalid)
        )
        invalid_df = decoded_df.filter(~F.col("valid")).select(
            *RECORD_ID, "record_time", "record_value"
        )
        if not invalid_df.isEmpty():
            self._quarantine.insert_missing(invalid_df.distinct())

        valid_df = decoded_df.filter("valid").select(
            *RECORD_ID, *DECODED_FIELDS, _bucket()
        )
        stale_buckets = self._overtaken_buckets(valid_df)
        self._received.insert_missing(valid_df.distinct().hint("rebalance", "bucket"))
        self._alerts.insert_missing(
            deduplicate_alerts(valid_df).hint("rebalance", "bucket")
        )
        if stale_buckets:
            rebuilt_df = deduplicate_alerts(
                self._received.read().filter(F.col("bucket").isin(stale_buckets))
            )
            overwrite_partitions(rebuilt_df, self._alerts.path, ["bucket"])

    def alerts(self) -> DataFrame:
        """Return the stored alerts."""
        return self._alerts.read().drop("bucket")

    def quarantine(self) -> DataFrame:
        """Return the invalid records with their raw bytes."""
        return self._quarantine.read()

    def result(self) -> DataFrame:
        """Return every record with its ``outcome``: stored, retry or invalid."""
        stored_df = self.alerts().select(*RECORD_ID, F.lit(STORED).alias("outcome"))
        valid_df = (
            self._received.read()
            .join(stored_df, list(RECORD_ID), "left")
            .fillna({"outcome": "retry"})
        )
        invalid_df = self.quarantine().select(
            *RECORD_ID, F.lit("invalid").alias("outcome")
        )
        return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
            *RECORD_ID, "outcome", *DECODED_FIELDS
        )

    def _overtaken_buckets(self, valid_df: DataFrame) -> list[int]:
        """Return the buckets where an incoming alert was sent before a duplicate from another micro-batch.

        Retrying the micro-batch returns the same buckets.
        """
        existing_df = self._received.read_near(valid_df).join(
            valid_df.select(*RECORD_ID), list(RECORD_ID), "left_anti"
        )
        send_order = F.struct(*SEND_ORDER)
        earliest_df = valid_df.groupBy(*ALERT_KEY).agg(F.min(send_order).alias("first"))
        superseded_df = existing_df.join(earliest_df, list(ALERT_KEY)).filter(
            F.col("first") < send_order
        )
        return superseded_df.agg(F.collect_set("bucket")).first()[0]


@dataclass(kw_only=True)
class AlertState(StreamJob):
    """Maintains a table with each subject's first alert, latest alert and alert count.

    A ledger under ``output`` records which table version counted each alert. A retried merge
    picks up its own entries again, while a replayed micro-batch matches none and changes nothing.
    """

    output: str
    buckets: int = 32
    """Number of subject hash buckets, fixed for the table's lifetime. A micro-batch rewrites only those it affects."""

    def deliver(self, rows: DataFrame, delivery_id: int) -> None:
        alerts_df = materialize(extract_valid_alerts(rows))
        next_version = self._table.version + 1
        ledger = AppendOnlyTable(
            self.spark,
            f"{self.output}/ledger",
            _LEDGER_SCHEMA,
            ALERT_KEY,
            ["bucket"],
            "batch_id",
        )
        entries_df = alerts_df.select(
            *ALERT_KEY, F.lit(next_version).alias("counted_in"), _bucket()
        )
        ledger.insert_missing(entries_df.hint("rebalance", "bucket"))
        new_entries_df = ledger.read_near(entries_df).filter(
            F.col("counted_in") == next_version
        )

        last_alert = F.struct("batch_id", *SEND_ORDER, "severity", "error_rate")
        updates_df = alerts_df.select(
            *SUBJECT,
            F.col("batch_id").alias("first_batch_id"),
            last_alert.alias("last"),
        )
        increments_df = new_entries_df.select(*SUBJECT, F.lit(1).alias("alerts"))
        bucket = F.pmod(F.xxhash64(*SUBJECT), F.lit(self.buckets))
        self._table.merge(
            updates_df.unionByName(increments_df, allowMissingColumns=True),
            _aggregate_state,
            part=bucket,
        )

    def result(self) -> DataFrame:
        """Return the current state of every subject."""
        field_names = ("batch_id", "alert_time", "severity", "error_rate")
        last_alert_cols = (
            F.col("last")[name].alias(f"last_{name}") for name in field_names
        )
        return self._table.read().select(
            *SUBJECT, "first_batch_id", *last_alert_cols, "alerts"
        )

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/state", _STATE_SCHEMA)


def _aggregate_state(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per subject. Its last alert is the earliest-sent record of its latest batch."""
    last_alert = F.col("last")
    sort_key = F.struct(
        F.bitwise_not(last_alert["batch_id"]),
        *(last_alert[name] for name in SEND_ORDER),
    )
    return rows.groupBy(*SUBJECT).agg(
        F.min("first_batch_id").alias("first_batch_id"),
        F.sum("alerts").alias("alerts"),
        F.min_by(last_alert, F.when(last_alert.isNotNull(), sort_key)).alias("last"),
    )
