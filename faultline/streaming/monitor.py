"""Streaming monitors that emit alerts with a severity level for each batch of the log stream."""

import hashlib
import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.functions.clock import DAY, batch_number
from faultline.functions.numbers import rate
from faultline.functions.reuse import built_once
from faultline.operators.alerts import (
    ALERT_COLUMNS,
    ALERT_KEY,
    ALERT_SCHEMA,
    with_alert_fields,
    with_thresholds,
)
from faultline.operators.counts import merge_counts, count_by_entity, with_error_rate
from faultline.operators.parsing import parse_records
from faultline.operators.payloads import (
    PAYLOAD_SCHEMA,
    to_alert_messages,
    with_raised_at,
)
from faultline.policy import (
    DEFAULT_THRESHOLDS,
    GLOBAL,
    Thresholds,
    is_dimension,
    rule_value,
)
from faultline.sources import files
from faultline.sources.history import (
    DELIVERY,
    TICK,
    TickRanges,
    seconds_to_ticks,
    upsert_by_day,
)
from faultline.sources.scratch import cached, materialize
from faultline.sources.tables import read_or_empty
from faultline.sources.threshold_file import load_thresholds
from faultline.sources.topics import Sink, TopicArchive
from faultline.streaming.job import StreamJob
from faultline.streaming.revising import (
    RAISED,
    ChangeLog,
    Delivery,
    RevisingJob,
    resolve_changes,
)
from faultline.streaming.thresholds import FixedThresholds, ThresholdPolicy

log = logging.getLogger(__name__)

STATS_SCHEMA = "batch_id bigint, records bigint, requests bigint, errors bigint, error_rate double, alerts bigint"

# Maximum number of ticks to broadcast (about 2 MB). Above this, Spark chooses the join strategy.
_MAX_BROADCAST_TICKS = seconds_to_ticks(30 * DAY)


@dataclass(kw_only=True)
class AlertingJob(StreamJob):
    """A job that sends JSON alerts to ``sink`` and writes per-batch statistics to ``stats``.

    ``stats`` defaults to a table under ``progress``.
    """

    sink: Sink
    stats: str | None = None

    def __post_init__(self) -> None:
        self.stats = self.stats or f"{self.progress}/batch_stats"

    def batch_stats(self) -> DataFrame:
        """Return the statistics written so far, with one row per non-empty batch."""
        return read_or_empty(self.spark, self.stats, STATS_SCHEMA)

    def publish(
        self,
        evaluated: DataFrame,
        tick_ranges: TickRanges,
        alerts: DataFrame,
        delivery_id: int,
    ) -> None:
        """Upsert batch statistics from the ``evaluated`` checks, then send ``alerts`` if there are any."""
        combined = evaluated.unionByName(
            alerts.select("raised_at"), allowMissingColumns=True
        )
        batch_count = F.count_if(is_dimension(GLOBAL)).alias("batches")
        message_count = F.count("raised_at").alias("messages")
        totals = combined.agg(
            batch_count, message_count, *_batch_stats_aggregates()
        ).first()
        stats_df = (
            evaluated.groupBy(TICK, "batch_id")
            .agg(*_batch_stats_aggregates())
            .withColumn("error_rate", rate("errors", "requests"))
        )
        upsert_by_day(stats_df, self.stats, tick_ranges)
        log.info(
            "%(batches)d batches: %(requests)d requests, %(errors)d errors, %(alerts)d alerts",
            totals.asDict(),
        )
        if totals.messages:
            self.send(alerts, delivery_id)

    def send(self, alerts: DataFrame, delivery_id: int) -> None:
        """Send alerts to the sink. This is the last step of a micro-batch, after all other writes."""
        self.sink.send(to_alert_messages(alerts), f"{self.stream_name}-{delivery_id}")


@dataclass(kw_only=True)
class Monitor(AlertingJob, RevisingJob):
    """Alerts on error rates that exceed their threshold in each ten-second batch of the log.

    Records are assigned to batches by record time, and a batch is evaluated as soon as it has data.
    Further records, however late, cause it to be re-evaluated. A changed alert is resent under the
    same key, with ``action`` set to revised or withdrawn. ``thresholds`` is either a policy or the
    path of a threshold file that is loaded once at construction.
    """

    thresholds: str | ThresholdPolicy

    # Cluster the global rows so that listing a micro-batch's ticks can skip the client and URL rows.
    summary_order = ("dimension", TICK)

    def __post_init__(self) -> None:
        super().__post_init__()
        if isinstance(self.thresholds, str):
            self.thresholds = FixedThresholds(
                load_thresholds(self.spark, self.thresholds)
            )

    def start(self, trigger_seconds: int | None = None) -> list[StreamingQuery]:
        skip_backlog = (
            isinstance(self.source, TopicArchive) and self.source.start_at_latest
        )
        if skip_backlog and not files.list_names(self.spark, self.progress):
            self._mark_as_read(replace(self.source, start_at_latest=False))
        return super().start(trigger_seconds)

    def deliver(self, batch_df: DataFrame, delivery_id: int) -> None:
        """Process a micro-batch, or resend its stored alerts if the last attempt failed only at the sink."""
        unsent_fingerprint = files.read_text(self.spark, self._unsent_note)
        if unsent_fingerprint:
            # Clear the marker first, since this attempt may overwrite the stored alerts and then fail.
            files.write_text(self.spark, self._unsent_note, "")
        if unsent_fingerprint and unsent_fingerprint == self._fingerprint(delivery_id):
            self.send(
                _to_outgoing_alerts(self._alerts.table.written_by(delivery_id)),
                delivery_id,
            )
        else:
            super().deliver(batch_df, delivery_id)

    def send(self, alerts: DataFrame, delivery_id: int) -> None:
        try:
            super().send(alerts, delivery_id)
        except Exception:
            if fingerprint := self._fingerprint(delivery_id):
                files.write_text(self.spark, self._unsent_note, fingerprint)
            raise

    def summarize(self, records: DataFrame) -> DataFrame:
        return count_by_entity(
            parse_records(records).withColumn(TICK, batch_number("record_time")), [TICK]
        )

    def ticks_of(self, summary: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache the ticks of the global rows. There is one per batch, so the cache stays small at any traffic volume."""
        return cached(summary.filter(is_dimension(GLOBAL)).select(TICK))

    def revise(self, delivery: Delivery) -> None:
        invalidated_ranges = self.thresholds.take_in(delivery)
        tick_ranges = delivery.touched | invalidated_ranges
        # Batches that only fall between affected ones keep the results from their original thresholds.
        needs_evaluation = invalidated_ranges.holds() | _is_touched_by(delivery)
        counts = _cumulative_counts(delivery, tick_ranges, needs_evaluation)

        with cached(
            with_alert_fields(
                self.thresholds.apply(
                    _eligible_checks_with_global(counts), tick_ranges
                ),
                self.thresholds.margin,
            )
        ) as evaluated:
            # If these days have no earlier alerts, the join and its shuffle are optimized out of the plan.
            alerted_ranges = self._alerts.table.written_before(
                delivery.number, tick_ranges
            )
            existing = self._alerts.standing(delivery, alerted_ranges, needs_evaluation)
            changes = self._alerts.revise(
                delivery, existing, evaluated, stands=F.col("severity").isNotNull()
            )
            self.publish(
                evaluated, tick_ranges, _to_outgoing_alerts(changes), delivery.number
            )

    def changes(self) -> DataFrame:
        """Return the change log of raised, revised and withdrawn alerts, each with its ``delivery`` ID."""
        return self._alerts.table.read().drop(TICK)

    @cached_property
    def _alerts(self) -> ChangeLog:
        return self.change_log(f"{self.progress}/alerts", ALERT_SCHEMA, ALERT_KEY)

    def _mark_as_read(self, backlog: TopicArchive) -> None:
        """Commit the existing files to the checkpoint without processing their records.

        The starting offsets are captured afterwards, so they cover these files and any that arrive meanwhile.
        """
        # A record with no partition or offset never counts as backlog, so its file must be read.
        if (
            backlog.read(self.spark)
            .filter(F.isnull("record_partition") | F.isnull("record_offset"))
            .count()
        ):
            return
        writer = backlog.read_stream(
            self.spark, self.progress
        ).writeStream.foreachBatch(lambda batch_df, delivery_id: None)
        query = self._start(writer, "checkpoint", trigger_seconds=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @property
    def _unsent_note(self) -> str:
        return f"{self.progress}/unsent"

    def _fingerprint(self, delivery_id: int) -> str | None:
        """Hash the IDs and settings that determine a micro-batch's results. Return None for dynamic thresholds."""
        if type(self.thresholds) is not FixedThresholds:
            return None
        stream_id = files.read_text(self.spark, f"{self.progress}/checkpoint/metadata")
        settings = (
            self.source,
            self.stats,
            dict(self.thresholds.thresholds),
            self.thresholds.margin,
        )
        return hashlib.sha256(
            repr((stream_id, delivery_id, settings)).encode()
        ).hexdigest()


@dataclass(kw_only=True)
class TriggerMonitor(AlertingJob):
    """A stateless monitor that evaluates each trigger's records as a single batch.

    It carries no counts between triggers and never corrects an alert. The trade-off is that alerts depend
    on processing time: a backlog is evaluated as one large batch. Batch IDs start at 0.
    """

    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def prepare(self, records: DataFrame) -> DataFrame:
        return parse_records(records).select("ip", "url", "is_error")

    def deliver(self, batch_df: DataFrame, delivery_id: int) -> None:
        counts = count_by_entity(batch_df).withColumn(
            TICK, F.lit(delivery_id).cast("bigint")
        )
        evaluated = materialize(
            with_alert_fields(
                with_thresholds(_eligible_checks_with_global(counts), self.thresholds)
            )
        )
        alerts = evaluated.dropna(subset="severity").withColumn(
            "raised_at", F.current_timestamp()
        )
        self.publish(
            evaluated,
            TickRanges.around([(delivery_id, delivery_id)]),
            alerts,
            delivery_id,
        )


def read_sent_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a monitor's JSON Lines output directory as one row per message, with its ``delivery`` and ``action``.

    Messages for global alerts have no request count.
    """
    records = read_or_empty(
        spark, path, f"{PAYLOAD_SCHEMA}, action string, {DELIVERY} string", "json"
    )
    columns = {
        DELIVERY: F.substring_index(DELIVERY, "-", -1).cast("int"),
        "action": F.coalesce("action", F.lit(RAISED)),
        "alert_type": F.col("type"),
        "entity": F.coalesce("ip", "url", F.lit("")),
        "error_rate": F.col("value"),
    }
    return records.withColumns(columns).select(DELIVERY, "action", *ALERT_COLUMNS)


def read_sent_alerts(path: str, batch_stats: DataFrame) -> DataFrame:
    """Read the sent alerts with all corrections applied. Global request counts come from ``batch_stats``."""
    alerts = resolve_changes(
        read_sent_changes(batch_stats.sparkSession, path), ALERT_KEY
    )
    global_totals = batch_stats.select(
        "batch_id",
        F.lit(GLOBAL.alert_type).alias("alert_type"),
        F.lit("").alias("entity"),
        "requests",
    )
    return (
        alerts.join(global_totals, list(ALERT_KEY), "left")
        .withColumn("total_requests", F.coalesce("total_requests", "requests"))
        .select(*ALERT_COLUMNS)
    )


def _to_outgoing_alerts(changes: DataFrame) -> DataFrame:
    """Convert change log rows to alerts for the sink, setting ``action`` only on corrections."""
    return with_raised_at(
        changes.withColumn("action", F.nullif("action", F.lit(RAISED)))
    )


def _is_touched_by(delivery: Delivery) -> Column:
    """Check whether the micro-batch has records for the row's tick. Broadcasting avoids a shuffle by tick."""
    can_broadcast = delivery.touched.length() <= _MAX_BROADCAST_TICKS
    return F.col(TICK).isin(
        F.broadcast(delivery.ticks) if can_broadcast else delivery.ticks
    )


def _cumulative_counts(
    delivery: Delivery, tick_ranges: TickRanges, needs_evaluation: Column
) -> DataFrame:
    """Return cumulative counts for the batches to evaluate, skipping the merge for days with no earlier data."""
    overlap = delivery.summaries.written_before(delivery.number, tick_ranges)
    merged = merge_counts(
        delivery.rows.filter(overlap.holds()).union(
            delivery.earlier(overlap).filter(needs_evaluation)
        ),
        [TICK],
    )
    return (
        merged
        if overlap == tick_ranges
        else merged.unionByName(delivery.rows.filter(~overlap.holds()))
    )


def _eligible_checks_with_global(counts: DataFrame) -> DataFrame:
    """Return error rates for rows with enough requests to alert, plus all global rows for the batch statistics."""
    is_eligible = F.col("total") >= rule_value("min_requests_to_alert")
    return with_error_rate(
        counts.filter(is_eligible | is_dimension(GLOBAL))
    ).withColumn("batch_id", F.col(TICK))


@built_once
def _batch_stats_aggregates() -> tuple[Column, ...]:
    source_columns = {"records": "records", "requests": "total", "errors": "errors"}
    global_sums = (
        F.sum(F.when(is_dimension(GLOBAL), F.col(column)))
        for column in source_columns.values()
    )
    return *(
        F.zeroifnull(total).alias(name)
        for name, total in zip(source_columns, global_sums)
    ), F.count("severity").alias("alerts")
