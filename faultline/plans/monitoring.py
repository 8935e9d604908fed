"""Queries that run the monitor in streaming or batch mode and return its alerts and statistics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from faultline.jobs import backfill
from faultline.jobs.calibrate import calibrate
from faultline.operators.alerts import (
    ALERT_KEY,
    with_batch_position,
    detect_alerts_from_counts,
)
from faultline.operators.counts import count_by_batch
from faultline.operators.documents import get_latest_body
from faultline.operators.holdout import last_day_start
from faultline.operators.payloads import with_raised_at, with_payload
from faultline.plans.inputs import read_requests
from faultline.policy import DEFAULT_THRESHOLDS
from faultline.sources import files
from faultline.sources.catalog import log_topic, read_table, table_path
from faultline.sources.scratch import new_scratch_path
from faultline.sources.topics import Source, TextFolder
from faultline.streaming.monitor import Monitor, read_sent_alerts
from faultline.streaming.thresholds import (
    FixedThresholds,
    PreviousPeriod,
    SavedVersions,
    ThresholdPolicy,
)


def _run_monitor(
    spark: SparkSession, source: Source, thresholds: str | ThresholdPolicy, folder: str
) -> Monitor:
    sink = TextFolder(f"{folder}/alerts")
    return Monitor(
        spark, source, thresholds=thresholds, sink=sink, progress=f"{folder}/progress"
    ).drain()


def _run_and_read_alerts(
    spark: SparkSession, source: Source, thresholds: str | ThresholdPolicy, folder: str
) -> DataFrame:
    monitor = _run_monitor(spark, source, thresholds, folder)
    return read_sent_alerts(f"{folder}/alerts", monitor.batch_stats())


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on the log stream with the latest valid thresholds and return its alerts."""
    scratch_dir = new_scratch_path(spark, "monitor")
    thresholds_path = f"{scratch_dir}/thresholds.json"
    if (
        body := get_latest_body(read_table(spark, data_dir, "threshold_files"))
    ) is not None:
        files.write_text(spark, thresholds_path, body)
    return _run_and_read_alerts(
        spark, log_topic(data_dir), thresholds_path, scratch_dir
    )


def calibrate_then_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate thresholds on all but the last day, then return the monitor's alerts for that day."""
    scratch_dir = new_scratch_path(spark, "calibrated-monitor")
    thresholds_path = f"{scratch_dir}/thresholds.json"
    topic = log_topic(data_dir)
    cutoff = last_day_start(topic.read(spark), "record_time")
    calibrate(spark, replace(topic, until=cutoff), [thresholds_path])
    return _run_and_read_alerts(
        spark, replace(topic, since=cutoff), thresholds_path, scratch_dir
    )


def stream_threshold_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from a monitor that hot-reloads each new threshold file and skips invalid ones."""
    threshold_policy = SavedVersions(spark, table_path(data_dir, "threshold_files"))
    return _run_and_read_alerts(
        spark,
        log_topic(data_dir),
        threshold_policy,
        new_scratch_path(spark, "reloading-monitor"),
    )


def stream_rolling_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from a monitor that recalibrates on each completed 30-minute period."""
    scratch_dir = new_scratch_path(spark, "self-tuning-monitor")
    return _run_and_read_alerts(
        spark,
        log_topic(data_dir),
        PreviousPeriod(f"{scratch_dir}/thresholds"),
        scratch_dir,
    )


def stream_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's record, request, error and alert counts per batch."""
    threshold_policy = FixedThresholds(DEFAULT_THRESHOLDS)
    return _run_monitor(
        spark, log_topic(data_dir), threshold_policy, new_scratch_path(spark, "monitor")
    ).batch_stats()


def ranked_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monitor as a batch job and rank each alert within its batch."""
    return with_batch_position(
        detect_alerts_from_counts(count_by_batch(read_requests(spark, data_dir)))
    )


def alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the message and JSON payload for each alert raised with the default thresholds."""
    alerts_df = detect_alerts_from_counts(
        count_by_batch(read_requests(spark, data_dir))
    )
    return with_payload(with_raised_at(alerts_df)).select(
        *ALERT_KEY, "message", "payload"
    )


def backfill_alerts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts from rotated log files to cover monitor downtime."""
    scratch_dir = new_scratch_path(spark, "backfill")
    backfill.land_files(
        read_table(spark, data_dir, "log_files"), f"{scratch_dir}/landing"
    )
    backfill.backfill_alerts(
        spark,
        f"{scratch_dir}/landing",
        f"{scratch_dir}/alerts",
        f"{scratch_dir}/quarantine",
    )
    return backfill.read_alerts(spark, f"{scratch_dir}/alerts")
