"""Consumers of the alert topic."""

from pyspark.sql import DataFrame, SparkSession

from faultline.analyses import alert_history, overlap
from faultline.operators.counts import count_by_entity
from faultline.plans.inputs import run_to_completion, read_alerts, read_requests
from faultline.policy import ENTITY_RULES
from faultline.sources.catalog import alert_topic, read_table
from faultline.streaming.cooldown import AlertCooldown
from faultline.streaming.ingest import AlertIngest, AlertState


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the alert topic and return each record's outcome: stored, retry duplicate or invalid."""
    return run_to_completion(AlertIngest, spark, alert_topic(data_dir)).result()


def alert_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the current alert state of the site and every client and URL that has alerted."""
    return run_to_completion(AlertState, spark, alert_topic(data_dir)).result()


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications, throttled to one per entity every five minutes unless the severity rises."""
    return run_to_completion(AlertCooldown, spark, alert_topic(data_dir)).result()


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group per-batch alerts into incidents with a start, an end and a peak."""
    return alert_history.group_incidents(read_alerts(spark, data_dir))


def incident_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's mean time to recovery and between incidents, to tell flapping from long outages."""
    return alert_history.compute_reliability_metrics(read_alerts(spark, data_dir))


def alert_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alert volume, severity, newly alerting entities and the noisiest entity per day and type."""
    return alert_history.build_daily_summary(read_alerts(spark, data_dir))


def stale_threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long the monitor used stale thresholds after each file update, and the impact on alerts."""
    return alert_history.count_stale_threshold_alerts(
        read_alerts(spark, data_dir), read_table(spark, data_dir, "threshold_files")
    )


def co_alerting_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URL pairs that repeatedly alert in the same batches, which suggests a shared cause."""
    return overlap.find_co_alerting_urls(read_alerts(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client and URL that alerted in earlier weeks as still failing, recovered or inactive."""
    counts = count_by_entity(read_requests(spark, data_dir), rules=ENTITY_RULES)
    return alert_history.recheck_alerted_entities(read_alerts(spark, data_dir), counts)
