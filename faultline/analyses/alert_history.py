"""Analyses of historical alerts. Each takes the output of ``payloads.extract_valid_alerts``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day
from faultline.functions.numbers import TOLERANCE, rate
from faultline.operators.alerts import HIGH
from faultline.operators.counts import ENTITY_KEY
from faultline.operators.documents import with_effective_version
from faultline.operators.grouping import merge_spans
from faultline.policy import BATCH_SECONDS, GLOBAL, dimension_of, rule_value

SUBJECT = ("alert_type", "entity")
"""Key columns that identify an alert's subject."""

INCIDENT_GAP_BATCHES = 6


def group_incidents(
    alerts: DataFrame, gap_batches: int = INCIDENT_GAP_BATCHES
) -> DataFrame:
    """Sessionize each subject's alerts into incidents, which end after ``gap_batches`` batches without an alert."""
    spans = alerts.select(
        *SUBJECT,
        *(F.col("batch_id").alias(name) for name in ("start", "end")),
        *(F.col("alert_time").alias(name) for name in ("started_at", "ended_at")),
        F.lit(1).alias("alerts"),
        (F.col("severity") == HIGH).cast("int").alias("high_alerts"),
        F.col("error_rate").alias("peak_rate"),
    )
    aggregations = {
        "started_at": F.min,
        "ended_at": F.max,
        "alerts": F.sum,
        "high_alerts": F.sum,
        "peak_rate": F.max,
    }
    incidents = merge_spans(spans, SUBJECT, gap_batches, aggregations)
    return incidents.withColumnsRenamed(
        {"start": "first_batch_id", "end": "last_batch_id"}
    )


def compute_reliability_metrics(
    alerts: DataFrame, gap_batches: int = INCIDENT_GAP_BATCHES
) -> DataFrame:
    """Compute incident count, durations, mean time to recovery and mean time between incidents per subject."""
    first_batch = F.col("first_batch_id")
    last_batch = F.col("last_batch_id")
    duration_seconds = (last_batch - first_batch + 1) * BATCH_SECONDS
    healthy_seconds = (
        F.max(last_batch) - F.min(first_batch) + 1
    ) * BATCH_SECONDS - F.sum(duration_seconds)
    return (
        group_incidents(alerts, gap_batches)
        .groupBy(*SUBJECT)
        .agg(
            F.count("*").alias("incidents"),
            F.sum(duration_seconds).alias("seconds_in_incidents"),
            F.max(duration_seconds).alias("longest_seconds"),
            F.avg(duration_seconds).alias("mean_seconds_to_recover"),
            F.try_divide(healthy_seconds, F.count("*") - 1).alias(
                "mean_seconds_between"
            ),
        )
    )


def build_daily_summary(alerts: DataFrame) -> DataFrame:
    """Summarize alert volume, severity, new entities and the noisiest entity per day and alert type."""
    subject_counts = alerts.groupBy(utc_day("alert_time").alias("day"), *SUBJECT).agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("severity") == HIGH).alias("high_alerts"),
    )
    return (
        subject_counts.withColumn(
            "first_day", F.min("day").over(Window.partitionBy(*SUBJECT))
        )
        .groupBy("day", "alert_type")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("high_alerts").alias("high_alerts"),
            F.count("*").alias("entities"),
            F.count_if(F.col("day") == F.col("first_day")).alias("new_entities"),
            F.min_by("entity", F.struct(-F.col("alerts"), "entity")).alias(
                "noisiest_entity"
            ),
            F.max("alerts").alias("noisiest_alerts"),
        )
    )


def count_stale_threshold_alerts(alerts: DataFrame, versions: DataFrame) -> DataFrame:
    """Per saved version, count alerts raised with a stale threshold and alerts the version would not have raised."""
    alerts = alerts.select(
        *SUBJECT,
        "alert_time",
        "error_rate",
        "threshold",
        dimension_of(F.col("alert_type")).alias("dimension"),
    )
    is_stale = F.abs(F.col("threshold") - F.col("saved_threshold")) > TOLERANCE
    return (
        with_effective_version(alerts, F.col("alert_time"), "entity", versions)
        .filter(F.col("version_id").isNotNull())
        .groupBy("version_id", "alert_type", "saved_threshold")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(is_stale).alias("stale_alerts"),
            F.max(F.when(is_stale, F.col("alert_time"))).alias("last_stale_at"),
            F.count_if(F.col("error_rate") <= F.col("saved_threshold")).alias(
                "needless_alerts"
            ),
        )
    )


def recheck_alerted_entities(alerts: DataFrame, counts: DataFrame) -> DataFrame:
    """Classify the current state of each previously alerted client and URL using newer entity ``counts``."""
    alerted_entities = (
        alerts.filter(F.col("alert_type") != GLOBAL.alert_type)
        .groupBy(dimension_of(F.col("alert_type")).alias("dimension"), "entity")
        .agg(F.count("*").alias("past_alerts"))
    )
    state = (
        F.when(F.col("total") == 0, "silent")
        .when(F.col("total") < rule_value("min_requests_to_alert"), "too_few")
        .when(rate("errors", "total") > rule_value("default_threshold"), "failing")
        .otherwise("recovered")
    )
    return (
        alerted_entities.join(counts, list(ENTITY_KEY), "left")
        .fillna(0, ["total", "errors"])
        .select(
            rule_value("alert_type"),
            "entity",
            "past_alerts",
            "total",
            "errors",
            state.alias("state"),
        )
    )
