"""Alert detection and severity classification from entity counts.

A *check* is the error rate of one entity in one batch or window, provided it meets the minimum
request count. A check whose rate is strictly above its threshold is an *alert*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.reuse import built_once
from faultline.operators.counts import with_error_rate
from faultline.operators.ordered import with_rank
from faultline.policy import (
    DEFAULT_THRESHOLDS,
    RULES,
    Thresholds,
    by_dimension,
    rule_value,
)

HIGH, MEDIUM, OK = "HIGH", "MEDIUM", "OK"

ALERT_KEY = ("batch_id", "alert_type", "entity")
ALERT_COLUMNS = (*ALERT_KEY, "total_requests", "error_rate", "threshold", "severity")
ALERT_SCHEMA = (
    "batch_id bigint, alert_type string, entity string, total_requests bigint, "
    "error_rate double, threshold double, severity string"
)


def get_eligible_checks(counts: DataFrame) -> DataFrame:
    """Return the entity counts that meet the minimum request count for alerting, with their ``error_rate``."""
    return with_error_rate(
        counts.filter(F.col("total") >= rule_value("min_requests_to_alert"))
    )


def severity_level(
    error_rate: Column, threshold: Column | float, high_threshold: Column | float
) -> Column:
    """Return OK at or below ``threshold``; otherwise HIGH if also above ``high_threshold``, else MEDIUM."""
    return (
        F.when(error_rate <= threshold, OK)
        .when(error_rate > high_threshold, HIGH)
        .otherwise(MEDIUM)
    )


def with_alert_fields(checks: DataFrame, margin: float = 0.0) -> DataFrame:
    """Add the alert columns to checks that have a ``threshold`` column.

    ``severity`` is null unless there are requests and their error rate exceeds the threshold by more than ``margin``.
    """
    return checks.withColumns(_alert_fields(margin))


@built_once
def _alert_fields(margin: float) -> dict[str, Column]:
    error_rate = F.col("error_rate")
    threshold = F.col("threshold")
    total = F.col("total")
    is_alert = (total > 0) & (error_rate > threshold + margin)
    severity = F.when(
        is_alert,
        severity_level(error_rate, threshold, rule_value("high_severity_above")),
    )
    return {
        "alert_type": rule_value("alert_type"),
        "total_requests": total,
        "severity": severity,
    }


def detect_alerts(
    checks: DataFrame, group_cols: Sequence[str] = ("batch_id",), margin: float = 0.0
) -> DataFrame:
    """Return the alerts raised by checks that have a ``threshold`` column."""
    return (
        with_alert_fields(checks, margin)
        .filter(F.col("severity").isNotNull())
        .select(*group_cols, *ALERT_COLUMNS[1:])
    )


def with_thresholds(checks: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the fixed ``threshold`` for each check's dimension."""
    return checks.withColumn("threshold", by_dimension(thresholds).cast("double"))


def detect_alerts_from_counts(
    counts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    group_cols: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Return the alerts that fixed thresholds raise on entity counts. This is a filter and needs no shuffle."""
    return detect_alerts(
        with_thresholds(get_eligible_checks(counts), thresholds), group_cols
    )


def with_batch_position(alerts: DataFrame) -> DataFrame:
    """Add each alert's ``position`` in its batch, ordered by type (global, IP, URL), then descending error rate."""
    type_order = F.array_position(
        F.lit([rule.alert_type for rule in RULES]), F.col("alert_type")
    )
    return with_rank(
        alerts, ["batch_id"], [type_order, F.desc("error_rate"), "entity"], "position"
    )
