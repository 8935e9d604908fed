"""Alerting policy: monitored dimensions, minimum request counts, thresholds and severity levels."""

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.reuse import built_once

Thresholds = Mapping[str, float]
"""The error rate above which to alert, keyed by dimension."""


@dataclass(frozen=True)
class Rule:
    """Error rate alerting and calibration settings for one dimension (global, client IP or URL)."""

    dimension: str
    alert_type: str
    default_threshold: float
    min_requests_to_alert: int
    high_severity_above: float
    min_requests_to_calibrate: int
    threshold_floor: float


# Alert types, default thresholds, minimum request counts, severity cutoffs and calibration floors.
GLOBAL = Rule(
    dimension="global",
    alert_type="GLOBAL_ERROR_RATE",
    default_threshold=0.1,
    min_requests_to_alert=1,
    high_severity_above=0.3,
    min_requests_to_calibrate=100,
    threshold_floor=0.05,
)
IP = Rule(
    dimension="ip",
    alert_type="IP_ERROR_RATE",
    default_threshold=0.3,
    min_requests_to_alert=5,
    high_severity_above=0.5,
    min_requests_to_calibrate=10,
    threshold_floor=0.2,
)
URL = Rule(
    dimension="url",
    alert_type="URL_ERROR_RATE",
    default_threshold=0.5,
    min_requests_to_alert=3,
    high_severity_above=0.7,
    min_requests_to_calibrate=5,
    threshold_floor=0.3,
)

RULES = (GLOBAL, IP, URL)
ENTITY_RULES = (IP, URL)
DEFAULT_THRESHOLDS: Thresholds = MappingProxyType(
    {rule.dimension: rule.default_threshold for rule in RULES}
)

# Lowest HTTP status codes that count as an error and as a server error.
MIN_ERROR_STATUS = 400
MIN_SERVER_ERROR_STATUS = 500

# Durations of an alerting batch and a calibration period.
BATCH_SECONDS = 10
PERIOD_MINUTES = 30
PERIOD_SECONDS = PERIOD_MINUTES * 60

# Calibration: the global threshold is a fraction of the global error rate; the others use a percentile.
GLOBAL_RATE_SHARE = 0.2
CALIBRATION_PERCENTILE = 0.99

# Number of top offenders saved by a calibration and shown in its report.
SAVED_OFFENDERS = 5
REPORTED_OFFENDERS = 3


@built_once
def is_dimension(rule: Rule) -> Column:
    """Return a predicate for rows whose ``dimension`` matches ``rule``."""
    return F.col("dimension") == rule.dimension


def by_dimension(values: Mapping[str, object]) -> Column:
    """Look up the literal or column in ``values`` for each row's ``dimension``."""
    return F.coalesce(
        *(
            F.when(F.col("dimension") == dimension, value)
            for dimension, value in values.items()
        )
    )


@built_once
def rule_value(setting: str) -> Column:
    """Look up the given rule setting for each row's ``dimension``."""
    return by_dimension(
        {rule.dimension: getattr(rule, setting) for rule in RULES}
    ).alias(setting)


def dimension_of(alert_type: Column) -> Column:
    """Map an alert type to its dimension, or null if the type is unknown."""
    return F.coalesce(
        *(F.when(alert_type == rule.alert_type, rule.dimension) for rule in RULES)
    )
