"""Serialization, parsing and validation of the alert topic's JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import batch_start, parse_utc_iso, format_utc_iso
from faultline.functions.numbers import format_percent
from faultline.functions.reuse import built_once
from faultline.functions.strict_json import json_integer, json_object, json_string
from faultline.functions.text import render_template
from faultline.operators.alerts import ALERT_KEY, HIGH, MEDIUM
from faultline.operators.parsing import with_column_evaluated_once
from faultline.policy import GLOBAL, IP, URL
from faultline.sources.topics import RECORD_ID

# The wording that consumers of the alert topic expect.
MESSAGE_TEMPLATES = {
    GLOBAL.alert_type: "Taux d'erreur global élevé: {rate}",
    IP.alert_type: "IP {entity} avec taux d'erreur élevé: {rate}",
    URL.alert_type: "URL {entity} avec taux d'erreur élevé: {rate}",
}

# Alert payload fields and their types, in serialization order.
PAYLOAD_FIELDS = {
    "timestamp": "string",
    "type": "string",
    "severity": "string",
    "message": "string",
    "ip": "string",
    "url": "string",
    "value": "double",
    "threshold": "double",
    "total_requests": "bigint",
    "batch_id": "bigint",
}
PAYLOAD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PAYLOAD_FIELDS.items()
)

# Fixed-format text can be read as a string. Free-text and optional fields need variant to keep their JSON type.
_VALIDATION_SCHEMA = (
    "timestamp string, type string, severity string, ip variant, url variant, "
    "value double, threshold double, total_requests variant, batch_id bigint"
)

DECODED_FIELDS = (
    "alert_time",
    *ALERT_KEY,
    "severity",
    "error_rate",
    "threshold",
    "total_requests",
)
SEND_ORDER = ("alert_time", *RECORD_ID)
"""Sort order for deduplication: the first record of an alert is treated as the original."""


def with_raised_at(alerts: DataFrame) -> DataFrame:
    """Add ``raised_at``, the batch end time. Unlike wall-clock time, it is deterministic across retries."""
    return alerts.withColumn("raised_at", batch_start(F.col("batch_id") + 1))


def with_payload(alerts: DataFrame) -> DataFrame:
    """Add the ``message`` text and JSON ``payload`` to alerts. Requires a ``raised_at`` column.

    Alert corrections also have an ``action`` column, which is serialized as the last payload field.
    """
    message, payload = _message_and_payload("action" in alerts.columns)
    return alerts.withColumn("message", message).withColumn("payload", payload)


@built_once
def _message_and_payload(has_action: bool) -> tuple[Column, Column]:
    alert_type = F.col("alert_type")
    entity = F.col("entity")
    percent = format_percent(F.col("error_rate"), 2)
    message = F.coalesce(
        *(
            F.when(
                alert_type == name,
                render_template(template, entity=entity, rate=percent),
            )
            for name, template in MESSAGE_TEMPLATES.items()
        )
    )
    record = F.struct(
        format_utc_iso("raised_at").alias("timestamp"),
        alert_type.alias("type"),
        "severity",
        "message",
        F.when(alert_type == IP.alert_type, entity).alias("ip"),
        F.when(alert_type == URL.alert_type, entity).alias("url"),
        F.col("error_rate").alias("value"),
        "threshold",
        F.when(alert_type != GLOBAL.alert_type, F.col("total_requests")).alias(
            "total_requests"
        ),
        "batch_id",
        *["action"] * has_action,
    )
    return message, F.to_json(record, {"ignoreNullFields": "true"})


def to_alert_messages(alerts: DataFrame) -> DataFrame:
    """Convert alerts to sink messages, keyed so that consumers can detect duplicates and corrections."""
    return with_payload(alerts).select(
        F.concat_ws("|", *ALERT_KEY).alias("key"),
        F.col("payload").alias("value"),
        F.col("raised_at").alias("sent_at"),
    )


def decode_alerts(records: DataFrame) -> DataFrame:
    """Add the decoded alert fields and a ``valid`` flag to each record.

    Invalid records keep any fields that could be parsed. Only ``total_requests`` is optional.
    """
    parsed = with_column_evaluated_once(records, "_document", _parse_payload())
    decoded = with_column_evaluated_once(parsed, "_alert", _alert_fields()).select(
        *records.columns, "_alert.*"
    )
    has_missing_field = F.greatest(
        *(F.isnull(name) for name in DECODED_FIELDS if name != "total_requests")
    )
    return decoded.withColumn("valid", ~has_missing_field)


@built_once
def _parse_payload() -> Column:
    return json_object(
        F.try_validate_utf8(F.col("record_value").cast("string")), _VALIDATION_SCHEMA
    )


@built_once
def _alert_fields() -> Column:
    document = F.col("_document")
    alert_type = document["type"]
    severity = document["severity"]
    entity = (
        F.when(alert_type == GLOBAL.alert_type, "")
        .when(alert_type == IP.alert_type, json_string(document["ip"]))
        .when(alert_type == URL.alert_type, json_string(document["url"]))
    )
    return F.struct(
        parse_utc_iso(document["timestamp"]).alias("alert_time"),
        document["batch_id"].alias("batch_id"),
        alert_type.alias("alert_type"),
        entity.alias("entity"),
        F.when(severity.isin(HIGH, MEDIUM), severity).alias("severity"),
        document["value"].alias("error_rate"),
        document["threshold"].alias("threshold"),
        json_integer(document["total_requests"]).alias("total_requests"),
    )


def deduplicate_alerts(valid_alerts: DataFrame) -> DataFrame:
    """Keep the first record per alert key, dropping duplicates sent by retried batches."""
    value_cols = [
        name for name in valid_alerts.columns if name not in (*ALERT_KEY, *SEND_ORDER)
    ]
    first_record = F.min(F.struct(*SEND_ORDER, *value_cols)).alias("first")
    return (
        valid_alerts.groupBy(*ALERT_KEY).agg(first_record).select(*ALERT_KEY, "first.*")
    )


def extract_valid_alerts(records: DataFrame) -> DataFrame:
    """Decode alert topic records and return the valid, deduplicated alerts."""
    return deduplicate_alerts(
        decode_alerts(records).filter("valid").select(*RECORD_ID, *DECODED_FIELDS)
    )
