"""Tests for error-rate alert thresholds and alert payloads. All alerts are synthetic."""

import json

import pytest

from faultline.operators.alerts import with_batch_position, detect_alerts_from_counts
from faultline.operators.payloads import (
    decode_alerts,
    with_raised_at,
    extract_valid_alerts,
    with_payload,
)
from faultline.plans import monitoring
from tests import awkward
from tests.builders import (
    FIRST_BATCH_ID,
    make_alert_json,
    timestamp_at,
    make_df,
    records,
)
from tests.compare import assert_same_rows, rows

COUNT_SCHEMA = (
    "batch_id bigint, dimension string, entity string, total bigint, errors bigint"
)


def alerts_from_counts(spark, *counts):
    return detect_alerts_from_counts(
        make_df(spark, [(FIRST_BATCH_ID, *row) for row in counts], COUNT_SCHEMA)
    )


@pytest.mark.parametrize(
    ("dimension", "severities"),
    [
        (
            "global",
            {
                (0, 0): None,
                (10, 1): None,
                (100, 11): "MEDIUM",
                (10, 3): "MEDIUM",
                (1, 1): "HIGH",
            },
        ),
        (
            "ip",
            {
                (4, 4): None,
                (10, 3): None,
                (5, 2): "MEDIUM",
                (10, 5): "MEDIUM",
                (5, 3): "HIGH",
            },
        ),
        (
            "url",
            {
                (2, 2): None,
                (4, 2): None,
                (3, 2): "MEDIUM",
                (10, 7): "MEDIUM",
                (4, 3): "HIGH",
            },
        ),
    ],
)
def test_volume_thresholds_are_inclusive_and_rate_thresholds_are_exclusive(
    spark, dimension, severities
):
    alerts_df = alerts_from_counts(
        spark, *((dimension, str(counts), *counts) for counts in severities)
    )
    expected = {
        str(counts): severity for counts, severity in severities.items() if severity
    }
    assert dict(rows(alerts_df.select("entity", "severity"))) == expected


@pytest.mark.usefixtures("spread_out")
def test_alerts_are_ordered_global_ip_url_then_by_descending_error_rate(spark):
    ordered_counts = [
        ("global", "", 9, 1),
        ("ip", "z", 5, 5),
        ("ip", "a", 5, 4),
        ("url", "/～", 3, 3),
        ("url", "/😀", 3, 3),
    ]
    ranked_df = with_batch_position(
        alerts_from_counts(spark, *reversed(ordered_counts))
    )
    assert rows(ranked_df.select("position", "entity")) == [
        (position, row[1]) for position, row in enumerate(ordered_counts, 1)
    ]


def test_payload_has_type_specific_fields_in_fixed_order(spark):
    alerts_df = alerts_from_counts(
        spark, ("global", "", 8, 1), ("ip", 'a"b', 32, 13), ("url", "", 3, 3)
    )
    alerts_df = with_payload(with_raised_at(alerts_df))
    global_fields, ip_fields, url_fields = (
        list(json.loads(payload).items())
        for _, payload in rows(alerts_df.select("alert_type", "payload"))
    )
    assert ip_fields == [
        ("timestamp", "2024-02-27T00:00:10"),
        ("type", "IP_ERROR_RATE"),
        ("severity", "MEDIUM"),
        ("message", "IP a\"b avec taux d'erreur élevé: 40.62%"),
        ("ip", 'a"b'),
        ("value", 13 / 32),
        ("threshold", 0.3),
        ("total_requests", 32),
        ("batch_id", FIRST_BATCH_ID),
    ]
    assert list(dict(global_fields)) == [
        "timestamp",
        "type",
        "severity",
        "message",
        "value",
        "threshold",
        "batch_id",
    ]
    assert global_fields[3] == ("message", "Taux d'erreur global élevé: 12.50%")
    assert url_fields[3:5] == [
        ("message", "URL  avec taux d'erreur élevé: 100.00%"),
        ("url", ""),
    ]


def test_alert_payloads_round_trip(spark, awkward_tables):
    payloads = rows(monitoring.alert_payloads(spark, awkward_tables).select("payload"))
    decoded_df = extract_valid_alerts(
        make_df(spark, records((0, payload) for (payload,) in payloads))
    )
    columns = (
        "batch_id",
        "alert_type",
        "entity",
        "severity",
        "error_rate",
        "threshold",
    )
    assert_same_rows(
        decoded_df.select(*columns),
        monitoring.ranked_batch_alerts(spark, awkward_tables).select(*columns),
    )
    assert payloads


def test_malformed_alert_records_are_invalid(spark):
    decoded_df = decode_alerts(
        make_df(spark, records((0, value) for value in awkward.MALFORMED_ALERTS))
    )
    assert rows(decoded_df.select("valid")) == [(False,)] * len(
        awkward.MALFORMED_ALERTS
    )


def test_optional_and_extra_fields_do_not_invalidate_alerts(spark):
    expected_totals = {
        make_alert_json(batch_id, total_requests=total): None
        for batch_id, total in enumerate(["10", 1.5, ...], 1)
    }
    expected_totals |= {
        make_alert_json(4, url=[1], message={"a": None}): 10,
        make_alert_json(5, value=1, threshold=0): 10,
        f" {make_alert_json(6)}\n": 10,
    }
    valid_df = extract_valid_alerts(
        make_df(spark, records((0, value) for value in expected_totals))
    )
    assert rows(valid_df.select("batch_id", "total_requests")) == list(
        enumerate(expected_totals.values(), 1)
    )


def test_deduplication_keeps_earliest_alert_even_if_it_arrives_last(spark):
    entries = [
        (0, make_alert_json(second=15, severity="HIGH")),
        (99, make_alert_json(second=11)),
    ]
    assert rows(
        extract_valid_alerts(make_df(spark, records(entries))).select(
            "alert_time", "severity"
        )
    ) == [(timestamp_at(11), "MEDIUM")]
