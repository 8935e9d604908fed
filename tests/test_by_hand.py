"""Test query boundary conditions on small inputs against hand-computed results."""

import json
import math
from datetime import date

import pytest

from faultline.plans import alerts, errors, logs, thresholds
from faultline.sources.catalog import SCHEMAS, table_path
from tests.awkward import DAY
from tests.builders import (
    FIRST_BATCH_ID,
    append_parquet_file,
    make_alert_json,
    timestamp_at,
    make_log_line,
    records,
    make_traffic,
)
from tests.compare import assert_same_rows

SITE = "GLOBAL_ERROR_RATE"
IP = "IP_ERROR_RATE"
URL = "URL_ERROR_RATE"
FIRST_DAY = date(2024, 2, 27)
SECOND_DAY = date(2024, 2, 28)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables built from log entries, alert payloads and other table rows."""

    def run_query(query, log=(), alert_payloads=(), **tables):
        rows_by_table = {
            "log_records": records(log),
            "alert_records": records((0, payload) for payload in alert_payloads),
        } | tables
        for name, schema in SCHEMAS.items():
            append_parquet_file(
                table_path(tmp_path, name), rows_by_table.get(name, []), schema
            )
        return query(spark, str(tmp_path))

    return run_query


def make_status_entries(*statuses: int, **fields) -> list:
    return [(0, make_log_line(status=status, **fields)) for status in statuses]


def make_threshold_body(ip_threshold: float, **extra_fields) -> str:
    return json.dumps({"global": 0.1, "ip": ip_threshold, "url": 0.5, **extra_fields})


def make_client_batches(*error_counts: int) -> list:
    """Build one batch of ten requests for each error count."""
    return [
        entry
        for batch, count in enumerate(error_counts)
        for entry in make_traffic("a", "/", 10, count, 10 * batch)
    ]


def test_status_rollup(run):
    cube_df = run(
        errors.status_rollup,
        [
            *make_status_entries(399, size=7),
            *make_status_entries(400, size="-"),
            *make_status_entries(400, method="PUT"),
        ],
    )
    expected = [
        ("*", "*", 3, 2, 519),
        ("*", "399", 1, 0, 7),
        ("*", "400", 2, 2, 512),
        ("GET", "*", 2, 1, 7),
        ("GET", "399", 1, 0, 7),
        ("GET", "400", 1, 1, 0),
        ("PUT", "*", 1, 1, 512),
        ("PUT", "400", 1, 1, 512),
    ]
    assert_same_rows(
        cube_df.drop("error_rate"),
        [(day, *row) for day in ("*", "2024-02-27") for row in expected],
    )


def test_route_error_stats(run):
    log = [
        *make_traffic("a", "/a/1/22?x=3", 2, 2),
        *make_traffic("a", "/a/3/4#top", 3, 1),
        *make_traffic("a", "/a/1x/", 1, 0),
    ]
    assert_same_rows(
        run(errors.route_error_stats, log),
        [("/a/{id}/{id}", 2, 5, 3, 0.6, 2), ("/a/1x/", 1, 1, 0, 0, 0)],
    )


def test_subnet_error_stats(run):
    counts_by_ip = {
        "10.0.1.1": (10, 3),
        "10.0.1.2": (5, 2),
        "10.0.2.1": (4, 4),
        "10.0.01.1": (1, 0),
        "10.0.1.256": (1, 1),
    }
    log = [
        entry
        for ip, counts in counts_by_ip.items()
        for entry in make_traffic(ip, "/", *counts)
    ]
    expected = [
        ("10.0.0.0/16", 3, 1, 19, 9),
        ("10.0.1.0/24", 2, 1, 15, 5),
        ("10.0.2.0/24", 1, 0, 4, 4),
    ]
    assert_same_rows(
        run(errors.subnet_error_stats, log).drop("error_rate"),
        [*expected, ("other", 2, 0, 2, 1)],
    )


def test_agent_error_stats(run):
    log = [
        *make_status_entries(399, 499, 500, agent="Bot/1 (x)"),
        *make_status_entries(400, agent="Bot/1", ip="b"),
        *make_status_entries(200, agent=""),
    ]
    assert_same_rows(
        run(errors.agent_error_stats, log),
        [("Bot/1", 2, 4, 2, 1, 0.75), ("", 1, 1, 0, 0, 0)],
    )


def test_broken_link_referrers(run):
    log = [
        *make_status_entries(404, 410, 403, url="/gone", referrer="/from"),
        *make_status_entries(404, 200, url="/gone"),
        *make_status_entries(404, url="/back", referrer="/from"),
        (1, make_log_line(url="/back")),
    ]
    expected = [
        ("/from", "/gone", 2, 1, timestamp_at(0), False),
        ("/from", "/back", 1, 1, timestamp_at(0), True),
    ]
    assert_same_rows(run(errors.broken_link_referrers, log), expected)


def test_alert_evidence_breaks_ties_by_status_code_and_code_point(run):
    log = [
        *make_status_entries(503, 404, url="/a"),
        *make_status_entries(404, 503, url="/Z"),
        *make_status_entries(200),
    ]
    assert_same_rows(
        run(errors.alert_evidence, log),
        [(FIRST_BATCH_ID, IP, "10.0.0.1", 4, 404, 2, "/Z", 2)],
    )


def test_global_alert_root_cause_stops_exactly_at_threshold(run):
    log = [
        *make_traffic("a", "/a", 2, 2),
        *make_traffic("a", "/Z", 2, 2),
        *make_client_batches(1, 1),
    ]
    expected = [(FIRST_BATCH_ID, "/Z", 1, 2, 2), (FIRST_BATCH_ID, "/a", 2, 2, 2)]
    assert_same_rows(run(errors.global_alert_root_cause, log), expected)


def test_url_daily_regressions_require_five_requests_on_consecutive_days(run):
    cases = {
        "/worse": (5, 5, 1),
        "/few": (4, 5, 1),
        "/slightly": (5, 3, 1),
        "/later": (5, 5, 2),
    }
    log = [
        entry
        for url, (baseline_requests, error_count, day_offset) in cases.items()
        for entry in (
            *make_traffic("a", url, baseline_requests, 0),
            *make_traffic("a", url, 5, error_count, day_offset * DAY),
        )
    ]
    assert_same_rows(
        run(errors.url_daily_regressions, log),
        [("/worse", SECOND_DAY, 5, 1, 5, 0, math.sqrt(10))],
    )


def test_url_outage_spans_require_three_consecutive_failures(run):
    statuses = {
        0: 500,
        1: 500,
        2: 499,
        3: 500,
        4: 503,
        9_000: 500,
        9_100: 200,
        9_101: 200,
        9_200: 200,
    }
    statuses |= {9_300: 500, 9_301: 500, 9_302: 500}
    log = [
        (second, make_log_line(f"ip{second % 2}", status=status))
        for second, status in statuses.items()
    ]
    expected = [
        (
            0,
            103,
            "/home",
            timestamp_at(3),
            timestamp_at(9_000),
            timestamp_at(9_100),
            3,
            2,
        ),
        (0, 109, "/home", timestamp_at(9_300), timestamp_at(9_302), None, 3, 2),
    ]
    assert_same_rows(
        run(errors.url_outage_spans, log_records=records(log) * 2), expected
    )


def test_error_rate_spikes_require_ten_baseline_minutes(run):
    log = [
        (60 * minute, make_log_line(status=500 if minute >= 9 else 200))
        for minute in (*range(11), 31, 32)
    ]
    error_minutes_df = (
        run(errors.error_rate_spikes, log)
        .filter("error_rate > 0")
        .drop("total", "error_rate")
    )
    expected = [
        (9, 9, None, None, False),
        (10, 10, 0.1, 0.3, False),
        (31, 10, 0.2, 0.4, False),
    ]
    expected.append((32, 10, 0.3, math.sqrt(0.21), False))
    assert_same_rows(
        error_minutes_df,
        [(timestamp_at(60 * minute), *metrics) for minute, *metrics in expected],
    )


def test_error_rate_spikes_with_constant_baseline(run):
    log = [
        (60 * minute, make_log_line(status=500 if minute == 10 else 200))
        for minute in range(11)
    ]
    assert_same_rows(
        run(errors.error_rate_spikes, log).filter("spike"),
        [(timestamp_at(600), 1, 1, 10, 0, 0, True)],
    )


def test_error_budget_burn_requires_twenty_requests_and_clears_when_errors_stop(run):
    log = [
        *make_traffic("a", "/pay/1", 20, 10),
        *make_traffic("a", "/pay/2", 1, 0, 300),
        *make_traffic("a", "/few", 19, 19),
    ]
    assert_same_rows(
        run(errors.error_budget_burn, log),
        [("/pay/{id}", timestamp_at(300), 20, 10, 50, 50)],
    )


def test_offset_gap_audit(run):
    topic = [
        record
        for offset in (5, 6, 6, 8, 20)
        for record in records([(offset, None)], first_offset=offset)
    ]
    gaps_df = run(
        logs.offset_gap_audit,
        log_records=topic + records([(0, None)], partition=1, first_offset=7),
    )
    assert_same_rows(
        gaps_df,
        [
            (0, 7, 7, 1, timestamp_at(6), timestamp_at(8)),
            (0, 9, 19, 11, timestamp_at(8), timestamp_at(20)),
        ],
    )


def test_parse_quality_report(run):
    malformed_line = make_log_line(ip="", method="HEAD", size="-").replace(
        "27/Feb", "30/Feb"
    )
    topic = records(
        [
            (0, None),
            (1, "junk"),
            (2, make_log_line()),
            (3_599, malformed_line),
            (3_600, make_log_line()),
        ]
    )
    report_df = run(logs.parse_quality_report, log_records=topic + topic[3:4])
    assert_same_rows(
        report_df,
        [
            (timestamp_at(0), 5, 1, 1, 3, 2, 2, 2, 2, 1),
            (timestamp_at(3_600), 1, 0, 0, 1, 0, 0, 0, 0, 0),
        ],
    )


def test_arrival_lag_profile(run):
    log = [(1_000.9, make_log_line(second=1_000 - lag)) for lag in (-1, 0, 600, 601)]
    assert_same_rows(
        run(logs.arrival_lag_profile, log), [(timestamp_at(0), 4, 1, 1, 0, 601, 601)]
    )


def test_reader_lag_history(run):
    topic = records(
        [
            (10, make_log_line()),
            (3_600, make_log_line(status=500)),
            (5, None),
            (7_200, make_log_line(status=404)),
        ]
    )
    commits = [
        (1, "r", 0, 101, timestamp_at(0)),
        (2, "r", 0, 104, timestamp_at(7_200)),
        (3, "r", 0, 103, timestamp_at(7_200)),
    ]
    commits.append((4, "s", 9, 0, timestamp_at(7_200)))
    expected = [
        ("r", 0, timestamp_at(3_600), 101, 1, 0, timestamp_at(5)),
        ("r", 0, timestamp_at(7_200), 101, 2, 1, timestamp_at(5)),
        ("r", 0, timestamp_at(10_800), 103, 1, 1, timestamp_at(7_200)),
        ("s", 9, timestamp_at(10_800), 0, 0, 0, None),
    ]
    assert_same_rows(
        run(logs.reader_lag_history, log_records=topic * 2, offset_commits=commits),
        expected,
    )


def test_walk_forward_validation_calibrates_only_on_earlier_days(run):
    log = [
        *make_traffic("a", "/", 100, 40),
        *make_traffic("a", "/", 10, 4, DAY),
        *make_traffic("b", "/b", 4, 2, DAY),
    ]
    expected = [
        (FIRST_DAY, 0.1, 0.3, 0.5, 100, True, 1, 0),
        (SECOND_DAY, 0.08, 0.4, 0.4, 14, True, 0, 1),
    ]
    assert_same_rows(run(thresholds.walk_forward_validation, log), expected)


def test_threshold_candidate_replay(run):
    versions = [
        (1, timestamp_at(0), make_threshold_body(0.5)),
        (2, timestamp_at(0), None),
        (3, timestamp_at(0), "{"),
        (4, timestamp_at(0), make_threshold_body(1)),
    ]
    replay_df = run(
        thresholds.threshold_candidate_replay,
        make_client_batches(3, 5, 6),
        threshold_files=versions,
    )
    expected = [(1, IP, 0.5, 1, 1, 1), (2, IP, 0.3, 2, 1, 2), (4, IP, 1, 0, 0, 0)]
    assert_same_rows(replay_df.filter(replay_df.alert_type == IP), expected)


def test_threshold_sweep_uses_strict_inequality(run):
    sweep_df = run(thresholds.threshold_sweep, make_client_batches(0, 3, 10))
    expected = [
        (alert_type, n, 3, (n < 30) + (n < 100), int(n < 100))
        for alert_type in (SITE, IP, URL)
        for n in range(101)
    ]
    assert_same_rows(sweep_df, expected)


def test_minimum_volume_sweep(run):
    log = [
        *make_traffic("b", "/", 2, 1),
        *make_traffic("c", "/", 3, 2),
        *make_client_batches(1),
    ]
    sweep_df = run(thresholds.minimum_volume_sweep, log)
    expected = [
        (IP, 1, 3, 2, 0.75),
        (IP, 2, 3, 2, 0.75),
        (IP, 3, 2, 1, 0.5),
        (IP, 4, 1, 0, 0),
    ]
    assert_same_rows(
        sweep_df.filter((sweep_df.alert_type == IP) & (sweep_df.min_requests <= 4)),
        expected,
    )


def test_thresholds_for_alert_budget_do_not_split_tied_rates(run):
    budgets_df = run(
        thresholds.thresholds_for_alert_budget, make_client_batches(9, 5, 5, *[1] * 7)
    )
    expected = [
        (IP, 1, 10, 0.9, 0),
        (IP, 5, 10, 0.9, 0),
        (IP, 10, 10, 0.5, 1),
        (IP, 25, 10, 0.5, 1),
    ]
    assert_same_rows(budgets_df.filter(budgets_df.alert_type == IP), expected)


def test_ip_threshold_precision_recall_uses_latest_non_null_label(run):
    log = [
        *make_traffic("a", "/", 5, 1),
        *make_traffic("b", "/", 5, 2),
        *make_traffic("c", "/", 4, 4),
    ]
    labels = [
        (1, "a", 0, timestamp_at(0)),
        (2, "a", 1, timestamp_at(0)),
        (3, "a", None, timestamp_at(9)),
        (4, "b", 0, timestamp_at(0)),
        (5, "c", 1, timestamp_at(0)),
    ]
    curve_df = run(thresholds.ip_threshold_precision_recall, log, client_labels=labels)
    expected = [(19, 1, 1, 0, 0.5, 1), (20, 0, 1, 1, 0, 0), (40, 0, 0, 1, None, 0)]
    assert_same_rows(curve_df.filter("threshold_pct in (19, 20, 40)"), expected)


def test_abuse_detection_delay(run):
    log = [*make_client_batches(0, 3, 4, 10), *make_traffic("b", "/", 4, 4)]
    labels = [(1, "a", 1, timestamp_at(0)), (2, "b", 1, timestamp_at(0))]
    expected = [
        ("a", 40, 17, FIRST_BATCH_ID, 30, 30),
        ("b", 4, 4, FIRST_BATCH_ID, None, 4),
    ]
    assert_same_rows(
        run(thresholds.abuse_detection_delay, log, client_labels=labels), expected
    )


def test_threshold_confidence_has_no_upper_bound_with_few_clients(run):
    log = [
        entry
        for error_count in range(11)
        for entry in make_traffic(f"ip{error_count}", "/", 10, error_count)
    ]
    interval_df = run(thresholds.threshold_confidence, log).filter("dimension = 'ip'")
    assert_same_rows(interval_df, [("ip", 11, 0.99, 0.9, None)])


def test_smoothed_error_rates(run):
    log = [
        *make_traffic("a", "/", 10, 1),
        *make_traffic("b", "/", 10, 3),
        *make_traffic("c", "/", 5, 5),
    ]
    clients = [
        ("a", 10, 1, 0.2, 15, 0.16),
        ("b", 10, 3, 0.2, 15, 0.24),
        ("c", 5, 5, 0.2, 15, 0.4),
    ]
    expected = [
        *(("ip", *client) for client in clients),
        ("url", "/", 25, 9, 0.36, 0, 0.36),
    ]
    assert_same_rows(run(thresholds.smoothed_error_rates, log), expected)


def test_threshold_report_preserves_stored_order_and_rounds_half_to_even(run):
    top_ips = [
        {"ip": ip, "error_rate": rate, "total_requests": 16}
        for ip, rate in (("é", 0.0625), ("", 0.1875))
    ]
    body = make_threshold_body(
        0.3,
        metadata={
            "top_error_ips": [*top_ips, {"ip": "c"}, {"ip": "d"}],
            "top_error_urls": [],
        },
    )
    report_df = run(
        thresholds.threshold_report, threshold_files=[(1, timestamp_at(0), body)]
    ).select("rank", "report_line")
    assert_same_rows(
        report_df, [(1, "- é: 6.2% (16 req)"), (2, "- : 18.8% (16 req)"), (3, None)]
    )


ALERTS_SIX_AND_SEVEN_BATCHES_APART = [
    make_alert_json(1),
    make_alert_json(7, severity="HIGH", value=0.9),
    make_alert_json(7, second=99),
    make_alert_json(14),
]


def test_alert_incidents(run):
    incidents_df = run(
        alerts.alert_incidents, alert_payloads=ALERTS_SIX_AND_SEVEN_BATCHES_APART
    ).drop("alert_type", "entity")
    assert_same_rows(
        incidents_df,
        [
            (1, 7, timestamp_at(10), timestamp_at(70), 2, 1, 0.9),
            (14, 14, timestamp_at(140), timestamp_at(140), 1, 0, 0.6),
        ],
    )


def test_incident_reliability(run):
    reliability_df = run(
        alerts.incident_reliability, alert_payloads=ALERTS_SIX_AND_SEVEN_BATCHES_APART
    )
    assert_same_rows(reliability_df, [(IP, "10.0.0.1", 2, 80, 70, 40, 60)])


def test_alert_daily_digest_breaks_ties_by_code_point(run):
    payloads = [
        make_alert_json(1, "a"),
        make_alert_json(1, "Z", severity="HIGH"),
        make_alert_json(8_640, "a"),
        make_alert_json(8_641, "b"),
        make_alert_json(8_642, "b"),
    ]
    expected = [
        (FIRST_DAY, IP, 2, 1, 2, 2, "Z", 1),
        (SECOND_DAY, IP, 3, 0, 2, 1, "b", 2),
    ]
    assert_same_rows(run(alerts.alert_daily_digest, alert_payloads=payloads), expected)


def test_stale_threshold_audit(run):
    versions = [
        (1, timestamp_at(20), make_threshold_body(0.6)),
        (2, timestamp_at(30), "{"),
    ]
    payloads = [
        make_alert_json(1),
        make_alert_json(2),
        make_alert_json(3, value=0.7),
        make_alert_json(4, value=0.7, threshold=0.6),
    ]
    audit_df = run(
        alerts.stale_threshold_audit, alert_payloads=payloads, threshold_files=versions
    )
    assert_same_rows(audit_df, [(1, IP, 0.6, 3, 2, timestamp_at(30), 1)])


def test_repeat_offenders(run):
    counts_by_state = {
        "silent": (0, 0),
        "too_few": (4, 4),
        "recovered": (10, 3),
        "failing": (5, 2),
    }
    log = [
        entry
        for ip, counts in counts_by_state.items()
        for entry in make_traffic(ip, "/", *counts)
    ]
    offenders_df = run(
        alerts.repeat_offenders,
        log,
        [
            *(make_alert_json(1, ip) for ip in counts_by_state),
            make_alert_json(1, kind="global"),
        ],
    )
    assert_same_rows(
        offenders_df,
        [(IP, state, 1, *counts, state) for state, counts in counts_by_state.items()],
    )
