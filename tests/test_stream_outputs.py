"""What the streaming jobs write besides their results, and what a second run does to it."""

import json
from datetime import date

import pytest

from faultline.sources.topics import TextFolder
from faultline.streaming.cooldown import AlertCooldown
from faultline.streaming.digests import SilenceAlerts
from faultline.streaming.ingest import AlertIngest, AlertState, LogIngest
from faultline.streaming.monitor import Monitor
from faultline.streaming.sequences import CleanLog, ClientSessions
from faultline.streaming.stateful import EventTimeRates, FirstSeenErrors
from faultline.streaming.thresholds import PreviousPeriod
from faultline.streaming.windows import TopFailingUrls
from tests import awkward
from tests.builders import (
    append_parquet_file,
    make_alert_json,
    make_topic_archive,
    timestamp_at,
    make_log_line,
    records,
    make_traffic,
)
from tests.compare import assert_same_rows, rows


@pytest.fixture
def run(spark, tmp_path):
    """Adds records to a topic, then starts a job on it and lets it process what there is."""
    topic = make_topic_archive(tmp_path / "topic")

    def run_job(job, new_records=(), progress="progress"):
        if new_records:
            append_parquet_file(topic.path, new_records)
        return job(
            spark, topic, output=f"{tmp_path}/output", progress=f"{tmp_path}/{progress}"
        ).run()

    return run_job


@pytest.mark.parametrize("job", [LogIngest, AlertIngest, AlertState])
def test_loading_a_topic_again_from_scratch_changes_nothing(run, job):
    first = (
        run(job, awkward.log_records() if job is LogIngest else awkward.alert_records())
        .result()
        .toArrow()
    )
    assert_same_rows(run(job, progress="lost-progress").result(), first)


def test_log_ingest_splits_by_day_and_keeps_raw_bytes_in_quarantine(run, tmp_path):
    job = run(
        LogIngest,
        records(
            [
                (0, make_log_line()),
                (86_400, make_log_line(status=500)),
                (1, b"\xff junk"),
                (2, None),
            ]
        ),
    )
    assert rows(job.requests().select("day", "status")) == [
        (date(2024, 2, 27), 200),
        (date(2024, 2, 28), 500),
    ]
    assert job.requests().filter("processed_at is null").isEmpty()
    quarantine = job.quarantine().select("reason", "record_value")
    assert rows(quarantine) == [("no_status", b"\xff junk"), ("null_value", None)]
    assert (tmp_path / "output" / "outcome=stored" / "day=2024-02-28").is_dir()


def test_alert_ingest_replaces_a_retry_when_the_original_turns_up(run):
    run(
        AlertIngest,
        records(
            [(20, make_alert_json(second=20, severity="HIGH")), (21, b"\xff junk")],
            first_offset=1,
        ),
    )
    job = run(AlertIngest, records([(30, make_alert_json(second=10))], first_offset=3))
    assert rows(job.result().select("record_offset", "outcome")) == [
        (1, "retry"),
        (2, "invalid"),
        (3, "stored"),
    ]
    assert rows(job.alerts().select("severity")) == [("MEDIUM",)]
    assert rows(job.quarantine().select("record_value")) == [(b"\xff junk",)]


def test_alert_state_counts_a_late_alert_and_keeps_the_newer_one(run):
    run(AlertState, records([(90, make_alert_json(9, severity="HIGH"))]))
    later = [
        (95, make_alert_json(2)),
        (96, make_alert_json(9, second=96)),
        (97, make_alert_json(3, "/pay", "url")),
    ]
    assert rows(run(AlertState, records(later, first_offset=200)).result()) == [
        ("IP_ERROR_RATE", "10.0.0.1", 2, 9, timestamp_at(90), "HIGH", 0.6, 2),
        ("URL_ERROR_RATE", "/pay", 3, 3, timestamp_at(30), "MEDIUM", 0.6, 1),
    ]


def test_a_clock_years_ahead_closes_no_minute(run):
    undated = make_log_line().replace("Feb", "???")
    run(
        EventTimeRates,
        records(
            [
                (0, make_log_line()),
                (1, make_log_line(second=10**9)),
                (2, make_log_line(second=-599)),
                (3, undated),
            ]
        ),
    )
    job = run(
        EventTimeRates, records([(600, make_log_line(status=500))], first_offset=200)
    )
    assert rows(job.result()) == [(timestamp_at(0), 2, 1, 0.5, "HIGH")]
    untimely = job.untimely().select("record_offset", "timeliness")
    assert rows(untimely) == [(101, "early"), (102, "late"), (103, "undated")]


def test_state_settings_apply_to_their_own_query_and_leave_the_session_alone(
    spark, tmp_path
):
    topic = make_topic_archive(
        tmp_path / "topic", records([(0, make_log_line(status=500))])
    )
    before = spark.conf.getAll

    def state_of(job, **settings):
        folder = f"{tmp_path}/{job.__name__}"
        queries = job(
            spark,
            topic,
            output=f"{folder}/output",
            progress=f"{folder}/progress",
            **settings,
        ).start()
        for query in queries:
            query.awaitTermination()
        return queries[0].lastProgress.stateOperators[0]

    assert state_of(EventTimeRates, state_partitions=2).numShufflePartitions == 2
    assert "rocksdbPutCount" in state_of(FirstSeenErrors).customMetrics
    assert spark.conf.getAll == before


def test_the_board_forgets_a_url_that_fell_back(run):
    first = [entry for n in range(6) for entry in make_traffic("a", f"/{n}", 10, 9 - n)]
    assert rows(run(TopFailingUrls, records(first)).result().select("rank", "url"))[
        0
    ] == (1, "/0")
    board = run(
        TopFailingUrls, records(make_traffic("a", "/0", 90, 0, 60), first_offset=500)
    ).result()
    assert rows(board.select("rank", "url")) == [(n, f"/{n}") for n in range(1, 6)]


def test_the_clean_log_holds_each_line_once_with_its_bytes(run):
    run(CleanLog, records([(0, make_log_line()), (600, make_log_line())]) * 2)
    job = run(
        CleanLog,
        records(
            [(1_200, make_log_line()), (1_800.000001, make_log_line())],
            first_offset=200,
        ),
    ).drain()
    kept = rows(job.result().select("record_offset", "record_value", "copies"))
    assert kept == [
        (100, make_log_line().encode(), 2),
        (201, make_log_line().encode(), 0),
    ]


def test_a_silence_is_reported_while_it_lasts_and_closed_afterwards(run):
    busy = records([(0, None), (300, None), (600, None)], partition=1)
    assert rows(run(SilenceAlerts, records([(0, None)]) + busy).result()) == [
        (0, timestamp_at(0), None)
    ]
    assert rows(
        run(SilenceAlerts, records([(650, None)], first_offset=200)).result()
    ) == [(0, timestamp_at(0), timestamp_at(650))]


def test_a_self_tuning_monitor_saves_and_then_uses_each_periods_thresholds(
    spark, tmp_path
):
    entries = [
        *make_traffic("a", "/", 100, 0),
        *make_traffic("a", "/", 100, 7, 1_800),
        *make_traffic("a", "/", 100, 7, 5_400),
    ]
    policy = PreviousPeriod(f"{tmp_path}/history")
    sink = TextFolder(f"{tmp_path}/alerts")
    topic = make_topic_archive(tmp_path / "topic", records(entries))
    Monitor(
        spark, topic, thresholds=policy, sink=sink, progress=f"{tmp_path}/progress"
    ).drain()
    history = spark.read.parquet(policy.history).select(
        "period_start", "global_threshold"
    )
    assert rows(history) == [
        (timestamp_at(0), 0.05),
        (timestamp_at(1_800), 0.05),
        (timestamp_at(5_400), 0.05),
    ]
    sent = [
        json.loads(text) for (text,) in rows(spark.read.text(sink.path).select("value"))
    ]
    assert [(record["timestamp"], record["threshold"]) for record in sent] == [
        ("2024-02-27T00:30:10", 0.05)
    ]


def test_a_late_alert_corrects_the_notifications_after_it(run):
    run(
        AlertCooldown,
        records([(0, make_alert_json(batch)) for batch in (100, 129, 900)]),
    )
    run(
        AlertCooldown,
        records(
            [(1, make_alert_json(batch)) for batch in (10, 71, 901)], first_offset=200
        ),
    )
    job = run(AlertCooldown, records([(2, make_alert_json(5_000))], first_offset=300))
    assert rows(
        job.changes().select("delivery", "batch_id", "action", "suppressed_before")
    ) == [
        (0, 100, "raised", 0),
        (0, 900, "raised", 1),
        (1, 10, "raised", 0),
        (1, 71, "raised", 0),
        (1, 100, "withdrawn", 0),
        (1, 129, "raised", 1),
        (1, 900, "revised", 0),
        (2, 5_000, "raised", 1),
    ]


def test_cooldowns_carry_over_from_one_arrow_batch_to_the_next(spark, run):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    sent = [
        make_alert_json(batch, ip, severity="HIGH" if batch == 7 else "MEDIUM")
        for ip in "ab"
        for batch in range(70)
    ]
    spark.conf.set(setting, 4)
    try:
        notified = run(AlertCooldown, records((0, text) for text in sent)).result()
    finally:
        spark.conf.unset(setting)
    expected = [
        (ip, *notification)
        for ip in "ab"
        for notification in [(0, 0), (7, 6), (37, 29), (67, 29)]
    ]
    assert rows(notified.select("entity", "batch_id", "suppressed_before")) == expected


def test_a_late_request_joins_two_visits(run):
    run(
        ClientSessions,
        records([(0, make_log_line(status=500)), (3_600, make_log_line())]),
    )
    job = run(ClientSessions, records([(1_800, make_log_line())], first_offset=200))
    assert rows(job.result()) == [
        ("10.0.0.1", timestamp_at(0), timestamp_at(3_600), 3, 1, False)
    ]
    with pytest.raises(ValueError, match="other progress"):
        run(ClientSessions, progress="lost-progress")


def test_alert_state_rewrites_only_the_buckets_of_a_deliverys_subjects(run):
    before = set(
        run(AlertState, records((0, make_alert_json(1, f"ip{n}")) for n in range(20)))
        .result()
        .inputFiles()
    )
    after = set(
        run(AlertState, records([(0, make_alert_json(2, "ip0"))], first_offset=200))
        .result()
        .inputFiles()
    )
    assert len(before) > 5
    assert (len(before - after), len(after - before)) == (1, 1)


def test_an_alert_that_tries_to_close_its_envelope_is_invalid(run):
    # Crafted texts, made up for the test.
    tails = ['],"x":[1', '],"documents":[{}', ",{}", "]}"]
    job = run(
        AlertIngest,
        records((0, make_alert_json(batch) + tail) for batch, tail in enumerate(tails)),
    )
    assert rows(job.result().select("outcome")) == [("invalid",)] * len(tails)
