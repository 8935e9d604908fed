"""Test the CLI end to end, from served requests to notifications."""

import json

import pytest

from faultline.cli import main, open_topic
from faultline.jobs.backfill import read_alerts
from faultline.jobs.totals import RunningTotals
from faultline.sources.catalog import SCHEMAS
from faultline.sources.topics import KafkaTopic
from tests.builders import (
    FIRST_BATCH_ID,
    append_parquet_file,
    make_topic_archive,
    timestamp_at,
    make_log_line,
    records,
    make_traffic,
)
from tests.compare import rows


@pytest.fixture
def faultline(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_publish_calibrate_monitor_and_notify(
    spark, faultline, tmp_path, caplog, capsys, monkeypatch
):
    served_requests = [
        (
            n,
            timestamp_at(n / 10),
            "10.0.0.1",
            "GET",
            "/",
            500 if n < 9 else 200,
            1,
            None,
        )
        for n in range(200)
    ]
    append_parquet_file(
        tmp_path / "served", served_requests, SCHEMAS["served_requests"]
    )
    monkeypatch.setenv("ANALYSIS_DURATION_MINUTES", "5")

    assert (
        faultline(
            "publish --requests @served --sink @log --quarantine @rejected --delivery monday"
        )
        == 0
    )
    assert faultline("calibrate --source @log --output @thresholds.json") == 0
    assert "- 10.0.0.1: 4.5% (200 req)" in caplog.text
    assert (
        json.loads((tmp_path / "thresholds.json").read_text())["metadata"][
            "analysis_period_minutes"
        ]
        == 5
    )
    assert faultline("validate --source @log --thresholds @thresholds.json") == 0
    assert "total_alerts" in capsys.readouterr().out

    monitor_command = "monitor --source @log --thresholds @thresholds.json --sink @alerts --as-records --progress @a --drain"
    assert faultline(monitor_command) == 0
    assert (
        faultline(
            "stream notifications --source @alerts --output @notified --progress @b --drain"
        )
        == 0
    )
    notifications_df = spark.read.parquet(f"{tmp_path}/notified").select(
        "batch_id", "alert_type", "severity"
    )
    assert rows(notifications_df) == [(FIRST_BATCH_ID, "GLOBAL_ERROR_RATE", "MEDIUM")]


def test_backfill_and_totals(spark, faultline, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "access.log").write_text(make_log_line(status=500))
    assert (
        faultline("backfill --logs @files --output @alerts --quarantine @rejected") == 0
    )
    assert read_alerts(spark, f"{tmp_path}/alerts").count() == 1

    make_topic_archive(tmp_path / "log", records(make_traffic("a", "/", 3, 1)))
    assert (
        faultline(
            "totals --source @log --day 2024-02-27 --day 2024-02-27 --output @totals --calibrate @t.json"
        )
        == 0
    )
    assert (
        json.loads((tmp_path / "t.json").read_text())["metadata"]["total_logs_analyzed"]
        == 3
    )
    assert rows(
        RunningTotals(spark, f"{tmp_path}/totals").read().select("entity", "total")
    ) == [("/", 3), ("a", 3)]


def test_monitor_supports_per_trigger_evaluation(spark, faultline, tmp_path):
    make_topic_archive(tmp_path / "log", records(make_traffic("a", "/", 5, 5)))
    assert (
        faultline(
            "monitor --source @log --thresholds @none --sink @alerts --progress @a --once --per-trigger"
        )
        == 0
    )
    assert spark.read.json(f"{tmp_path}/alerts").count() == 3
    with pytest.raises(SystemExit):
        faultline(
            "monitor --source @log --watch @none --sink @alerts --progress @a --once --per-trigger"
        )


def test_streaming_job_applies_settings_and_rejects_unknown_keys(
    spark, faultline, tmp_path
):
    make_topic_archive(
        tmp_path / "log", records([(0, make_log_line()), (61, make_log_line())])
    )
    sessions_command = "stream sessions --source @log --output @visits --progress @a --drain --files-per-delivery 1"
    assert faultline(f"{sessions_command} --set pause_seconds=60") == 0
    assert spark.read.parquet(f"{tmp_path}/visits").count() == 2
    with pytest.raises(SystemExit):
        faultline(f"{sessions_command} --set pause=60")


def test_named_query_writes_results(spark, faultline, tmp_path, awkward_tables):
    assert (
        faultline(f"query top_error_offenders --tables {awkward_tables} --output @top")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


def test_monitor_fails_to_start_with_malformed_threshold_file(
    faultline, tmp_path, caplog
):
    (tmp_path / "broken.json").write_text("{")
    assert (
        faultline(
            "monitor --source @log --thresholds @broken.json --sink @alerts --progress @progress --once"
        )
        == 1
    )
    assert "broken.json" in caplog.text


def test_open_topic_parses_kafka_uris():
    topic = open_topic("kafka://a:9092,b:9092/logs", [("minPartitions", "64")])
    assert topic == KafkaTopic("a:9092,b:9092", "logs", {"minPartitions": "64"})
    with pytest.raises(ValueError, match="BROKERS/TOPIC"):
        open_topic("kafka://a:9092")


def test_backfill_deduplicates_copied_files(spark, faultline, tmp_path):
    for directory, line_ending in (("web 1", "\n"), ("backup", "\n"), ("web 2", "")):
        (tmp_path / "files" / directory).mkdir(parents=True)
        (tmp_path / "files" / directory / "access.log").write_text(
            f"{make_log_line(status=500)}\n{make_log_line(status=500)}{line_ending}"
        )
    assert (
        faultline("backfill --logs @files --output @alerts --quarantine @rejected") == 0
    )
    alerts_df = read_alerts(spark, f"{tmp_path}/alerts").select(
        "alert_type", "total_requests"
    )
    assert rows(alerts_df) == [("GLOBAL_ERROR_RATE", 4), ("URL_ERROR_RATE", 4)]


def test_calibration_saves_defaults_then_fails_on_unreadable_source(
    faultline, tmp_path
):
    assert faultline("calibrate --source @missing --output @thresholds.json") == 1
    assert (
        json.loads((tmp_path / "thresholds.json").read_text())["metadata"]["method"]
        == "error_fallback"
    )


def test_rate_limited_backlog_emits_all_alerts_unless_starting_at_latest(
    spark, faultline, tmp_path
):
    make_topic_archive(
        tmp_path / "log",
        records(make_traffic("a", "/", 5, 5, 900)),
        records(make_traffic("a", "/", 5, 5), partition=1),
    )
    monitor_command = (
        "monitor --source @log --thresholds @none --files-per-delivery 1 --drain"
    )
    assert faultline(f"{monitor_command} --sink @alerts --progress @a") == 0
    assert spark.read.json(f"{tmp_path}/alerts").count() == 6
    assert (
        faultline(
            f"{monitor_command} --sink @new-alerts --progress @b --start-at latest"
        )
        == 0
    )
    assert not (tmp_path / "new-alerts").exists()
