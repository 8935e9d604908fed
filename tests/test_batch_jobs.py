"""Tests for the output and idempotency of the batch jobs that maintain tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultline.jobs.backfill import backfill_alerts, read_alerts
from faultline.jobs.corrections import MinuteMetricsTable, count_by_minute
from faultline.jobs.publish import publish_requests
from faultline.jobs.resume import resume_readers
from faultline.jobs.threshold_tables import save_period_thresholds, save_url_thresholds
from faultline.jobs.totals import RunningTotals, partition_by_day
from faultline.operators.parsing import parse_requests
from faultline.sources.catalog import SCHEMAS
from faultline.sources.tables import KeyedTable
from faultline.sources.topics import TopicArchive
from tests import awkward
from tests.awkward import DAY
from tests.builders import (
    FIRST_BATCH_ID,
    timestamp_at,
    make_df,
    make_log_line,
    records,
    make_requests_df,
    make_traffic,
)
from tests.compare import rows


def test_backfill_rerun_overwrites_only_days_in_its_input(spark, tmp_path):
    output_path = str(tmp_path / "alerts")
    quarantine_path = str(tmp_path / "quarantine")

    def run_backfill(name: str, *lines: str) -> list[int]:
        (tmp_path / name / "web-1").mkdir(parents=True, exist_ok=True)
        (tmp_path / name / "web-1" / "access.log").write_bytes(
            "\r\n".join(lines).encode()
        )
        backfill_alerts(spark, str(tmp_path / name), output_path, quarantine_path)
        return [
            (batch_id - FIRST_BATCH_ID) * 10
            for (batch_id,) in rows(read_alerts(spark, output_path).select("batch_id"))
        ]

    invalid_date_line = make_log_line().replace("Feb", "???")
    daily_error_lines = [
        make_log_line(status=500, second=day * DAY) for day in range(3)
    ]
    assert run_backfill(
        "first", *daily_error_lines, "no status", invalid_date_line
    ) == [0, DAY, 2 * DAY]
    for _ in range(2):
        assert run_backfill(
            "second",
            make_log_line(status=500, second=DAY + 20),
            make_log_line(second=2 * DAY),
            "junk",
        ) == [0, DAY + 20]
    assert rows(spark.read.parquet(quarantine_path).select("reason", "log_line")) == [
        ("no_status", "junk"),
        ("no_status", "no status"),
        ("unreadable_time", invalid_date_line),
    ]


def test_publish_is_idempotent_and_quarantines_invalid_requests(spark, tmp_path):
    requests_df = make_df(
        spark, awkward.tables()["served_requests"], SCHEMAS["served_requests"]
    )
    topic = TopicArchive(str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        publish_requests(requests_df, topic, quarantine_path, delivery="monday")
    assert rows(parse_requests(topic.read(spark)).select("log_line")) == [
        ('10.0.0.1 - - [27/Feb/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 0 "-" ""',),
        (
            '10.0.0.1 - - [27/Feb/2024:00:00:00 +0000] "GET /a b HTTP/1.1" 200 1099511627776 "-" "say "hi""',
        ),
    ]
    rejected = rows(spark.read.parquet(quarantine_path).select("request_id", "reason"))
    assert rejected == [
        (4, "missing_field"),
        (5, "missing_field"),
        (6, "line_break"),
        (7, "line_break"),
    ]


def test_readers_skip_expired_offsets_and_read_nothing_on_rerun(
    spark, tmp_path, caplog
):
    log_df = make_df(
        spark,
        records(
            [(0, make_log_line()), (0, None), (0, make_log_line(status=500))],
            first_offset=127,
        )
        * 2,
    )
    commits = [
        (1, "behind", 0, 100, timestamp_at(0)),
        (2, "rewound", 0, 130, timestamp_at(0)),
        (3, "rewound", 0, 128, timestamp_at(0)),
    ]
    commits = make_df(spark, commits, SCHEMAS["offset_commits"])

    def resume() -> list[tuple]:
        return rows(
            resume_readers(
                log_df,
                commits,
                KeyedTable(spark, str(tmp_path), SCHEMAS["offset_commits"]),
            )
        )

    assert resume() == [
        ("behind", 0, 127, 27, 3, 2, 1),
        ("rewound", 0, 128, 0, 2, 1, 1),
    ]
    assert "27 expired offsets" in caplog.text
    assert resume() == [("behind", 0, 130, 0, 0, 0, 0), ("rewound", 0, 130, 0, 0, 0, 0)]


def test_running_totals_merge_is_idempotent_and_atomic(spark, tmp_path):
    log_df = make_df(
        spark,
        records(
            [*make_traffic("a", "/", 2, 1, 5), *make_traffic("a", "/new", 3, 3, DAY)]
        ),
    )
    first_day = date(2024, 2, 27)
    second_day = date(2024, 2, 28)

    def open_totals() -> RunningTotals:
        return RunningTotals(spark, str(tmp_path))

    assert open_totals().merge_day(log_df, second_day)
    rows_before = rows(open_totals().read())
    failing_df = log_df.repartition(2).withColumn(
        "record_value", F.raise_error(F.lit("lost disk")).cast("binary")
    )
    with pytest.raises(PySparkException, match="lost disk"):
        open_totals().merge_day(failing_df, first_day)
    assert rows(open_totals().read()) == rows_before

    assert open_totals().merge_day(log_df, first_day)
    assert not open_totals().merge_day(log_df, second_day)
    assert rows(open_totals().read()) == [
        ("ip", "a", 5, 4, timestamp_at(5), timestamp_at(DAY), 2),
        ("url", "/", 2, 1, timestamp_at(5), timestamp_at(5), 1),
        ("url", "/new", 3, 3, timestamp_at(DAY), timestamp_at(DAY), 1),
    ]


def test_correction_is_idempotent_and_updates_only_minutes_with_late_data(
    spark, tmp_path
):
    entries = [
        (0, make_log_line()),
        (60, make_log_line(second=60)),
        (601, make_log_line(status=500)),
        (5_000, make_log_line(second=120)),
    ]
    minute_counts_df = count_by_minute(make_requests_df(spark, entries))
    metrics_table = MinuteMetricsTable(spark, str(tmp_path))
    metrics_table.publish(minute_counts_df, "monday")
    assert [metrics_table.correct(minute_counts_df, "monday") for _ in range(2)] == [
        True,
        False,
    ]
    assert rows(metrics_table.read().select("minute_start", "requests")) == [
        (timestamp_at(0), 2),
        (timestamp_at(60), 1),
        (timestamp_at(120), 1),
    ]
    assert rows(metrics_table.changes()) == [
        (timestamp_at(0), 1, 0, False, 2, 1, True),
        (timestamp_at(120), 0, 0, False, 1, 0, False),
    ]


def test_recalibrating_a_period_replaces_its_row(spark, tmp_path):
    def save_thresholds(*entries) -> list[tuple]:
        history_df = save_period_thresholds(
            make_df(spark, records(entries)), str(tmp_path)
        )
        return rows(history_df.select("period_start", "method", "ip_threshold"))

    assert save_thresholds((0, None), (3_600, make_log_line())) == [
        (timestamp_at(0), "insufficient_data", 0.3),
        (timestamp_at(1_800), "default_values", 0.3),
        (timestamp_at(3_600), "insufficient_data", 0.3),
    ]
    assert save_thresholds(*make_traffic("a", "/", 100, 40, 1_800)) == [
        (timestamp_at(0), "insufficient_data", 0.3),
        (timestamp_at(1_800), "percentile_99", 0.4),
        (timestamp_at(3_600), "insufficient_data", 0.3),
    ]


def test_url_thresholds_are_upserted_by_url(spark, tmp_path):
    def save_thresholds(*entries) -> list[tuple]:
        return rows(
            save_url_thresholds(make_df(spark, records(entries)), str(tmp_path))
        )

    assert save_thresholds(
        *make_traffic("a", "/a", 5, 0), *make_traffic("a", "/b", 4, 4)
    ) == [("/a", 1, 0.0, 0.3), ("/b", 0, None, 0.5)]
    assert save_thresholds(*make_traffic("a", "/b", 5, 4)) == [
        ("/a", 1, 0.0, 0.3),
        ("/b", 1, 0.8, 0.8),
    ]


def test_each_daily_load_reads_only_its_own_partition(spark, tmp_path):
    daily_dfs = partition_by_day(
        make_df(spark, records((n % 2 * DAY, make_log_line()) for n in range(5))),
        f"{tmp_path}/days",
    )
    assert {day.day: df.count() for day, df in daily_dfs.items()} == {27: 3, 28: 2}
    assert all(
        f"day={day}" in file
        for day, df in daily_dfs.items()
        for file in df.inputFiles()
    )


def test_correction_does_not_rewrite_unaffected_day_partitions(spark, tmp_path):
    minute_counts_df = count_by_minute(
        make_requests_df(
            spark,
            [
                (0, make_log_line()),
                (DAY, make_log_line(second=DAY)),
                (DAY, make_log_line()),
            ],
        )
    )
    metrics_table = MinuteMetricsTable(spark, str(tmp_path))
    metrics_table.publish(minute_counts_df, "monday")
    files_before = set(metrics_table.read().inputFiles())
    metrics_table.correct(minute_counts_df, "monday")
    assert len(files_before & set(metrics_table.read().inputFiles())) == 1
    assert rows(metrics_table.read().select("minute_start", "requests")) == [
        (timestamp_at(0), 2),
        (timestamp_at(DAY), 1),
    ]
