"""Test sliding-window alerts against a plain Python reference and check intermediate row counts."""

import random
from collections import defaultdict
from collections.abc import Iterator

import pytest

from faultline.policy import ENTITY_RULES
from faultline.streaming.windows import SlidingAlerts
from tests.builders import (
    make_topic_archive,
    timestamp_at,
    make_log_line,
    records,
    make_traffic,
)
from tests.compare import assert_same_rows, rows


def drain(spark, base_dir, *micro_batches, minutes: int) -> SlidingAlerts:
    topic = make_topic_archive(base_dir / "topic", *micro_batches, files_per_delivery=1)
    job = SlidingAlerts(
        spark,
        topic,
        output=f"{base_dir}/output",
        progress=f"{base_dir}/progress",
        minutes=minutes,
    )
    return job.drain()


def iter_operator_row_counts(plan) -> Iterator[int]:
    """Yield the output row count of each operator that reports one in an executed plan."""
    if plan.metrics().contains("numOutputRows"):
        yield plan.metrics().apply("numOutputRows").value()
    for child_index in range(plan.children().size()):
        yield from iter_operator_row_counts(plan.children().apply(child_index))


@pytest.mark.parametrize("minutes", [1, 5, 12])
def test_every_window_is_evaluated_across_gaps_and_micro_batches(
    spark, tmp_path, spread_out, minutes
):
    rng = random.Random(13)
    seconds = [
        rng.choice([0, 0, 1_500, 10**8]) + rng.randrange(90) * 10 for _ in range(400)
    ]
    requests = [
        (second, rng.choice("aaabc"), rng.choice("xxxyz"), rng.choice([200, 500]))
        for second in seconds
    ]
    windows = defaultdict(list)
    for second, *entities, status in requests:
        for rule, entity in zip(ENTITY_RULES, entities):
            for minute_offset in range(minutes):
                windows[
                    timestamp_at((second // 60 - minute_offset) * 60), rule, entity
                ].append(status == 500)

    expected = []
    for (start, rule, entity), error_flags in windows.items():
        error_rate = sum(error_flags) / len(error_flags)
        if (
            len(error_flags) >= rule.min_requests_to_alert
            and error_rate > rule.default_threshold
        ):
            severity = "HIGH" if error_rate > rule.high_severity_above else "MEDIUM"
            expected.append(
                (start, rule.alert_type, entity, len(error_flags), error_rate, severity)
            )

    log_records = records(
        (second, make_log_line(*fields)) for second, *fields in requests
    )
    assert len(expected) > 20
    assert_same_rows(
        drain(
            spark, tmp_path, log_records[::2], log_records[1::2], minutes=minutes
        ).result(),
        expected,
    )


@pytest.mark.parametrize("minutes", [5, 60])
def test_windows_without_alerts_are_not_materialized(
    spark, tmp_path, monkeypatch, minutes
):
    row_counts = []
    original_report = SlidingAlerts.report

    def report_with_metrics(job, micro_batch, spans, current_df):
        current_df.collect()
        row_counts.append(
            (
                micro_batch.rows.count(),
                max(
                    iter_operator_row_counts(
                        current_df._jdf.queryExecution().executedPlan()
                    )
                ),
            )
        )
        original_report(job, micro_batch, spans, current_df)

    monkeypatch.setattr(SlidingAlerts, "report", report_with_metrics)
    low_volume_entries = [
        (0, make_log_line(f"ip{i}", f"/{i}", 500)) for i in range(200)
    ]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        job = drain(
            spark,
            tmp_path,
            records(low_volume_entries + make_traffic("a", "/pay", 3, 3)),
            minutes=minutes,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

    window_starts = [timestamp_at(minute * 60) for minute in range(1 - minutes, 1)]
    assert rows(job.result()) == [
        (start, "URL_ERROR_RATE", "/pay", 3, 1.0, "HIGH") for start in window_starts
    ]
    [(num_input_rows, max_operator_rows)] = row_counts
    assert num_input_rows <= max_operator_rows <= 2 * num_input_rows
