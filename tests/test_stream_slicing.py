"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from collections.abc import Callable
from pathlib import Path

import pytest

from faultline.sources.catalog import SCHEMAS
from faultline.sources.topics import TextFolder
from faultline.streaming import cooldown, digests, ingest, sequences, stateful, windows
from faultline.streaming.job import StreamJob
from faultline.streaming.monitor import Monitor, read_sent_alerts
from faultline.streaming.thresholds import PreviousPeriod, SavedVersions
from tests import awkward
from tests.builders import Record, append_parquet_file, make_topic_archive
from tests.compare import assert_same_rows, parallel_map

LOG_JOBS = [
    ingest.LogIngest,
    sequences.CleanLog,
    sequences.ClientSessions,
    sequences.RetryRecovery,
    windows.SlidingAlerts,
    windows.AlertTransitions,
    windows.TopFailingUrls,
    stateful.EventTimeRates,
    stateful.FirstSeenErrors,
    digests.SilenceAlerts,
]
ALERT_JOBS = [ingest.AlertIngest, ingest.AlertState, cooldown.AlertCooldown]


def assert_batching_invariant(
    records: list[Record], base_dir: Path, build_job: Callable, read_result: Callable
) -> None:
    """Assert that chronological, reversed, by-partition and interleaved micro-batches match a single-batch run."""
    records = [
        row._replace(record_partition=row.record_partition * 2 + row.record_offset % 2)
        for row in records
    ]
    sorted_records = sorted(records, key=lambda record: record.record_time)
    first_split = len(records) // 9
    second_split = len(records) // 2
    chronological_batches = [
        sorted_records[:first_split],
        sorted_records[first_split:second_split],
        sorted_records[second_split:],
    ]
    batches_by_scenario = {
        "whole": [records],
        "forwards": chronological_batches,
        "backwards": chronological_batches[::-1],
        "by-partition": [
            [record for record in records if record.record_partition % 2 == parity]
            for parity in (0, 1)
        ],
        "interleaved": [records[::3], records[1::3], records[2::3]],
    }

    def run_scenario(name: str) -> StreamJob:
        if name == "interleaved":
            return build_job(
                make_topic_archive(
                    base_dir / name / "topic",
                    *batches_by_scenario[name],
                    files_per_delivery=1,
                ),
                base_dir / name,
            ).drain()
        source = make_topic_archive(base_dir / name / "topic")
        for batch in batches_by_scenario[name]:
            append_parquet_file(source.path, batch)
            restarted_job = build_job(source, base_dir / name).drain()
        return restarted_job

    expected, *actual_results = parallel_map(
        lambda name: read_result(run_scenario(name)).toArrow(),
        list(batches_by_scenario),
    )
    assert len(expected) > 0
    for actual in actual_results:
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", [*LOG_JOBS, *ALERT_JOBS])
def test_job_result_is_independent_of_batching(spark, tmp_path, job):
    def build_job(source, job_dir):
        return job(
            spark, source, output=f"{job_dir}/output", progress=f"{job_dir}/progress"
        )

    records = awkward.log_records() if job in LOG_JOBS else awkward.alert_records()
    assert_batching_invariant(records, tmp_path, build_job, job.result)


@pytest.mark.parametrize("policy", ["fixed", "saved versions", "previous period"])
def test_monitor_output_is_independent_of_batching(spark, tmp_path, policy):
    append_parquet_file(
        tmp_path / "versions",
        awkward.tables()["threshold_files"],
        SCHEMAS["threshold_files"],
    )

    def build_monitor(source, job_dir):
        policies = {
            "fixed": f"{job_dir}/missing.json",
            "saved versions": SavedVersions(spark, f"{tmp_path}/versions"),
            "previous period": PreviousPeriod(f"{job_dir}/history"),
        }
        sink = TextFolder(f"{job_dir}/alerts")
        return Monitor(
            spark,
            source,
            thresholds=policies[policy],
            sink=sink,
            progress=f"{job_dir}/progress",
        )

    def read_alerts_and_stats(monitor):
        batch_stats_df = monitor.batch_stats()
        return read_sent_alerts(monitor.sink.path, batch_stats_df).unionByName(
            batch_stats_df, allowMissingColumns=True
        )

    assert_batching_invariant(
        awkward.log_records(), tmp_path, build_monitor, read_alerts_and_stats
    )
