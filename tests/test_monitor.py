"""Test which alerts the streaming monitor emits and when, across restarts, failures and threshold changes."""

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from faultline.operators.payloads import extract_valid_alerts
from faultline.sources.threshold_file import InvalidThresholdFile
from faultline.sources.topics import TextFolder, TopicArchive
from faultline.streaming.monitor import Monitor, TriggerMonitor, read_sent_alerts
from faultline.streaming.thresholds import WatchedFile
from tests.builders import (
    FIRST_BATCH_ID,
    append_parquet_file,
    make_topic_archive,
    records,
    make_traffic,
)
from tests.compare import rows
from tests.work import collect_stage_metrics

ALL_ALERT_TYPES = ("GLOBAL_ERROR_RATE", "IP_ERROR_RATE", "URL_ERROR_RATE")
NUM_CLIENTS = 1_000


class MonitorDeployment:
    """Source, sink and checkpoint directories shared across restarts of a monitor."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.topic = make_topic_archive(base_dir / "log")
        self.sink = TextFolder(str(base_dir / "alerts"))
        self.threshold_file = base_dir / "thresholds.json"
        self.next_offset = 0

    def arrive(self, *entries) -> None:
        append_parquet_file(
            self.topic.path, records(entries, first_offset=self.next_offset)
        )
        self.next_offset += len(entries)

    def monitor(self, **overrides) -> Monitor:
        defaults = {
            "thresholds": str(self.threshold_file),
            "sink": self.sink,
            "progress": f"{self.folder}/progress",
        }
        return Monitor(self.spark, self.topic, **defaults | overrides)

    def files(self) -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(self.sink.path).rglob("*.txt")
        }

    def sent(
        self, field: str = "type", first_batch: int = FIRST_BATCH_ID
    ) -> list[tuple]:
        alerts = [
            json.loads(line)
            for path in self.files()
            for line in path.read_text().splitlines()
        ]
        return sorted(
            (alert["batch_id"] - first_batch, alert.get(field, "")) for alert in alerts
        )

    def standing(self) -> list[tuple]:
        alerts_df = read_sent_alerts(self.sink.path, self.monitor().batch_stats())
        return rows(alerts_df.select(alerts_df.batch_id - FIRST_BATCH_ID, "alert_type"))


class PartiallyFailingSink:
    """Sink that writes the last two messages of a micro-batch by key, then raises ConnectionError."""

    def __init__(self, sink):
        self.sink = sink

    def send(self, messages, micro_batch):
        self.sink.send(messages.orderBy("key", ascending=False).limit(2), micro_batch)
        raise ConnectionError("the sink went away")


@pytest.fixture
def site(spark, tmp_path) -> MonitorDeployment:
    return MonitorDeployment(spark, tmp_path)


def make_outage_traffic(second: float) -> list:
    return make_traffic("10.0.0.1", "/pay", 5, 5, second)


def make_healthy_traffic(second: float) -> list:
    return make_traffic("10.0.0.2", "/home", 1, 0, second)


def make_high_cardinality_traffic(second: float) -> list:
    return [
        entry
        for i in range(NUM_CLIENTS)
        for entry in make_traffic(f"client-{i}", "/home", 1, 0, second)
    ]


def expected_alerts(*batches: int) -> list[tuple]:
    return [(batch, alert_type) for batch in batches for alert_type in ALL_ALERT_TYPES]


def test_batch_is_evaluated_immediately_and_revised_as_records_arrive(site):
    for entries in (
        make_outage_traffic(1)[:2],
        make_outage_traffic(9.999999)[2:],
        make_traffic("10.0.0.2", "/pay", 5, 0),
    ):
        site.arrive(*entries)
        monitor = site.monitor().drain()

    global_alert, ip_alert, url_alert = ALL_ALERT_TYPES
    assert rows(
        monitor.changes().select(
            "delivery", "alert_type", "action", "total_requests", "severity"
        )
    ) == [
        (0, global_alert, "raised", 2, "HIGH"),
        (1, global_alert, "revised", 5, "HIGH"),
        (1, ip_alert, "raised", 5, "HIGH"),
        (1, url_alert, "raised", 5, "HIGH"),
        (2, global_alert, "revised", 10, "HIGH"),
        (2, url_alert, "withdrawn", 10, None),
    ]
    assert [action for _, action in site.sent("action")] == [
        "",
        "",
        "",
        "revised",
        "revised",
        "withdrawn",
    ]
    assert site.standing() == [(0, global_alert), (0, ip_alert)]
    assert rows(monitor.batch_stats()) == [(FIRST_BATCH_ID, 10, 10, 5, 0.5, 2)]


def test_drained_monitor_resumes_on_new_input_even_if_source_was_empty(site):
    site.monitor().drain()
    for second in (0, 86_400):
        site.arrive(*make_outage_traffic(second))
        site.monitor().drain()
    assert site.sent() == expected_alerts(0, 8_640)


def test_start_at_latest_skips_existing_records(site):
    site.topic = replace(site.topic, start_at_latest=True)
    site.arrive(*make_outage_traffic(0), *make_outage_traffic(50))
    site.monitor().drain()
    assert site.sent() == []

    site.arrive(*make_healthy_traffic(0), *make_outage_traffic(10))
    append_parquet_file(
        site.topic.path, records(make_outage_traffic(20), partition=1, first_offset=0)
    )
    site.monitor().drain()
    assert site.sent() == expected_alerts(1, 2)


@pytest.mark.parametrize("files_per_delivery, next_delivery", [(None, 1), (1, 2)])
def test_skipped_backlog_is_read_only_for_offsets(
    site, files_per_delivery, next_delivery
):
    site.topic = replace(
        site.topic, start_at_latest=True, files_per_delivery=files_per_delivery
    )
    site.arrive(*make_outage_traffic(0))
    site.arrive(*make_high_cardinality_traffic(0))
    assert (
        collect_stage_metrics(site.spark, site.monitor().drain).rows_read
        == site.next_offset
    )

    backlog_duplicates = records(make_outage_traffic(0), first_offset=0)
    new_records = records(
        [*make_outage_traffic(10)[:3], (10, None), (10, "")],
        first_offset=site.next_offset,
    )
    append_parquet_file(site.topic.path, backlog_duplicates + new_records * 2)
    monitor = site.monitor().drain()
    assert site.sent() == expected_alerts(1)
    assert rows(monitor.changes().select("delivery")) == [(next_delivery,)] * 3
    assert rows(monitor.batch_stats()) == [(FIRST_BATCH_ID + 1, 10, 6, 6, 1.0, 3)]


def test_start_at_latest_keeps_records_with_null_offsets(site):
    site.topic = replace(site.topic, start_at_latest=True)
    append_parquet_file(
        site.topic.path,
        records(make_outage_traffic(0))
        + [
            row._replace(record_offset=None) for row in records(make_outage_traffic(10))
        ],
    )
    site.monitor().drain()
    assert site.sent() == expected_alerts(1)


def test_start_at_latest_on_empty_source_skips_nothing(site):
    site.topic = replace(site.topic, start_at_latest=True)
    site.monitor().drain()
    site.arrive(*make_outage_traffic(0))
    site.monitor().drain()
    assert site.sent() == expected_alerts(0)


def test_first_micro_batch_after_skipped_backlog_is_not_compared_with_previous_alerts(
    site,
):
    site.topic = replace(site.topic, start_at_latest=True)
    site.arrive(*make_outage_traffic(0))
    site.monitor().drain()

    site.arrive(
        *(
            entry
            for i in range(NUM_CLIENTS)
            for entry in make_traffic("10.0.0.2", f"/{i}", 3, 0, 10)
        )
    )
    append_parquet_file(
        site.topic.path,
        records([*make_outage_traffic(0)[:3], (0, None), (0, "")], partition=1) * 2,
    )
    assert (
        collect_stage_metrics(site.spark, site.monitor().drain).rows_shuffled
        // NUM_CLIENTS
        == 1
    )
    assert site.sent() == expected_alerts(0)
    assert rows(site.monitor().batch_stats().select("records", "errors")) == [
        (10, 6),
        (3 * NUM_CLIENTS, 0),
    ]


def test_micro_batch_reads_input_once_and_runs_fixed_number_of_actions(site):
    def get_last_execution_id() -> int:
        site.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            site.spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .last()
            .executionId()
        )

    site.arrive(*make_outage_traffic(0))
    site.monitor().drain()
    site.arrive(
        *(entry for batch in range(20) for entry in make_outage_traffic(10 * batch))
    )
    initial_execution_id = get_last_execution_id()
    [query] = site.monitor().start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 100
    micro_batch_executions = 1
    assert get_last_execution_id() - initial_execution_id - micro_batch_executions == 6


def test_micro_batch_lists_batches_once_and_shuffles_previous_counts_once(
    site, spread_out
):
    site.arrive(*make_high_cardinality_traffic(0), *make_high_cardinality_traffic(10))
    site.monitor().drain()
    # Use enough batches that every counts file contains a global row, so scans cannot skip any file.
    site.arrive(
        *make_high_cardinality_traffic(0),
        *(
            entry
            for batch in range(2, 32)
            for entry in make_healthy_traffic(10 * batch)
        ),
    )
    metrics = collect_stage_metrics(site.spark, site.monitor().drain)

    # Reads: input records (1), their counts for batch listing and for summing (2), and two previous batches (2).
    assert metrics.rows_read // NUM_CLIENTS == 1 + 2 + 2
    # Shuffles: input records for counting (1), then the new and previous counts of the overlapping batch (2).
    assert metrics.rows_shuffled // NUM_CLIENTS == 1 + 2


def test_batch_listing_skips_per_client_counts(site):
    num_clients = 10 * NUM_CLIENTS
    site.arrive(
        *(
            entry
            for i in range(num_clients)
            for entry in make_traffic(f"client-{i}", "/home", 1, 0, 10 + i % 300)
        )
    )
    append_parquet_file(
        site.topic.path,
        records([*make_outage_traffic(0)[:3], (0, ""), (-10, None)], partition=1) * 2,
    )

    # Reads: input records for counting, then their counts for threshold evaluation.
    assert (
        collect_stage_metrics(site.spark, site.monitor().drain).rows_read // num_clients
        == 2
    )
    assert site.sent() == expected_alerts(0)
    assert rows(site.monitor().batch_stats().select("records", "requests"))[:2] == [
        (2, 0),
        (8, 6),
    ]


@pytest.mark.parametrize("seconds_apart", [20, 10**7])
def test_malformed_records_reevaluate_only_their_own_batches_regardless_of_time_span(
    site, spread_out, seconds_apart
):
    duplicated_records = (
        records([*make_outage_traffic(0)[:3], *make_outage_traffic(10)[:3]]) * 2
    )
    append_parquet_file(site.topic.path, duplicated_records)
    site.monitor().drain()
    site.threshold_file.write_text('{"global": 1, "ip": 1, "url": 1}')
    site.arrive((0, ""), *((seconds_apart * i**2, None) for i in range(10)))
    monitor = site.monitor().drain()

    assert site.sent("action") == [(0, "")] * 3 + [(0, "withdrawn")] * 3 + [(1, "")] * 3
    assert rows(monitor.batch_stats())[:2] == [
        (FIRST_BATCH_ID, 8, 6, 6, 1.0, 0),
        (FIRST_BATCH_ID + 1, 6, 6, 6, 1.0, 3),
    ]


def test_skips_reaggregation_for_days_without_previous_counts(site):
    for day in range(2):
        site.arrive(
            *make_high_cardinality_traffic(day * 86_400), *make_outage_traffic(10)[:3]
        )
        assert (
            collect_stage_metrics(site.spark, site.monitor().drain).rows_shuffled
            // NUM_CLIENTS
            == 1
        )
    assert site.standing() == expected_alerts(1)
    assert rows(site.monitor().batch_stats().select("requests", "errors")) == [
        (6, 6),
        (NUM_CLIENTS, 0),
        (NUM_CLIENTS, 0),
    ]


def test_retry_across_existing_and_new_days_counts_each_edge_case_record_once(site):
    site.arrive(*make_outage_traffic(86_399)[:2])
    site.monitor().drain()
    edge_cases = [
        *make_outage_traffic(86_399)[:2],
        (86_399, None),
        *make_outage_traffic(86_400)[:3],
        (86_400, ""),
        (86_410, None),
    ]
    append_parquet_file(site.topic.path, records(edge_cases) * 2)
    with pytest.raises(StreamingQueryException, match="the sink went away"):
        site.monitor(sink=PartiallyFailingSink(site.sink)).drain()

    stats_df = site.monitor().drain().batch_stats()
    assert site.standing() == expected_alerts(8_639, 8_640)
    assert rows(
        stats_df.select(stats_df.batch_id - FIRST_BATCH_ID, "records", "requests")
    ) == [
        (8_639, 8, 6),
        (8_640, 8, 6),
        (8_641, 2, 0),
    ]


def test_restart_skips_processed_input_and_writes_nothing_without_new_input(site):
    site.arrive(*make_outage_traffic(0), *make_outage_traffic(30))
    site.monitor().run()
    output_mtimes = site.files()
    next(Path(site.topic.path).iterdir()).write_text(
        "made up for the test: the records have expired"
    )

    site.monitor().run()
    assert site.files() == output_mtimes
    site.arrive(*make_outage_traffic(50))
    site.monitor().drain()
    assert site.sent() == expected_alerts(0, 3, 5)

    output_mtimes = site.files()
    site.monitor().drain()
    assert site.files() == output_mtimes


def test_failed_micro_batch_is_retried_without_duplicate_alerts(site):
    site.arrive(*make_outage_traffic(0), *make_outage_traffic(10))
    with pytest.raises(StreamingQueryException, match="the sink went away"):
        site.monitor(sink=PartiallyFailingSink(site.sink)).drain()
    assert len(site.sent()) == 2

    site.arrive(*make_outage_traffic(40))
    monitor = site.monitor().drain()
    assert site.sent() == expected_alerts(0, 1, 4)
    assert rows(monitor.batch_stats().select("alerts")) == [(3,)] * 3


def run_with_sink_failure(deployment: MonitorDeployment, **overrides) -> None:
    with pytest.raises(StreamingQueryException, match="the sink went away"):
        deployment.monitor(
            sink=PartiallyFailingSink(deployment.sink), **overrides
        ).drain()


def test_retry_after_sink_failures_reads_only_stored_alerts(site):
    append_parquet_file(
        site.topic.path,
        records(
            [
                *make_outage_traffic(0)[:3],
                (0, None),
                (0, ""),
                *make_high_cardinality_traffic(10),
            ]
        )
        * 2,
    )
    for _ in range(2):
        run_with_sink_failure(site)

    assert collect_stage_metrics(site.spark, site.monitor().drain) == (
        len(ALL_ALERT_TYPES),
        0,
    )
    assert site.sent() == expected_alerts(0)
    assert site.sent("action") == [(0, "")] * 3
    assert rows(site.monitor().batch_stats().select("records", "alerts")) == [
        (10, 3),
        (2 * NUM_CLIENTS, 0),
    ]


@pytest.mark.parametrize("is_watched", [False, True])
def test_retry_applies_thresholds_updated_after_failure(site, is_watched):
    overrides = (
        {"thresholds": WatchedFile(site.spark, str(site.threshold_file))}
        if is_watched
        else {}
    )
    site.arrive(*make_outage_traffic(0))
    run_with_sink_failure(site, **overrides)
    site.threshold_file.write_text('{"global": 0.25, "ip": 1, "url": 1}')
    site.monitor(**overrides).drain()
    assert site.sent("threshold") == [(0, 0.25)]


def test_retry_does_not_send_alerts_from_aborted_attempt(site):
    site.arrive(*make_outage_traffic(0))
    run_with_sink_failure(site)
    lenient_file = site.folder / "lenient.json"
    lenient_file.write_text('{"global": 0.25, "ip": 1, "url": 1}')
    with pytest.raises(StreamingQueryException):
        site.monitor(
            thresholds=str(lenient_file), stats=f"{lenient_file}/no-folder"
        ).drain()
    site.monitor().drain()
    assert site.sent() == expected_alerts(0)


def test_batches_without_alerts_record_stats_and_send_nothing(site, caplog):
    caplog.set_level(logging.INFO, "faultline")
    site.arrive(
        (0, None), (1, "no status"), *make_traffic("a", "/", 10, 1, 25), (26, "")
    )
    monitor = site.monitor().drain()
    assert not Path(site.sink.path).exists()
    assert rows(monitor.batch_stats()) == [
        (FIRST_BATCH_ID, 2, 0, 0, 0.0, 0),
        (FIRST_BATCH_ID + 2, 11, 10, 1, 0.1, 0),
    ]
    assert "10 requests, 1 errors, 0 alerts" in caplog.text


def test_late_records_are_processed_even_after_future_timestamp(site):
    site.arrive(*make_healthy_traffic(0), *make_healthy_traffic(10**9))
    site.monitor().drain()
    site.arrive(*make_outage_traffic(-86_400), *make_outage_traffic(5))
    site.monitor().drain()
    assert site.sent() == expected_alerts(-8_640, 0)


def test_threshold_change_does_not_reevaluate_batches_without_new_records(site):
    site.arrive(*make_outage_traffic(10))
    site.monitor().drain()
    site.threshold_file.write_text('{"global": 1, "ip": 1, "url": 1}')
    site.arrive(*make_outage_traffic(0), *make_outage_traffic(20))
    site.monitor().drain()
    assert site.sent() == site.standing() == expected_alerts(1)


def test_thresholds_are_loaded_once_at_start(site):
    site.threshold_file.write_text('{"global": 0.25, "ip": 1, "url": 1}')
    monitor = site.monitor()
    site.threshold_file.write_text("{")
    site.arrive(*make_outage_traffic(0))
    monitor.drain()
    assert site.sent("threshold") == [(0, 0.25)]
    with pytest.raises(InvalidThresholdFile):
        site.monitor()


def test_watched_threshold_file_is_reloaded_unless_invalid(site):
    monitor = site.monitor(thresholds=WatchedFile(site.spark, str(site.threshold_file)))
    file_contents = [
        '{"global": 0.25, "ip": 1, "url": 1}',
        "{",
        '{"global": 1, "ip": 0.75, "url": 1}',
    ]
    for i, content in enumerate(file_contents):
        site.threshold_file.write_text(content)
        site.arrive(*make_outage_traffic(100 * i), *make_healthy_traffic(100 * i + 50))
        monitor.run()
    assert site.sent("threshold") == [(0, 0.25), (10, 0.25), (20, 0.75)]


def test_running_monitor_alerts_without_waiting_for_more_input_and_stops_cleanly(site):
    monitor = site.monitor()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(monitor.run, trigger_seconds=1)
        try:
            site.arrive(*make_outage_traffic(0))
            deadline = time.monotonic() + 120
            while (
                not list(Path(site.sink.path).rglob("_SUCCESS"))
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        finally:
            monitor.stop()
    assert future.result() is monitor
    assert site.sent() == expected_alerts(0)
    assert site.spark.streams.active == []


def test_trigger_monitor_evaluates_micro_batches_independently_and_recovers_from_failure(
    site,
):
    def run_monitor(sink=site.sink) -> None:
        TriggerMonitor(
            site.spark, site.topic, sink=sink, progress=f"{site.folder}/progress"
        ).run()

    site.arrive(*make_outage_traffic(0)[:2])
    run_monitor()
    assert site.sent(first_batch=0) == [(0, "GLOBAL_ERROR_RATE")]

    site.arrive(*make_outage_traffic(0)[:2], *make_outage_traffic(500)[:3])
    with pytest.raises(StreamingQueryException, match="the sink went away"):
        run_monitor(PartiallyFailingSink(site.sink))
    run_monitor()
    assert site.sent(first_batch=0) == [(0, "GLOBAL_ERROR_RATE"), *expected_alerts(1)]


def test_alerts_round_trip_through_topic_archive(site):
    alert_topic = TopicArchive(str(site.folder / "alert-topic"))
    site.arrive(*make_outage_traffic(0), *make_outage_traffic(30))
    site.monitor(sink=alert_topic).drain()
    alerts_df = extract_valid_alerts(alert_topic.read(site.spark))
    assert rows(
        alerts_df.select(alerts_df.batch_id - FIRST_BATCH_ID, "alert_type")
    ) == expected_alerts(0, 3)
    assert alerts_df.select("record_partition", "record_offset").distinct().count() == 6
