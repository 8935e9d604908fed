"""Compare queries that SQL can't express with brute-force reference implementations on the edge-case tables."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from faultline.analyses import estimators, summaries
from faultline.analyses.arrival import find_offset_gaps
from faultline.models.blame import split_blame
from faultline.plans import alerts, errors, logs
from faultline.plans.inputs import read_alerts, read_requests
from faultline.streaming.digests import ErrorHeavyHitters
from tests import awkward, plain
from tests.builders import (
    make_topic_archive,
    timestamp_at,
    make_df,
    make_log_line,
    records,
    make_requests_df,
)
from tests.compare import assert_same_rows, rows

REQUESTS = plain.parse_log_records(awkward.log_records())
COUNT_SCHEMA = "dimension string, entity string, total bigint, errors bigint"


def grouped(requests, key) -> dict:
    groups = defaultdict(list)
    for request in requests:
        groups[key(request)].append(request)
    return groups


def assert_near_quantile(value, values, quantile: float, tolerance: float) -> None:
    assert value in values
    assert (
        sum(other < value for other in values)
        <= (quantile + tolerance) * len(values) + 1
    )
    assert (
        sum(other <= value for other in values)
        >= (quantile - tolerance) * len(values) - 1
    )


def test_offset_gaps_within_and_between_bitmap_words(spark, spread_out):
    rng = random.Random(5)
    partitions = [
        [0, 63, 64, 127, 129, 191, 256, 2**40, 2**63 - 1],
        list(range(60, 260)),
        *(
            [
                offset
                for offset in range(2**32 - 200, 2**32 + 200)
                if rng.random() < density
            ]
            for density in (0.02, 0.5, 0.98)
        ),
    ]
    topic = [
        record
        for partition, offsets in enumerate(partitions)
        for offset in offsets
        for record in records([(offset % 1000, None)], partition, offset)
        * rng.randint(1, 2)
    ]
    rng.shuffle(topic)
    expected = [
        (
            partition,
            lower + 1,
            upper - 1,
            upper - lower - 1,
            timestamp_at(lower % 1000),
            timestamp_at(upper % 1000),
        )
        for partition, offsets in enumerate(partitions)
        for lower, upper in pairwise(offsets)
        if upper - lower > 1
    ]
    assert_same_rows(find_offset_gaps(make_df(spark, topic)), expected)


def test_cooldown(spark, awkward_tables):
    alert_rows = rows(
        read_alerts(spark, awkward_tables).select(
            "alert_type", "entity", "batch_id", "severity"
        )
    )
    expected = []
    for alert_key, group in groupby(alert_rows, key=lambda row: row[:2]):
        last_batch = -math.inf
        last_severity = None
        suppressed = 0
        for *_, batch_id, severity in group:
            if batch_id - last_batch >= 30 or (last_severity, severity) == (
                "MEDIUM",
                "HIGH",
            ):
                expected.append((*alert_key, batch_id, severity, suppressed))
                last_batch = batch_id
                last_severity = severity
                suppressed = 0
            else:
                suppressed += 1
    assert 0 < len(expected) < len(alert_rows)
    assert_same_rows(alerts.stream_alert_cooldown(spark, awkward_tables), expected)


def test_change_points(spark, awkward_tables):
    def sum_counts(minutes):
        return sum(minute[1] for minute in minutes), sum(
            minute[2] for minute in minutes
        )

    def log_likelihood(minutes):
        total, error_count = sum_counts(minutes)
        return sum(
            count * math.log(count / total)
            for count in (error_count, total - error_count)
            if count
        )

    def split_segments(minutes):
        gains = {
            split: log_likelihood(minutes[:split])
            + log_likelihood(minutes[split:])
            - log_likelihood(minutes)
            for split in range(1, len(minutes))
        }
        max_gain = max(gains.values(), default=0)
        if max_gain <= 10:
            return [minutes]
        split = min(split for split, gain in gains.items() if gain >= max_gain - 1e-6)
        return split_segments(minutes[:split]) + split_segments(minutes[split:])

    expected = []
    for entity, entity_requests in {
        ("global", ""): REQUESTS,
        **grouped(REQUESTS, lambda r: ("url", r.url)),
    }.items():
        by_minute = grouped(
            entity_requests,
            lambda request: request.time.replace(second=0, microsecond=0),
        )
        segments = split_segments(
            sorted(
                (minute, len(group), sum(r.is_error for r in group))
                for minute, group in by_minute.items()
            )
        )
        expected += [
            (*entity, segment[0][0], segment[-1][0], *sum_counts(segment))
            for segment in segments
            if len(segments) > 1
        ]
    assert len(expected) > 20
    assert_same_rows(errors.error_rate_change_points(spark, awkward_tables), expected)


def test_offender_clusters(spark, awkward_tables):
    clusters = {
        f"{dimension}:{entity}": {f"{dimension}:{entity}"}
        for dimension, min_requests, threshold in [("ip", 5, 0.3), ("url", 3, 0.5)]
        for entity, rate in plain.compute_error_rates(
            REQUESTS, dimension, min_requests
        ).items()
        if entity and rate > threshold
    }
    for request in REQUESTS:
        client = f"ip:{request.ip}"
        url = f"url:{request.url}"
        if request.is_error and client in clusters and url in clusters:
            merged = clusters[client] | clusters[url]
            clusters |= dict.fromkeys(merged, merged)
    expected = [
        (
            member,
            min(cluster),
            *(
                sum(name.startswith(prefix) for name in cluster)
                for prefix in ("ip:", "url:")
            ),
        )
        for member, cluster in clusters.items()
    ]
    assert 1 < len({row[1] for row in expected}) < len(expected)
    assert_same_rows(errors.offender_clusters(spark, awkward_tables), expected)


def test_split_blame_approximates_exact_least_squares_solution(spark, awkward_tables):
    entities = sorted(
        {("ip", r.ip) for r in REQUESTS} | {("url", r.url) for r in REQUESTS}
    )
    design = np.array(
        [
            [getattr(r, dimension) == name for dimension, name in entities]
            for r in REQUESTS
        ],
        float,
    )
    outcome = np.array([request.is_error for request in REQUESTS], float)
    penalty = np.diag([10 if dimension == "ip" else 5 for dimension, _ in entities])
    exact_solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ (outcome - outcome.mean())
    )

    actual = rows(
        split_blame(read_requests(spark, awkward_tables), requests_per_salt=100)
    )
    counts = zip(entities, design.sum(0), outcome @ design, strict=True)
    assert [row[:4] for row in actual] == [
        (*entity, total, error_count) for entity, total, error_count in counts
    ]
    assert np.abs([row[4] for row in actual] - exact_solution).max() < 0.001


def test_sigma_clipped_thresholds(spark):
    rng = random.Random(5)
    error_counts = {
        "ip": [min(int(150 + 20 * rng.paretovariate(1.5)), 1_000) for _ in range(500)],
        "url": [100] * 7,
    }
    expected = []
    for (dimension, counts), floor in zip(
        error_counts.items(), (0.2, 0.3), strict=True
    ):
        rates, iterations = [count / 1_000 for count in counts], 0
        while (
            max(rates)
            > (limit := statistics.fmean(rates) + 3 * statistics.pstdev(rates)) + 1e-9
        ):
            rates, iterations = [
                rate for rate in rates if rate <= limit + 1e-9
            ], iterations + 1
        expected.append(
            (dimension, len(counts), len(rates), iterations, max(limit, floor))
        )
    assert expected[0][3] > 3

    counts = [
        (dimension, str(n), 1_000, count)
        for dimension in error_counts
        for n, count in enumerate(error_counts[dimension])
    ]
    low_volume_counts = [("ip", "rare", 9, 9), ("url", "rare", 4, 4)]
    assert_same_rows(
        estimators.estimate_sigma_clipped_thresholds(
            make_df(spark, counts + low_volume_counts, COUNT_SCHEMA)
        ),
        expected,
    )


def test_approximate_thresholds(spark):
    error_counts = random.Random(6).sample(range(100_000), 60_000)
    counts_df = make_df(
        spark,
        [("ip", str(count), 100_000, count) for count in error_counts]
        + [("url", "", 5, 0)],
        COUNT_SCHEMA,
    )
    (_, client_count, estimate, threshold), url_row = rows(
        estimators.approximate_thresholds(counts_df.repartition(5))
    )
    assert_near_quantile(
        estimate, [count / 100_000 for count in error_counts], 0.99, 0.001
    )
    assert (client_count, threshold) == (60_000, estimate)
    assert url_row == ("url", 1, 0.0, 0.3)


def test_size_quantiles(spark):
    rng = random.Random(7)
    high_volume_entries = [
        (0, make_log_line(size=int(rng.lognormvariate(9, 2)))) for _ in range(20_000)
    ]
    entries = high_volume_entries + [
        (0, record.record_value) for record in awkward.log_records()
    ]
    requests_with_size = [
        request
        for request in plain.parse_log_records(records(entries))
        if request.size is not None
    ]
    groups = grouped(
        requests_with_size, lambda request: (request.url, request.is_error)
    )

    actual = rows(
        summaries.estimate_size_quantiles(
            make_requests_df(spark, entries).repartition(5)
        )
    )
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for url, is_error, _, *estimates in actual:
        for value, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(
                value,
                [request.size for request in groups[url, is_error]],
                quantile,
                0.005,
            )


def test_affected_client_counts_are_exact_at_low_cardinality(spark, awkward_tables):
    failures = [request for request in REQUESTS if request.is_error]
    groups = grouped(failures, lambda r: (r.url, r.time.date().isoformat())) | grouped(
        failures, lambda r: (r.url, "*")
    )
    expected = [
        (*key, len(group), len({request.ip for request in group}))
        for key, group in groups.items()
    ]
    assert_same_rows(errors.approx_affected_clients(spark, awkward_tables), expected)


def test_client_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    entries = [
        (day * awkward.DAY, make_log_line(str(n + 10_000 * day), status=500))
        for day in (0, 1)
        for n in range(20_000)
    ]
    sketches_df = summaries.build_daily_client_sketches(
        make_requests_df(spark, entries)
    )
    assert all(
        len(sketch) < 17_000 for (sketch,) in rows(sketches_df.select("clients"))
    )
    estimates = dict(
        rows(
            summaries.estimate_affected_clients(sketches_df).select("period", "clients")
        )
    )
    assert estimates == pytest.approx(
        {"2024-02-27": 20_000, "2024-02-28": 20_000, "*": 30_000}, rel=0.03
    )


def test_sampling_keeps_all_errors_and_deterministic_tenth_of_successes(
    spark, awkward_tables
):
    distinct_rows = {
        (r.partition, r.offset, r.time, r.status, 1 if r.is_error else 10)
        for r in REQUESTS
    }
    failures = {row for row in distinct_rows if row[-1] == 1}
    sample_df = logs.sample_logs_keep_errors(spark, awkward_tables)
    sampled_rows = rows(sample_df)
    assert len(sampled_rows) == len(set(sampled_rows))
    assert failures <= set(sampled_rows) <= distinct_rows
    success_count = len(distinct_rows - failures)
    assert (
        abs(len(sampled_rows) - len(failures) - success_count / 10)
        <= 1.5 * math.sqrt(success_count) + 1
    )

    reordered_df = make_df(spark, reversed(awkward.log_records())).repartition(3)
    assert_same_rows(
        summaries.downsample_requests(reordered_df).select(sample_df.columns),
        sampled_rows,
    )


def test_heavy_hitters_meet_error_bounds_with_bounded_summary(spark, tmp_path):
    rng = random.Random(8)
    names = [
        name
        for name, count in {"": 3_000, "edge": 60, "light": 35}.items()
        for _ in range(count)
    ]
    names += [f"rare-{rng.randrange(6_000)}" for _ in range(12_000 - len(names))]
    rng.shuffle(names)
    log = records((0, make_log_line(name, f"/{name}", 500)) for name in names)
    topic = make_topic_archive(
        tmp_path / "topic", log[::3], log[1::3], log[2::3], files_per_delivery=1
    )
    job = ErrorHeavyHitters(
        spark, topic, output=f"{tmp_path}/summary", progress=f"{tmp_path}/progress"
    ).drain()

    actual = rows(job.result())
    assert [row[:2] for row in actual] == [
        ("ip", ""),
        ("ip", "edge"),
        ("url", "/"),
        ("url", "/edge"),
    ]
    for _, entity, estimate, total_errors in actual:
        assert total_errors == 12_000
        assert 0 <= Counter(names)[entity.removeprefix("/")] - estimate <= 12
    assert job.summary().count() <= 2 * job.counters + 1
