"""Test the ML jobs for holdout accuracy, data leakage and handling of insufficient training data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.functions.clock import DAY, HOUR, period_number
from faultline.models import anomalies, clients, forecast, templates
from faultline.operators.holdout import last_day_start
from faultline.plans import learning
from faultline.plans.inputs import read_requests
from faultline.sources.catalog import SCHEMAS, table_path
from tests import awkward
from tests.builders import (
    append_parquet_file,
    timestamp_at,
    make_df,
    make_log_line,
    records,
    make_requests_df,
    make_traffic,
)
from tests.compare import assert_same_rows, rows, parallel_map

BASELINE_STATUSES = [200] * 9 + [404]


def log_loss(is_error: np.ndarray, error_prob: np.ndarray | float) -> float:
    return -np.mean(np.log(np.where(is_error, error_prob, 1 - error_prob)))


def get_predictions(spark, data_dir, entries) -> list[tuple]:
    append_parquet_file(table_path(data_dir, "log_records"), records(entries) * 2)
    return rows(
        learning.request_error_model(spark, str(data_dir)).select(
            "record_offset", "error_chance"
        )
    )


def test_error_model_beats_base_rate_on_holdout_day(spark, sample_tables):
    requests_df = read_requests(spark, sample_tables)
    train_df = requests_df.filter(
        F.col("record_time") < last_day_start(requests_df, "record_time")
    )
    base_rate = train_df.agg(F.avg(F.col("is_error").cast("int"))).first()[0]
    predictions_df = learning.request_error_model(spark, sample_tables).select(
        "is_error", "error_chance"
    )
    is_error, error_prob = np.array(rows(predictions_df)).T
    assert 0 < error_prob.min() and error_prob.max() < 1
    assert log_loss(is_error, error_prob) < 0.9 * log_loss(is_error, base_rate)


def test_error_model_does_not_leak_holdout_data(spark, tmp_path):
    history = [
        *make_traffic("a", "/broken", 200, 180),
        *make_traffic("a", "/fine", 200, 2),
    ]
    history += [(0, value) for value in awkward.DAMAGED_LINES]

    def predict_with_holdout_status(status: int) -> list[tuple]:
        ip_url_pairs = [("a", "/broken"), ("a", "/fine"), ("unseen", "/unseen")]
        holdout = [
            (DAY, make_log_line(ip, url, status, size=status))
            for ip, url in ip_url_pairs
        ]
        return get_predictions(spark, tmp_path / str(status), history + holdout)

    success_predictions, error_predictions = parallel_map(
        predict_with_holdout_status, [200, 500]
    )
    assert success_predictions == error_predictions
    broken_prob, healthy_prob, unseen_prob = (
        error_prob for _, error_prob in success_predictions
    )
    assert 0 < healthy_prob < 0.1 < unseen_prob < 0.8 < broken_prob < 1


def test_error_model_predicts_one_half_when_trained_on_single_class(spark, tmp_path):
    assert get_predictions(
        spark, tmp_path, [(0, make_log_line()), (DAY, make_log_line(status=500))]
    ) == [(101, 0.5)]


def make_labelled_traffic() -> tuple[list, dict[str, int]]:
    """Generate labelled traffic for scanners, brute-force attackers and benign clients, some equally error-prone."""
    rng = random.Random(13)
    behaviours = {
        "scanner": lambda: {
            "url": f"/{rng.randrange(10**6)}.bak",
            "status": rng.choice([404, 404, 403, 200]),
        },
        "guesser": lambda: {
            "url": "/login",
            "method": "POST",
            "status": rng.choice([401, 401, 429, 200]),
        },
        "old-app": lambda: {
            "url": "/api/v1/cart",
            "status": rng.choice([404, 410, 500, 200]),
        },
        "shopper": lambda: {
            "url": f"/{rng.randrange(30)}",
            "status": rng.choice(BASELINE_STATUSES),
            "referrer": "/",
        },
    }
    entries = [(0, value) for value in awkward.DAMAGED_LINES]
    labels_by_ip = {}
    for i in range(160):
        client_type = rng.choice(list(behaviours))
        labels_by_ip[f"10.5.0.{i}"] = int(client_type in ("scanner", "guesser"))
        entries += [
            (0, make_log_line(f"10.5.0.{i}", **behaviours[client_type]()))
            for _ in range(rng.randrange(10, 30))
        ]
    return entries, labels_by_ip


def test_abuse_model_ranks_holdout_clients_without_label_leakage(spark):
    entries, labels_by_ip = make_labelled_traffic()

    def score_clients(flip_holdout_labels: bool) -> list[tuple]:
        labels = [
            (
                i,
                ip,
                is_abusive ^ (flip_holdout_labels and i % 2),
                timestamp_at(i % 2 * DAY),
            )
            for i, (ip, is_abusive) in enumerate(labels_by_ip.items())
        ]
        return rows(
            clients.score_abuse(
                make_requests_df(spark, entries),
                make_df(spark, labels, SCHEMAS["client_labels"]),
            )
        )

    scores, flipped_label_scores = parallel_map(score_clients, [False, True])
    assert scores == flipped_label_scores
    assert [split for ip, _, split, _ in scores if ip not in labels_by_ip] == [
        "unlabeled"
    ] * 2
    benign, abusive = (
        [
            s
            for ip, _, split, s in scores
            if split == "test" and labels_by_ip[ip] == label
        ]
        for label in (0, 1)
    )
    assert np.greater.outer(abusive, benign).mean() > 0.95


def test_abuse_model_predicts_one_half_when_trained_on_single_class(spark):
    labels_df = make_df(
        spark,
        [(1, "a", 1, timestamp_at(0)), (2, "b", 0, timestamp_at(DAY))],
        SCHEMAS["client_labels"],
    )
    requests_df = make_requests_df(
        spark, [*make_traffic("a", "/", 2, 2), *make_traffic("b", "/", 1, 0)]
    )
    assert rows(clients.score_abuse(requests_df, labels_df)) == [
        ("a", 2, "train", 0.5),
        ("b", 1, "test", 0.5),
    ]


def test_clusters_are_compact_and_clients_are_assigned_to_nearest_centroid(spark):
    result = np.array(
        rows(
            clients.cluster_clients(
                make_requests_df(spark, make_labelled_traffic()[0])
            ).drop("ip")
        )
    )
    features = result[:, :-1]
    cluster_ids = result[:, -1].astype(int)
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == cluster_ids).mean() >= 0.95
    assert (
        squared_distances.min(1).sum()
        < 0.2 * ((features - features.mean(0)) ** 2).sum()
    )


def test_few_distinct_feature_vectors_each_get_own_cluster(spark):
    entries = [
        *make_traffic("a", "/", 10, 0),
        *make_traffic("b", "/", 10, 0),
        *make_traffic("", "/", 10, 5),
        *make_traffic("c", "/", 9, 9),
    ]
    cluster_by_ip = dict(
        rows(
            clients.cluster_clients(make_requests_df(spark, entries)).select(
                "ip", "cluster"
            )
        )
    )
    assert cluster_by_ip == {"a": 0, "b": 0, "": 1}


def test_forecast_beats_hourly_mean_on_holdout_day(spark, sample_tables):
    requests_df = read_requests(spark, sample_tables)
    train_df = requests_df.filter(
        F.col("record_time") < last_day_start(requests_df, "record_time")
    )
    num_days = train_df.select(period_number("record_time", DAY)).distinct().count()
    hourly_counts_df = train_df.groupBy(
        "url", (period_number("record_time", HOUR) % 24).alias("hour")
    ).count()
    comparison_df = (
        learning.hourly_traffic_forecast(spark, sample_tables)
        .withColumn("hour", period_number("hour_start", HOUR) % 24)
        .join(hourly_counts_df, ["url", "hour"], "left")
        .select("actual", "forecast", F.zeroifnull("count") / num_days)
    )
    actual, predicted, hourly_mean = np.array(rows(comparison_df)).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).sum() < np.abs(hourly_mean - actual).sum()


def test_forecast_covers_high_traffic_urls_without_holdout_leakage(spark):
    history = [
        entry
        for day in (0, 1)
        for entry in make_traffic("a", "/busy", 25, 0, day * DAY + 9 * HOUR)
    ]
    history += make_traffic("a", "/rare", 49, 0)

    def forecast_with_holdout_volume(num_requests: int) -> list[tuple]:
        holdout = [
            entry
            for url in ("/busy", "/rare")
            for entry in make_traffic("a", url, num_requests, 0, 3 * DAY)
        ]
        return rows(
            forecast.forecast_last_day(make_requests_df(spark, history + holdout))
        )

    low_volume, high_volume = parallel_map(forecast_with_holdout_volume, [1, 80])
    assert [row[:3] for row in high_volume] == [
        ("/busy", timestamp_at(3 * DAY + hour * HOUR), 0 if hour else 80)
        for hour in range(24)
    ]
    assert [row[3] for row in low_volume] == [row[3] for row in high_volume]


def test_injected_anomalies_score_highest_with_correct_attribution(spark):
    rng = random.Random(14)
    anomalies_by_minute = {
        20: {"status": 503},
        50: {"ip": "203.0.113.9"},
        70: {"url": "/admin"},
        90: {"size": 3},
    }
    entries = [(0, value) for value in awkward.DAMAGED_LINES[:8]]
    for minute in range(120):
        for i in range(40):
            baseline = {
                "ip": f"10.0.{rng.randrange(4)}.1",
                "url": rng.choice(["/", "/item/7"]),
                "size": rng.choice([500, 5_000]),
                "status": rng.choice(BASELINE_STATUSES),
            }
            entries.append(
                (
                    minute * 60,
                    make_log_line(
                        **baseline
                        | (anomalies_by_minute.get(minute, {}) if i < 25 else {})
                    ),
                )
            )
    scores_df = anomalies.score_minutes(make_requests_df(spark, entries))
    assert scores_df.count() == 120
    assert rows(
        scores_df.orderBy(F.desc("score"))
        .limit(4)
        .select("minute_start", "main_facet", "main_value")
    ) == [
        (timestamp_at(20 * 60), "status", "503"),
        (timestamp_at(50 * 60), "client", "203.0.113"),
        (timestamp_at(70 * 60), "url", "/admin"),
        (timestamp_at(90 * 60), "size", "1+"),
    ]


@pytest.mark.usefixtures("spread_out")
def test_template_mining_recovers_original_url_templates(spark):
    rng = random.Random(15)

    def make_word() -> str:
        return "".join(rng.sample("abcdefghijklmnop", 8))

    urls_by_template = {
        "/item/{number}": [f"/item/{number}?from=list" for number in range(50)],
        "/blog/{slug}": [f"/blog/{make_word()}-{make_word()}" for _ in range(40)],
        "/blog/archive": ["/blog/archive"] * 90,
        "/reset/{token}": [f"/reset/{make_word()}{number}" for number in range(10)],
        "/img/{number}.jpg": [f"/img/{number}.jpg" for number in range(9)],
        "/user/{slug}/order/{number}": [
            f"/user/{make_word()}/order/{number}" for number in range(35)
        ],
        "/api/v2/cart": ["/api/v2/cart"] * 3,
        "/": ["/"],
        "": ["?q=1"],
    }
    entries = [
        (0, make_log_line(url=url, status=500 if "blog" in url else 200))
        for urls in urls_by_template.values()
        for url in urls
    ]
    templates_df = templates.mine_templates(make_requests_df(spark, entries)).select(
        "template", "paths", "total", "error_rate"
    )
    assert_same_rows(
        templates_df,
        [
            (name, len(set(urls)), len(urls), float("blog" in name))
            for name, urls in urls_by_template.items()
        ],
    )
