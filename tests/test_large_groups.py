"""Test skew-resistant operators against plain Python reference results on data with a hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from faultline.analyses.overlap import find_co_alerting_urls
from faultline.operators.bloom import BloomFilter
from faultline.operators.components import with_components
from faultline.operators.documents import with_effective_version
from faultline.operators.grouping import merge_spans, with_group_totals
from faultline.operators.ordered import with_running_sums, top_per_group, with_previous
from faultline.sources.catalog import SCHEMAS
from tests.builders import timestamp_at, make_df
from tests.compare import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("spread_out")

SCHEMA = "key string, place int, value bigint"
KEYS = ["hot"] * 20 + ["", "a", "b", "z"]


def make_skewed_rows(null_share: float) -> list[tuple]:
    rng = random.Random(9)
    return [
        (
            rng.choice(KEYS),
            position,
            None if rng.random() < null_share else rng.randrange(9),
        )
        for position in range(600)
    ]


def test_running_sums(spark):
    data = make_skewed_rows(null_share=0.2)

    def sum_for_key(key, before=len(data)):
        return sum(value or 0 for row_key, _, value in data[:before] if row_key == key)

    result_df = with_running_sums(
        make_df(spark, data[::-1], SCHEMA), ["key"], ["place"], ["value"]
    )
    expected = [
        (key, position, value, sum_for_key(key, position), sum_for_key(key))
        for key, position, value in data
    ]
    assert_same_rows(
        result_df.select("key", "place", "value", "value_before", "value_in_group"),
        expected,
    )


def test_with_previous_carries_values_across_all_null_partitions(spark):
    data = make_skewed_rows(null_share=0.99)
    last_non_null, expected = {}, []
    for key, position, value in reversed(data):
        expected.append((key, position, value, last_non_null.get(key)))
        last_non_null[key] = last_non_null.get(key) if value is None else value
    result_df = with_previous(
        make_df(spark, data, SCHEMA), ["key"], [F.desc("place")], F.col("value"), "next"
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("few_versions", [0, 200], ids=["sorted", "broadcast"])
def test_effective_version_lookup(spark, few_versions):
    body_template = '{"global": 1, "ip": %s, "url": 1}'
    updates = [
        (5, 10, body_template % 0.5),
        (2, 20, None),
        (3, 20, body_template % 0.25),
        (4, 30, "{"),
        (1, 40, None),
    ]
    versions = [
        (version_id, timestamp_at(second), text) for version_id, second, text in updates
    ]
    expected = {
        9: (None, None),
        10: (5, 0.5),
        19: (5, 0.5),
        20: (3, 0.25),
        35: (3, 0.25),
        99: (1, 0.3),
    }
    checks = [
        ("ip", str(entity), timestamp_at(second))
        for second in expected
        for entity in range(30)
    ]
    result_df = with_effective_version(
        make_df(spark, checks, "dimension string, entity string, time timestamp"),
        F.col("time"),
        "entity",
        make_df(spark, versions, SCHEMAS["threshold_files"]),
        few_versions,
    )
    assert_same_rows(
        result_df,
        [(*check, *expected[(check[2] - timestamp_at(0)).seconds]) for check in checks],
    )


def test_group_totals(spark):
    data = make_skewed_rows(null_share=0)
    aggregations = {"sum": (F.sum, "value"), "first": (F.min, "place")}
    expected = [
        (
            *row,
            sum(other[2] for other in data if other[0] == row[0]),
            next(o[1] for o in data if o[0] == row[0]),
        )
        for row in data
    ]
    assert_same_rows(
        with_group_totals(make_df(spark, data, SCHEMA), ["key"], "place", aggregations),
        expected,
    )


@pytest.mark.parametrize(
    ("words", "most_matches"), [(1, 1_200), (8, 700), (2**20, 200)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_matches
):
    hash_col = F.xxhash64("id")
    matches = rows(
        BloomFilter(spark.range(200), hash_col, words).matches(
            spark.range(1_200), hash_col
        )
    )
    assert matches[:200] == list(zip(range(200)))
    assert len(matches) <= most_matches


def test_top_per_group_ranks_across_partitions_for_large_limit(spark):
    top_df = top_per_group(
        spark.range(3_000).withColumn("key", F.lit(0)), ["key"], [F.desc("id")], 1_001
    )
    assert rows(top_df.select("rank", "id")) == [
        (rank, 3_000 - rank) for rank in range(1, 1_002)
    ]


def test_merges_spans_within_max_gap(spark):
    rng = random.Random(10)
    starts = [rng.randrange(-1_500, 1_500) for _ in range(400)]
    spans = sorted(
        (rng.choice("aaab"), start, start + rng.choice([0, 0, 0, 40]), 1)
        for start in starts
    )
    expected = []
    for key, start, end, count in spans:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 10:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))
    spans_df = make_df(
        spark, spans, "key string, start bigint, `end` bigint, count bigint"
    )
    assert_same_rows(merge_spans(spans_df, ["key"], 10, {"count": F.sum}), expected)


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(11).sample(range(150), 150)
    star = list(range(150, 200))
    isolated = [200]
    edges_df = make_df(
        spark,
        [*pairwise(chain), *((star[-1], leaf) for leaf in star[:-1])],
        "a bigint, b bigint",
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        with_components(spark.range(201).toDF("node"), edges_df)
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [sorted(chain), star, isolated]


def test_co_alerting_urls_with_large_batches_split_into_tiles(spark):
    rng = random.Random(12)
    urls = [f"/{i:02d}" for i in range(40)]
    batches = [
        urls,
        urls,
        *(rng.sample(urls, rng.choice([1, 2, 5, 12])) for _ in range(25)),
    ]
    counts = Counter(url for batch in batches for url in batch)
    pair_counts = Counter(
        pair for batch in batches for pair in combinations(sorted(batch), 2)
    )
    expected = [
        (a, b, n, counts[a], counts[b], n / (counts[a] + counts[b] - n))
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    alerts = [
        (batch_id, "URL_ERROR_RATE", url)
        for batch_id, batch in enumerate(batches)
        for url in batch
    ]
    alerts_df = make_df(
        spark, alerts, "batch_id bigint, alert_type string, entity string"
    )
    assert_same_rows(find_co_alerting_urls(alerts_df, tile_size=4), expected)
