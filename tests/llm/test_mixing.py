"""Test mix targets against a reference allocation, and the mix's fair queueing guarantees."""

import random
from collections import Counter

import pytest

from faultline.llm.mixing import (
    MixConfig,
    _with_cumulative_size,
    _skip_oversized_rows,
    mix_documents,
    plan_mix,
)
from tests.compare import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents

SCHEMA_WITH_SOURCE = "doc_id long, text string, source string"
CYCLIC_MIX_CONFIG = MixConfig((5, 2, 1))
MAX_DOC_WORDS = 9


def make_skewed_sources() -> list[tuple]:
    """Build rows skewed to one source. Two sources can't fill their allocation, nor can a third after redistribution."""
    rng = random.Random(0)
    doc_counts = {"B": 10, "a": 900, "b": 45, "é": 130, "￿": 5, "😀": 80, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * rng.randint(0, MAX_DOC_WORDS), source)
        for doc_id, source in enumerate(sources)
    ]


def test_plan_meets_source_targets_and_is_deterministic(spark, spread_out):
    docs = make_skewed_sources()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(plain.split_words(text))
    targets = plain.compute_mix_targets(source_sizes)

    plan = plan_mix(
        documents(spark, docs, SCHEMA_WITH_SOURCE), CYCLIC_MIX_CONFIG
    ).toArrow()
    assert len(plan) == len(docs)
    for row in plan.to_pylist():
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 2 * MAX_DOC_WORDS
        for source, target in targets.items()
    )
    assert 0 <= source_sizes.total() - sampled_sizes.total() < MAX_DOC_WORDS
    assert_same_rows(
        plan_mix(
            documents(spark, docs[::-1], SCHEMA_WITH_SOURCE).coalesce(1),
            CYCLIC_MIX_CONFIG,
        ),
        plan,
    )


def test_mix_interleaves_sources_in_target_proportions(spark):
    docs_df = documents(
        spark, [(n, "two words", "abc"[n % 3]) for n in range(120)], SCHEMA_WITH_SOURCE
    )
    mixed_df = mix_documents(docs_df, MixConfig({"a": 3, "b": 1}))
    assert mixed_df.dtypes == docs_df.dtypes

    mixed_rows = mixed_df.select("doc_id", "source").collect()
    assert "".join(row.source for row in mixed_rows) == "aaab" * 30
    first_epoch_ids = [row.doc_id for row in mixed_rows if row.source == "a"][:40]
    assert sorted(first_epoch_ids) == list(range(0, 120, 3)) != first_epoch_ids


@pytest.mark.parametrize("source", ["a", None])
def test_skips_oversized_documents_in_favor_of_shorter_ones(spark, source):
    text_source_pairs = (
        [("word " * 500, source)] * 30
        + [("two words", source)] * 60
        + [("two words", "b")] * 440
    )
    docs_df = documents(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(text_source_pairs)],
        SCHEMA_WITH_SOURCE,
    )
    plan_df = plan_mix(docs_df, MixConfig({source: 1, "b": 1}, budget=1 / 80))
    assert_same_rows(
        plan_df.groupBy("source", "target").sum("taken"),
        [(source, 100.0, 100), ("b", 100.0, 100)],
    )


def test_refills_queue_while_shorter_documents_fit(spark):
    # Every other row exceeds the remaining budget by one word, but would have fit the previous remaining budget.
    sizes = [101, 50, 51, 25, 26, 12, 14, 6, 8, 3, 5, 4]
    queue_rows = [(i, "a", 1, i, size, 100.0) for i, size in enumerate(sizes)]
    queue_df = spark.createDataFrame(
        queue_rows,
        "row long, source string, epoch int, draw long, size long, target double",
    )
    refilled_df = _skip_oversized_rows(
        _with_cumulative_size(queue_df), CYCLIC_MIX_CONFIG.tolerance
    )
    assert rows(refilled_df.select("size_before", "size")) == [
        (0, 50),
        (50, 25),
        (75, 12),
        (87, 6),
        (93, 3),
        (96, 4),
    ]


def test_budget_exceeding_available_data_uses_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA_WITH_SOURCE)
    plan_df = plan_mix(docs_df, MixConfig((1,), budget=10, max_epochs=2))
    assert rows(plan_df.select("doc_id", "target", "taken")) == [
        (1, 4.0, 4),
        (2, 2.0, 2),
    ]


@pytest.mark.parametrize(
    "docs", [EDGE_CASE_DOCUMENTS, [(1, None)], []], ids=["odd", "no words", "no rows"]
)
def test_edge_case_rows_from_single_null_source_are_sampled_once(spark, docs):
    plan_df = plan_mix(
        documents(spark, [(*doc, None) for doc in docs], SCHEMA_WITH_SOURCE),
        CYCLIC_MIX_CONFIG,
    )
    assert_same_rows(
        plan_df.select("doc_id", "taken"),
        [(doc_id, len(plain.split_words(text))) for doc_id, text in docs],
    )
