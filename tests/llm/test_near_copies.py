"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from faultline.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_copy_components,
)
from faultline.llm.token_groups import spanning_forest_edges
from tests.compare import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)

SMALL_GROUP_LIMITS = {"group_members": 4, "group_tokens": 600, "block_bytes": 20_000}


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a long edit chain, a shared passage and some exact duplicates.

    About a third of the documents are near-duplicates of a single text.
    """
    base = generate_text(0, 70)
    passage = generate_text(1, 60)
    chain = [generate_text(2, 60)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], seed))
    texts = [replace_random_words(base, 100 + seed, 1 + seed % 3) for seed in range(70)]
    texts += [f"{passage} {generate_text(200 + seed, seed % 25)}" for seed in range(50)]
    texts += [
        *chain,
        *(generate_text(300 + seed % 15, 30) for seed in range(30)),
        base,
        base.upper(),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def compute_components(spark, docs, **options):
    return near_copy_components(
        documents(spark, docs), SimilarityConfig(**options)
    ).drop("text_hash")


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    docs = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 79)),
        (3, make_numbered_words(26, 78)),
        (4, "One  two\tÉ"),
        (5, "one TWO É"),
        (6, "one two é"),
        (7, "one two"),
    ]
    expected = [
        (1, 100, 1),
        (2, 75, 1),
        (3, 74, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
    ]
    assert_same_rows(compute_components(spark, docs), expected)


@pytest.mark.parametrize(("words", "percent"), [(5, 75), (2, 90)])
def test_components_match_brute_force_when_clusters_are_split(
    spark, spread_out, words, percent
):
    docs = make_near_duplicate_corpus()
    components_df = compute_components(
        spark, docs, words=words, percent=percent, **SMALL_GROUP_LIMITS
    )
    assert_same_rows(
        components_df, plain.find_connected_components(docs, words, percent)
    )


def test_components_match_brute_force_when_block_count_exceeds_fan_out(spark):
    docs = make_near_duplicate_corpus()
    assert_same_rows(
        compute_components(spark, docs, block_bytes=5_000, fan_out=3),
        plain.find_connected_components(docs),
    )


def test_join_returns_each_similar_pair_of_distinct_shingle_sets_once(spark):
    docs = make_near_duplicate_corpus()
    shingle_sets = [plain.get_shingles(text) for _, text in docs]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected = [
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in plain.find_similar_pairs(shingle_sets)
        if (canonical_ids[left], canonical_ids[right]) == (left, right)
    ]
    joined = jaccard_join(
        documents(spark, docs), SimilarityConfig(**SMALL_GROUP_LIMITS)
    )
    assert_same_rows(joined.membership, list(enumerate(canonical_ids)))
    assert_same_rows(joined.pairs, expected)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "no rows"])
def test_handles_edge_case_documents(spark, docs):
    assert_same_rows(
        compute_components(spark, docs), plain.find_connected_components(docs)
    )


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = generate_text(0, 200)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, replace_random_words(text, 1)),
            (2, replace_random_words(text, 1)),
            (2, "other"),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, replace_random_words(text, 1)), (2, "other"), (4, None), (5, "")],
    )


def test_spanning_forest_links_each_node_to_its_component_minimum():
    left, right = spanning_forest_edges(
        np.array([9, 7, 5, 5, 20, 30]), np.array([7, 8, 8, 9, 21, 30])
    )
    assert rows(list(zip(left.tolist(), right.tolist()))) == [
        (5, 7),
        (5, 8),
        (5, 9),
        (20, 21),
    ]
