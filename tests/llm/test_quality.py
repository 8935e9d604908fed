"""Tests for count-based quality rules against a pure-Python reference, and the likelihood ratio on held-out text."""

import random

import numpy as np

from faultline.llm.quality import count_ngrams, score_quality, compute_log_ratios
from tests.compare import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é", "#", "a b", " ", " ", "\n", "\r\n", "\v"]
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(fragments, k=n % 70))) for n in range(500)
    ]
    scored_df = score_quality(documents(spark, docs), documents(spark, []))
    expected = [
        (doc_id, *plain.compute_quality_counts(text), 0.0) for doc_id, text in docs
    ]
    assert_same_rows(scored_df.select("doc_id", *COUNT_COLUMNS, "log_ratio"), expected)


def test_base_rules_at_boundary_values(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *["again"] * num_repeated])

    docs_df = documents(
        spark,
        [
            (1, make_text(49, 0)),
            (2, make_text(50, 0)),
            (3, make_text(30, 30)),
            (4, make_text(30, 31)),
        ],
    )
    scored_df = score_quality(docs_df, docs_df).select("doc_id", "base_failed", "kept")
    assert rows(scored_df) == [
        (1, True, False),
        (2, False, True),
        (3, False, True),
        (4, True, False),
    ]


def test_drops_corrupted_text_and_keeps_unseen_clean_text_of_any_length(spark):
    clean_docs = [
        (seed, generate_text(seed, 60 + seed % 7 * 300)) for seed in range(120)
    ]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_docs = [
        (200 + seed, generate_text(200 + seed, 80).replace(" ", separator))
        for seed, separator in enumerate([" | ", "$$$ "] * 8)
    ]
    scored_df = score_quality(
        documents(spark, clean_docs + corrupted_docs), documents(spark, clean_docs[:40])
    )
    assert scored_df.filter("base_failed").isEmpty()
    assert rows(scored_df.filter("kept").select("doc_id")) == [
        (doc_id,) for doc_id, _ in clean_docs
    ]


def test_counts_unigrams_and_bigrams_within_document_boundaries(spark):
    assert (
        count_ngrams(
            documents(spark, [(1, "one two, three"), (2, "four"), (3, None)]), 64
        ).sum()
        == 4 + 3 + 1
    )


def test_log_ratios_use_relative_frequencies():
    ratios = compute_log_ratios(
        np.array([300, 100, 0]), np.array([3_000, 3_000, 0]), smoothing=1e-9
    )
    assert np.allclose(ratios, np.log([1.5, 0.5, 1]))


def test_handles_empty_input(spark):
    assert score_quality(documents(spark, []), documents(spark, [])).isEmpty()
