"""Tests for suffix arrays against a naive sort, and repeated-span removal against a brute-force window lookup."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.repeated_spans import remove_repeated_spans
from faultline.llm.suffix_array import build_suffix_arrays
from faultline.llm.texts import TextBatch
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.binary(max_size=20), st.text("ab", max_size=60).map(str.encode)),
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(strings):
    texts = TextBatch.of(pa.array(strings, pa.binary()))
    expected = [
        offset + start
        for string, offset in zip(strings, texts.bounds)
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]
    assert build_suffix_arrays(texts).tolist() == expected


def assert_equals_brute_force(spark, docs, window=50, **options):
    result = remove_repeated_spans(documents(spark, docs), window, **options).toArrow()
    assert_same_rows(
        result.select(["doc_id", "spans", "kept"]), plain.without_repeats(docs, window)
    )
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["kept"])
        for row in result.to_pylist()
    )


def test_removal_requires_fifty_byte_match_in_a_single_earlier_document(spark):
    passage = "".join(map(chr, range(48, 98)))
    docs = [
        (1, passage * 2),
        (2, f"({passage[:49]})"),
        (3, f"<{passage}>"),
        (4, f"{passage}|{passage}{passage}"),
        (-2, passage[:25]),
        (-1, passage[25:]),
    ]
    modified_df = (
        remove_repeated_spans(documents(spark, docs))
        .filter("n_removed > 0")
        .select("doc_id", "spans", "kept")
    )
    assert_same_rows(
        modified_df, [(3, [(1, 51)], b"<>"), (4, [(0, 50), (51, 151)], b"|")]
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(50, 2**22), (50, 3_000), (16, 20_000), (101, 20_000)]
)
def test_matches_brute_force_on_documents_with_shared_passages(
    spark, window, block_bytes
):
    rng = random.Random(window)
    passages = [
        generate_text(seed, rng.randint(3, 60), rng.choice(["north", "east"]))
        for seed in range(25)
    ]
    passages += ["ab" * 90, "a" * 200, "abc" * 40]
    docs = [
        (
            rng.randrange(90),
            replace_random_words("".join(rng.choices(passages, k=5)), seed, 2),
        )
        for seed in range(100)
    ]
    assert_equals_brute_force(spark, docs, window, block_bytes=block_bytes)


def test_handles_skew_from_boilerplate_and_exact_duplicates(spark, spread_out):
    boilerplate = generate_text(0, 12)
    duplicate_text = generate_text(1, 40)
    docs = [
        (
            n,
            (
                duplicate_text
                if n % 3 == 0
                else f"{n**3} {boilerplate} {n**5} {generate_text(n % 700, 9)}"
            ),
        )
        for n in range(3_000)
    ]
    assert_equals_brute_force(spark, docs, block_bytes=50_000)


def test_matches_brute_force_when_block_count_exceeds_fan_out(spark):
    docs = [
        (
            n,
            f"{generate_text(n % 7, 15)} {generate_text(n, 10)} {generate_text(n % 11, 15)}",
        )
        for n in range(150)
    ]
    assert_equals_brute_force(spark, docs, block_bytes=3_000, fan_out=3)


@pytest.mark.parametrize(
    "docs", [EDGE_CASE_DOCUMENTS, [(1, None)], []], ids=["odd", "only null", "no rows"]
)
def test_handles_edge_case_documents(spark, docs):
    assert_equals_brute_force(spark, docs)
