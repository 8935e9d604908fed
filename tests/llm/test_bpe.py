"""Test the backtracking BPE encoder against a merge-by-rank reference, and decoding back to bytes."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.bpe import Vocabulary, decode_token_ids, encode
from faultline.llm.pieces import SPLIT_PATTERN, character_classes, pretokenize
from faultline.llm.texts import TextBatch
from tests.builders import make_df
from tests.compare import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
CHARACTER_CLASSES = character_classes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def assert_matches_reference_tokenizer(spark, docs, vocabulary, ranks=None):
    reference_tokenizer = plain.build_reference_tokenizer(ranks)
    encoded_df = encode(documents(spark, docs), vocabulary).select(
        "doc_id", "token_ids", decode_token_ids("token_ids", vocabulary)
    )
    assert_same_rows(
        encoded_df,
        [
            (
                doc_id,
                reference_tokenizer.encode_ordinary(text or ""),
                (text or "").encode(),
            )
            for doc_id, text in docs
        ],
    )


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.text("  \n\u2003'''srellvdé1!😀", max_size=12), max_size=4))
def test_pretokenize_matches_split_pattern(strings):
    batch = TextBatch.of(pa.array(strings, pa.string()))
    pieces = pretokenize(batch, CHARACTER_CLASSES)
    expected = [regex.findall(SPLIT_PATTERN, text) for text in strings]
    assert batch.spell(pieces).to_pylist() == [
        piece.encode() for text_pieces in expected for piece in text_pieces
    ]
    assert pieces.counts.tolist() == list(map(len, expected))


def test_handles_edge_case_rows(spark, vocabulary):
    assert_matches_reference_tokenizer(spark, EDGE_CASE_DOCUMENTS, vocabulary)
    assert_matches_reference_tokenizer(spark, [], vocabulary)


def test_encodes_concatenated_tokens_and_mixed_unicode(spark, vocabulary):
    rng = random.Random(0)
    tokens = [
        token.decode(errors="ignore").strip()
        for token in vocabulary.spellings.to_pylist()
    ]
    characters = [
        *map(chr, range(0x250)),
        *map(chr, range(0x2000, 0x2070)),
        *"  \n's'LL中文かな한😀　﻿",
    ]
    docs = [
        (n, "".join(rng.choices(tokens if n % 2 else characters, k=40)))
        for n in range(2_000)
    ]
    assert_matches_reference_tokenizer(spark, docs, vocabulary)


@pytest.mark.parametrize("seed", range(3))
def test_resolves_overlapping_merges_in_small_alphabets(spark, seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    for _ in range(60):
        reference_tokenizer = plain.build_reference_tokenizer(ranks)
        token_ids = reference_tokenizer.encode_ordinary(
            "".join(rng.choices("aab", k=40))
        )
        ranks.setdefault(reference_tokenizer.decode_bytes(token_ids[:2]), len(ranks))
    docs = [(n, "".join(rng.choices("aab", k=n % 60))) for n in range(1_500)]
    assert_matches_reference_tokenizer(spark, docs, Vocabulary(ranks), ranks)


def test_token_unreachable_by_merges_only_matches_whole_piece(spark):
    ranks = BYTE_RANKS | {b"xyz": 256}
    assert_matches_reference_tokenizer(
        spark, [(1, "xyz"), (2, "xyzx")], Vocabulary(ranks), ranks
    )


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="merge order"):
        Vocabulary(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_invalid_token_ids_decode_to_null(spark):
    token_ids_df = make_df(
        spark,
        enumerate([[104, 105], [], None, [104, None], [256], [-1]]),
        "n int, ids array<int>",
    )
    result = rows(
        token_ids_df.select("n", decode_token_ids("ids", Vocabulary(BYTE_RANKS)))
    )
    assert result == list(enumerate([b"hi", b"", None, None, None, None]))
