"""Build each document's set of word shingles, ordered by ascending document frequency."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from faultline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    ranges,
    sorted_distinct,
)
from faultline.llm.blocks import Block, BlockedCorpus, read_responses
from faultline.llm.frames import Columns
from faultline.llm.texts import WORDS, TextBatch

_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary, shared array<long>, typicality double"


def build_shingle_sets(
    docs: DataFrame, words: int, percent: int, block_bytes: int, fan_out: int
) -> DataFrame:
    """Return the size (``n_shingles``) and 128-bit ``digest`` of each row's set of hashed shingles.

    Shingles unique to one row cannot contribute to an intersection. ``shared`` lists the others, rarest
    first, in a globally consistent order. It is null if they make up less than ``percent`` of the set,
    since no other row can then reach that similarity. ``typicality`` increases with shingle frequency.
    """
    blocks = BlockedCorpus.of(docs, block_bytes, fan_out)
    frequencies = blocks.census(partial(_count_documents, words), _quantize_counts)
    return blocks.receive(
        frequencies, partial(_summarize_shingle_sets, words, percent), _SCHEMA
    )


def _hash_shingles(texts: TextBatch, words: int) -> list[np.ndarray]:
    texts = texts.lower()
    tokens = texts.split(WORDS)
    # Zero-pad each text so shingles never cross text boundaries and a short text still yields one shingle.
    offsets = lengths_to_offsets(tokens.counts + words)
    padded = np.zeros(offsets[-1] + words, np.uint64)
    padded[ranges(offsets[:-1], tokens.counts)] = texts.hash(tokens)
    hashes = padded[:-words]
    for shift in range(1, words):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift - words]
    hashes = mix64(hashes)
    counts = np.maximum(tokens.counts - words + 1, np.minimum(tokens.counts, 1))
    return [
        sorted_distinct(hashes[offset : offset + count])
        for offset, count in zip(offsets, counts)
    ]


def _count_documents(words: int, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    shingles, counts = np.unique(
        np.concatenate(_hash_shingles(texts, words)), return_counts=True
    )
    return shingles, np.minimum(counts, np.iinfo(np.uint16).max)


def _quantize_counts(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum document counts per shingle and quantize them to one byte on a log scale. Only a count of 1 maps to 0."""
    return np.ceil(6 * np.log2(np.bincount(shingles, counts))).clip(0, 255)


def _summarize_shingle_sets(
    words: int, percent: int, block: Block, answers: pa.Table
) -> Columns:
    shingle_sets = _hash_shingles(block.texts, words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    log_freqs_by_doc = np.split(
        read_responses(answers)[inverse], lengths_to_offsets(sizes)[1:-1]
    )

    def sort_shared_shingles(
        shingles: np.ndarray, log_freqs: np.ndarray
    ) -> np.ndarray | None:
        n_shared = np.count_nonzero(log_freqs)
        if n_shared == 0 or 100 * n_shared < percent * len(shingles):
            return None
        return shingles[np.argsort(log_freqs, kind="stable")[-n_shared:]].view(np.int64)

    return {
        **block.keys,
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "shared": list(map(sort_shared_shingles, shingle_sets, log_freqs_by_doc)),
        "typicality": np.array([log_freqs.sum() for log_freqs in log_freqs_by_doc])
        / np.maximum(sizes, 1),
    }
