"""Quality filtering using count-based heuristics and a likelihood ratio against trusted text.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted text and one on the raw
corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document's
score is its log-likelihood ratio per n-gram: about 0 or higher if it resembles the trusted text, and
strongly negative if its n-grams occur only in the raw corpus.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    factorize,
    sorted_distinct,
    segment_sums,
)
from faultline.llm.frames import (
    Columns,
    chunk_text_rows,
    valid_utf8_text,
    with_computed_columns,
)
from faultline.llm.texts import LINES, TERMS_AND_MARKS, WORDS, TextBatch, TokenSpans

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL_LOOKUP = bytes(byte in b"#*$%&|<>" for byte in range(256))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.3,
    n_buckets: int = 2**16,
    smoothing: float = 2.0,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each ``text``. All rows of both DataFrames are counted.

    Adds these columns, replacing any with the same names:

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``#*$%&|<>`` symbols.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice in the text.
    - ``base_failed``: there are fewer than 50 words, or more than half of them repeat.
    - ``log_ratio``: log-likelihood ratio of the ``trusted`` model to the ``docs`` model, in nats per n-gram.
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``threshold``.

    A null text is treated as empty: all its metrics are 0 and it fails. Duplicate rows are each counted
    and get the same result. Without trusted text every ratio is 0. Empty input gives empty output.
    """
    weights = compute_log_ratios(
        count_ngrams(trusted, n_buckets), count_ngrams(docs, n_buckets), smoothing
    )
    scored = with_computed_columns(
        docs, valid_utf8_text(), partial(_compute_metrics, weights), _METRICS_SCHEMA
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    )


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches):
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for rows in chunk_text_rows(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(TextBatch.of(batch["text"][rows]), n_buckets)[0],
                    minlength=n_buckets,
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def compute_log_ratios(
    trusted_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each bucket.

    The raw counts are scaled to the trusted total before ``smoothing`` is added to both. A bucket with
    few observations therefore has a weight near 0, regardless of the sizes of the two corpora.
    """
    scaled_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(trusted_counts + smoothing) - np.log(scaled_counts + smoothing)


def _hash_ngrams(texts: TextBatch, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash bucket and text index. Case-sensitive; a run of punctuation is one token."""
    tokens = texts.split(TERMS_AND_MARKS)
    unigrams = texts.hash(tokens)
    text_indices = tokens.owners
    same_text = text_indices[1:] == text_indices[:-1]
    hashes = np.concatenate(
        [unigrams, mix64(unigrams[:-1] * GOLDEN_GAMMA + unigrams[1:])[same_text]]
    )
    return (hashes >> 32).view(np.int64) * n_buckets >> 32, np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )


def _compute_metrics(weights: np.ndarray, column: pa.Array) -> Columns:
    texts = TextBatch.of(column)
    words = texts.split(WORDS)
    buckets, text_indices = _hash_ngrams(texts, len(weights))
    ngram_counts = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.bounds)
        - texts.count(texts.continues_character()),
        "n_symbols": texts.count(texts.classify(_SYMBOL_LOOKUP) > 0),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
        "log_ratio": np.bincount(text_indices, weights[buckets], len(texts))
        / np.maximum(ngram_counts, 1),
    }


def _count_duplicate_lines(texts: TextBatch, words: TokenSpans) -> np.ndarray:
    lines = texts.split(LINES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_keys = (lines.owners << 32 | factorize(texts.spell(lines)))[has_word]
    total, distinct = (
        np.bincount(keys >> 32, minlength=len(texts))
        for keys in (line_keys, sorted_distinct(line_keys))
    )
    return total - distinct


def _count_repeated_words(texts: TextBatch, words: TokenSpans) -> np.ndarray:
    word_ids = factorize(texts.spell(words))
    text_indices = words.owners
    vocab_size = word_ids.max(initial=0) + 1
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    bigram_ids = factorize(
        (text_indices[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigram_ids = factorize(bigram_ids * vocab_size + word_ids[starts + 2])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeat_starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[is_covered], minlength=len(texts))
