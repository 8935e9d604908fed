"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive windows, as in Kocmi and Bojar, "LanideNN" (2017), so that one long
text parallelizes as well as many short ones. The network predicts language probabilities for every byte,
which are averaged to score the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrays import lengths_to_parent_indices, ranges
from faultline.llm.frames import (
    Columns,
    broadcast_if_small,
    valid_utf8_text,
    with_computed_columns,
)
from faultline.llm.gru import PADDING, BidirectionalGRU
from faultline.llm.texts import TextBatch
from faultline.operators.ordered import with_rank
from faultline.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 384


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample contains one excerpt per document, from at most ``per_language`` documents per language and
    ``documents`` in total. At most ``documents * excerpt_bytes`` bytes of text are collected to the driver.
    """

    per_language: int = 1000
    documents: int = 50_000
    excerpt_bytes: int = 512
    units: int = 16
    steps: int = 400
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: BidirectionalGRU

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the mean per-byte probability for each text and language."""
        window_counts = -(-texts.lengths // _WINDOW_BYTES)
        text_idx = lengths_to_parent_indices(window_counts)
        starts = texts.bounds[text_idx] + ranges(0, window_counts) * _WINDOW_BYTES
        ends = texts.bounds[text_idx + 1]
        sums = np.zeros((len(texts), len(self.languages)))
        for offset in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
            batch = slice(offset, offset + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(texts, starts[batch], ends[batch])
            np.add.at(
                sums,
                text_idx[batch],
                (self.network.label(windows) * (windows.T != PADDING)).sum(axis=1).T,
            )
        return sums / np.maximum(texts.lengths, 1)[:, None]


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using a bounded sample that depends only on row values.

    Rows with a null language or no letters are skipped, and duplicates count once. If no rows remain,
    the model has no languages.
    """
    with scratch_scope(labelled_docs.sparkSession):
        sample = _sample_training_excerpts(labelled_docs, config)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    network = BidirectionalGRU.random(config.units, len(languages), rng)
    if len(languages) > 1:
        batches = _iter_training_batches(
            TextBatch.of(sample["excerpt"]), labels, config.batch, rng
        )
        network.fit(
            batches, np.linspace(config.learning_rate, 0, config.steps, endpoint=False)
        )
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Only ``text`` is read, existing output columns are replaced,
    and empty input returns an empty DataFrame. Does not shuffle.
    """
    return with_computed_columns(
        docs,
        valid_utf8_text(),
        partial(_predict, model),
        "lang_pred string, score double",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose text scores at least ``min_score`` for one of the model's languages."""
    scored = identify_language(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")


def _sample_training_excerpts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample excerpts from the texts with the lowest hashes in each language.

    A prefilter limits the shuffle to about twice the per-language sample size.
    """
    docs = labelled_docs.select(F.col("lang").cast("string"), valid_utf8_text())
    docs = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).withColumn("draw", F.xxhash64("text"))
    lang_counts = materialize(
        docs.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    docs = docs.join(broadcast_if_small(lang_counts), "lang").filter(
        expected_rank <= 2 * config.per_language + 20
    )

    num_offsets = F.greatest(
        F.octet_length("text") - config.excerpt_bytes + 1, F.lit(1)
    )
    excerpt = F.substring(
        F.col("text").cast("binary"),
        F.pmod("draw", num_offsets).cast("int") + 1,
        config.excerpt_bytes,
    )
    excerpts = docs.select("lang", "draw", excerpt.alias("excerpt")).distinct()
    sampled = with_rank(materialize(excerpts), ["lang"], ["draw"], "rank").filter(
        F.col("rank") <= config.per_language
    )
    return sampled.orderBy("rank", "lang").limit(config.documents).toArrow()


def _iter_training_batches(
    excerpts: TextBatch, labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random ``(windows, labels)`` batches indefinitely, truncating some windows to mimic the end of a text."""
    while True:
        indices = rng.integers(len(excerpts), size=batch_size)
        lengths = np.minimum(
            rng.integers(4, 4 * _WINDOW_BYTES, batch_size),
            np.minimum(excerpts.lengths[indices], _WINDOW_BYTES),
        )
        starts = rng.integers(
            excerpts.bounds[indices],
            excerpts.bounds[indices + 1] - lengths,
            endpoint=True,
        )
        yield _extract_windows(excerpts, starts, starts + lengths), labels[indices]


def _extract_windows(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(_WINDOW_BYTES)
    return np.where(
        positions < ends[:, None],
        texts.data.take(positions, mode="clip"),
        np.int16(PADDING),
    )


def _predict(model: LanguageModel, column: pa.Array) -> Columns:
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * len(column),
            "score": np.zeros(len(column)),
        }
    has_letter = pc.match_substring_regex(column, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    probabilities = model.probabilities(TextBatch.of(column))
    predictions = np.array(model.languages, object)[probabilities.argmax(axis=1)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": np.where(has_letter, probabilities.max(axis=1).clip(0, 1), 0),
    }
