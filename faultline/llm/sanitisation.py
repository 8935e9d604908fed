"""Redact personal data (PII) and the terms from which it could be inferred.

Masking an address is not enough if a rare word next to it allows re-identification. Following
Sánchez and Batet, "C-sanitized" (2016), the risk that a term discloses a protected entity is their
pointwise mutual information (PMI), estimated from the corpus itself. The *disclosure* score is the PMI
divided by the entity's information content, so 1 means the term never occurs without the entity. A term
that reaches the threshold is generalised to its stem (a short prefix), or removed if the stem does too.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrays import lengths_to_offsets, mix64, find_runs, sorted_distinct
from faultline.llm.frames import (
    Columns,
    document_id,
    map_chunks,
    chunk_text_rows,
    stepwise,
    text_hash,
    valid_utf8_text,
    join_document_results,
)
from faultline.llm.personal_data import Mention, normalise_mention, find_mentions
from faultline.llm.texts import TERMS, TextBatch, TokenSpans
from faultline.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"
STEM_LETTERS = 3

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_CANDIDATE_TERMS_SCHEMA = "array<struct<term: long, start: long, end: long>>"
_FORMS_SCHEMA = "array<struct<form: long, stem: long, is_masked: boolean>>"
_MAX_FILTER_WORDS = 2**22
_MAX_COUNTED_FORMS = 2**19


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term counts as disclosing.

    A term and an entity co-occur if they appear in the same document, at any distance. There is no
    minimum support: a term unique to one document re-identifies that document's entities.
    ``more_kinds`` maps additional entity kinds to regular expressions whose matches are also protected.
    """

    max_disclosure: float = 0.99
    more_kinds: Mapping[str, str] = field(default_factory=dict)


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add each text's redacted ``spans``, as (kind, start, end) in code points, and the ``sanitised`` text.

    Spans cover the ``find_mentions`` matches and any ``generalised`` or ``removed`` terms outside them,
    sorted by start. Null text is treated as empty and yields no spans and an empty string. Duplicate rows
    count as separate documents and get the same result. Existing columns are preserved unless they share
    a name with an output column, and empty input returns no rows.
    """
    annotated = join_document_results(docs, _find_spans(docs, policy))
    annotated = annotated.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )
    return annotated.withColumn(
        "sanitised", F.arrow_udf(_redact_texts, "string")(valid_utf8_text(), "spans")
    )


def find_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the hash of each disclosing ``term``, its maximum ``disclosure``, and the ``kind`` of its spans.

    A *form* is either a term or a stem. Forms, entities and their pairs are all counted by document
    frequency. Terms that only occur inside mentions are already masked and are excluded. All join inputs
    are materialized, so adaptive query execution can split partitions skewed by a frequent form or entity.
    """
    texts = docs.select(valid_utf8_text())
    extracted = map_chunks(
        texts,
        partial(_extract_entities_and_forms, policy),
        f"entities array<long>, forms {_FORMS_SCHEMA}",
    )
    extracted = materialize(
        extracted.withColumn("document", F.monotonically_increasing_id())
    )
    entities = materialize(_count_entity_documents(extracted))
    forms = materialize(_get_form_document_counts(extracted, texts))

    # Smooth with one extra entity-free document, so an entity found in every document has information content above 0.
    information_content = F.log((docs.count() + 1) / F.col("with_entity"))

    def disclosure_score(pair_count: Column) -> Column:
        return (
            information_content + F.log(pair_count / F.col("with_form"))
        ) / information_content

    # A pair's count is at most its lower document frequency. Prune pairs whose upper bound is below the threshold.
    may_disclose = (
        disclosure_score(F.least("with_entity", "with_form")) >= policy.max_disclosure
    )
    pairs = forms.join(entities, "document").filter(may_disclose)
    counts = pairs.groupBy("entity", "with_entity", "form", "stem", "with_form").agg(
        F.count("*").alias("together")
    )
    scored = counts.select(
        "form", "stem", disclosure_score(F.col("together")).alias("disclosure")
    )
    risky = materialize(scored.filter(F.col("disclosure") >= policy.max_disclosure))

    stems = risky.filter(F.col("stem").isNull()).select(
        F.col("form").alias("stem"), F.lit(REMOVED).alias("kind")
    )
    terms = (
        risky.filter(F.col("stem").isNotNull())
        .groupBy("form", "stem")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    classified = terms.join(materialize(stems.distinct()), "stem", "left").fillna(
        {"kind": GENERALISED}
    )
    return classified.select(F.col("form").alias("term"), "disclosure", "kind")


def _count_entity_documents(extracted: DataFrame) -> DataFrame:
    """Return (``document``, ``entity``) pairs with the entity's document frequency in ``with_entity``.

    Entities that occur in exactly the same documents have equal scores, so only one representative is
    kept. This avoids joining every address in a long list with every term.
    """
    doc_entities = extracted.select("document", F.explode("entities").alias("entity"))
    doc_set_hash = F.bit_xor(F.xxhash64("document")).alias("whereabouts")
    counts = doc_entities.groupBy("entity").agg(
        F.count("*").alias("with_entity"), doc_set_hash
    )
    representatives = counts.groupBy("with_entity", "whereabouts").agg(
        F.min("entity").alias("entity")
    )
    return doc_entities.join(materialize(representatives.drop("whereabouts")), "entity")


def _get_form_document_counts(extracted: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (``document``, ``form``) pairs with ``stem`` (terms only) and corpus document frequency ``with_form``."""
    doc_forms = extracted.select("document", F.inline("forms"))
    candidates = materialize(
        doc_forms.groupBy("form").agg(F.count_if("is_masked").alias("masked"))
    )
    partial_counts = texts.mapInArrow(
        partial(_count_forms, _build_bloom_filter(candidates, "form")),
        "form long, documents long",
    )
    counts = materialize(
        partial_counts.groupBy("form").agg(F.sum("documents").alias("with_form"))
    )
    unmasked = counts.join(candidates, "form").filter(
        F.col("with_form") > F.col("masked")
    )
    return doc_forms.drop("is_masked").join(
        materialize(unmasked.drop("masked")), "form"
    )


@stepwise
def _find_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the spans of rows that need redaction. Only candidate positions are shuffled, not the texts."""
    disclosing = materialize(find_disclosing_terms(docs, policy))
    rows = docs.select(document_id(), text_hash(), valid_utf8_text())
    schema = f"doc_id long, text_hash long, mentions {_SPANS_SCHEMA}, suspects {_CANDIDATE_TERMS_SCHEMA}"
    annotated = map_chunks(
        rows,
        partial(
            _find_mentions_and_suspects, policy, _build_bloom_filter(disclosing, "term")
        ),
        schema,
    )
    annotated = materialize(
        annotated.filter(F.size("mentions") + F.size("suspects") > 0)
    )

    key = ["doc_id", "text_hash"]
    mentions = annotated.select(
        *key, F.posexplode("mentions").alias("place", "span")
    ).select(*key, "place", "span.*")
    terms = (
        annotated.select(*key, F.inline("suspects"))
        .join(disclosing, "term")
        .withColumn("place", F.lit(0))
    )
    spans = mentions.union(terms.select(mentions.columns))
    # Each collected set holds the spans of a single text, so it is bounded by that text's size.
    sorted_spans = F.array_sort(
        F.collect_set(F.struct("start", "place", "kind", "end"))
    )
    output_spans = F.transform(
        sorted_spans, lambda span: F.struct(span.kind, span.start, span.end)
    ).cast(_SPANS_SCHEMA)
    return spans.groupBy(*key).agg(output_spans.alias("spans"))


def _build_bloom_filter(hashes: DataFrame, column: str) -> Broadcast:
    """Broadcast a single-hash Bloom filter of at most 32 MiB to drop most terms before the shuffle and exact join."""
    n_words = min(1 << hashes.count().bit_length() + 2, _MAX_FILTER_WORDS)
    word = F.shiftright(column, 6).bitwiseAND(n_words - 1).alias("word")
    nonzero = (
        hashes.groupBy(word)
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int({column} & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero["word"].to_numpy()] = nonzero["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    return np.flatnonzero(bitset[hashes >> 6 & len(bitset) - 1] >> (hashes & 63) & 1)


class _Terms:
    """The alphanumeric tokens in a batch of texts, lowercased and hashed."""

    def __init__(self, column: pa.Array):
        self.texts = TextBatch.of(column).lower()
        self.tokens = self.texts.split(TERMS)
        self.hashes = self.texts.hash(self.tokens).view(np.int64)
        self._continuations = np.flatnonzero(self.texts.continues_character())

    def stems(self) -> np.ndarray:
        """Return the hash of each term's stem, remixed to differ from a whole term with the same spelling."""
        starts = self.tokens.starts
        ends = self.tokens.ends
        is_continuation = np.append(self.texts.continues_character(), False)
        stem_ends = starts
        for _ in range(STEM_LETTERS):
            stem_ends = np.minimum(stem_ends + 1, ends)
            while (splits_character := is_continuation[stem_ends]).any():
                stem_ends = stem_ends + splits_character
        return mix64(
            self.texts.hash(TokenSpans(starts, stem_ends, self.tokens.bounds))
        ).view(np.int64)

    def places(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the selected terms, as code point offsets within their texts."""
        text_starts = self.texts.bounds[
            np.searchsorted(self.tokens.bounds, indices, "right") - 1
        ]
        offsets = np.stack(
            [text_starts, self.tokens.starts[indices], self.tokens.ends[indices]]
        )
        text_starts, starts, ends = offsets - np.searchsorted(
            self._continuations, offsets
        )
        return starts - text_starts, ends - text_starts


def _non_overlapping_mask(
    mentions: list[Mention], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the ranges that do not overlap any mention."""
    running_max_end = np.maximum.accumulate([0, *(mention.end for mention in mentions)])
    return (
        running_max_end[np.searchsorted([mention.start for mention in mentions], ends)]
        <= starts
    )


def _extract_entities_and_forms(
    policy: DisclosurePolicy, batch: pa.RecordBatch
) -> Columns:
    """Return the distinct entities and forms of each document with at least one mention."""
    entities, forms = [], []
    for text in batch["text"].to_pylist():
        if mentions := find_mentions(text, policy.more_kinds):
            names = {normalise_mention(text, mention) for mention in mentions}
            entities.append(
                [xxhash.xxh3_64_intdigest(name.encode()) >> 1 for name in names]
            )
            forms.append(_distinct_forms(text, mentions))
    if forms:
        forms = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, forms))), pa.concat_arrays(forms)
        )
    return {"entities": entities, "forms": forms}


def _distinct_forms(text: str, mentions: list[Mention]) -> pa.StructArray:
    """Return each distinct term with its stem, and each stem. ``is_masked`` flags forms found only in mentions."""
    terms = _Terms(pa.array([text]))
    stems = terms.stems()
    is_unmasked = _non_overlapping_mask(mentions, *terms.places(np.arange(len(stems))))
    forms, first_indices, inverse = np.unique(
        np.append(terms.hashes, stems), return_index=True, return_inverse=True
    )
    is_masked = np.bincount(inverse[np.tile(is_unmasked, 2)], minlength=len(forms)) == 0
    form_stems = pa.array(
        np.tile(stems, 2)[first_indices], mask=first_indices >= len(stems)
    )
    return pa.StructArray.from_arrays(
        [forms, form_stems, is_masked], ["form", "stem", "is_masked"]
    )


def _count_forms(
    wanted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's document counts for forms in the ``wanted`` Bloom filter, flushing when the buffer grows large."""
    buffer: list[pa.Table] = []
    for batch in batches:
        buffer += (
            _count_forms_in_batch(batch["text"][rows], wanted.value)
            for rows in chunk_text_rows(batch["text"])
        )
        totals = (
            pa.concat_tables(buffer)
            .group_by("form", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        buffer = [totals.rename_columns({"documents_sum": "documents"})]
        if len(totals) > _MAX_COUNTED_FORMS:
            yield from buffer.pop().to_batches()
    for table in buffer:
        yield from table.to_batches()


def _count_forms_in_batch(texts: pa.Array, wanted: np.ndarray) -> pa.Table:
    terms = _Terms(texts)
    forms = np.concatenate([terms.hashes, terms.stems()])
    text_indices = np.tile(terms.tokens.owners, 2)
    matches = _probe_bloom_filter(forms, wanted)
    encoded = pa.array(forms[matches]).dictionary_encode()
    form_doc_pairs = sorted_distinct(
        encoded.indices.to_numpy().astype(np.int64) << 32 | text_indices[matches]
    )
    return pa.table(
        {"form": encoded.dictionary, "documents": find_runs(form_doc_pairs >> 32)[1]}
    )


def _find_mentions_and_suspects(
    policy: DisclosurePolicy, suspect: Broadcast, batch: pa.RecordBatch
) -> Columns:
    terms = _Terms(batch["text"])
    matches = _probe_bloom_filter(terms.hashes, suspect.value)
    starts, ends = terms.places(matches)
    offsets = np.searchsorted(matches, terms.tokens.bounds)
    mentions = [
        find_mentions(text, policy.more_kinds) for text in batch["text"].to_pylist()
    ]
    is_unmasked = np.ones(len(matches), bool)
    for doc_mentions, lo, hi in zip(mentions, offsets, offsets[1:]):
        if doc_mentions:
            is_unmasked[lo:hi] = _non_overlapping_mask(
                doc_mentions, starts[lo:hi], ends[lo:hi]
            )
    matches = matches[is_unmasked]
    starts = starts[is_unmasked]
    ends = ends[is_unmasked]
    candidates = pa.StructArray.from_arrays(
        [terms.hashes[matches], starts, ends], ["term", "start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "mentions": mentions,
        "suspects": pa.ListArray.from_arrays(
            np.searchsorted(matches, terms.tokens.bounds), candidates
        ),
    }


def _redact_text(text: str, spans: list[dict]) -> str:
    """Replace each span with ``[KIND]``, or with ``stem*`` if it is generalised. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end in map(dict.values, spans):
        if start >= cursor:
            stem = text[start : min(start + STEM_LETTERS, end)]
            parts += [
                text[cursor:start],
                f"{stem}*" if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
    )
