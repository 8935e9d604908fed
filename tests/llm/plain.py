"""Naive reference implementations that compute the expected output of the corpus operators."""

import base64
import os
import re
from collections import Counter
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from faultline.llm.bpe import DEFAULT_RANK_FILE
from faultline.llm.pieces import SPLIT_PATTERN

Documents = list[tuple[int | None, str | None]]

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in candidate if char.isdigit()]
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            luhn_terms = [
                digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))
            ]
            return (
                14 <= len(digits) <= 19
                and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
            )
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], list(PII_PATTERNS).index(span[0])))


def without_repeats(
    docs: Documents, window_size: int = 50
) -> list[tuple[int | None, tuple, bytes]]:
    """Deduplicate substrings across documents, returning each one's id, removed byte ranges and remaining bytes."""
    ranked_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_ranks = {}
    for _, rank, data in sorted(ranked_docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window_size + 1):
            min_ranks.setdefault(data[start : start + window_size], rank)

    results = []
    for doc_id, rank, data in ranked_docs:
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if min_ranks[data[start : start + window_size]] < rank:
                duplicate_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in runs), remaining_bytes)
        )
    return results


def get_shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], threshold_percent: int = 75
) -> list[tuple[int, int]]:
    """Return the index pairs of overlapping sets whose Jaccard similarity meets the threshold."""
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and 100 * overlap >= threshold_percent * (len(sets[i]) + len(sets[j]) - overlap)
    ]


def find_connected_components(
    docs: Documents, shingle_size: int = 5, threshold_percent: int = 75
) -> list[tuple[int | None, int, int | None]]:
    """Return each document's id, its shingle count and the smallest id in its connected component."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in find_similar_pairs(shingle_sets, threshold_percent):
        if (old_label := labels[i]) != (new_label := labels[j]):
            labels = [new_label if label == old_label else label for label in labels]
    min_ids = {}
    for doc_id, label in sorted(
        (doc[0], label) for doc, label in zip(docs, labels) if doc[0] is not None
    ):
        min_ids.setdefault(label, doc_id)
    return [
        (doc_id, len(shingles), min_ids.get(label))
        for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels)
    ]


def build_reference_tokenizer(
    ranks: dict[bytes, int] | None = None,
) -> tiktoken.Encoding:
    """Build an independent tiktoken BPE encoder that merges pairs by rank."""
    if ranks is None:
        lines = (
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compute_mix_targets(
    sizes: dict[str | None, int], weight_cycle: tuple = (5, 2, 1), max_epochs: int = 3
) -> dict[str | None, float]:
    """Allocate the total word budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)]
        for i, source in enumerate(sorted_sources)
    }
    targets, budget = {}, sum(sizes.values())
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > max_epochs * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets
