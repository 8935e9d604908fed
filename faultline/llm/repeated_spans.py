"""Removing passages that an earlier document already has, found with suffix arrays.

One suffix array of a large corpus fits nowhere, so the work is cut by content. Each *window* of
bytes has an *anchor*, the lowest hash among its short substrings, and equal windows have equal
anchors. Neighbouring windows with one anchor make an *excerpt*.

1. A census finds the anchors that occur more than once. No other window can be a repeat.
2. Their excerpts are shuffled by anchor. The excerpts of an anchor get a suffix array, in which equal
   windows are neighbours. Only this comparison of bytes decides; hashes merely route.
3. The windows that an earlier document has go back to their block, which cuts them out.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from faultline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    factorize,
    lengths_to_parent_indices,
    iter_chunk_slices,
    ranges,
    find_runs,
    sorted_distinct,
    segment_sums,
)
from faultline.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, read_responses
from faultline.llm.frames import Columns
from faultline.llm.parcels import (
    FAN_OUT,
    PACKET_SCHEMA,
    Routes,
    records,
    exchange_packets,
    unpack,
)
from faultline.llm.suffix_array import build_suffix_arrays
from faultline.llm.texts import TextBatch

SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"

_WINDOWS_PER_EXCERPT = 32
_REPEAT_DTYPE = np.dtype([("start", np.uint32), ("windows", "<u4")])

# A common phrase appears in many contexts, so its anchor becomes a hot key with many distinct excerpts.
# If there are too many for one suffix array, each window is re-keyed by its own hash. If there are too many for
# one task, this happens before the shuffle. Variants are counted by a 7-bit hash, which saturates at about 700.
_EXCERPTS_PER_ARRAY = 16
_VARIANTS = 128

_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**18


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one ``SCHEMA`` row per input row, with the removed byte ranges in ``spans`` and the remaining
    bytes in ``kept``, which is binary because a span may split a character. Substrings are matched against
    the original input and never cross document boundaries. Null text is treated as empty, and text shorter
    than the window is unchanged. Rows with the same id are not deduplicated against each other, and null
    ids sort last. Other columns are ignored, and empty input returns no rows. ``block_bytes`` and
    ``fan_out`` do not affect the result.
    """
    if window < 16:
        raise ValueError("a window must have at least 16 bytes")
    blocks = BlockedCorpus.of(docs, block_bytes, fan_out)
    routes = blocks.routes
    variant_counts = blocks.census(
        lambda texts: _Excerpts.of(texts, window).entries()[:2], _count_variants
    )
    excerpts = blocks.receive(
        variant_counts,
        partial(_send_excerpts, window, blocks.count, routes),
        PACKET_SCHEMA,
    )
    repeats = exchange_packets(
        routes.deliver(excerpts, _excerpt_dtype(window)),
        partial(_find_repeats, window, routes),
    )
    return blocks.receive(
        routes.deliver(repeats, _REPEAT_DTYPE), partial(_remove_spans, window), SCHEMA
    )


@dataclass(frozen=True)
class _Excerpts:
    """All windows of a block, grouped into runs of at most ``_WINDOWS_PER_EXCERPT`` that share an anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    variants: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, window: int) -> "_Excerpts":
        octets = texts.octets()
        is_valid_start = np.ones(len(octets), bool)
        tail_lengths = np.minimum(texts.lengths, window - 1)
        is_valid_start[ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = False

        chunks = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0, np.uint64),
                np.empty(0, np.uint64),
            )
        ]
        for offset in range(0, len(octets) - window + 1, _HASH_BATCH_SIZE):
            count = min(_HASH_BATCH_SIZE, len(octets) - window + 1 - offset)
            hashes, hashes_per_window = _hash_substrings(
                octets[offset : offset + count + window - 8], window
            )
            anchors = (
                _sliding_minimum(hashes, hashes_per_window)
                * is_valid_start[offset : offset + count]
            )
            starts, lengths = find_runs(anchors)
            excerpt_counts = np.where(
                anchors[starts] > 0, -(-lengths // _WINDOWS_PER_EXCERPT), 0
            )
            run_offsets = ranges(0, excerpt_counts) * _WINDOWS_PER_EXCERPT
            n_windows = np.minimum(
                np.repeat(lengths, excerpt_counts) - run_offsets, _WINDOWS_PER_EXCERPT
            )
            starts = np.repeat(starts, excerpt_counts) + run_offsets
            prefix_sums = np.cumsum(hashes)
            checksums = (
                prefix_sums[starts + n_windows + hashes_per_window - 2]
                - prefix_sums[starts]
                + hashes[starts]
            )
            chunks.append(
                (
                    starts + offset,
                    n_windows,
                    mix64(anchors[starts]),
                    mix64(checksums) % _VARIANTS,
                )
            )
        starts, *other_fields = map(np.concatenate, zip(*chunks))
        return cls(
            starts, *other_fields, np.searchsorted(texts.bounds, starts, "right") - 1
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor and payload of each distinct (anchor, variant) pair, and each excerpt's pair index.

        The payload encodes the variant, with the low bit set if it occurs in multiple texts of the block.
        """
        keys = self.anchors - self.anchors % _VARIANTS + self.variants
        keys, inverse = np.unique(keys, return_inverse=True)
        sample_text_indices = np.empty(len(keys), np.int64)
        sample_text_indices[inverse] = self.owners
        in_multiple_texts = (
            np.bincount(inverse, self.owners != sample_text_indices[inverse]) > 0
        )
        variants = keys % _VARIANTS
        return keys - variants, 2 * variants + in_multiple_texts, inverse


def _hash_substrings(octets: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Return a nonzero hash of each substring of about half a window, and the number of hashes per window."""
    length = window // 16 * 8
    mixed = mix64(np.ascontiguousarray(octets))
    count = len(mixed) - length + 8
    hashes = mixed[:count]
    for shift in range(8, length, 8):
        hashes = hashes * GOLDEN_GAMMA + mixed[shift : shift + count]
    return hashes | 1, window - length + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _count_variants(anchors: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """Return the number of distinct excerpt variants per anchor, or 0 if it is known to occur in only one text."""
    variant_counts = np.bincount(
        sorted_distinct(anchors * _VARIANTS + notes // 2) // _VARIANTS
    )
    return np.where(np.bincount(anchors, 1 + notes % 2) > 1, variant_counts, 0)


def _excerpt_dtype(window: int) -> np.dtype:
    header_fields = [
        ("doc_id", np.int64),
        ("start", np.uint32),
        ("anchor", np.uint32),
        ("windows", np.uint8),
    ]
    return np.dtype(
        [*header_fields, ("text", np.uint8, window + _WINDOWS_PER_EXCERPT - 1)]
    )


def _deduplicate_excerpts(excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group excerpts by anchor and bytes, returning each group's first index and each excerpt's group id."""
    keys = excerpts.view(np.uint8).reshape(-1, excerpts.itemsize)[
        :, excerpts.dtype.fields["anchor"][1] :
    ]
    group_ids = factorize(
        TextBatch(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]).to_arrow()
    )
    return find_runs(np.maximum.accumulate(group_ids))[0], group_ids


def _explode_windows(
    excerpts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one excerpt per window, anchored by a hash of the whole window, along with those hashes."""
    counts = excerpts["windows"].astype(np.int64)
    parents = lengths_to_parent_indices(counts)
    offsets = ranges(0, counts)
    exploded = np.zeros(len(parents), excerpts.dtype)
    exploded["text"][:, :window] = sliding_window_view(
        excerpts["text"], window, axis=1
    )[parents, offsets]
    anchors = np.zeros(len(exploded), np.uint64)
    for octets in (
        np.ascontiguousarray(exploded["text"][:, : window + -window % 8]).view("<u8").T
    ):
        anchors = mix64(anchors + octets)
    exploded["doc_id"], exploded["start"] = (
        excerpts["doc_id"][parents],
        excerpts["start"][parents] + offsets,
    )
    exploded["anchor"], exploded["windows"] = anchors, 1
    return exploded, anchors


def _send_excerpts(
    window: int, receivers: int, routes: Routes, block: Block, answers: pa.Table
) -> Columns:
    candidates = _Excerpts.of(block.texts, window)
    variant_counts = read_responses(answers)[candidates.entries()[2]]
    shared = np.flatnonzero(variant_counts)
    excerpts = _extract_excerpts(block, window, candidates, shared)
    anchors = candidates.anchors[shared]

    # Other blocks only need an excerpt from the earliest local document that contains it. Later duplicates are
    # compared with it under this block's own number, so a passage in a third of all documents causes no skew.
    first_indices, group_ids = _deduplicate_excerpts(excerpts)
    is_repeat = excerpts["doc_id"] > excerpts["doc_id"][first_indices][group_ids]
    local = excerpts.take(
        np.append(
            first_indices[sorted_distinct(group_ids[is_repeat])],
            np.flatnonzero(is_repeat),
        )
    )

    is_hot_key = variant_counts[shared] == _VARIANTS
    unsplit = np.flatnonzero(~is_repeat & ~is_hot_key)
    exploded, window_hashes = _explode_windows(
        excerpts.compress(~is_repeat & is_hot_key), window
    )
    hash_partitions = (np.append(anchors[unsplit], window_hashes) >> 32).astype(
        np.int64
    ) % receivers
    destinations = np.append(hash_partitions, np.full(len(local), block.number))
    return routes.pack(
        np.concatenate([excerpts.take(unsplit), exploded, local]),
        destinations,
        block.number,
    )


def _extract_excerpts(
    block: Block, window: int, excerpts: _Excerpts, indices: np.ndarray
) -> np.ndarray:
    dtype = _excerpt_dtype(window)
    starts = excerpts.starts[indices]
    n_windows = excerpts.windows[indices]
    width = dtype["text"].itemsize
    text = sliding_window_view(
        np.append(block.texts.data, np.zeros(width, np.uint8)), width
    )[starts]
    text[:, window:] *= np.arange(1, _WINDOWS_PER_EXCERPT) < n_windows[:, None]
    doc_ids = pc.fill_null(block.keys["doc_id"], np.iinfo(np.int64).max).to_numpy()[
        excerpts.owners[indices]
    ]
    return records(
        dtype,
        doc_id=doc_ids,
        start=starts,
        anchor=excerpts.anchors[indices],
        windows=n_windows,
        text=text,
    )


def _find_repeats(
    window: int, routes: Routes, number: int, parcels: pa.Table
) -> Columns:
    excerpts, senders = unpack(parcels, _excerpt_dtype(window))
    masks = _compute_repeat_masks(excerpts, window, _EXCERPTS_PER_ARRAY)
    hit = masks > 0
    return routes.pack(
        records(_REPEAT_DTYPE, start=excerpts["start"][hit], windows=masks[hit]),
        senders[hit],
        number,
    )


def _compute_repeat_masks(
    excerpts: np.ndarray, window: int, max_per_array: int
) -> np.ndarray:
    """For each excerpt, a bit mask of the windows that an earlier document's excerpt has too."""
    first_indices, group_ids = _deduplicate_excerpts(excerpts)
    distinct = excerpts.take(first_indices)
    min_doc_ids = distinct["doc_id"].copy()
    np.minimum.at(min_doc_ids, group_ids, excerpts["doc_id"])
    distinct["doc_id"] = min_doc_ids
    anchors = factorize(distinct["anchor"].copy())
    n_windows = distinct["windows"].astype(np.int64)
    masks = np.zeros(len(distinct), np.int64)

    if (needs_split := np.bincount(anchors)[anchors] > max_per_array).any():
        exploded, _ = _explode_windows(distinct.compress(needs_split), window)
        bits = _compute_repeat_masks(exploded, window, len(exploded)) << ranges(
            0, n_windows[needs_split]
        )
        masks[needs_split] = segment_sums(
            bits, lengths_to_offsets(n_windows[needs_split])
        )

    # Batch anchors with similar amounts of text so their suffix sorts finish at about the same time.
    sizes = np.bincount(anchors, n_windows + window).astype(np.int64)[anchors]
    order = np.lexsort((anchors, sizes))
    order = order[
        ~needs_split[order] & (np.bincount(anchors[group_ids])[anchors[order]] > 1)
    ]
    starts, counts = find_runs(anchors[order])
    for chunk in iter_chunk_slices(sizes[order[starts]], _SORT_BATCH_SIZE):
        indices = order[ranges(starts[chunk], counts[chunk])]
        masks[indices] = _mark_repeats_by_suffix_array(
            distinct.take(indices), counts[chunk], window
        )

    return np.where(
        excerpts["doc_id"] > min_doc_ids[group_ids],
        (1 << n_windows[group_ids]) - 1,
        masks[group_ids],
    )


def _mark_repeats_by_suffix_array(
    excerpts: np.ndarray, excerpts_per_anchor: np.ndarray, window: int
) -> np.ndarray:
    """Build a suffix array over each anchor's excerpts and mark the windows that occur in an earlier document."""
    n_windows = excerpts["windows"].astype(np.int64)
    lengths = n_windows + window - 1
    offsets = lengths_to_offsets(lengths)
    data = excerpts["text"][np.arange(excerpts["text"].shape[1]) < lengths[:, None]]
    suffixes = build_suffix_arrays(
        TextBatch(data, offsets[lengths_to_offsets(excerpts_per_anchor)])
    )

    parents = np.full(len(data), -1)
    parents[ranges(offsets[:-1], n_windows)] = lengths_to_parent_indices(n_windows)
    suffixes = suffixes[parents[suffixes] >= 0]
    parents = parents[suffixes]
    starts, counts = find_runs(
        sliding_window_view(data, window)[suffixes].view(f"V{window}").ravel()
    )
    doc_ids = excerpts["doc_id"][parents]
    is_repeat = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    return np.bincount(
        parents, is_repeat << (suffixes - offsets[parents]), len(excerpts)
    )


def _remove_spans(window: int, block: Block, parcels: pa.Table) -> Columns:
    texts, (repeats, _) = block.texts, unpack(parcels, _REPEAT_DTYPE)
    set_bits = np.flatnonzero(
        np.unpackbits(repeats["windows"].copy().view(np.uint8), bitorder="little")
    )
    match_starts = np.sort(
        repeats["start"][set_bits // _WINDOWS_PER_EXCERPT]
        + set_bits % _WINDOWS_PER_EXCERPT
    )

    is_boundary = np.ones(len(match_starts) + 1, bool)
    is_boundary[1:-1] = np.diff(match_starts) > window
    is_boundary[np.searchsorted(match_starts, texts.bounds)] = True
    starts = match_starts[is_boundary[:-1]]
    ends = match_starts[is_boundary[1:]] + window

    span_offsets = np.searchsorted(starts, texts.bounds)
    text_starts = np.repeat(texts.bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    removed_before = lengths_to_offsets(ends - starts)[span_offsets]
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return {
        "doc_id": block.keys["doc_id"],
        "n_bytes": texts.lengths,
        "n_removed": np.diff(removed_before),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": TextBatch(
            texts.data[keep_mask], texts.bounds - removed_before
        ).to_arrow(),
    }
