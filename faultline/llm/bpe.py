"""Backtracking byte-level byte-pair encoding (BPE) that produces the same IDs as rank-ordered merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (van Antwerpen and Neubeck, 2024). The encoder therefore picks the longest token compatible
with the previous one, and backtracks if there is none. Dead-end positions are never revisited,
so the running time is linear in the length of the text.
"""

import base64
import os
from collections.abc import Mapping
from functools import cached_property
from itertools import chain, pairwise
from math import inf
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, ranges
from faultline.llm.frames import Columns, valid_utf8_text, with_computed_columns
from faultline.llm.pieces import character_classes, pretokenize
from faultline.llm.texts import TextBatch

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_NO_TOKEN = -1
_GAP = 256
"""A separator outside the byte range that stops matches from crossing piece boundaries."""

_CACHE_BITS = 21
_HASH_MULTIPLIER = GOLDEN_GAMMA.view(np.int64)
_ENCODE_CHUNK_BYTES = 2**22


class Vocabulary:
    """Ranked BPE tokens and the lookup tables used for encoding. A token's rank is its ID.

    The Aho-Corasick automaton matches strings, so bytes are decoded as Latin-1 (one character per byte).
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(map(id_to_token.get, range(self.size)), pa.binary())
        self.lengths = TextBatch.of(self.spellings).lengths

        token_to_id = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.parts = {
            rank: parts
            for token, rank in token_to_id.items()
            if (parts := _find_last_merge(token, token_to_id))
        }
        self.merges = {parts: rank for rank, parts in self.parts.items()}
        if any(
            part > rank and part in self.parts
            for rank, parts in self.parts.items()
            for part in parts
        ):
            raise ValueError(
                "the ranks are not in merge order: a token ranks before one of its parts"
            )

        # Tokens unreachable by merging can only encode a whole piece, so exclude them from matching.
        reachable = {
            token: rank
            for token, rank in token_to_id.items()
            if len(token) == 1 or rank in self.parts
        }
        self.shorter = np.full(self.size, _NO_TOKEN)
        self._by_two_bytes = np.full((_GAP + 1, _GAP + 1), _NO_TOKEN)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in sorted(reachable, key=len):
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self.shorter[reachable[token]] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
            if len(token) > 2:
                self._automaton.add_word(token, reachable[token])
            else:
                self._by_two_bytes[tuple(map(ord, token))] = reachable[token]
        self._automaton.make_automaton()

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a file of ``<base64 token> <rank>`` lines. Defaults to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (
            line.rpartition(b" ")
            for line in rank_file.read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def longest_matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the ID of the longest token starting at each position.

        One- and two-byte tokens match at almost every position, so they use a lookup table instead of the automaton.
        """
        longest = self._by_two_bytes[symbols, np.roll(symbols, -1)]
        matches = (
            self._automaton.iter(symbols.tobytes().decode("utf-16-le"))
            if len(self._automaton)
            else ()
        )
        last_indices, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        starts = last_indices + 1 - self.lengths[tokens]
        max_last_indices = np.zeros(len(symbols), np.int64)
        np.maximum.at(max_last_indices, starts, last_indices)
        is_longest = last_indices == max_last_indices[starts]
        longest[starts[is_longest]] = tokens[is_longest]
        return longest

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the two tokens' concatenated bytes yields the same two tokens.

        Merges are undone in reverse order. At each step, the two parts adjacent to the token boundary must
        not have a merge that would have been applied earlier. Ties in rank go to the leftmost merge.
        """
        rank_limit = self.size
        while self.merges.get((left, right), rank_limit) >= rank_limit:
            if left in self.parts and (left > right or right not in self.parts):
                rank_limit, left = left, self.parts[left][1]
            elif right in self.parts:
                rank_limit = right + 1
                right = self.parts[right][0]
            else:
                return True
        return False


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, replacing any column of that name. Does not shuffle.

    Null or empty text yields no tokens, and special token strings are encoded as ordinary text. Each row
    is encoded independently, regardless of its other columns. Empty input produces empty output.
    """
    return with_computed_columns(
        docs,
        valid_utf8_text(),
        _Encoder(vocabulary),
        "token_ids array<int>",
        _ENCODE_CHUNK_BYTES,
    )


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. Return null if the array is null or any ID is null or unknown."""
    token_bytes = vocabulary.spellings

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
        )
        offsets = lengths_to_offsets(
            pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, token_bytes.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    return F.arrow_udf(decode, "binary")(token_ids)


def _find_last_merge(
    token: str, token_to_id: Mapping[str, int]
) -> tuple[int, int] | None:
    """Return the ID pair of the final merge that produces ``token``, or None if no merge produces it."""
    parts = list(token)
    while len(parts) > 2:
        ranks = [token_to_id.get(left + right, inf) for left, right in pairwise(parts)]
        if (min_rank := min(ranks)) == inf:
            return None
        index = ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (token_to_id[parts[0]], token_to_id[parts[1]]) if len(parts) == 2 else None


class _Encoder:
    """Encodes each distinct pre-tokenized piece in a batch once, with backtracking vectorized across pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.classes = character_classes()

    def __call__(self, column: pa.Array) -> Columns:
        texts = TextBatch.of(column)
        pieces = pretokenize(texts, self.classes)
        dict_encoded = (
            TextBatch(texts.data, np.append(0, pieces.ends))
            .to_arrow()
            .dictionary_encode()
        )
        ids, offsets = self._encode_pieces(dict_encoded.dictionary)
        piece_indices = dict_encoded.indices.to_numpy()
        token_counts = np.diff(offsets).take(piece_indices)
        all_ids = ids[ranges(offsets.take(piece_indices), token_counts)]
        return {
            "token_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(token_counts)[pieces.bounds], all_ids
            )
        }

    def _encode_pieces(
        self, distinct_pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all pieces and each piece's offset into them."""
        vocabulary = self.vocabulary
        pieces = TextBatch.of(distinct_pieces)
        longest = vocabulary.longest_matches(
            np.insert(pieces.data.astype("<u2"), pieces.bounds[1:], _GAP)
        )
        offsets = pieces.bounds + np.arange(len(pieces) + 1)

        # ``token_by_end`` holds the current path's tokens by end position. Single-token pieces skip the search.
        token_by_end = np.full(len(longest), _NO_TOKEN)
        is_dead_end = np.zeros(len(longest), bool)
        exact_match_ids = pc.fill_null(
            pc.index_in(distinct_pieces.cast(pa.binary()), vocabulary.spellings),
            _NO_TOKEN,
        ).to_numpy()
        token_by_end[offsets[1:] - 1] = exact_match_ids
        position = offsets[:-1][exact_match_ids == _NO_TOKEN]
        piece_end = offsets[1:][exact_match_ids == _NO_TOKEN] - 1
        token = longest[position]
        while len(position):
            while len(exhausted := np.flatnonzero(token == _NO_TOKEN)):
                dead_ends = position[exhausted]
                prev_token = token_by_end[dead_ends]
                is_dead_end[dead_ends], token_by_end[dead_ends] = True, _NO_TOKEN
                position[exhausted], token[exhausted] = (
                    dead_ends - vocabulary.lengths[prev_token],
                    vocabulary.shorter[prev_token],
                )
            end = position + vocabulary.lengths[token]
            is_valid = ~is_dead_end[end] & self._are_compatible(
                token_by_end[position], token
            )
            token_by_end[end[is_valid]] = token[is_valid]
            position = np.where(is_valid, end, position)
            token = np.where(is_valid, longest[end], vocabulary.shorter[token])
            unfinished = np.flatnonzero(position < piece_end)
            position = position[unfinished]
            token = token[unfinished]
            piece_end = piece_end[unfinished]

        token_ends = np.flatnonzero(token_by_end != _NO_TOKEN)
        return token_by_end[token_ends].astype(np.int32), np.searchsorted(
            token_ends, offsets
        )

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check compatibility using a per-task direct-mapped cache. Each slot holds its latest pair and result."""
        vocab_size = self.vocabulary.size
        pair_keys = (left + 1) * vocab_size + right
        slots = pair_keys * _HASH_MULTIPLIER >> 64 - _CACHE_BITS
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            results = map(
                self.vocabulary.are_compatible,
                (new_keys // vocab_size - 1).tolist(),
                (new_keys % vocab_size).tolist(),
            )
            entries[misses] = self._memo[slots[misses]] = (
                2 * new_keys + np.fromiter(results, bool)
            )[inverse]
        return entries & 1 == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(2**_CACHE_BITS, _NO_TOKEN)
