"""Vectorised tokenisation and hashing for a batch of texts stored in one UTF-8 byte array."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    ranges,
    segment_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PUNCTUATION = string.punctuation.encode()

# Lookup tables mapping each byte to a class. A token is a run of one class, and class 0 marks delimiters.
WORDS = bytes(byte not in WHITE_SPACE for byte in range(256))
LINES = bytes(byte != ord("\n") for byte in range(256))
TERMS = bytes(byte not in WHITE_SPACE + _PUNCTUATION for byte in range(256))
TERMS_AND_MARKS = bytes(
    2 if byte in _PUNCTUATION else TERMS[byte] for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenSpans:
    """Byte ranges of the tokens in a batch of texts. The tokens of text ``i`` start at index ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return lengths_to_parent_indices(self.counts)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one byte buffer. Text ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a batch from a string or binary column, treating nulls as empty."""
        array = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return type(self)(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def classify(self, class_table: bytes) -> np.ndarray:
        """Map each byte to its class using the lookup table."""
        return np.frombuffer(self.data.tobytes().translate(class_table), np.uint8)

    def continues_character(self) -> np.ndarray:
        """Return a boolean mask of the UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def split(self, class_table: bytes) -> TokenSpans:
        """Tokenise each text into maximal runs of bytes of the same class, dropping delimiters."""
        byte_classes = self.classify(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
        starts = boundaries[token_runs]
        return TokenSpans(
            starts, boundaries[token_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def spell(self, tokens: TokenSpans) -> pa.Array:
        """Return the bytes of each token as an Arrow binary array."""
        boundaries = np.append(0, np.column_stack([tokens.starts, tokens.ends]))
        return (
            type(self)(self.data, boundaries)
            .to_arrow()
            .take(np.arange(1, len(boundaries), 2))
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hash(self, tokens: TokenSpans) -> np.ndarray:
        """Return a 64-bit hash of each token's full contents."""
        lengths = tokens.ends - tokens.starts
        n_chunks = (lengths + 7) >> 3
        offsets = ranges(0, n_chunks) << 3
        remaining = np.repeat(lengths, n_chunks) - offsets
        values = (
            self.octets()[np.repeat(tokens.starts, n_chunks) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return segment_sums(
            mix64(mix64(values) + remaining.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_chunks),
        )
