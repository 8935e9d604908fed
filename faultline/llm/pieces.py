"""Vectorized pre-tokenization of text batches for byte-pair encoding."""

import sys

import numpy as np
import regex

from faultline.llm.texts import TextBatch, TokenSpans

# Pre-tokenization pattern of the public 50k vocabularies. ``pretokenize`` returns this pattern's matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE, _LETTER, _NUMBER = 1, 2, 3


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to class: whitespace, letter, number, or 0 for anything else."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for class_id, pattern in {
        _WHITE_SPACE: r"\s+",
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = class_id
    return classes


def pretokenize(texts: TextBatch, classes: np.ndarray) -> TokenSpans:
    """Split texts into pre-tokens that cover them without gaps.

    Each pre-token is a run of one character class, apart from the three special cases noted below.
    """
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = np.flatnonzero(np.append(~texts.continues_character(), True))
    is_text_boundary = np.zeros(len(offsets), bool)
    is_text_boundary[np.searchsorted(offsets, texts.bounds)] = True
    class_ids = classes.take(code_points)
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= class_ids[1:] != class_ids[:-1]

    # Split off the last whitespace character before a non-whitespace run. A plain space joins that run.
    is_whitespace = class_ids == _WHITE_SPACE
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_token_boundary[:-2] |= is_last_whitespace
    is_token_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    # A contraction that starts at a token boundary becomes its own pre-token.
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_boundary[:-1])
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_token_boundary[ends - len(suffix)], is_token_boundary[ends] = False, True

    token_offsets = offsets[np.flatnonzero(is_token_boundary)]
    return TokenSpans(
        token_offsets[:-1],
        token_offsets[1:],
        np.searchsorted(token_offsets, texts.bounds),
    )
