"""Tests that scanning token files for separators recovers the original document lengths."""

import random

import numpy as np
import pytest

from faultline.llm.token_files import count_tokens, list_token_files
from tests.compare import assert_same_rows
from tests.llm.corpus import documents


@pytest.mark.parametrize(
    ("token_bytes", "separator", "block_tokens"),
    [(2, 50_256, 7), (4, 70_000, 1), (2, 0, 2**22)],
)
def test_counts_document_tokens_across_block_boundaries(
    spark, spread_out, tmp_path, token_bytes, separator, block_tokens
):
    rng, expected = random.Random(0), []
    lengths_by_file = {
        "a b%.bin": rng.choices([0, 0, 1, 6, 7, 8, 60], k=120),
        "c.bin": [0],
        "d.bin": [6, 6],
    }
    for name, lengths in lengths_by_file.items():
        tokens = []
        for index, length in enumerate(lengths):
            expected.append((name[0], index, len(tokens), length, True))
            # Two adjacent 0x50C4 tokens contain the bytes of separator 50_256 at an unaligned offset.
            tokens += [0x50C4] * length + [separator]
        np.array(tokens, f"<u{token_bytes}").tofile(tmp_path / name)

    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), separator, token_bytes, block_tokens
    )
    assert_same_rows(
        counts_df.selectExpr(
            "left(substring_index(file, '/', -1), 1)", *counts_df.columns[1:]
        ),
        expected,
    )


def test_handles_truncated_empty_and_duplicate_files(spark, tmp_path):
    contents = {
        "cut": b"\1\0\0\0\1\0\1\0\1\0\1",
        "bare": b"\1\0" * 5,
        "empty": b"",
        "half": b"\0",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    file_rows = [
        ((tmp_path / name).as_uri(), len(content)) for name, content in contents.items()
    ]
    files_df = documents(
        spark,
        [*file_rows, *file_rows, (None, 4), (file_rows[0][0], None)],
        "file string, bytes long",
    )
    counts_df = count_tokens(files_df, separator=0, block_tokens=2).drop("file")
    assert_same_rows(counts_df, [(0, 0, 1, True), (1, 2, 3, False), (0, 0, 5, False)])


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    files_df = list_token_files(spark, str(tmp_path))
    assert count_tokens(files_df, separator=0).isEmpty()
    with pytest.raises(ValueError, match="separator"):
        count_tokens(files_df, separator=2**16)
