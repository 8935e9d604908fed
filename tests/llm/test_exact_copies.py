"""Test radix deduplication against a reference that groups by the full text."""

import re
from collections import defaultdict

import pytest

from faultline.llm.exact_copies import drop_exact_duplicates, mark_exact_copies
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


def expected_dedup_rows(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, doc_id in enumerate(ids)
    ]


def test_handles_texts_that_diverge_or_end_at_radix_digit_boundary(spark, spread_out):
    texts = [
        "x" * length + suffix
        for length in (0, 1, 2, 3, 65, 66, 67, 2_113, 2_114)
        for suffix in ("", "é", "è", "\0")
    ]
    docs = list(
        enumerate([*texts, *texts[::3], *["a \t b", "a\nb"] * 20, " a b", "a b", "A b"])
    )
    assert_same_rows(
        mark_exact_copies(documents(spark, docs), ["doc_id"], first_digit=2),
        expected_dedup_rows(docs),
    )


@pytest.mark.parametrize(
    "docs",
    [EDGE_CASE_DOCUMENTS, [(None, "a")] * 2, []],
    ids=["odd", "only null ids", "no rows"],
)
def test_handles_edge_case_rows(spark, docs):
    marked_df = mark_exact_copies(documents(spark, docs))
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"),
        expected_dedup_rows(docs),
    )


def test_deduplication_leaves_retained_rows_unchanged(spark):
    docs_df = documents(
        spark, [(2, "a b"), (1, "a\n\nb"), (3, None), (4, ""), (5, "c"), (5, "c")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept.extra"),
        [(1, "a\n\nb", 1), (3, None, 1), (5, "c", 1)],
    )
