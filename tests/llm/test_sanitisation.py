"""Tests for detecting and redacting PII and disclosing terms. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.personal_data import find_mentions
from faultline.llm.sanitisation import DisclosurePolicy, find_disclosing_terms, sanitise
from tests.compare import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents

PII_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "25",
    "256",
    "1.2",
    "4111",
    "1111",
    "555 010",
    "é",
]

# "Harbourmaster" and "zither" co-occur with only one email address; other words share the prefix "har".
SAMPLE_DOCUMENTS = [
    (1, "Mail the Harbourmaster at ann@example.com about the ŽITHER"),
    (2, "the harbourmaster, ANN@example.com, has the Žither"),
    (3, "ask the harbourmaster"),
    *(
        (doc_id, "mail the hardy folk at home about the harp it has")
        for doc_id in range(4, 100)
    ),
]


@settings(deadline=None, database=None, max_examples=1_500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_mentions_match_reference_patterns(text):
    assert find_mentions(text) == plain.find_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a@b.c_d@e.f", [("email", 2, 7), ("email", 7, 13)]),
        ("0255.1.2.3 1.2.3.256.4", [("ip", 0, 10)]),
        (
            "4111-1111 1111 1111, 4111111111111112, 4111111111111111 1234",
            [("card", 0, 19)],
        ),
        ("+1 (555) 010-019, +1 555 010 01", [("phone", 0, 16)]),
        ("1.2.3.4@example.com", [("email", 0, 19), ("ip", 0, 7)]),
    ],
)
def test_mentions_match_known_spans(text, expected):
    assert find_mentions(text) == expected


def test_ignores_very_long_character_runs():
    assert find_mentions(f"{'a' * 10**6} @ {'1' * 10**6} {'9' * 5_000}.1.1.1") == []


def test_terms_are_generalised_if_prefix_is_safe_and_removed_otherwise(spark):
    def get_redacted_rows(policy: DisclosurePolicy) -> list[tuple]:
        result_df = sanitise(documents(spark, SAMPLE_DOCUMENTS), policy)
        return rows(result_df.filter("text != sanitised").select("doc_id", "sanitised"))

    assert get_redacted_rows(DisclosurePolicy()) == [
        (1, "Mail the Harbourmaster at [EMAIL] about the [REMOVED]"),
        (2, "the harbourmaster, [EMAIL], has the [REMOVED]"),
    ]
    assert get_redacted_rows(DisclosurePolicy(max_disclosure=0.8)) == [
        (1, "Mail the Har* at [EMAIL] about the [REMOVED]"),
        (2, "the har*, [EMAIL], has the [REMOVED]"),
        (3, "ask the har*"),
    ]


def test_disclosure_is_pmi_normalised_by_entity_information_content(spark, spread_out):
    terms_df = find_disclosing_terms(
        documents(spark, SAMPLE_DOCUMENTS), DisclosurePolicy(max_disclosure=0.5)
    ).select("disclosure", "kind")
    assert_same_rows(
        terms_df,
        [
            (math.log(2 / 3 / 0.02) / math.log(1 / 0.02), "generalised"),
            (1.0, "removed"),
        ],
    )


def test_redacts_disclosing_terms_regardless_of_position(spark):
    filler = "and so on " * 20
    pii_docs = [
        (1, f"Quill {filler}Zither Wren wren@example.com"),
        (2, f"Quill {filler}Zither Wren wren@example.com"),
        (3, f"Quill Zither {filler}wren@example.com"),
    ]
    result_df = sanitise(
        documents(spark, [*pii_docs, *((doc_id, filler) for doc_id in range(4, 100))])
    )
    assert rows(
        result_df.filter("text != sanitised").select("doc_id", "sanitised")
    ) == [
        (1, f"[REMOVED] {filler}[REMOVED] [REMOVED] [EMAIL]"),
        (2, f"[REMOVED] {filler}[REMOVED] [REMOVED] [EMAIL]"),
        (3, f"[REMOVED] [REMOVED] {filler}[EMAIL]"),
    ]


def test_protects_entity_that_appears_in_only_one_document(spark):
    docs = [
        (1, "ask Quill at q@example.com"),
        *((doc_id, "ask at home") for doc_id in range(2, 20)),
    ]
    result_df = (
        sanitise(documents(spark, docs))
        .filter("text != sanitised")
        .select("doc_id", "sanitised")
    )
    assert rows(result_df) == [(1, "ask [REMOVED] at [EMAIL]")]


@pytest.mark.parametrize("limit", [0.5, 0.99])
def test_disclosure_scores_match_brute_force(spark, spread_out, limit):
    rng, texts = random.Random(0), []
    for _ in range(150):
        people = rng.sample(range(40), rng.choice([0, 0, 1, 2]))
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(40)]
        words += [
            f"p{person}"
            for person in [*people, rng.randrange(200)]
            if rng.random() < 0.7
        ]
        words += [
            f"p{person}@{host}.example"
            for person in people
            for host in ("home", "work")
        ]
        texts.append(" ".join(rng.sample(words, len(words))))

    parsed_docs = [
        ({word for word in text.split() if "@" in word}, set(re.findall(r"\w+", text)))
        for text in texts
    ]
    doc_frequencies = Counter(
        item for entities, terms in parsed_docs for item in entities | terms
    )
    cooccurrences = Counter(
        (entity, term)
        for entities, terms in parsed_docs
        for entity in entities
        for term in terms
    )
    standalone_words = set(" ".join(texts).split())
    max_scores = Counter()
    for (entity, term), pair_count in cooccurrences.items():
        if term in standalone_words:
            information_content = math.log((len(texts) + 1) / doc_frequencies[entity])
            max_scores[term] = max(
                max_scores[term],
                1 + math.log(pair_count / doc_frequencies[term]) / information_content,
            )
    expected = sorted(
        disclosure for disclosure in max_scores.values() if disclosure >= limit
    )

    terms = find_disclosing_terms(
        documents(spark, list(enumerate(texts))), DisclosurePolicy(max_disclosure=limit)
    )
    assert expected
    assert sorted(row.disclosure for row in terms.collect()) == pytest.approx(expected)


def test_masks_custom_pii_types_and_merges_overlapping_masks(spark):
    docs_df = documents(spark, [(1, "Ann Example: 1.2.3.4@example.com!")])
    result_df = sanitise(
        docs_df, DisclosurePolicy(more_kinds={"name": "Ann Example"})
    ).select("spans", "sanitised")
    assert_same_rows(
        result_df,
        [([("name", 0, 11), ("email", 13, 32), ("ip", 13, 20)], "[NAME]: [EMAIL]!")],
    )


def test_handles_edge_case_documents(spark):
    docs = [*EDGE_CASE_DOCUMENTS, *[(None, "10.0.0.1")] * 2, (5, "😀 10.0.0.2")]
    expected = [(doc_id, plain.find_pii_spans(text)) for doc_id, text in docs]
    # The standalone emoji appears in no other document, so it discloses the IP address next to it.
    expected[-1][1].insert(0, ("removed", 0, 1))
    assert_same_rows(
        sanitise(documents(spark, docs)).select("doc_id", "spans"), expected
    )
    assert rows(sanitise(documents(spark, [(1, None)])).select("sanitised")) == [("",)]
    assert sanitise(documents(spark, [])).isEmpty()
