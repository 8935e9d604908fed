"""Tests for the corpus reports and pipeline on sample tables, checked against SQL, brute force or held-out labels."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from faultline.llm import queries, sql
from faultline.sources.catalog import table_path
from tests.builders import append_parquet_file
from tests.compare import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return rows(pq.read_table(table_path(data_dir, table), columns=list(columns)))


def sha256_hex(data) -> str:
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_tables) -> list[tuple]:
    return read(sample_tables, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", [queries.exact_copy_groups, queries.near_copy_groups])
def test_query_matches_reference_sql(spark, sample_tables, query):
    connection = duckdb.connect()
    connection.read_parquet(table_path(sample_tables, "documents")).create_view(
        "documents"
    )
    assert_same_rows(
        query(spark, sample_tables), connection.sql(sql.load_statement(query.__name__))
    )


def test_document_quality_matches_held_out_labels(
    spark, sample_tables, texts, tmp_path
):
    labels = read(sample_tables, "labels", "doc_id", "quality", "toxic")
    append_parquet_file(
        table_path(tmp_path, "documents"), texts, "doc_id long, text string"
    )
    append_parquet_file(
        table_path(tmp_path, "labels"),
        labels[::2],
        "doc_id long, quality int, toxic int",
    )
    report = rows(queries.document_quality(spark, str(tmp_path)))
    assert [row[:6] for row in report] == [
        (doc_id, *plain.compute_quality_counts(text)) for doc_id, text in texts
    ]

    predictions = {row[0]: row[7] for row in report if not row[6]}
    assert (
        np.mean(
            [
                predictions[doc_id] == quality
                for doc_id, quality, _ in labels[1::2]
                if doc_id in predictions
            ]
        )
        > 0.98
    )


def test_personal_data_spans(spark, sample_tables, texts):
    for (_, text), (_, *counts, base_hash, spans) in zip(
        texts, rows(queries.personal_data_spans(spark, sample_tables))
    ):
        expected = [":".join(map(str, span)) for span in plain.find_pii_spans(text)]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in plain.PII_PATTERNS
        ]
        assert base_hash == sha256_hex(",".join(expected).encode())
        assert set(expected) <= set(spans.split(",")) and bool(spans) == bool(expected)


def test_repeated_passages(spark, sample_tables, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            texts, plain.without_repeats(texts)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_tables), expected)


def test_document_languages_on_held_out_documents(spark, sample_tables):
    labels = dict(read(sample_tables, "documents", "doc_id", "lang"))
    report = rows(queries.document_languages(spark, sample_tables))
    assert [row[:2] for row in report] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in report
                if held_out
            ]
        )
        > 0.98
    )


def test_token_round_trip(spark, sample_tables, texts):
    encoded = plain.build_reference_tokenizer().encode_ordinary_batch(
        [text for _, text in texts]
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(np.array(token_ids, "<u4")),
            sha256_hex(text.encode()),
        )
        for (doc_id, text), token_ids in zip(texts, encoded)
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_tables), expected)


def test_source_mix_is_within_one_document_of_each_target(spark, sample_tables):
    plan = queries.source_mix(spark, sample_tables).toPandas()
    sources = plan.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert sources.target.to_dict() == pytest.approx(
        plain.compute_mix_targets(sources["size"].to_dict())
    )
    assert (sources.taken - sources.target).abs().max() <= plan["size"].max()


def test_page_texts_extracts_article_blocks(spark, sample_tables):
    expected = []
    for page_id, url, page in read(sample_tables, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?p>|</?h1>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_tables), expected)


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, tmp_path):
    clean_docs = [
        (100 + n, generate_text(100 + n, 99, lang), lang, "abc"[n % 3])
        for n, lang in enumerate(["north", "south"] * 12)
    ]
    first_text = clean_docs[0][1]
    docs_to_drop = [
        (1, "1234", "north", "a"),
        (200, first_text.replace(" ", "\n"), None, "a"),
    ]
    docs_to_drop.append((201, replace_random_words(first_text, 0), None, None))
    docs_df = input_df = documents(spark, clean_docs + docs_to_drop, DOCUMENT_SCHEMA)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows_by_stage[name] = rows(docs_df.select("doc_id", "source"))

    clean_rows = [(doc_id, source) for doc_id, *_, source in clean_docs]
    assert rows_by_stage["language_id"] == [*clean_rows, (200, "a"), (201, None)]
    assert rows_by_stage["exact_dedup"] == [*clean_rows, (201, None)]
    assert rows_by_stage["near_dedup"] == clean_rows
    assert Counter(source for _, source in rows_by_stage["mix_sources"]) == {
        "a": 15,
        "b": 6,
        "c": 3,
    }
    assert (
        rows_by_stage["tokenize"] == rows_by_stage["mix_sources"]
        and docs_df.where("not round_trips").isEmpty()
    )
    assert docs_df.where(
        "doc_id = 100"
    ).first().token_ids == plain.build_reference_tokenizer().encode_ordinary(first_text)


@pytest.mark.parametrize(
    ("docs", "ids"),
    [(EDGE_CASE_DOCUMENTS, [-(2**63), 4, 5, 5, 8, 9, 10, 11, 12]), ([], [])],
)
def test_pipeline_handles_edge_case_documents(spark, tmp_path, docs, ids):
    append_parquet_file(
        table_path(tmp_path, "documents"),
        [(*doc, "north", None) for doc in docs],
        DOCUMENT_SCHEMA,
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(result_df.select("doc_id", "round_trips")) == [
        (doc_id, True) for doc_id in ids
    ]
