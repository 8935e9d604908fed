"""Predefined corpus reports. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for
a subset of them, and ``pages`` (page_id, url, html). Reports contain digests instead of full texts.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.bpe import Vocabulary, decode_token_ids, encode
from faultline.llm.exact_copies import mark_exact_copies, normalised_text
from faultline.llm.frames import broadcast_if_small, limit_arrow_batches
from faultline.llm.language import identify_language, train_language_model
from faultline.llm.main_text import extract_main_text
from faultline.llm.mixing import MixConfig, plan_mix
from faultline.llm.near_copies import near_copy_components
from faultline.llm.personal_data import BASE_PII_KINDS
from faultline.llm.quality import score_quality
from faultline.llm.repeated_spans import remove_repeated_spans
from faultline.llm.sanitisation import sanitise
from faultline.sources.catalog import table_path

STANDARD_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
FOLDS = 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags per document. Documents labelled good and not toxic are the trusted text."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_labels = _read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    scored = score_quality(
        docs,
        docs.join(
            broadcast_if_small(trusted_labels.select("doc_id")), "doc_id", "left_semi"
        ),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all its spans, including terms that risk disclosure."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remaining text."""
    return remove_repeated_spans(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near duplicates."""
    return near_copy_components(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    digest = F.sha2(normalised_text(), 256).alias("text_sha256")
    marked = mark_exact_copies(
        _read_table(spark, data_dir, "documents"), ["doc_id", digest]
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out of training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True)
    )
    docs = _read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    return encode(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(decode_token_ids("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix takes from each document, with its source's size and target."""
    return plan_mix(_read_table(spark, data_dir, "documents"), STANDARD_MIX)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
