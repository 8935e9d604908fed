"""Convert raw documents to token ids for training: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Results are
written as Parquet between stages, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.bpe import Vocabulary, decode_token_ids, encode
from faultline.llm.exact_copies import drop_exact_duplicates
from faultline.llm.frames import limit_arrow_batches, stepwise, valid_utf8_text
from faultline.llm.language import filter_by_language_score, train_language_model
from faultline.llm.mixing import mix_documents
from faultline.llm.near_copies import drop_near_duplicates
from faultline.llm.queries import STANDARD_MIX
from faultline.sources.catalog import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus labels and drop documents that clearly match no known language."""
    limit_arrow_batches(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts differ only in whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 75% overlap of five-word shingles."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and interleave documents so that each source has its target share of words."""
    return mix_documents(docs, STANDARD_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to its text."""
    limit_arrow_batches(spark)
    vocabulary = Vocabulary.load()
    return encode(docs.select("doc_id", "lang", "source", "text"), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (
            decode_token_ids("token_ids", vocabulary)
            == valid_utf8_text().cast("binary")
        ).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is deleted once the next is written."""

    @stepwise
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        return stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(spark.read.parquet(table_path(sf_dir, "documents")), STAGES)
