"""Shared DataFrame utilities for the corpus operators."""

from collections.abc import Callable, Mapping
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultline.llm.arrays import iter_chunk_slices
from faultline.sources.scratch import tidy

Columns = Mapping[str, np.ndarray | pa.Array | list]

CHUNK_BYTES = 2**19
"""Bytes of text per chunk, sized so that intermediate NumPy arrays fit in the CPU cache."""

MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already sets a limit.

    With Spark's default of 64 MiB, a batch of documents and its results use most of a small executor's memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def valid_utf8_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows with the same ``doc_id``."""
    return F.xxhash64(valid_utf8_text()).alias("text_hash")


def stepwise(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly and clean up its intermediate scratch tables, keeping only the result.

    While it runs, tables use zstd compression and each step's shuffle files are deleted once it is materialized.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        original_conf = {key: conf.get(key) for key in _LOW_DISK_CONF}
        try:
            for key, value in _LOW_DISK_CONF.items():
                conf.set(key, value)
            return tidy(operator)(df, *args, **kwargs)
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Assumes the rows are narrow."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named arrays or lists."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def chunk_text_rows(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices with about ``chunk_bytes`` bytes of text each. Individual texts are never split."""
    return list(
        iter_chunk_slices(
            pc.fill_null(pc.binary_length(texts), 0).to_numpy(), chunk_bytes
        )
    )


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column and return the resulting rows."""
    output_schema = arrow_schema(schema)

    def process_batches(batches):
        for batch in batches:
            for chunk in chunk_text_rows(batch["text"]):
                yield to_record_batch(func(batch[chunk]), output_schema)

    return df.mapInArrow(process_batches, schema)


def with_computed_columns(
    df: DataFrame,
    text_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text_col``, replacing existing columns with the same names."""
    output_schema = arrow_schema(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(texts[chunk]), output_schema)
            for chunk in chunk_text_rows(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on an output column doesn't evaluate it a second time.
    compute_udf = F.arrow_udf(
        compute_columns, StructType.fromDDL(schema)
    ).asNondeterministic()
    struct_col = _temp_column_name(df)
    return _flatten_struct(
        df.withColumn(struct_col, compute_udf(text_col)),
        struct_col,
        output_schema.names,
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs``. ``results`` must have at most one row per ``doc_id`` and ``text_hash``."""
    join_key, result_col = (
        _temp_column_name(docs) + suffix for suffix in ("key", "found")
    )
    # Precompute the join key so that the text is shuffled only if it is used downstream.
    keyed_docs = docs.withColumn(join_key, F.struct(document_id(), text_hash()))
    keyed_results = results.select(
        F.struct("doc_id", "text_hash").alias(join_key), F.struct("*").alias(result_col)
    )
    return _flatten_struct(
        keyed_docs.join(keyed_results, join_key, "left").drop(join_key),
        result_col,
        results.drop("doc_id", "text_hash").columns,
    )


def _temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def _flatten_struct(
    df: DataFrame, struct_col: str, field_names: list[str]
) -> DataFrame:
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
