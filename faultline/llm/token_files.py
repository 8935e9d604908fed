"""Count the tokens per document in flat token files that have no index.

Each file contains little-endian token ids, with a separator id after each document. Files are split into
blocks, and a task finds the separators in a block with one vectorised comparison. A document may span
many blocks, so a prefix scan over the block summaries computes where each block's first document
starts and how many documents precede it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.frames import arrow_schema, stepwise, to_record_batch
from faultline.operators.ordered import with_running_sums, with_previous
from faultline.sources.scratch import materialize

_SCAN_SCHEMA = "file string, offset long, ends array<long>, is_cut_off boolean"
_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URI (``file``) and size (``bytes``) of each file matching a path or glob, without reading contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        F.col("_metadata.file_path").alias("file"), F.col("length").alias("bytes")
    )


@stepwise
def count_tokens(
    files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = 2**22
) -> DataFrame:
    """Return one row per document: ``file``, zero-based ``doc_index``, ``start``, ``n_tokens`` and ``terminated``.

    ``files`` has the schema returned by ``list_token_files``, and may use any filesystem on which Arrow
    supports range reads. Positions and counts are in tokens, and counts exclude the separator. Two
    consecutive separators delimit an empty document. Tokens after the last separator form a document
    with ``terminated`` false, and a trailing partial token is ignored. Duplicate file entries are
    processed once. Rows with nulls and empty files are skipped, and other columns are ignored.
    """
    if token_bytes not in (1, 2, 4, 8) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "tokens must have 1, 2, 4 or 8 bytes, and the separator must be such a token"
        )
    sizes = files.select(
        "file", F.expr(f"bytes div {token_bytes}").alias("tokens")
    ).dropna()
    sizes = materialize(
        sizes.groupBy("file")
        .agg(F.max("tokens").alias("tokens"))
        .filter(F.col("tokens") > 0)
    )
    offsets = F.explode(
        F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    ).alias("offset")
    n_partitions = (sizes.agg(F.sum("tokens")).first()[0] or 0) // (
        block_tokens * _BLOCKS_PER_TASK
    )
    n_partitions = max(n_partitions, files.sparkSession.sparkContext.defaultParallelism)
    blocks = sizes.select("file", "tokens", offsets).repartition(
        n_partitions, "file", "offset"
    )
    scan = partial(
        _scan_blocks, separator, token_bytes, block_tokens, arrow_schema(_SCAN_SCHEMA)
    )
    scanned = materialize(blocks.mapInArrow(scan, _SCAN_SCHEMA))

    summaries = scanned.select(
        "file",
        "offset",
        F.size("ends").alias("documents"),
        F.array_max("ends").alias("last"),
    )
    summaries = with_running_sums(summaries, ["file"], ["offset"], ["documents"])
    summaries = with_previous(
        summaries, ["file"], ["offset"], F.col("last"), "previous_end"
    )

    previous_ends = F.array_prepend(
        "ends", F.coalesce("previous_end", F.lit(-1))
    ).alias("ends_before")
    joined = scanned.join(summaries, ["file", "offset"]).select("*", previous_ends)
    boundaries = F.posexplode(F.arrays_zip("ends_before", "ends")).alias(
        "place", "edges"
    )
    documents = joined.select(
        "file", "documents", "documents_before", "is_cut_off", boundaries
    )
    return documents.filter(F.col("place") < F.col("documents")).select(
        "file",
        (F.col("documents_before") + F.col("place")).alias("doc_index"),
        (F.col("edges.ends_before") + 1).alias("start"),
        (F.col("edges.ends") - F.col("edges.ends_before") - 1).alias("n_tokens"),
        (~F.col("is_cut_off") | (F.col("place") < F.col("documents") - 1)).alias(
            "terminated"
        ),
    )


def _scan_blocks(
    separator: int,
    token_bytes: int,
    block_tokens: int,
    types: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each block in which a document ends, either at a separator or at the end of a truncated file."""
    for batch in batches:
        for file, file_tokens, offset in map(dict.values, batch.to_pylist()):
            count = min(block_tokens, file_tokens - offset)
            filesystem, path = FileSystem.from_uri(file)
            with filesystem.open_input_file(path) as stream:
                data = stream.read_at(count * token_bytes, offset * token_bytes)
            tokens = np.frombuffer(data, f"<u{token_bytes}", count)
            ends = offset + np.flatnonzero(tokens == separator)
            if is_truncated := bool(
                offset + count == file_tokens and tokens[-1] != separator
            ):
                ends = np.append(ends, file_tokens)
            if len(ends):
                yield to_record_batch(
                    {
                        "file": [file],
                        "offset": [offset],
                        "ends": [ends],
                        "is_cut_off": [is_truncated],
                    },
                    types,
                )
