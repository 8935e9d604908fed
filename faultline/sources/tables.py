"""Parquet output tables with idempotent writes."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.sources import files
from faultline.sources.scratch import cached, materialize, scratch_scope
from faultline.sources.snapshots import Snapshot

Schema = StructType | str


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read the columns in ``schema`` from a table, or return an empty DataFrame if it doesn't exist yet."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, path):
        return empty_frame(spark, struct_type)
    return spark.read.load(path, file_format, struct_type).select(*struct_type.names)


def delivery_folder(path: str, delivery: str) -> str:
    """Return a delivery's directory under ``path``. Retries overwrite it, so the name must not allow path traversal."""
    if not re.fullmatch(r"[\w.-]+", delivery):
        raise ValueError(
            f"a delivery's name may hold only letters, digits, '_', '.' and '-', unlike {delivery!r}"
        )
    return f"{path}/delivery={delivery}"


def write_delivery(df: DataFrame, path: str, delivery: str) -> DataFrame:
    """Write ``df`` to its own delivery directory and read it back. A retry overwrites the directory."""
    delivery_path = delivery_folder(path, delivery)
    df.write.parquet(delivery_path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(delivery_path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    The rebalance hint coalesces small partitions into few files and splits large ones across tasks.
    """
    writer = df.hint("rebalance", *partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(path, file_format, mode="overwrite", partitionBy=list(partition_by))


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with unique keys.

    Rows with equal ``keys`` must have the same values in the ``split_by`` partition columns and the numeric
    ``grows_with`` column. Only matching partitions and ranges are listed and scanned, so the cost of an
    insert scales with the new rows rather than the table size.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    split_by: Sequence[str]
    grows_with: str

    def read(self) -> DataFrame:
        """Read the full table."""
        return read_or_empty(self.spark, self.path, self.schema)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the same partitions and ``grows_with`` range as ``df``."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        segments = (
            F.concat(F.lit(f"/{name}="), F.col(name).cast("string"))
            for name in self.split_by
        )
        path_col = F.concat(F.lit(self.path), *segments)
        paths, *bounds = df.agg(
            F.collect_set(path_col), F.min(self.grows_with), F.max(self.grows_with)
        ).first()
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return empty_frame(self.spark, self.schema)
        existing_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        return existing_df.filter(F.col(self.grows_with).between(*bounds))

    def insert_missing(self, df: DataFrame) -> None:
        """Append the rows whose keys are not in the table yet. Keys must be unique within ``df``."""
        if not files.exists(self.spark, self.path):
            self._append(df)
            return
        with cached(df):
            self._append(
                df.join(
                    self.read_near(df).select(*self.keys), list(self.keys), "left_anti"
                )
            )

    def _append(self, df: DataFrame) -> None:
        df.write.parquet(self.path, mode="append", partitionBy=list(self.split_by))


class KeyedTable:
    """A table with one row per key and atomic commits."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._schema = schema
        self._snapshot = Snapshot(spark, path)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._snapshot.version

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        df = self._snapshot.read("rows", partitions)
        return empty_frame(self._snapshot.spark, self._schema) if df is None else df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._snapshot.commit({"rows": df})

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing all existing rows that match on ``keys``."""
        if not self.version:
            self.replace(df)
            return
        with scratch_scope(df.sparkSession):
            df = materialize(df)
            if not df.isEmpty():
                unmatched_df = self.read().join(
                    df.select(*keys), list(keys), "left_anti"
                )
                self.replace(df.unionByName(unmatched_df))

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: str | None = None,
        part: Column | None = None,
    ) -> bool:
        """Apply ``merge_fn`` to the union of the existing rows and ``df``. Return whether a commit was made.

        A ``load`` ID is recorded in the same commit, so that load is never merged twice. If all merges use the same
        ``part``, a partition number derived from the row key, each reads and rewrites only the affected partitions.
        """
        merged_loads = self._snapshot.note.get("loads", [])
        if load in merged_loads:
            return False
        metadata = None if load is None else {"loads": [*merged_loads, load]}
        affected_partitions = (
            None if part is None else set(df.agg(F.collect_set(part)).first()[0])
        )
        self._snapshot.commit(
            {"rows": merge_fn(self.read(affected_partitions).unionByName(df))},
            metadata,
            part,
        )
        return True
