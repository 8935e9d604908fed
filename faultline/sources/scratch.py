"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from faultline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/faultline/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a scratch table and read it back to truncate its lineage."""
    return _write_and_reload(frame, _new_table_path(frame.sparkSession))


def materialize_with_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``frame`` and also return the named aggregates observed over all rows during the write."""
    observation = Observation()
    return materialize(frame.observe(observation, *aggregates)), Row(**observation.get)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = _new_table_path(frame.sparkSession)
        with scratch_scope(frame.sparkSession):
            return _write_and_reload(operator(frame, *args, **kwargs), result_path)

    return wrapper


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables written by ``materialize`` inside the block and delete them on exit."""
    table_paths: list[str] = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in table_paths:
            files.delete_owned_path(spark, path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "table")
    if (table_paths := _scoped_tables.get()) is not None:
        table_paths.append(path)
    return path


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
