"""Shared fixtures: a local Spark session and three directories of input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from faultline.session import get_session
from faultline.sources.catalog import SCHEMAS, table_path
from tests import awkward
from tests.builders import append_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone far from UTC to expose time-zone-dependent results."""
    session = get_session(
        "faultline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # These short jobs don't benefit from the optimizing JIT compiler or a class loader per stream.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.hadoop.fs.viewfs.mounttable.mounted.link./data": tmp_path_factory.mktemp(
                "mounted"
            ).as_uri(),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark) -> Iterator[None]:
    """Plan small inputs like large ones: more shuffle partitions, no coalescing and no auto-broadcast joins."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory containing a few days of synthetic web shop logs and alerts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Write each edge-case table as two Parquet files and return the data directory."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for name, rows in awkward.tables().items():
        for part in (rows[::2], rows[1::2]):
            append_parquet_file(table_path(data_dir, name), part, SCHEMAS[name])
    return data_dir


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    """Write an empty table for each schema and return the data directory."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        append_parquet_file(table_path(data_dir, name), [], schema)
    return data_dir
