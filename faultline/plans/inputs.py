"""Shared input helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.parsing import parse_records, parse_requests
from faultline.operators.payloads import extract_valid_alerts
from faultline.sources.catalog import read_table
from faultline.sources.scratch import new_scratch_path
from faultline.sources.topics import Source
from faultline.streaming.job import StreamJob


def read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all log records, including non-request records."""
    return parse_records(read_table(spark, data_dir, "log_records"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse log records, keeping only requests."""
    return parse_requests(read_table(spark, data_dir, "log_records"))


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated alerts from the alert topic."""
    return extract_valid_alerts(read_table(spark, data_dir, "alert_records"))


def run_to_completion[Job: StreamJob](
    job_cls: type[Job], spark: SparkSession, source: Source
) -> Job:
    """Run a streaming job over all of ``source`` in a new scratch directory and return the job."""
    job_dir = new_scratch_path(spark, job_cls.__name__)
    return job_cls(
        spark, source, output=f"{job_dir}/output", progress=f"{job_dir}/progress"
    ).drain()
