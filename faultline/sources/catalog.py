"""Catalog of input tables and their schemas. Each is stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from faultline.sources.topics import RECORD_SCHEMA, TopicArchive

SCHEMAS = {
    "log_records": RECORD_SCHEMA,
    "alert_records": RECORD_SCHEMA,
    "threshold_files": "version_id bigint, saved_at timestamp, body string",
    "offset_commits": (
        "commit_id bigint, reader string, record_partition bigint, next_offset bigint, committed_at timestamp"
    ),
    "log_files": "file_path string, modified_at timestamp, file_text string",
    "served_requests": (
        "request_id bigint, served_at timestamp, ip string, http_method string, url string, "
        "status_code int, size_bytes bigint, user_agent string"
    ),
    "client_labels": "label_id bigint, ip string, abusive int, labeled_at timestamp",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def log_topic(data_dir: str) -> TopicArchive:
    """Return the archive of the access log topic."""
    return TopicArchive(table_path(data_dir, "log_records"))


def alert_topic(data_dir: str) -> TopicArchive:
    """Return the archive of the alert topic."""
    return TopicArchive(table_path(data_dir, "alert_records"))
