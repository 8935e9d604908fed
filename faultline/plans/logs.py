"""Access log queries: parsing, publishing, ingestion, downsampling and topic health checks."""

from pyspark.sql import DataFrame, SparkSession

from faultline.analyses import arrival
from faultline.analyses.reader_lag import compute_lag_history
from faultline.analyses.summaries import downsample_requests
from faultline.functions.clock import utc_day
from faultline.jobs.corrections import MinuteMetricsTable, count_by_minute
from faultline.jobs.publish import read_publish_outcomes, publish_requests
from faultline.jobs.resume import resume_readers
from faultline.operators.parsing import REQUEST_FIELDS
from faultline.plans.inputs import run_to_completion, read_parsed_records, read_requests
from faultline.sources.catalog import SCHEMAS, log_topic, read_table
from faultline.sources.scratch import materialize, new_scratch_path
from faultline.sources.tables import KeyedTable, read_or_empty
from faultline.sources.topics import RECORD_ID, TopicArchive
from faultline.streaming.digests import SilenceAlerts
from faultline.streaming.ingest import LogIngest
from faultline.streaming.sequences import CleanLog


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log record that has a status into client, method, URL, status, size and error flag."""
    return read_requests(spark, data_dir).select(*RECORD_ID, *REQUEST_FIELDS)


def publish_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish served requests as log lines and return each request's line or rejection."""
    scratch_dir = new_scratch_path(spark, "publish")
    topic = TopicArchive(f"{scratch_dir}/http-logs")
    quarantine_path = f"{scratch_dir}/quarantine"
    publish_requests(
        read_table(spark, data_dir, "served_requests"),
        topic,
        quarantine_path,
        delivery="served",
    )
    return read_publish_outcomes(spark, topic, quarantine_path)


def ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log stream and return daily counts of stored and quarantined records."""
    return run_to_completion(LogIngest, spark, log_topic(data_dir)).result()


def resume_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stopped consumer's resume offset per partition and what it consumes from that offset."""
    offsets_table = KeyedTable(
        spark, new_scratch_path(spark, "positions"), SCHEMAS["offset_commits"]
    )
    commits_df = read_table(spark, data_dir, "offset_commits")
    return resume_readers(
        read_table(spark, data_dir, "log_records"), commits_df, offsets_table
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the log topic, which the monitor silently skips."""
    return arrival.find_offset_gaps(read_table(spark, data_dir, "log_records"))


def reader_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly lag of each log topic consumer, in unread records and errors."""
    return compute_lag_history(
        read_parsed_records(spark, data_dir),
        read_table(spark, data_dir, "offset_commits"),
    )


def parse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, partially parsed and duplicate records per hour to detect log format changes."""
    return arrival.summarize_parse_quality(read_parsed_records(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag between a request and its log line reaching the topic."""
    return arrival.profile_ingestion_lag(read_requests(spark, data_dir))


def late_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published minutes corrected by late-arriving lines, with metrics and alerts before and after."""
    minute_counts_df = materialize(count_by_minute(read_requests(spark, data_dir)))
    metrics_table = MinuteMetricsTable(spark, new_scratch_path(spark, "minutes"))
    metrics_table.publish(minute_counts_df, load="history")
    metrics_table.correct(minute_counts_df, load="history")
    return metrics_table.changes()


def sample_logs_keep_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the log for long-term storage, keeping all errors and a weighted 10% sample of the rest."""
    path = new_scratch_path(spark, "sample")
    sample_df = downsample_requests(
        read_table(spark, data_dir, "log_records")
    ).withColumn("day", utc_day("record_time"))
    sample_df.write.parquet(path, partitionBy="day")
    return read_or_empty(spark, path, sample_df.schema).select(
        *RECORD_ID, "record_time", "status", "weight"
    )


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent log lines and return each request with its number of copies."""
    return (
        run_to_completion(CleanLog, spark, log_topic(data_dir))
        .result()
        .drop("record_value")
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a log topic partition received no records for more than five minutes."""
    return run_to_completion(SilenceAlerts, spark, log_topic(data_dir)).result()
