"""Backfill alerts from rotated log files, using the event time in each line."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import batch_start, utc_day
from faultline.functions.lines import decode_line
from faultline.operators.alerts import (
    ALERT_SCHEMA,
    get_eligible_checks,
    detect_alerts_from_counts,
)
from faultline.operators.counts import count_by_batch
from faultline.operators.parsing import parse_lines, with_line_time
from faultline.operators.payloads import with_raised_at, with_payload
from faultline.policy import DEFAULT_THRESHOLDS, GLOBAL, Thresholds, is_dimension
from faultline.sources import files
from faultline.sources.scratch import materialize, scratch_scope
from faultline.sources.tables import read_or_empty, overwrite_partitions, write_delivery


def land_files(log_files: DataFrame, output_path: str) -> None:
    """Deduplicate ``file_text`` values and write them to a new folder of text files.

    Many small logs are compacted into a few large files. Each log starts on a new line, so a byte order
    mark is handled the same way regardless of the log's position in the output file.
    """
    contents = log_files.filter(F.col("file_text") != "").select("file_text").distinct()
    contents.select(F.concat(F.lit("\n"), "file_text")).write.text(output_path)


def backfill_alerts(
    spark: SparkSession,
    logs_path: str,
    output_path: str,
    quarantine_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Compute alerts from the text files in ``logs_path`` and write them to ``output_path``, partitioned by UTC day.

    Files are deduplicated by content. Only the partitions for days covered by these logs are overwritten.
    Lines without a status or a valid timestamp are written to ``quarantine_path`` with a rejection reason.
    Empty lines are skipped.
    """
    with scratch_scope(spark):
        lines = spark.read.text(logs_path, recursiveFileLookup=True).select(
            "value", "_metadata.file_path"
        )
        lines = lines.join(
            _find_duplicate_files(spark, logs_path), "file_path", "left_anti"
        ).filter(F.col("value") != "")
        parsed = with_line_time(
            parse_lines(lines.select(decode_line(F.col("value")).alias("log_line")))
        )
        reason = F.when(F.col("status").isNull(), "no_status").when(
            F.col("line_time").isNull(), "unreadable_time"
        )
        rejected = parsed.select("log_line", reason.alias("reason")).filter(
            F.col("reason").isNotNull()
        )
        write_delivery(
            rejected,
            quarantine_path,
            "logs-" + hashlib.sha256(logs_path.encode()).hexdigest()[:16],
        )

        checks = get_eligible_checks(
            count_by_batch(parsed.filter(reason.isNull()), "line_time")
        )
        checks = materialize(
            checks.withColumn("day", utc_day(batch_start(F.col("batch_id"))))
        )
        alerts = with_payload(
            with_raised_at(
                detect_alerts_from_counts(checks, thresholds, ["day", "batch_id"])
            )
        )
        _clear_stale_partitions(checks, alerts, output_path)
        overwrite_partitions(alerts, output_path, ["day"])


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the backfilled alerts for all days."""
    return read_or_empty(spark, path, ALERT_SCHEMA)


def _find_duplicate_files(spark: SparkSession, logs_path: str) -> DataFrame:
    """Return the ``file_path`` of all but one copy of each file. Files are hashed whole, so each must be under 2 GB."""
    contents = spark.read.load(logs_path, "binaryFile", recursiveFileLookup=True)
    digests = materialize(
        contents.select("_metadata.file_path", F.sha2("content", 256).alias("digest"))
    )
    canonical_files = digests.groupBy("digest").agg(
        F.min("file_path").alias("file_path")
    )
    return materialize(
        digests.join(canonical_files, "file_path", "left_anti").select("file_path")
    )


def _clear_stale_partitions(
    checks: DataFrame, alerts: DataFrame, output_path: str
) -> None:
    """Clear partitions for backfilled days that no longer have alerts, which a partition overwrite would skip."""
    existing_days = [
        name.removeprefix("day=")
        for name in files.list_names(alerts.sparkSession, output_path)
    ]
    if not existing_days:
        return
    reprocessed_checks = checks.filter(
        is_dimension(GLOBAL) & F.col("day").cast("string").isin(existing_days)
    )
    for (day,) in (
        reprocessed_checks.select("day").subtract(alerts.select("day")).collect()
    ):
        alerts.drop("day").limit(0).write.parquet(
            f"{output_path}/day={day}", mode="overwrite"
        )
