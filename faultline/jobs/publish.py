"""Publish structured request records as access-log lines for the monitor to consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.lines import format_log_line
from faultline.sources.tables import read_or_empty, write_delivery
from faultline.sources.topics import Sink, Source

REQUIRED_FIELDS = ("ip", "http_method", "url", "status_code")
TEXT_FIELDS = ("ip", "http_method", "url", "user_agent")


def publish_requests(
    requests: DataFrame, sink: Sink, quarantine_path: str, delivery: str
) -> None:
    """Drop duplicate rows and send one log line per request to ``sink``, keyed by ``request_id``.

    Requests with a missing required field or an embedded line break are written to ``quarantine_path``
    with the rejection reason. Publishing again with the same ``delivery`` name is treated as a retry.
    """
    has_missing_field = F.greatest(*(F.col(name).isNull() for name in REQUIRED_FIELDS))
    has_line_break = F.concat_ws("", *TEXT_FIELDS).rlike(r"[\r\n]")
    reason = F.when(has_missing_field, "missing_field").when(
        has_line_break, "line_break"
    )
    write_delivery(
        requests.filter(reason.isNotNull()).distinct().withColumn("reason", reason),
        quarantine_path,
        delivery,
    )

    line = format_log_line(
        ip=F.col("ip"),
        time=F.col("served_at"),
        method=F.col("http_method"),
        url=F.col("url"),
        status=F.col("status_code"),
        size=F.col("size_bytes"),
        agent=F.col("user_agent"),
    )
    valid_df = requests.filter(reason.isNull()).distinct()
    key = F.col("request_id").cast("string")
    sink.send(
        valid_df.select(
            key.alias("key"), line.alias("value"), F.col("served_at").alias("sent_at")
        ),
        delivery,
    )


def read_publish_outcomes(
    spark: SparkSession, topic: Source, quarantine_path: str
) -> DataFrame:
    """Read each request's publish status from the topic and the quarantine table."""
    published_df = topic.read(spark).select(
        F.col("record_key").cast("string").cast("bigint").alias("request_id"),
        F.lit(True).alias("published"),
        F.col("record_value").cast("string").alias("log_line"),
    )
    rejected_df = read_or_empty(spark, quarantine_path, "request_id bigint").withColumn(
        "published", F.lit(False)
    )
    return published_df.unionByName(rejected_df, allowMissingColumns=True)
