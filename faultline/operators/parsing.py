"""Parsing of raw log records into requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import lines
from faultline.policy import MIN_ERROR_STATUS

REQUEST_FIELDS = ("log_line", "ip", "method", "url", "status", "size", "is_error")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    Catalyst pushes filters through projections by inlining their expressions, which would rerun a
    regex or JSON parser for every reference. It never inlines a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def parse_lines(df: DataFrame) -> DataFrame:
    """Add the request fields parsed from ``log_line``. All are null if the line has no status.

    Unused fields are pruned from the plan, so their regexes are never evaluated.
    """
    is_request = F.col("status").isNotNull()
    return with_column_evaluated_once(
        df, "status", lines.status_code("log_line")
    ).withColumns(
        {
            "ip": F.when(is_request, lines.client_ip("log_line")),
            "method": F.when(is_request, lines.http_method("log_line")),
            "url": F.when(is_request, lines.request_url("log_line")),
            "size": F.when(is_request, lines.response_size("log_line")),
            "is_error": F.col("status") >= MIN_ERROR_STATUS,
        }
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add the decoded ``log_line`` and request fields to every record, including non-request records."""
    return parse_lines(
        records.withColumn("log_line", lines.decode_line(F.col("record_value")))
    )


def parse_requests(records: DataFrame) -> DataFrame:
    """Parse records and keep only requests, i.e. records with a status code."""
    return parse_records(records).filter(F.col("status").isNotNull())


def filter_non_empty(requests: DataFrame, field: str) -> DataFrame:
    """Keep requests with a non-empty ``field`` (``ip`` or ``url``). A plain filter would evaluate its regex twice."""
    return with_column_evaluated_once(requests, field, F.col(field)).filter(
        F.col(field) != ""
    )


def with_line_time(parsed: DataFrame) -> DataFrame:
    """Add ``line_time``, the event time in the log line, or null if it cannot be parsed."""
    return with_column_evaluated_once(parsed, "line_time", lines.line_time("log_line"))
