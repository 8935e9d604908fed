"""Jobs over ordered requests: sessionization, log deduplication and retries after server errors.

Their summaries keep one narrow row per request, so duplicates are detected even when they arrive
in different micro-batches.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    batch_number,
    period_number,
)
from faultline.operators.grouping import merge_spans
from faultline.operators.ordered import with_previous
from faultline.operators.parsing import parse_requests, filter_non_empty
from faultline.policy import MIN_SERVER_ERROR_STATUS
from faultline.sources.history import TICK, seconds_to_ticks
from faultline.sources.scratch import materialize
from faultline.sources.topics import RECORD_ID, RECORD_ORDER
from faultline.streaming.revising import Delivery, ReportingJob

_DIGEST_BYTES = 16


def _parse_requests_with_tick(records: DataFrame) -> DataFrame:
    return parse_requests(records).withColumn(TICK, batch_number("record_time"))


class _SessionizationJob(ReportingJob):
    """A job that groups requests into sessions, each stored under the tick of its last request.

    New requests can only extend or merge sessions, so existing sessions are reused instead of
    rereading their requests, no matter how long ago they started.
    """

    def new_and_standing(
        self, delivery: Delivery, join_key: str, gap_seconds: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated new requests and the existing sessions they might extend."""
        new_requests = delivery.rows.join(
            delivery.earlier(delivery.touched), list(RECORD_ID), "left_anti"
        ).distinct()
        existing = self.results.standing(
            delivery,
            delivery.touched.widened(before=seconds_to_ticks(gap_seconds)).onwards(),
        )
        return new_requests, existing.join(delivery.rows, join_key, "left_semi")


@dataclass(kw_only=True)
class ClientSessions(_SessionizationJob):
    """Groups each client's requests into sessions, which end after more than ``pause_seconds`` of inactivity."""

    pause_seconds: int = 30 * MINUTE

    schema = (
        "ip string, started_at timestamp, requests bigint, errors bigint, "
        "last struct<record_time: timestamp, record_partition: bigint, record_offset: bigint, is_error: boolean>"
    )
    key = ("ip", "started_at")

    def summarize(self, records: DataFrame) -> DataFrame:
        return filter_non_empty(_parse_requests_with_tick(records), "ip").select(
            TICK, *RECORD_ORDER, "ip", "is_error"
        )

    def revise(self, delivery: Delivery) -> None:
        new_requests, existing = self.new_and_standing(
            delivery, "ip", self.pause_seconds
        )
        new_sessions = new_requests.select(
            "ip",
            F.col("record_time").alias("started_at"),
            F.lit(1).alias("requests"),
            F.col("is_error").cast("int").alias("errors"),
            F.struct(*RECORD_ORDER, "is_error").alias("last"),
        )
        bounds = {
            "start": F.unix_micros("started_at"),
            "end": F.unix_micros("last.record_time"),
        }
        intervals = existing.drop(TICK).unionByName(new_sessions).withColumns(bounds)
        aggregations = {
            "started_at": F.min,
            "requests": F.sum,
            "errors": F.sum,
            "last": F.max,
        }
        sessions = merge_spans(
            intervals, ["ip"], self.pause_seconds * MICROS_PER_SECOND, aggregations
        )
        self.results.revise(
            delivery,
            existing,
            sessions.withColumn(TICK, batch_number("last.record_time")),
        )

    def result(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        ended_at = F.col("last.record_time").alias("ended_at")
        ended_in_error = F.col("last.is_error").alias("ended_in_error")
        return (
            super()
            .result()
            .select("ip", "started_at", ended_at, "requests", "errors", ended_in_error)
        )


@dataclass(kw_only=True)
class CleanLog(_SessionizationJob):
    """Deduplicates log lines, keeping the first occurrence and counting its duplicates in ``copies``.

    A request is a duplicate if identical bytes arrived at most ``resend_seconds`` earlier. Lines are
    grouped by the first 128 bits of their SHA-256 digest, and the raw bytes are joined back afterwards.
    """

    resend_seconds: int = 10 * MINUTE

    schema = (
        "record_partition bigint, record_offset bigint, record_time timestamp, record_value binary, "
        "status int, copies bigint, digest binary, last_sent_at timestamp"
    )
    key = ("digest", *RECORD_ID)

    def summarize(self, records: DataFrame) -> DataFrame:
        digest = F.unhex(F.substring(F.sha2("record_value", 256), 1, 2 * _DIGEST_BYTES))
        return _parse_requests_with_tick(records).select(
            TICK, *RECORD_ORDER, "status", digest.alias("digest")
        )

    def revise(self, delivery: Delivery) -> None:
        new_requests, existing = self.new_and_standing(
            delivery, "digest", self.resend_seconds
        )
        new_groups = new_requests.withColumns(
            {"copies": F.lit(0), "last_sent_at": F.col("record_time")}
        )
        intervals = new_groups.unionByName(existing.drop("record_value")).select(
            "digest",
            F.unix_micros("record_time").alias("start"),
            F.unix_micros("last_sent_at").alias("end"),
            F.struct(*RECORD_ORDER, "status").alias("first"),
            (F.col("copies") + 1).alias("arrivals"),
        )
        gap_micros = self.resend_seconds * MICROS_PER_SECOND
        merged_groups = merge_spans(
            intervals, ["digest"], gap_micros, {"first": F.min, "arrivals": F.sum}
        )

        last_sent_at = F.timestamp_micros("end")
        derived_columns = {
            "copies": F.col("arrivals") - 1,
            "last_sent_at": last_sent_at,
            TICK: batch_number(last_sent_at),
        }
        raw_lines = delivery.records.select(*RECORD_ID, "record_value")
        raw_lines = raw_lines.union(existing.select(raw_lines.columns)).dropDuplicates(
            RECORD_ID
        )
        deduplicated = (
            merged_groups.select("*", "first.*")
            .withColumns(derived_columns)
            .join(raw_lines, list(RECORD_ID))
        )
        self.results.revise(delivery, existing, deduplicated)

    def result(self) -> DataFrame:
        """Return the deduplicated log lines so far."""
        return super().result().drop("digest", "last_sent_at")


@dataclass(kw_only=True)
class RetryRecovery(ReportingJob):
    """Matches each server error to the next successful request with the same client, method and URL.

    This is a sort-based as-of join. A stream-stream join would pair every failure of a high-volume
    client with every one of its successes before selecting the earliest.
    """

    retry_seconds: int = MINUTE

    schema = (
        "record_partition bigint, record_offset bigint, ip string, url string, failed_at timestamp, "
        "recovered_at timestamp"
    )
    key = RECORD_ID

    def summarize(self, records: DataFrame) -> DataFrame:
        is_server_error = F.col("status") >= MIN_SERVER_ERROR_STATUS
        attempts = _parse_requests_with_tick(records).filter(
            is_server_error | ~F.col("is_error")
        )
        # Null out partition and offset on successes so that those with the same timestamp are deduplicated.
        failure_id_columns = (
            F.when(is_server_error, F.col(name)).alias(name) for name in RECORD_ID
        )
        return attempts.select(
            TICK, "ip", "method", "url", "record_time", "is_error", *failure_id_columns
        )

    def revise(self, delivery: Delivery) -> None:
        join_keys = ["ip", "method", "url"]
        is_failure = F.col("is_error")
        affected_ranges = delivery.touched.widened(
            before=seconds_to_ticks(self.retry_seconds)
        )
        attempts = delivery.so_far(
            affected_ranges.widened(after=seconds_to_ticks(self.retry_seconds))
        )
        failures = materialize(
            attempts.filter(
                is_failure & (F.col("ip") != "") & (F.col("url") != "")
            ).distinct()
        )

        # Prefilter by time bucket: only the few successes shortly after a failure need sorting.
        time_bucket = period_number("record_time", self.retry_seconds)
        retry_buckets = failures.select(
            *join_keys, F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot")
        )
        successes = (
            attempts.filter(~is_failure)
            .withColumn("slot", time_bucket)
            .join(retry_buckets, retry_buckets.columns, "left_semi")
        )

        # Sort newest first, with failures first on ties so that a simultaneous success is not a recovery.
        sort_order = [
            F.desc("record_time"),
            *(F.asc_nulls_last(name) for name in RECORD_ID),
        ]
        timeline = failures.unionByName(successes.drop("slot").distinct())
        matched = with_previous(
            timeline,
            join_keys,
            sort_order,
            F.when(~is_failure, F.col("record_time")),
            "next_success",
        )
        delay_micros = F.unix_micros("next_success") - F.unix_micros("record_time")
        recovered_at = F.when(
            delay_micros <= self.retry_seconds * MICROS_PER_SECOND,
            F.col("next_success"),
        )
        outcomes = matched.withColumns(
            {"failed_at": F.col("record_time"), "recovered_at": recovered_at}
        )
        self.report(delivery, affected_ranges, outcomes.filter(is_failure))
