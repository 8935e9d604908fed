"""Streaming queries on the log topic other than the monitor. Each runs to the end of the archive."""

from pyspark.sql import DataFrame, SparkSession

from faultline.plans.inputs import run_to_completion
from faultline.sources.catalog import log_topic
from faultline.streaming.digests import ErrorHeavyHitters
from faultline.streaming.sequences import ClientSessions, RetryRecovery
from faultline.streaming.stateful import EventTimeRates, FirstSeenErrors
from faultline.streaming.windows import AlertTransitions, SlidingAlerts, TopFailingUrls


def stream_event_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute error rates by event time, tolerating late data and clock skew."""
    return run_to_completion(EventTimeRates, spark, log_topic(data_dir)).result()


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client and URL alerts over five-minute windows that slide every minute."""
    return run_to_completion(SlidingAlerts, spark, log_topic(data_dir)).result()


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batches in which an entity started alerting, changed severity or recovered."""
    return run_to_completion(AlertTransitions, spark, log_topic(data_dir)).result()


def stream_top_failing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top five URLs by error rate for each 30-minute window."""
    return run_to_completion(TopFailingUrls, spark, log_topic(data_dir)).result()


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client, reporting each session's errors and whether it ended with one."""
    return run_to_completion(ClientSessions, spark, log_topic(data_dir)).result()


def stream_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server error with the time of its first successful retry within a minute, if any."""
    return run_to_completion(RetryRecovery, spark, log_topic(data_dir)).result()


def stream_first_seen_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first occurrence of each error status per URL, and whether the URL had succeeded before."""
    return run_to_completion(FirstSeenErrors, spark, log_topic(data_dir)).result()


def approx_error_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients and URLs with at least 0.5% of all errors, using a fixed-size sketch."""
    return run_to_completion(ErrorHeavyHitters, spark, log_topic(data_dir)).result()
