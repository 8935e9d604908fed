"""Queries that fit a model to the logs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from faultline.models import (
    anomalies,
    blame,
    clients,
    forecast,
    request_errors,
    templates,
)
from faultline.operators.holdout import last_day_start
from faultline.operators.parsing import parse_requests
from faultline.plans.inputs import read_parsed_records, read_requests
from faultline.sources.catalog import log_topic, read_table
from faultline.sources.scratch import new_scratch_path


def request_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the error probability of each request on the last day, using a model trained on earlier days."""
    topic = log_topic(data_dir)
    cutoff = last_day_start(topic.read(spark), "record_time")
    train_requests = parse_requests(replace(topic, until=cutoff).read(spark))
    model = request_errors.fit_error_model(
        train_requests, new_scratch_path(spark, "error-model")
    )
    return request_errors.predict_errors(
        model, parse_requests(replace(topic, since=cutoff).read(spark))
    )


def abusive_client_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every client for abuse, using a model trained on analyst labels."""
    return clients.score_abuse(
        read_requests(spark, data_dir), read_table(spark, data_dir, "client_labels")
    )


def client_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five clusters by their request and error patterns."""
    return clients.cluster_clients(read_requests(spark, data_dir))


def error_blame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-client and per-URL contributions to the error rate, each controlling for the other."""
    return blame.split_blame(read_requests(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly request counts for each high-traffic URL on the last day."""
    return forecast.forecast_last_day(read_parsed_records(spark, data_dir))


def traffic_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each minute's distribution of statuses, URLs, clients and sizes."""
    return anomalies.score_minutes(read_requests(spark, data_dir))


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates per endpoint, using URL templates mined from the logs."""
    return templates.mine_templates(read_requests(spark, data_dir))
