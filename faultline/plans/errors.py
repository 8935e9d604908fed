"""Error statistics over historical logs: breakdowns, trends and root causes."""

from pyspark.sql import DataFrame, SparkSession

from faultline.analyses import (
    breakdowns,
    budgets,
    change_points,
    clusters,
    diagnosis,
    summaries,
    trends,
)
from faultline.jobs.totals import RunningTotals, partition_by_day
from faultline.operators import counts
from faultline.plans.inputs import read_requests
from faultline.policy import ENTITY_RULES
from faultline.sources.catalog import read_table
from faultline.sources.scratch import new_scratch_path
from faultline.sources.tables import read_or_empty, overwrite_partitions


def entity_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error counts and error rates for the site, every client and every URL."""
    return counts.entity_stats(read_requests(spark, data_dir))


def top_error_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five clients and the five URLs with the highest error rates."""
    return counts.top_offenders(
        counts.count_by_entity(read_requests(spark, data_dir), rules=ENTITY_RULES)
    )


def error_stats_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge history into running totals day by day, replaying the last day to simulate a rerun."""
    partitions = list(
        partition_by_day(
            read_table(spark, data_dir, "log_records"), new_scratch_path(spark, "days")
        ).items()
    )
    totals = RunningTotals(spark, new_scratch_path(spark, "totals"))
    for day, records in partitions + partitions[-1:]:
        totals.merge_day(records, day)
    return totals.read()


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals by day, method and status, with all subtotals."""
    return breakdowns.build_status_cube(read_requests(spark, data_dir))


def route_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates per route, to reveal failures spread over many low-traffic URLs."""
    return breakdowns.aggregate_by_route(read_requests(spark, data_dir))


def subnet_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates per subnet, to reveal offenders spread over neighbouring IP addresses."""
    return breakdowns.aggregate_by_network(read_requests(spark, data_dir))


def agent_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors per user-agent version, to reveal a broken app release or an attack tool."""
    return breakdowns.aggregate_by_user_agent(read_requests(spark, data_dir))


def broken_link_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrer pages that link to missing URLs."""
    return breakdowns.find_broken_links(read_requests(spark, data_dir))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dominant status and the error sources or targets for each client or URL alert."""
    return diagnosis.summarize_alert_evidence(read_requests(spark, data_dir))


def global_alert_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site-wide alert, find the smallest set of URLs without which it would not have fired."""
    return diagnosis.find_root_causes(read_requests(spark, data_dir))


def offender_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failing clients and URLs by shared errors, so that each scan or failure is reported as one case."""
    return clusters.offender_clusters(read_requests(spark, data_dir))


def url_daily_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with a significant day-over-day increase in error rate."""
    return trends.detect_daily_regressions(read_requests(spark, data_dir))


def url_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a URL returned only server errors."""
    return trends.detect_outages(read_requests(spark, data_dir))


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute error rates and flag spikes relative to the preceding 30 minutes."""
    return trends.detect_spikes(read_requests(spark, data_dir))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when a route burned its 1% server error budget fast enough to trigger a page."""
    return budgets.detect_fast_burns(read_requests(spark, data_dir))


def error_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the site-wide and per-URL history at error rate change points."""
    return change_points.segment_error_rates(read_requests(spark, data_dir))


def approx_affected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients with errors on each URL from a table of daily sketches."""
    path = new_scratch_path(spark, "client-sketches")
    overwrite_partitions(
        summaries.build_daily_client_sketches(read_requests(spark, data_dir)),
        path,
        ["day"],
    )
    return summaries.estimate_affected_clients(
        read_or_empty(spark, path, summaries.SKETCH_SCHEMA)
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-size percentiles per URL, to reveal truncated or oversized responses."""
    return summaries.estimate_size_quantiles(read_requests(spark, data_dir))
