"""Queries for calibrating, loading, validating and tuning thresholds."""

from pyspark.sql import DataFrame, SparkSession

from faultline.analyses import estimators, tuning
from faultline.jobs.calibrate import calibrate, calibrate_on_counts, read_calibration
from faultline.jobs.threshold_tables import save_period_thresholds, save_url_thresholds
from faultline.jobs.totals import RunningTotals, partition_by_day
from faultline.operators import calibration, documents
from faultline.operators.alerts import get_eligible_checks
from faultline.operators.counts import count_by_batch, count_by_entity
from faultline.plans.inputs import read_requests
from faultline.policy import ENTITY_RULES, IP
from faultline.sources.catalog import log_topic, read_table
from faultline.sources.scratch import new_scratch_path


def _batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_eligible_checks(count_by_batch(read_requests(spark, data_dir)))


def _entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_entity(read_requests(spark, data_dir), rules=ENTITY_RULES)


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the calibration job and return the saved thresholds, metadata and top offenders."""
    scratch_dir = new_scratch_path(spark, "calibration")
    archive_path, monitor_path = (
        f"{scratch_dir}/{name}/thresholds.json" for name in ("archive", "monitor")
    )
    calibrate(spark, log_topic(data_dir), [archive_path, monitor_path])
    return read_calibration(spark, monitor_path).drop("calculated_at", "error")


def validate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate thresholds and report the alerts they would raise on the calibration data."""
    path = f"{new_scratch_path(spark, 'calibration')}/thresholds.json"
    return calibrate(spark, log_topic(data_dir), [path]).validation


def calibrate_from_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate and validate thresholds on running totals merged day by day instead of the raw log."""
    scratch_dir = new_scratch_path(spark, "calibration")
    totals = RunningTotals(spark, f"{scratch_dir}/totals")
    for day, records_df in partition_by_day(
        read_table(spark, data_dir, "log_records"), f"{scratch_dir}/days"
    ).items():
        totals.merge_day(records_df, day)
    return calibrate_on_counts(
        totals.entity_counts(), [f"{scratch_dir}/thresholds.json"]
    ).validation


def threshold_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence intervals for the calibration percentiles, given the client and URL sample sizes."""
    return estimators.estimate_percentile_interval(_entity_counts(spark, data_dir))


def load_threshold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each version of the threshold file as the monitor would at startup."""
    versions_df = read_table(spark, data_dir, "threshold_files")
    return documents.parse_documents(versions_df).drop("saved_at", "body", "metadata")


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top three clients and URLs of each saved calibration as report lines for operators."""
    return documents.offender_report(
        read_table(spark, data_dir, "threshold_files").drop("saved_at")
    )


def thresholds_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a threshold history table by calibrating each 30-minute period independently."""
    return save_period_thresholds(
        read_table(spark, data_dir, "log_records"),
        new_scratch_path(spark, "threshold-history"),
    )


def per_url_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of per-URL thresholds, each calibrated on that URL's history."""
    return save_url_thresholds(
        read_table(spark, data_dir, "log_records"),
        new_scratch_path(spark, "url-thresholds"),
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest calibration out of sample, computing each day's alerts with thresholds from prior days."""
    return calibration.backtest_walk_forward(read_requests(spark, data_dir))


def threshold_candidate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each saved threshold version over the full history to measure its alert volume."""
    return tuning.replay_versions(
        _batch_checks(spark, data_dir), read_table(spark, data_dir, "threshold_files")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume for thresholds from 0% to 100% in 1% steps."""
    return tuning.sweep_thresholds(_batch_checks(spark, data_dir))


def minimum_volume_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and error coverage for each minimum request count from 1 to 20."""
    return tuning.sweep_minimum_volumes(
        count_by_batch(read_requests(spark, data_dir), rules=ENTITY_RULES)
    )


def thresholds_for_alert_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest thresholds at which at most 1%, 5%, 10% or 25% of checks raise an alert."""
    return tuning.find_thresholds_for_budgets(_batch_checks(spark, data_dir))


def ip_threshold_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against analyst labels for client thresholds in 1% steps."""
    counts_df = count_by_entity(read_requests(spark, data_dir), rules=[IP])
    return tuning.compute_precision_recall(
        counts_df, read_table(spark, data_dir, "client_labels")
    )


def abuse_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first alert for each client that analysts labeled abusive."""
    counts_df = count_by_batch(read_requests(spark, data_dir), rules=[IP])
    return tuning.compute_detection_delays(
        counts_df, read_table(spark, data_dir, "client_labels")
    )


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate client and URL thresholds using an approximate percentile."""
    return estimators.approximate_thresholds(_entity_counts(spark, data_dir))


def clipped_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate client and URL thresholds with sigma clipping so past attacks can't inflate them."""
    return estimators.estimate_sigma_clipped_thresholds(_entity_counts(spark, data_dir))


def smoothed_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth client and URL error rates, shrinking low-volume estimates toward the baseline rate."""
    return estimators.smooth_rates(_entity_counts(spark, data_dir))
