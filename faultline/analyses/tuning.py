"""What-if analyses for threshold tuning: alert volume and affected entities for each candidate setting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.numbers import rate
from faultline.operators.counts import dimension_rows
from faultline.operators.documents import saved_thresholds
from faultline.operators.ordered import with_running_sums
from faultline.operators.quantiles import (
    covers_percent,
    with_cumulative_weights,
    rate_histogram,
)
from faultline.policy import (
    BATCH_SECONDS,
    DEFAULT_THRESHOLDS,
    IP,
    Thresholds,
    by_dimension,
    is_dimension,
    rule_value,
)

BUDGET_PERCENTS = (1, 5, 10, 25)
MIN_VOLUME_SWEEP_LIMIT = 20


def replay_versions(checks: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the alerts each valid threshold version would raise on per-batch ``checks``, by alert type.

    To avoid joining checks to versions, checks are aggregated into a rate histogram and unioned with
    the thresholds. A running sum in descending rate order then gives the counts for each version.
    """
    error_rate = F.col("error_rate")
    histogram = _count_checks_and_maxima(checks, error_rate, "batch_id").toDF(
        "dimension", "error_rate", "alerts", "batches"
    )
    is_high_severity = error_rate > rule_value("high_severity_above")
    histogram = histogram.withColumn(
        "high_alerts", F.when(is_high_severity, F.col("alerts"))
    )
    candidates = (
        saved_thresholds(versions)
        .drop("saved_at")
        .withColumnRenamed("saved_threshold", "error_rate")
    )
    measure_cols = ("alerts", "high_alerts", "batches")
    sort_order = [error_rate.desc(), F.asc_nulls_last("version_id")]
    combined = histogram.unionByName(candidates, allowMissingColumns=True)
    running_sums = with_running_sums(combined, ["dimension"], sort_order, measure_cols)
    return running_sums.filter(F.col("version_id").isNotNull()).select(
        "version_id",
        rule_value("alert_type"),
        error_rate.alias("threshold"),
        *(F.col(f"{name}_before").alias(name) for name in measure_cols),
    )


def _count_checks_and_maxima(
    checks: DataFrame, value: Column, group_col: str
) -> DataFrame:
    """Per dimension and ``value``, count the checks with that value and the ``group_col`` groups with that maximum.

    A batch or entity alerts if its maximum does, so the second count replaces a distinct count.
    """
    is_group_row = F.col(group_col).isNotNull()
    return (
        checks.select(
            "dimension", group_col, value.alias("value"), value.alias("own_value")
        )
        .groupingSets(
            [["dimension", "value"], ["dimension", group_col]],
            "dimension",
            "value",
            group_col,
        )
        .agg(F.count("*").alias("checks"), F.max("own_value").alias("highest"))
        .groupBy("dimension", "highest")
        .agg(_sum_where(~is_group_row, "checks"), F.count_if(is_group_row))
    )


def _min_non_alerting_percent() -> Column:
    """Return the error rate rounded up to a whole percentage, using exact integer arithmetic."""
    return F.expr("(100 * errors + total - 1) div total").cast("int")


def _explode_threshold_percents(histogram: DataFrame) -> DataFrame:
    return histogram.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
    )


def _sum_where(condition: Column, measure_col: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(measure_col))), F.lit(0))


def sweep_thresholds(checks: DataFrame) -> DataFrame:
    """Count alerts and alerting entities per alert type at each integer threshold from 0% to 100%."""
    histogram = _count_checks_and_maxima(
        checks, _min_non_alerting_percent(), "entity"
    ).toDF("dimension", "quiet_from", "checks", "entities")
    histogram = histogram.unionByName(
        dimension_rows(checks.sparkSession), allowMissingColumns=True
    )
    is_alert = F.col("threshold_pct") < F.col("quiet_from")
    return (
        _explode_threshold_percents(histogram)
        .groupBy(rule_value("alert_type"), "threshold_pct")
        .agg(
            F.zeroifnull(F.sum("checks")).alias("checks"),
            _sum_where(is_alert, "checks").alias("alerts"),
            _sum_where(is_alert, "entities").alias("entities"),
        )
    )


def sweep_minimum_volumes(
    counts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sweep_limit: int = MIN_VOLUME_SWEEP_LIMIT,
) -> DataFrame:
    """Count alerts on per-batch ``counts``, with their share of all errors, per minimum volume up to ``sweep_limit``."""
    exceeds_threshold = rate("errors", "total") > by_dimension(thresholds)
    histogram = (
        counts.groupBy(
            "dimension",
            F.least("total", F.lit(sweep_limit)).alias("volume"),
            exceeds_threshold.alias("is_over"),
        )
        .agg(F.count("*").alias("rates"), F.sum("errors").alias("errors"))
        .withColumn("min_requests", F.explode(F.sequence(F.lit(1), F.lit(sweep_limit))))
    )
    is_eligible = F.col("volume") >= F.col("min_requests")
    is_alert = is_eligible & F.col("is_over")
    return histogram.groupBy(rule_value("alert_type"), "min_requests").agg(
        _sum_where(is_eligible, "rates").alias("checks"),
        _sum_where(is_alert, "rates").alias("alerts"),
        rate(_sum_where(is_alert, "errors"), F.sum("errors")).alias("share_of_errors"),
    )


def find_thresholds_for_budgets(
    checks: DataFrame, budget_percents: Sequence[int] = BUDGET_PERCENTS
) -> DataFrame:
    """Per alert type, find the lowest observed rate that keeps the percentage of alerting checks within each budget."""
    checks_above = F.col("weight_in_group") - F.col("weight_before") - F.col("weight")
    return (
        with_cumulative_weights(rate_histogram(checks), ["dimension"], "error_rate")
        .withColumn("budget_pct", F.explode(F.lit(list(budget_percents))))
        .filter(covers_percent(100 - F.col("budget_pct")))
        .groupBy(rule_value("alert_type"), "budget_pct")
        .agg(
            F.max("weight_in_group").alias("checks"),
            F.min("error_rate").alias("threshold"),
            F.max(checks_above).alias("alerts"),
        )
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest conclusive label for each IP as ``ip``, ``labeled_at`` and ``abusive``."""
    latest = F.max(F.struct("labeled_at", "label_id", "abusive")).alias("latest")
    conclusive_labels = labels.filter(F.col("abusive").isin(0, 1))
    return (
        conclusive_labels.groupBy("ip")
        .agg(latest)
        .select("ip", "latest.labeled_at", "latest.abusive")
    )


def compute_precision_recall(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall against analysts' abuse labels for each whole-percent IP threshold."""
    clients = counts.filter(
        is_dimension(IP) & (F.col("total") >= IP.min_requests_to_alert)
    )
    histogram = (
        clients.join(get_latest_labels(labels), F.col("entity") == F.col("ip"))
        .groupBy(_min_non_alerting_percent().alias("quiet_from"), "abusive")
        .agg(F.count("*").alias("clients"))
        .unionByName(
            dimension_rows(counts.sparkSession, [IP]), allowMissingColumns=True
        )
    )
    is_flagged = F.col("threshold_pct") < F.col("quiet_from")
    is_abusive = F.col("abusive") == 1
    true_positives = F.col("true_positives")
    return (
        _explode_threshold_percents(histogram)
        .groupBy("threshold_pct")
        .agg(
            _sum_where(is_flagged & is_abusive, "clients").alias("true_positives"),
            _sum_where(is_flagged & ~is_abusive, "clients").alias("false_positives"),
            _sum_where(~is_flagged & is_abusive, "clients").alias("false_negatives"),
        )
        .withColumn(
            "precision",
            F.try_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall",
            F.try_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )


def compute_detection_delays(
    counts: DataFrame, labels: DataFrame, threshold: float = IP.default_threshold
) -> DataFrame:
    """Compute the time to first alert, if any, for each IP labeled abusive.

    ``counts`` are per batch. The delay is measured from the start of the client's first batch to the end
    of its first alerting batch. ``requests_unnoticed`` counts its requests up to that point.
    """
    abusive_ips = get_latest_labels(labels).filter(F.col("abusive") == 1)
    batches = (
        counts.filter(is_dimension(IP))
        .withColumnRenamed("entity", "ip")
        .join(abusive_ips, "ip", "left_semi")
    )
    batch_id = F.col("batch_id")
    first_alert_batch = F.col("detected_in")
    is_alert = (F.col("total") >= IP.min_requests_to_alert) & (
        rate("errors", "total") > threshold
    )
    # A client has at most one row per ten-second batch, so window partitions don't grow with traffic.
    return (
        batches.withColumn(
            "detected_in",
            F.min(F.when(is_alert, batch_id)).over(Window.partitionBy("ip")),
        )
        .groupBy("ip")
        .agg(
            F.sum("total").alias("requests"),
            F.sum("errors").alias("errors"),
            F.min(batch_id).alias("first_batch_id"),
            ((F.min(first_alert_batch) + 1 - F.min(batch_id)) * BATCH_SECONDS).alias(
                "seconds_to_alert"
            ),
            _sum_where(
                first_alert_batch.isNull() | (batch_id <= first_alert_batch), "total"
            ).alias("requests_unnoticed"),
        )
    )
