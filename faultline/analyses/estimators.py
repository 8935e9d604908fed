"""Alternative threshold and error-rate estimators: per-URL, approximate, robust and smoothed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import period_number
from faultline.functions.numbers import TOLERANCE
from faultline.operators.calibration import floor_or_default
from faultline.operators.counts import (
    ENTITY_KEY,
    calibration_rates,
    count_by_entity,
    dimension_rows,
    with_error_rate,
)
from faultline.operators.quantiles import (
    with_cumulative_weights,
    interpolated_quantile,
    rate_histogram,
    value_at_rank,
)
from faultline.policy import (
    CALIBRATION_PERCENTILE,
    ENTITY_RULES,
    PERIOD_SECONDS,
    URL,
    by_dimension,
    rule_value,
)
from faultline.sources.scratch import materialize

CLIP_DEVIATIONS = 3
RANK_ACCURACY = 10_000
"""Approximate percentiles have a relative rank error of at most ``1 / RANK_ACCURACY``."""

_CONFIDENCE_Z = 1.96
_VARIANCE_EPSILON = 1e-12


def _apply_rule_floor(estimate: Column) -> Column:
    return floor_or_default(
        estimate, rule_value("threshold_floor"), rule_value("default_threshold")
    )


def estimate_url_thresholds(
    requests: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Estimate each URL's threshold from its per-period error rates, ignoring periods with too few requests."""
    bucketed_requests = requests.withColumn(
        "period", period_number("record_time", period_seconds)
    )
    eligible_rate = F.when(
        F.col("total") >= URL.min_requests_to_calibrate, F.col("error_rate")
    )
    return (
        with_error_rate(count_by_entity(bucketed_requests, ["period"], [URL]))
        .groupBy(F.col("entity").alias("url"))
        .agg(
            F.count(eligible_rate).alias("periods"),
            F.percentile(eligible_rate, CALIBRATION_PERCENTILE).alias("p99_rate"),
        )
        .withColumn(
            "threshold",
            floor_or_default(
                F.col("p99_rate"), URL.threshold_floor, URL.default_threshold
            ),
        )
    )


def approximate_thresholds(counts: DataFrame) -> DataFrame:
    """Estimate client and URL thresholds with a quantile sketch, in a single bounded-memory aggregation."""
    placeholders = dimension_rows(counts.sparkSession, ENTITY_RULES)
    return (
        calibration_rates(counts)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            F.count("error_rate").alias("entities"),
            F.percentile_approx(
                "error_rate", CALIBRATION_PERCENTILE, RANK_ACCURACY
            ).alias("p99_rate"),
        )
        .withColumn("threshold", _apply_rule_floor(F.col("p99_rate")))
    )


def estimate_percentile_interval(counts: DataFrame) -> DataFrame:
    """Estimate the calibration percentile for clients and for URLs, with a 95% confidence interval.

    The number of entities below the true percentile is binomial regardless of the rate distribution, so
    two order statistics bound it. A bound is null if there are too few entities for its rank to exist.
    """
    error_rate = F.col("error_rate")
    expected_rank = F.col("weight_in_group") * CALIBRATION_PERCENTILE
    margin = _CONFIDENCE_Z * F.sqrt(expected_rank * (1 - CALIBRATION_PERCENTILE))
    return (
        with_cumulative_weights(
            rate_histogram(calibration_rates(counts)), ["dimension"], "error_rate"
        )
        .groupBy("dimension")
        .agg(
            F.sum("weight").alias("entities"),
            interpolated_quantile(error_rate, CALIBRATION_PERCENTILE).alias("p99_rate"),
            value_at_rank(error_rate, F.floor(expected_rank - margin)).alias(
                "p99_at_least"
            ),
            value_at_rank(error_rate, F.ceil(expected_rank + margin) + 1).alias(
                "p99_at_most"
            ),
        )
    )


def estimate_sigma_clipped_thresholds(
    counts: DataFrame, num_stddevs: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Estimate thresholds after excluding outlier entities by sigma clipping.

    Rates more than ``num_stddevs`` standard deviations above the mean are removed iteratively until
    convergence. The retained set is always all rates up to some cutoff, so each iteration is one filtered
    aggregation over the rate histogram, and only the two cutoffs change between iterations.
    """
    histogram = materialize(rate_histogram(calibration_rates(counts)))
    cutoffs = {rule.dimension: float("inf") for rule in ENTITY_RULES}
    iterations = dict.fromkeys(cutoffs, 0)
    min_rates = dict.fromkeys(cutoffs, 0.0) | dict(
        histogram.groupBy("dimension").min("error_rate").collect()
    )

    def compute_clipped_stats(rates: DataFrame) -> DataFrame:
        error_rate = F.col("error_rate")
        is_inlier = error_rate <= by_dimension(cutoffs)
        weight = F.when(is_inlier, F.col("weight"))
        # Shift by the minimum rate so that identical rates have a variance of exactly zero.
        shifted = error_rate - by_dimension(min_rates)
        shifted_mean = F.sum(weight * shifted) / F.sum(weight)
        variance = F.greatest(
            F.sum(weight * shifted * shifted) / F.sum(weight) - shifted_mean**2,
            F.lit(0.0),
        )
        return rates.groupBy("dimension").agg(
            F.zeroifnull(F.sum("weight")).alias("entities"),
            F.zeroifnull(F.sum(weight)).alias("kept"),
            F.max(F.when(is_inlier, error_rate)).alias("highest"),
            (F.min(error_rate) + shifted_mean + num_stddevs * F.sqrt(variance)).alias(
                "limit"
            ),
        )

    while (
        unconverged := compute_clipped_stats(histogram)
        .filter(F.col("highest") > F.col("limit") + TOLERANCE)
        .collect()
    ):
        for row in unconverged:
            cutoffs[row.dimension] = row.limit + TOLERANCE
            iterations[row.dimension] += 1

    placeholders = dimension_rows(counts.sparkSession, ENTITY_RULES)
    return compute_clipped_stats(
        histogram.unionByName(placeholders, allowMissingColumns=True)
    ).select(
        "dimension",
        "entities",
        "kept",
        by_dimension(iterations).alias("rounds"),
        _apply_rule_floor(F.col("limit")).alias("threshold"),
    )


def smooth_rates(counts: DataFrame) -> DataFrame:
    """Shrink error rates toward their dimension's mean, more strongly for entities with fewer requests.

    The empirical Bayes prior is a beta distribution, fitted by the method of moments to entities with enough requests.
    """
    counts = materialize(counts.select(*ENTITY_KEY, "total", "errors"))
    mean = F.avg("error_rate")
    variance = F.var_pop("error_rate")
    weight = F.when(variance < _VARIANCE_EPSILON, 0.0).otherwise(
        F.greatest(mean * (1 - mean) / variance - 1, F.lit(0.0))
    )
    priors = (
        calibration_rates(counts)
        .groupBy("dimension")
        .agg(mean.alias("prior_mean"), weight.alias("prior_weight"))
    )
    prior_errors = F.col("prior_mean") * F.col("prior_weight")
    # The broadcast side has one row per dimension.
    return (
        counts.join(F.broadcast(priors), "dimension", "left")
        .fillna(0.0, ["prior_mean", "prior_weight"])
        .withColumn(
            "smoothed_rate",
            (F.col("errors") + prior_errors) / (F.col("total") + F.col("prior_weight")),
        )
    )
