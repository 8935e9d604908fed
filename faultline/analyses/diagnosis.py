"""Alert diagnostics: evidence for client and URL alerts, and root cause analysis for site-wide alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import batch_number
from faultline.operators.alerts import ALERT_KEY, detect_alerts_from_counts
from faultline.operators.bloom import BloomFilter
from faultline.operators.counts import (
    ENTITY_KEY,
    count_by_batch,
    count_by_entity,
    explode_by_dimension,
)
from faultline.operators.ordered import with_running_sums
from faultline.policy import (
    DEFAULT_THRESHOLDS,
    ENTITY_RULES,
    GLOBAL,
    IP,
    URL,
    Thresholds,
    is_dimension,
)
from faultline.sources.scratch import materialize


def summarize_alert_evidence(
    requests: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the most frequent status and counterpart among the errors of each client or URL alert.

    A client's counterparts are the URLs it got errors from; a URL's are the clients it returned errors to.
    Alerts are detected first, so the second pass only needs to aggregate their errors.
    """
    key_cols = ["batch_id", *ENTITY_KEY]
    batched_requests = requests.withColumn("batch_id", batch_number("record_time"))
    counts = count_by_entity(batched_requests, ["batch_id"], ENTITY_RULES)
    alerts = materialize(
        detect_alerts_from_counts(
            counts, thresholds, ["batch_id", "dimension", "errors"]
        )
    )

    failures = batched_requests.filter("is_error").withColumns(
        {"failed_ip": F.col("ip"), "failed_url": F.col("url")}
    )
    failures = explode_by_dimension(
        failures, ["batch_id", "status", "failed_ip", "failed_url"], ENTITY_RULES
    )
    counterpart = F.when(is_dimension(IP), F.col("failed_url")).otherwise(
        F.col("failed_ip")
    )
    key_hash = F.xxhash64(*key_cols)
    error_counts = (
        BloomFilter(alerts, key_hash)
        .matches(failures, key_hash)
        .withColumn("counterpart", counterpart)
        .groupingSets(
            [[*key_cols, "status"], [*key_cols, "counterpart"]],
            *key_cols,
            "status",
            "counterpart"
        )
        .agg(F.count("*").alias("tally"))
    )

    def most_frequent(name: str) -> Column:
        return F.min(
            F.when(
                F.col(name).isNotNull(), F.struct((-F.col("tally")).alias("rank"), name)
            )
        )

    aggregations = {
        "top_status": most_frequent("status")["status"],
        "counterparts": F.count("counterpart"),
        "top_counterpart": most_frequent("counterpart")["counterpart"],
        "top_counterpart_errors": -most_frequent("counterpart")["rank"],
    }
    evidence = error_counts.groupBy(*key_cols).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return alerts.join(evidence, key_cols).select(*ALERT_KEY, "errors", *aggregations)


def find_root_causes(
    requests: DataFrame, requests_per_error: int = round(1 / GLOBAL.default_threshold)
) -> DataFrame:
    """Find the smallest set of URLs responsible for each batch's error rate exceeding ``1 / requests_per_error``.

    A URL's *excess* is the number of additional successful requests needed to bring it down to that rate.
    A batch alerts while its total excess is positive, so greedily removing the largest first is optimal.
    """
    counts = count_by_batch(requests, rules=[URL])
    excess = requests_per_error * F.col("errors") - F.col("total")
    # URLs without positive excess are never removed, so aggregate them into one row per batch that sorts last.
    candidates = (
        counts.groupBy("batch_id", F.when(excess > 0, F.col("entity")).alias("url"))
        .agg(F.sum("total").alias("total"), F.sum("errors").alias("errors"))
        .withColumns({"excess": excess, "urls": F.lit(1)})
    )
    ranked = with_running_sums(
        candidates, ["batch_id"], [F.desc("excess"), "url"], ["excess", "urls"]
    )
    return ranked.filter(F.col("excess_in_group") > F.col("excess_before")).select(
        "batch_id",
        "url",
        (F.col("urls_before") + 1).cast("int").alias("rank"),
        F.col("total").alias("total_requests"),
        "errors",
    )
