"""Cluster failing clients and URLs into connected components linked by shared errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.alerts import detect_alerts_from_counts
from faultline.operators.components import with_components
from faultline.operators.counts import ENTITY_KEY, explode_by_dimension
from faultline.operators.grouping import with_group_totals
from faultline.policy import DEFAULT_THRESHOLDS, ENTITY_RULES, Thresholds, is_dimension
from faultline.sources.scratch import materialize, tidy


@tidy
def offender_clusters(
    requests: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign each failing client and URL to a cluster, identified by its lexicographically smallest member."""
    pair_counts = materialize(
        requests.groupBy("ip", "url").agg(
            F.count("*").alias("total"), F.count_if("is_error").alias("errors")
        )
    )
    entity_counts = (
        explode_by_dimension(pair_counts, ["total", "errors"], ENTITY_RULES)
        .filter(F.col("entity") != "")
        .groupBy(*ENTITY_KEY)
        .agg(F.sum("total").alias("total"), F.sum("errors").alias("errors"))
    )
    # Give low ids to nodes with many errors, so their neighbours merge with them in the first iteration.
    nodes = materialize(
        detect_alerts_from_counts(entity_counts, thresholds, ["dimension", "errors"])
        .orderBy(F.desc("errors"), F.xxhash64("entity"))
        .select(*ENTITY_KEY, F.monotonically_increasing_id().alias("node"))
    )

    edges = pair_counts.filter(F.col("errors") > 0)
    for rule, endpoint_col in zip(ENTITY_RULES, ("a", "b"), strict=True):
        node_ids = (
            nodes.filter(is_dimension(rule))
            .select("entity", "node")
            .toDF(rule.dimension, endpoint_col)
        )
        edges = edges.join(node_ids, rule.dimension)

    components = with_components(nodes, edges.select("a", "b")).withColumn(
        "member", F.concat_ws(":", *ENTITY_KEY)
    )
    totals = {"cluster": (F.min, "member")}
    totals |= {
        f"cluster_{rule.dimension}s": (F.sum, is_dimension(rule).cast("int"))
        for rule in ENTITY_RULES
    }
    return with_group_totals(
        materialize(components), ["component"], "node", totals
    ).select("member", *totals)
