"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.sources.scratch import materialize


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` ID to each ``node``, given undirected edges between ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes that
    pick the same representative among their neighbours, so the graph shrinks by a constant fraction
    and even a long chain converges in O(log n) iterations. Every other iteration picks the lowest
    node ID instead of a random one, which contracts a star in one step when its hub has a low ID.

    Both sides of each join are materialized, so adaptive execution can split partitions skewed by hubs.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges)
    while not edges.isEmpty():
        mapping = materialize(_find_representatives(edges, len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        canonical_edges = non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct())

    # Compose the mappings in reverse order so that the small tables are joined first.
    components = None
    for mapping in reversed([nodes.withColumn("leader", F.col("node")), *mappings]):
        component = F.col("leader")
        if components is not None:
            mapping = mapping.join(
                components.withColumnRenamed("node", "leader"), "leader", "left"
            )
            component = F.coalesce("component", component)
        components = mapping.withColumn("component", component).drop("leader")
    return components


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node with edges to the node with the lowest sort key among itself and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return (
            F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.col(node_col)
        )

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", sort_key("leader")).alias("leader")
    )
