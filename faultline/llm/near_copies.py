"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Rows with the same shingle set are deduplicated into one *node*.
2. Nodes with the same minimum shingle hash are likely similar and share a bucket (``family``). Those
   that match the bucket's most typical node form its *core* cluster, and the rest its non-core cluster.
   Each cluster is partitioned into *groups* of bounded size, each stored with its token union.
3. Prefix filtering: a set can only match sets that contain one of its rarest tokens. The matrix rows
   for those tokens therefore list every candidate cluster, and common passages stay out of the join.
4. An overlap bound is computed for the candidate groups, and only sets that pass it are compared.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words than
the shingle size yields a single shingle, and a text without words matches nothing. Shingles are
compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrays import lengths_to_parent_indices
from faultline.llm.blocks import BLOCK_BYTES
from faultline.llm.frames import (
    arrow_schema,
    document_id,
    stepwise,
    text_hash,
    to_record_batch,
)
from faultline.llm.parcels import FAN_OUT
from faultline.llm.shingles import build_shingle_sets
from faultline.llm.token_groups import GROUP_TYPE, TokenGroup, spanning_forest_edges
from faultline.operators.components import with_components
from faultline.operators.grouping import with_group_totals
from faultline.operators.ordered import top_per_group
from faultline.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    The remaining settings limit the work per task and do not affect results.
    """

    words: int = 5
    percent: int = 75
    group_members: int = 256
    group_tokens: int = 2**18
    block_bytes: int = BLOCK_BYTES
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )


class SimilarityJoin(NamedTuple):
    """All matches in a corpus, without expanding identical shingle sets into pairs."""

    membership: DataFrame
    """Each row's ``doc_id`` and ``representative``, the smallest id with the same non-empty shingle set."""
    pairs: DataFrame
    """One row per matching pair of distinct sets: representatives ``left_id`` <= ``right_id``, and ``jaccard``."""


@stepwise
def near_copy_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    A null or empty text is its own component. Matching uses only the text, so rows with the same id may
    be in different components; a null id is the smallest only if there is no other. Other columns are
    ignored, and empty input gives empty output. Edges within a core cluster, or between cores already
    known to be connected, cannot change a component and are skipped, so large sets of near duplicates
    take linear time.
    """
    shingle_sets = _materialize_shingle_sets(docs, similarity)
    nodes = _cluster_sets(shingle_sets, similarity)
    matrix = _Matrix.of(nodes.withColumn("node", F.col("hub")), similarity)

    pairs = materialize(
        matrix.cluster_pairs().filter((F.col("a") != F.col("b")) | ~_is_core("a"))
    )
    first_group_pairs = pairs.select(
        "a", "b", F.lit(0).alias("a_part"), F.lit(0).alias("b_part")
    )
    edges = materialize(matrix.compare(first_group_pairs, spanning=True))
    core_edges = edges.filter(_is_core("a") & _is_core("b"))
    unresolved = pairs.filter(F.col("a_parts") + F.col("b_parts") > 2).join(
        core_edges, ["a", "b"], "left_anti"
    )
    if not (unresolved := materialize(unresolved)).isEmpty():
        remaining_group_pairs = _expand_group_pairs(unresolved).filter(
            F.col("a_part") + F.col("b_part") > 0
        )
        edges = edges.union(matrix.compare(remaining_group_pairs, spanning=True))

    hubs = nodes.select(F.col("hub").alias("node"), "digest", "representative")
    components = materialize(
        with_components(
            hubs, edges.select(F.col("left").alias("a"), F.col("right").alias("b"))
        )
    )
    labelled = with_group_totals(
        components, ["component"], "digest", {"component_id": (F.min, "representative")}
    )
    return shingle_sets.join(labelled, "digest", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, unchanged. Duplicate rows are kept once."""
    representatives = near_copy_components(docs, similarity).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.struct(document_id(), text_hash()).alias("key"),
    )
    distinct_docs = top_per_group(keyed_docs, ["key"], ["key"], 1)
    deduped = distinct_docs.join(
        representatives.select(F.struct("doc_id", "text_hash").alias("key")),
        "key",
        "left_semi",
    )
    return deduped.select("document.*")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoin:
    """Return all matching pairs. The output size may be quadratic.

    Nulls, empty texts and duplicate ids are handled as in ``near_copy_components``.
    """
    shingle_sets = _materialize_shingle_sets(docs, similarity)
    nodes = _cluster_sets(shingle_sets, similarity)
    matrix = _Matrix.of(nodes, similarity)
    edges = matrix.compare(_expand_group_pairs(matrix.cluster_pairs()), spanning=False)
    for side in ("left", "right"):
        edges = edges.join(
            nodes.select(
                F.col("node").alias(side), F.col("representative").alias(f"{side}_id")
            ),
            side,
        )
    ids = F.array_sort(F.array("left_id", "right_id"))
    members = shingle_sets.join(
        nodes.select("digest", "representative"), "digest", "left"
    )
    return SimilarityJoin(
        members.select(
            "doc_id", F.coalesce("representative", "doc_id").alias("representative")
        ),
        edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"),
    )


def _materialize_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sets = build_shingle_sets(
        docs,
        similarity.words,
        similarity.percent,
        similarity.block_bytes,
        similarity.fan_out,
    )
    return materialize(sets)


def _is_core(cluster_col: str) -> Column:
    return F.col(cluster_col) % 2 == 0


def _cluster_sets(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct candidate set, with its ``cluster``. Nodes in a core cluster share a ``hub``."""
    candidates = shingle_sets.filter(F.col("shared").isNotNull())
    distinct_sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("representative"),
        *(F.first(name).alias(name) for name in ("n_shingles", "shared", "typicality")),
    )
    bucket_key = F.shiftright(F.array_min("shared"), 1)
    nodes = materialize(
        distinct_sets.withColumns(
            {"node": F.monotonically_increasing_id(), "family": bucket_key}
        )
    )

    # Materialize so that adaptive query execution can split skewed buckets in the join.
    most_typical = F.max_by(
        F.struct("node", "n_shingles", "shared"), "typicality"
    ).alias("leader")
    buckets = nodes.groupBy("family").agg(most_typical, F.count("*").alias("nodes"))
    leaders = materialize(buckets.filter(F.col("nodes") > 1).drop("nodes"))

    overlap = F.size(F.array_intersect("shared", "leader.shared")).cast("long")
    total_size = F.col("n_shingles") + F.col("leader.n_shingles")
    matches_leader = (
        100 + similarity.percent
    ) * overlap >= similarity.percent * total_size
    leader = F.coalesce("leader.node", "node")
    joined = nodes.join(leaders, "family", "left").withColumn(
        "in_core", (F.col("node") == leader) | matches_leader
    )
    cluster_columns = {
        "cluster": 2 * F.col("family") + (~F.col("in_core")).cast("long"),
        "hub": F.when(F.col("in_core"), leader).otherwise(F.col("node")),
    }
    return materialize(
        joined.withColumns(cluster_columns).drop(
            "leader", "family", "in_core", "typicality"
        )
    )


@dataclass(frozen=True)
class _Matrix:
    """Materialized matrix with one row per group: ``cluster``, ``part`` of ``parts``, ``group`` and prefix tokens."""

    groups: DataFrame
    percent: int

    @classmethod
    def of(cls, nodes: DataFrame, similarity: SimilarityConfig) -> "_Matrix":
        weight = F.greatest(
            F.size("shared"), F.lit(similarity.group_tokens // similarity.group_members)
        )
        weighted = with_group_totals(
            nodes, ["cluster"], "digest", {"load": (F.sum, weight)}
        )
        n_parts = F.ceil(F.col("load") / similarity.group_tokens).cast("int")
        partitioned = weighted.withColumns(
            {"parts": n_parts, "part": F.pmod(F.hash("digest"), n_parts)}
        )
        members = F.collect_list(F.struct("node", "n_shingles", "shared")).alias(
            "members"
        )
        grouped = partitioned.groupBy("cluster", "parts", "part").agg(members)

        schema = f"cluster long, parts int, part int, group {GROUP_TYPE}, probes array<long>, keys array<long>"
        build_groups = partial(_build_groups, similarity.percent, arrow_schema(schema))
        return cls(
            materialize(grouped.mapInArrow(build_groups, schema)), similarity.percent
        )

    def cluster_pairs(self) -> DataFrame:
        """Return candidate cluster pairs ``a`` <= ``b``, with the number of parts in each cluster."""

        def explode_tokens(column: str) -> DataFrame:
            return (
                self.groups.select(F.explode(column).alias("token"), "cluster", "parts")
                .distinct()
                .alias(column)
            )

        sides = F.struct("probes.cluster", "probes.parts"), F.struct(
            "keys.cluster", "keys.parts"
        )
        a, b = F.least(*sides), F.greatest(*sides)
        joined = explode_tokens("probes").join(explode_tokens("keys"), "token")
        return (
            joined.select(a.cluster, a.parts, b.cluster, b.parts)
            .toDF("a", "a_parts", "b", "b_parts")
            .distinct()
        )

    def compare(self, pairs: DataFrame, spanning: bool) -> DataFrame:
        """Return the ``left``-``right`` edges of each group pair, or only a spanning forest if ``spanning`` is set."""
        for side in ("a", "b"):
            keys = [side, f"{side}_part"]
            pairs = pairs.join(
                self.groups.select("cluster", "part", "group").toDF(
                    *keys, f"{side}_group"
                ),
                keys,
            )
        pairs = pairs.withColumn(
            "is_same", (F.col("a") == F.col("b")) & (F.col("a_part") == F.col("b_part"))
        )
        schema = "a long, b long, left long, right long" + (
            "" if spanning else ", jaccard double"
        )
        return pairs.mapInArrow(partial(_match_groups, self.percent, spanning), schema)


def _expand_group_pairs(cluster_pairs: DataFrame) -> DataFrame:
    pairs = cluster_pairs.withColumn(
        "a_part", F.explode(F.sequence(F.lit(0), F.col("a_parts") - 1))
    )
    b_start = F.when(F.col("a") == F.col("b"), F.col("a_part")).otherwise(0)
    repartitioned = pairs.repartition("a", "b", "a_part")
    return repartitioned.select(
        "a",
        "b",
        "a_part",
        F.explode(F.sequence(b_start, F.col("b_parts") - 1)).alias("b_part"),
    )


def _build_groups(
    percent: int, types: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build token groups and their prefix-filter tokens.

    If two sets match, the larger set's ``probes`` and the smaller set's ``keys`` share a token.
    """
    for batch in batches:
        groups = [
            TokenGroup.of(*members.values.flatten()) for members in batch["members"]
        ]
        columns = {
            "group": [group._asdict() for group in groups],
            "probes": [group.leading_tokens(percent, 100) for group in groups],
            "keys": [
                group.leading_tokens(2 * percent, 100 + percent) for group in groups
            ],
        }
        yield to_record_batch(
            {name: batch[name] for name in ("cluster", "parts", "part")} | columns,
            types,
        )


def _match_groups(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges_per_pair = []
        for a, b, is_same in zip(
            batch["a_group"], batch["b_group"], batch["is_same"].to_pylist()
        ):
            edges = TokenGroup.read(a).match(TokenGroup.read(b), percent)
            if is_same:
                edges = [column[edges[0] < edges[1]] for column in edges]
            edges_per_pair.append(
                spanning_forest_edges(*edges[:2]) if spanning else edges
            )
        clusters = batch.select(["a", "b"]).take(
            lengths_to_parent_indices([len(edges[0]) for edges in edges_per_pair])
        )
        edges = dict(
            zip(("left", "right", "jaccard"), map(np.concatenate, zip(*edges_per_pair)))
        )
        yield pa.record_batch({"a": clusters["a"], "b": clusters["b"], **edges})
