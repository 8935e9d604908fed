"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, repeated for every epoch. A document's virtual
finish time is its queue's cumulative word count, including the document, divided by the source's target.
Sorting by finish time interleaves the queues so that any contiguous range has approximately the target
proportions. The mix is the prefix of that order that fits the budget.

Documents are never split. A document larger than its source's remaining target would block its queue
until the budget is exhausted, so it is skipped in favor of shorter ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import (
    broadcast_if_small,
    document_id,
    stepwise,
    text_hash,
    valid_utf8_text,
)
from faultline.llm.texts import WORD_PATTERN
from faultline.operators.ordered import with_running_sums, with_rank
from faultline.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is assigned
    cyclically to the sources in code point order, nulls last. ``budget`` is the size of the mix as a multiple
    of the corpus word count, and no document is sampled more than ``max_epochs`` times. Long documents are
    skipped only if a source would otherwise fall short of its target by more than the fraction ``tolerance``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or min(self.budget, self.tolerance) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights, a budget and a tolerance of at least 0, and at least one epoch"
            )


@stepwise
def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

    Sizes are word counts. A source's target is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the other sources by weight. Null is treated as its own source. Null text has size 0,
    and rows without words are never sampled. Duplicate rows count as separate documents, other columns are
    ignored, and empty input returns an empty DataFrame. The result is deterministic for the same rows and recipe.
    """
    sized_docs = materialize(_with_size_and_row_id(docs, document_id()))
    docs_with_targets = materialize(_with_targets(sized_docs, recipe))
    copy_counts = (
        _schedule_rows(docs_with_targets, recipe)
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
    )
    plan = docs_with_targets.join(copy_counts, "row", "left").fillna({"copies": 0})
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the unmodified rows selected by ``plan_mix`` in mix order, with one row per sampled copy."""
    sized_docs = stepwise(_with_size_and_row_id)(docs, F.struct("*").alias("document"))
    schedule = _schedule_rows(
        _with_targets(sized_docs.drop("document"), recipe), recipe
    )
    return (
        sized_docs.select("row", "document")
        .join(schedule, "row")
        .orderBy("position")
        .select("document.*")
    )


def _with_size_and_row_id(docs: DataFrame, carried: Column) -> DataFrame:
    """Compute each row's word count and a unique row ID. IDs are stable only once the result is materialized."""
    return docs.select(
        carried,
        F.monotonically_increasing_id().alias("row"),
        F.col("source").cast("string"),
        F.regexp_count(valid_utf8_text(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        F.xxhash64(document_id(), text_hash()).alias("identity"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = with_rank(sources, [], [F.asc_nulls_last("source")], "rank")
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") - 1) % len(weights)]
    ).drop("rank")


def _with_targets(sized_docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add ``source_size``, ``target`` and ``budget``, all in words.

    Targets are allocated by water-filling: sources are exhausted in order of size per unit weight. For each
    source, assume all earlier ones are exhausted and divide the remaining budget by the remaining weight.
    The fill level is the maximum of these ratios.
    """
    sources = materialize(
        sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted = _with_weights(sources, recipe.weights)
    exhaustion_order = F.try_divide("source_size", "weight").asc_nulls_last()
    totals = materialize(
        with_running_sums(
            weighted, [], [exhaustion_order, "source"], ["source_size", "weight"]
        )
    )

    budget = F.col("source_size_in_group") * float(recipe.budget)
    remaining = budget - F.col("source_size_before") * recipe.max_epochs
    fill_level = totals.agg(
        F.max(
            F.try_divide(remaining, F.col("weight_in_group") - F.col("weight_before"))
        )
    ).first()[0]
    target = F.least(
        F.col("weight") * (fill_level or 0.0),
        F.col("source_size") * float(recipe.max_epochs),
    )
    targets = totals.select("source", "source_size", target, budget).toDF(
        "name", "source_size", "target", "budget"
    )
    return sized_docs.join(
        broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")


def _schedule_rows(docs_with_targets: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the ``row`` ID and ``position`` (word offset in the mix) of each sampled copy.

    Both running sums use range partitioning, so no single task processes a large source or the whole mix.
    """
    eligible = docs_with_targets.filter((F.col("size") > 0) & (F.col("target") > 0))
    epochs = F.explode(F.sequence(F.lit(1), F.lit(recipe.max_epochs))).alias("epoch")
    queued = eligible.select(
        "row", "source", "size", "identity", "target", "budget", epochs
    )
    queued = queued.withColumn(
        "draw", F.xxhash64(F.lit(recipe.seed), "epoch", "identity")
    ).drop("identity")
    queued = _skip_oversized_rows(_with_cumulative_size(queued), recipe.tolerance)

    finish_time = (F.col("size_before") + F.col("size")) / F.col("target")
    with_finish_time = queued.select(
        "row", "source", "size", "budget", finish_time.alias("finish")
    )
    scheduled = with_running_sums(with_finish_time, [], ["finish", "source"], ["size"])
    within_budget = F.col("size_before") + F.col("size") <= F.col("budget")
    return scheduled.filter(within_budget).select(
        "row", F.col("size_before").alias("position")
    )


@stepwise
def _with_cumulative_size(queued: DataFrame) -> DataFrame:
    """Add ``size_before``, the total word count of the preceding rows in the same source's queue."""
    return with_running_sums(
        queued, ["source"], ["epoch", "draw", "row"], ["size"]
    ).drop("size_in_group")


def _skip_oversized_rows(queued: DataFrame, tolerance: float) -> DataFrame:
    """For queues that miss their target by more than ``tolerance``, drop pending rows larger than the gap.

    Repeats until each queue is within tolerance or has no remaining row that fits. The loop terminates because
    each iteration drops the blocking row and either narrows the gap or leaves no rows pending.
    """
    remaining = F.col("target") - F.col("size_before")
    exceeds_target = F.col("size") > remaining
    while True:
        blocking_rows = queued.filter(
            exceeds_target & (remaining > tolerance * F.col("target"))
        )
        gaps = blocking_rows.select(
            F.col("source").alias("name"), remaining.alias("gap")
        )
        if gaps.isEmpty():
            return queued
        with_gaps = queued.join(
            broadcast_if_small(gaps), F.col("source").eqNullSafe(F.col("name")), "left"
        )
        should_keep = (
            F.col("gap").isNull() | ~exceeds_target | (F.col("size") <= F.col("gap"))
        )
        queued = _with_cumulative_size(
            with_gaps.filter(should_keep).drop("name", "gap", "size_before")
        )
