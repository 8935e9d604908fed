"""Find URLs that alert in the same batches, using an exact set-overlap join with prefix filtering.

Order all batches by ascending alert count, and split each URL's batches into a prefix and a suffix of
the last ``min_shared - 1``. Two URLs with ``min_shared`` batches in common must share a prefix batch
(Chaudhuri, Ganti and Kaushik, 2006). An alert storm affecting every URL therefore generates no candidate
pairs by itself; suffix batches are only looked up afterwards, to verify the candidates from the prefixes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.grouping import with_group_totals
from faultline.policy import URL
from faultline.sources.scratch import materialize

MIN_SHARED_BATCHES = 3
URLS_PER_TILE = 500


def find_co_alerting_urls(
    alerts: DataFrame,
    min_shared: int = MIN_SHARED_BATCHES,
    tile_size: int = URLS_PER_TILE,
) -> DataFrame:
    """Return all URL pairs that alert together in at least ``min_shared`` batches, with their Jaccard similarity."""
    memberships = _build_batch_memberships(alerts, min_shared)
    candidates = _generate_candidate_pairs(memberships.filter("in_prefix"), tile_size)

    # Shared batches missed by the prefix join are all in the suffix of the URL whose prefix ends first.
    suffixes = (
        memberships.filter(~F.col("in_prefix"))
        .groupBy("url")
        .agg(F.collect_list("batch_id").alias("tail"))
    )
    membership_lookup = memberships.select(
        F.col("url").alias("other"), "batch_id", F.lit(1).alias("found")
    )
    pairs = (
        candidates.join(materialize(suffixes), "url", "left")
        .withColumn("batch_id", F.explode_outer("tail"))
        .join(membership_lookup, ["other", "batch_id"], "left")
        .groupBy(*candidates.columns)
        .agg((F.col("shared_in_prefix") + F.count("found")).alias("shared_batches"))
    )

    shared_batches = F.col("shared_batches")
    left = F.struct("url", "batches")
    right = F.struct(
        F.col("other").alias("url"), F.col("other_batches").alias("batches")
    )
    first = F.least(left, right)
    second = F.greatest(left, right)
    return pairs.filter(shared_batches >= min_shared).select(
        first["url"].alias("url_a"),
        second["url"].alias("url_b"),
        shared_batches,
        first["batches"].alias("batches_a"),
        second["batches"].alias("batches_b"),
        (
            shared_batches
            / (F.col("batches") + F.col("other_batches") - shared_batches)
        ).alias("overlap"),
    )


def _build_batch_memberships(alerts: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per URL and batch, flagged as prefix or suffix, for URLs in at least ``min_shared`` batches."""
    url_batches = alerts.filter(F.col("alert_type") == URL.alert_type).select(
        F.col("entity").alias("url"), "batch_id"
    )
    url_batches = with_group_totals(
        materialize(url_batches), ["batch_id"], "url", {"crowd": (F.sum, F.lit(1))}
    )

    # A URL has at most one row per ten-second batch, so these windows don't grow with traffic.
    sort_key = F.struct("crowd", "batch_id")
    rank_window = Window.partitionBy("url").orderBy("crowd", "batch_id")
    url_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        url_batches.withColumns(
            {
                "batches": F.count("*").over(url_window),
                "number": F.row_number().over(rank_window),
            }
        )
        .filter(F.col("batches") >= min_shared)
        .withColumn("in_prefix", F.col("number") <= F.col("batches") - (min_shared - 1))
        .withColumn(
            "prefix_end", F.max(F.when(F.col("in_prefix"), sort_key)).over(url_window)
        )
        .drop("number")
    )


def _generate_candidate_pairs(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Return URL pairs whose prefixes intersect. Skewed batches are salted into tiles to spread them across tasks."""
    num_tiles = F.ceil(F.col("crowd") / tile_size)
    sort_key = F.struct("prefix_end", "url")
    tile_id = F.pmod(F.xxhash64("url"), num_tiles)
    left = prefixes.select(
        "batch_id", tile_id.alias("tile"), "url", "batches", sort_key.alias("turn")
    )
    right = prefixes.select(
        "batch_id",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        F.col("url").alias("other"),
        F.col("batches").alias("other_batches"),
        sort_key.alias("other_turn"),
    )
    return (
        left.join(right.hint("merge"), ["batch_id", "tile"])
        .filter(F.col("turn") < F.col("other_turn"))
        .groupBy("url", "batches", "other", "other_batches")
        .agg(F.count("*").alias("shared_in_prefix"))
    )
