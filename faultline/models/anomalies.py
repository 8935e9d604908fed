"""Unsupervised anomaly scoring of each minute's traffic distribution.

Each request has four *facets*: its status, the site section of its URL, its client's network and
the order of magnitude of its size. The baseline is each value's relative frequency over the full
history. A minute's distance from it, per facet, is based on the G statistic of the minute's counts.

Traffic is bursty, so the statistic is far from its theoretical distribution and depends on volume.
It is therefore standardized only against minutes of similar volume, using the median and IQR.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.addresses import url_route
from faultline.functions.clock import MINUTE, period_start
from faultline.sources.scratch import materialize

FACETS = ("status", "url", "client", "size")

_IQR_PER_STDDEV = 1.349
_MIN_SPREAD = 0.25


def _facet_values() -> list[Column]:
    magnitude = F.pow(10, F.floor(F.log10(F.greatest("size", F.lit(1))))).cast("bigint")
    return [
        F.col("status").cast("string").alias("status"),
        F.substring_index(url_route("url"), "/", 4).alias("url"),
        F.substring_index(F.substring_index("ip", ".", 3), ":", 3).alias("client"),
        F.when(F.col("size").isNull(), "-")
        .otherwise(F.concat(magnitude.cast("string"), F.lit("+")))
        .alias("size"),
    ]


def score_minutes(requests: DataFrame) -> DataFrame:
    """Return each minute's robust z-score per facet, combined ``score``, and most anomalous facet and value."""
    counts = (
        requests.withColumn("minute_start", period_start("record_time", MINUTE))
        .unpivot("minute_start", _facet_values(), "facet", "value")
        .groupBy("minute_start", "facet", "value")
        .agg(F.count("*").alias("seen"))
    )
    # Each value has one row per minute, so the window partitions don't grow with traffic.
    counts = materialize(
        counts.withColumn(
            "seen_ever", F.sum("seen").over(Window.partitionBy("facet", "value"))
        )
    )
    volumes = (
        counts.filter(F.col("facet") == "status")
        .groupBy("minute_start")
        .agg(F.sum("seen").alias("requests"))
    )
    volumes = materialize(volumes)
    total_requests = volumes.agg(F.sum("requests")).first()[0]

    expected = F.col("requests") * (F.col("seen_ever") / F.lit(total_requests))
    g_term = F.col("seen") * F.log(F.col("seen") / expected)
    distances = materialize(
        counts.join(volumes, "minute_start")
        .groupBy("minute_start", "requests", "facet")
        .agg(
            F.sqrt(F.greatest(2 * F.sum(g_term), F.lit(0.0))).alias("distance"),
            F.max(F.struct(g_term, "value"))["value"].alias("value"),
        )
        .withColumn(
            "volume_class",
            F.floor(F.log2(F.least("requests", F.lit(_get_volume_cap(volumes))))),
        )
    )

    q1, median, q3 = (
        F.percentile_approx("distance", [0.25, 0.5, 0.75])[index] for index in range(3)
    )
    spread = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_SPREAD))
    baselines = distances.groupBy("facet", "volume_class").agg(
        median.alias("median"), spread.alias("spread")
    )

    z_score = F.col("z_score")
    top_contributor = F.max(F.struct(z_score, "facet", "value"))
    # Safe to broadcast: one row per facet and power-of-two volume class.
    return (
        distances.join(F.broadcast(baselines), ["facet", "volume_class"])
        .withColumn(
            "z_score",
            F.greatest(
                (F.col("distance") - F.col("median")) / F.col("spread"), F.lit(0.0)
            ),
        )
        .groupBy("minute_start", "requests")
        .agg(
            *(
                F.max(F.when(F.col("facet") == facet, z_score)).alias(f"{facet}_score")
                for facet in FACETS
            ),
            F.sqrt(F.sum(z_score * z_score)).alias("score"),
            top_contributor["facet"].alias("main_facet"),
            top_contributor["value"].alias("main_value"),
        )
    )


def _get_volume_cap(volumes: DataFrame) -> int | None:
    """Return the 90th percentile of requests per minute.

    The busiest 10% of minutes share one volume class; otherwise a spike would only be compared with itself.
    """
    return volumes.agg(F.percentile_approx("requests", 0.9)).first()[0]
