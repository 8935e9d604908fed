"""A day-ahead forecast of hourly requests for each high-traffic URL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import DAY, HOUR, period_number
from faultline.operators.counts import ENTITY_KEY, count_by_entity
from faultline.policy import GLOBAL, URL, is_dimension
from faultline.sources.scratch import materialize

MIN_TRAINING_REQUESTS = 50
SHRINKAGE_PRIOR_REQUESTS = 200
"""With this many training requests in an hour, a URL's history and the site-wide profile get equal weight."""

_HOURS_PER_DAY = DAY // HOUR


def forecast_last_day(
    parsed: DataFrame, min_requests: int = MIN_TRAINING_REQUESTS
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` requests for each hour of the last day, training on earlier days.

    A URL's typical count for an hour is its median over the training days, which is robust to a
    one-off spike or outage. For small counts the median is mostly noise, so it is shrunk towards the
    URL's median daily total distributed according to the site-wide hourly profile.
    """
    hourly = count_by_entity(
        parsed.withColumn("hour", period_number("record_time", HOUR)),
        ["hour"],
        [GLOBAL, URL],
    )
    lifetime_total = F.sum("total").over(Window.partitionBy(*ENTITY_KEY))
    hourly = materialize(
        hourly.withColumn("lifetime", lifetime_total)
        .filter(is_dimension(GLOBAL) | (F.col("lifetime") >= min_requests))
        .withColumns(
            {
                "day": F.floor(F.col("hour") / _HOURS_PER_DAY),
                "hour": F.pmod("hour", F.lit(_HOURS_PER_DAY)),
            }
        )
        .select(*ENTITY_KEY, "day", "hour", "total")
    )
    days = sorted(
        hourly.filter(is_dimension(GLOBAL)).agg(F.collect_set("day")).first()[0]
    ) or [0]
    *training_days, test_day = days

    # Zero-fill hours without requests, so every entity has a row for each hour of each day.
    grid = (
        hourly.select(*ENTITY_KEY)
        .distinct()
        .withColumn("day", F.explode(F.lit(days)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))))
        .join(hourly, [*ENTITY_KEY, "day", "hour"], "left")
        .fillna({"total": 0})
    )
    training_count = F.when(F.col("day") < test_day, F.col("total"))
    profiles = materialize(
        grid.repartition(*ENTITY_KEY)
        .withColumn(
            "daily", F.sum(training_count).over(Window.partitionBy(*ENTITY_KEY, "day"))
        )
        .groupBy(*ENTITY_KEY, "hour")
        .agg(
            F.median(training_count).alias("typical"),
            F.median("daily").alias("typical_day"),
            F.sum("daily").alias("training_requests"),
            F.max(F.when(F.col("day") == test_day, F.col("total"))).alias("actual"),
        )
    )

    site_counts = dict(
        profiles.filter(is_dimension(GLOBAL))
        .select("hour", F.zeroifnull("typical") + 1)
        .collect()
    )
    hourly_shares = F.lit(
        [
            site_counts.get(hour, 0.0) / max(sum(site_counts.values()), 1)
            for hour in range(_HOURS_PER_DAY)
        ]
    )
    pooled_estimate = F.col("typical_day") * F.get(
        hourly_shares, F.col("hour").cast("int")
    )
    sample_size = F.greatest(pooled_estimate, F.col("typical")) * len(training_days)
    url_weight = sample_size / (sample_size + SHRINKAGE_PRIOR_REQUESTS)
    return profiles.filter(
        is_dimension(URL) & (F.col("training_requests") >= min_requests)
    ).select(
        F.col("entity").alias("url"),
        F.timestamp_seconds(test_day * DAY + F.col("hour") * HOUR).alias("hour_start"),
        "actual",
        (url_weight * F.col("typical") + (1 - url_weight) * pooled_estimate).alias(
            "forecast"
        ),
    )
