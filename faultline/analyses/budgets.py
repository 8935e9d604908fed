"""Error budget burn-rate alerting, an alternative to a fixed error-rate threshold per batch.

A service allowed to return server errors for 1% of requests has an *error budget* of 0.01. Its *burn rate*
is its actual server error rate divided by that budget. This module implements the multi-window rule from
The Site Reliability Workbook (2018): the long window ignores brief spikes, and the short window resolves
the alert soon after the errors stop.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.addresses import url_route
from faultline.functions.clock import HOUR, MINUTE, period_number
from faultline.policy import MIN_SERVER_ERROR_STATUS

ERROR_BUDGET = 0.01
FAST_BURN_RATE = 14.4
"""The burn rate that consumes 2% of a 30-day error budget in one hour."""

SHORT_WINDOW_SECONDS = 5 * MINUTE
LONG_WINDOW_SECONDS = HOUR
MIN_REQUESTS = 20


def detect_fast_burns(
    requests: DataFrame,
    budget: float = ERROR_BUDGET,
    max_burn_rate: float = FAST_BURN_RATE,
    min_requests: int = MIN_REQUESTS,
) -> DataFrame:
    """Return the windows in which a route's one-hour and five-minute burn rates both exceed ``max_burn_rate``."""
    buckets = requests.groupBy(
        url_route("url").alias("route"),
        period_number("record_time", SHORT_WINDOW_SECONDS).alias("slot"),
    )
    buckets = buckets.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") >= MIN_SERVER_ERROR_STATUS).alias("failed"),
    )

    # A route has one row per five minutes, so this window doesn't grow with traffic.
    long_window = (
        Window.partitionBy("route")
        .orderBy("slot")
        .rangeBetween(1 - LONG_WINDOW_SECONDS // SHORT_WINDOW_SECONDS, 0)
    )
    total = F.sum("total").over(long_window)
    failed = F.sum("failed").over(long_window)
    burn_rates = buckets.select(
        "route",
        F.timestamp_seconds((F.col("slot") + 1) * SHORT_WINDOW_SECONDS).alias(
            "window_end"
        ),
        total.alias("requests"),
        failed.alias("server_errors"),
        (failed / total / budget).alias("burn_rate"),
        (F.col("failed") / F.col("total") / budget).alias("recent_burn_rate"),
    )
    return burn_rates.filter(
        (F.col("requests") >= min_requests)
        & (F.least("burn_rate", "recent_burn_rate") > max_burn_rate)
    )
