"""Error metrics by dimensions other than client and URL: status, route, network, user agent, referrer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import lines
from faultline.functions.addresses import networks, url_route
from faultline.functions.clock import utc_day
from faultline.functions.numbers import rate
from faultline.operators.counts import count_by_entity, with_error_rate
from faultline.operators.grouping import with_group_totals
from faultline.policy import IP, MIN_SERVER_ERROR_STATUS, URL
from faultline.sources.scratch import materialize

SUBTOTAL_MARKER = "*"
MISSING_PAGE_STATUSES = (404, 410)


def build_status_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes by day, method and status, with subtotals marked ``*``.

    The cube runs on pre-aggregated totals, so requests are aggregated once instead of eight times.
    """
    dimensions = ("day", "method", "status")
    base_totals = requests.groupBy(
        utc_day("record_time").alias("day"), "method", "status"
    ).agg(
        F.count("*").alias("total"),
        F.count_if("is_error").alias("errors"),
        F.zeroifnull(F.sum("size")).alias("size_sum"),
    )
    cube = base_totals.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("total", "errors", "size_sum"))
    )
    labels = (
        F.coalesce(F.col(name).cast("string"), F.lit(SUBTOTAL_MARKER)).alias(name)
        for name in dimensions
    )
    return with_error_rate(cube).select(
        *labels, "total", "errors", "error_rate", "size_sum"
    )


def aggregate_by_route(requests: DataFrame) -> DataFrame:
    """Compute each route's error rate and count the errors on its URLs with too few requests to alert."""
    is_rare = F.col("total") < URL.min_requests_to_alert
    return (
        count_by_entity(requests, rules=[URL])
        .groupBy(url_route("entity").alias("route"))
        .agg(
            F.count("*").alias("urls"),
            F.sum("total").alias("total"),
            F.sum("errors").alias("errors"),
            rate(F.sum("errors"), F.sum("total")).alias("error_rate"),
            F.sum(F.when(is_rare, F.col("errors")).otherwise(0)).alias(
                "rare_url_errors"
            ),
        )
    )


def aggregate_by_network(requests: DataFrame) -> DataFrame:
    """Compute the error rate and the number of individually failing clients per /16 and /24 network."""
    is_failing = (F.col("total") >= IP.min_requests_to_alert) & (
        rate("errors", "total") > IP.default_threshold
    )
    totals = (
        count_by_entity(requests, rules=[IP])
        .withColumn("network", F.explode(networks(F.col("entity"))))
        .groupBy("network")
        .agg(
            F.count("*").alias("clients"),
            F.count_if(is_failing).alias("failing_clients"),
            F.sum("total").alias("total"),
            F.sum("errors").alias("errors"),
        )
    )
    return with_error_rate(totals)


def aggregate_by_user_agent(requests: DataFrame) -> DataFrame:
    """Count client and server errors per user-agent product and version."""
    is_server_error = F.col("status") >= MIN_SERVER_ERROR_STATUS
    return (
        requests.groupBy(lines.agent_product("log_line").alias("product"))
        .agg(
            F.count_distinct("ip").alias("clients"),
            F.count("*").alias("total"),
            F.count_if(F.col("is_error") & ~is_server_error).alias("client_errors"),
            F.count_if(is_server_error).alias("server_errors"),
        )
        .withColumn(
            "error_rate", rate(F.col("client_errors") + F.col("server_errors"), "total")
        )
    )


def find_broken_links(requests: DataFrame) -> DataFrame:
    """Find referrers that link to missing URLs, and flag whether the URL has succeeded since the last 404 or 410.

    Successes are aggregated into one row per URL with a null referrer, so the log is scanned only once.
    """
    is_missing = F.col("status").isin(*MISSING_PAGE_STATUSES)
    referrer = F.col("referrer")
    links = (
        requests.filter(is_missing | ~F.col("is_error"))
        .withColumns(
            {
                "referrer": F.when(is_missing, lines.referrer("log_line")),
                "ip": F.when(is_missing, F.col("ip")),
            }
        )
        .groupBy(referrer, "url")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("ip").alias("clients"),
            F.max("record_time").alias("last_hit"),
        )
    )
    links = materialize(links).filter(
        (F.col("url") != "") & (referrer.isNull() | ~referrer.isin(*lines.NO_REFERRER))
    )
    last_success = (F.max, F.when(referrer.isNull(), F.col("last_hit")))
    has_recovered = F.coalesce(F.col("last_success") > F.col("last_hit"), F.lit(False))
    return (
        with_group_totals(links, ["url"], "referrer", {"last_success": last_success})
        .filter(referrer.isNotNull())
        .select(*links.columns, has_recovered.alias("answered_since"))
    )
