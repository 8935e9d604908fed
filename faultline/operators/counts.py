"""Request and error counts for the site, every client and every URL, in one pass.

Most jobs start from *entity counts*: one row per group, ``dimension`` and ``entity``, with
``records`` (rows read), ``total`` (requests) and ``errors``. Groups are defined by optional extra
grouping columns, such as the batch or the day. The site-wide entity is the empty string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import batch_number
from faultline.functions.numbers import rate
from faultline.operators.ordered import top_per_group
from faultline.policy import (
    GLOBAL,
    RULES,
    SAVED_OFFENDERS,
    Rule,
    is_dimension,
    rule_value,
)

ENTITY_KEY = ("dimension", "entity")
MEASURES = ("records", "total", "errors")


def explode_by_dimension(
    parsed: DataFrame, id_cols: Sequence[str], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Unpivot to one row per parsed row and dimension. Non-request rows get only the global dimension."""
    dimensions = [rule.dimension for rule in rules]
    unpivoted = parsed.withColumn(GLOBAL.dimension, F.lit("")).unpivot(
        list(id_cols), dimensions, *ENTITY_KEY
    )
    return unpivoted.filter(F.col("entity").isNotNull())


def count_by_entity(
    parsed: DataFrame, group_cols: Sequence[str] = (), rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute entity counts from parsed rows. Partial aggregation reduces hot keys before the only shuffle."""
    return (
        explode_by_dimension(parsed, [*group_cols, "is_error"], rules)
        .groupBy(*group_cols, *ENTITY_KEY)
        .agg(
            F.count("*").alias("records"),
            F.count("is_error").alias("total"),
            F.count_if("is_error").alias("errors"),
        )
    )


def count_by_batch(
    parsed: DataFrame, time_col: str = "record_time", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute entity counts per ten-second ``batch_id``, derived from ``time_col``."""
    return count_by_entity(
        parsed.withColumn("batch_id", batch_number(time_col)), ["batch_id"], rules
    )


def merge_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum entity counts by ``group_cols`` and entity key."""
    return counts.groupBy(*group_cols, *ENTITY_KEY).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def drop_rare_entities(counts: DataFrame) -> DataFrame:
    """Drop the long tail of clients and URLs with too few requests for either alerting or calibration."""
    min_requests = F.least(
        rule_value("min_requests_to_alert"), rule_value("min_requests_to_calibrate")
    )
    return counts.filter(is_dimension(GLOBAL) | (F.col("total") >= min_requests))


def dimension_rows(spark: SparkSession, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per ``dimension``, so that reports can include dimensions with no data."""
    names = F.array(*(F.lit(rule.dimension) for rule in rules))
    return spark.range(1, numPartitions=1).select(F.explode(names).alias("dimension"))


def with_error_rate(counts: DataFrame) -> DataFrame:
    """Add ``error_rate``, which is 0 when there are no requests."""
    return counts.withColumn("error_rate", rate("errors", "total"))


def calibration_rates(counts: DataFrame) -> DataFrame:
    """Return the clients and URLs with enough requests for calibration, with their ``error_rate``."""
    has_min_requests = F.col("total") >= rule_value("min_requests_to_calibrate")
    return with_error_rate(counts.filter(~is_dimension(GLOBAL) & has_min_requests))


def entity_stats(parsed: DataFrame) -> DataFrame:
    """Compute totals and error rates per entity. The site-wide row is present even with no requests."""
    placeholder = parsed.sparkSession.range(1, numPartitions=1).select()
    counts = count_by_entity(parsed.unionByName(placeholder, allowMissingColumns=True))
    qualifies = F.col("total") >= rule_value("min_requests_to_calibrate")
    return with_error_rate(counts).select(
        *ENTITY_KEY, "total", "errors", "error_rate", qualifies.alias("qualifies")
    )


def top_offenders(
    counts: DataFrame, group_cols: Sequence[str] = (), limit: int = SAVED_OFFENDERS
) -> DataFrame:
    """Return the top clients and URLs by error rate among those with enough requests, breaking ties by name."""
    failing = calibration_rates(counts).filter(F.col("errors") > 0)
    ranked = top_per_group(
        failing, [*group_cols, "dimension"], [F.desc("error_rate"), "entity"], limit
    )
    return ranked.select(
        *group_cols,
        "dimension",
        "rank",
        "entity",
        F.col("total").alias("total_requests"),
        "errors",
        "error_rate"
    )
