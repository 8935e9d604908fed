"""Compact summaries of large datasets: distinct-count sketches, quantile sketches and a weighted sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.analyses.breakdowns import SUBTOTAL_MARKER
from faultline.functions.clock import utc_day
from faultline.operators.parsing import REQUEST_FIELDS, parse_requests
from faultline.sources.topics import RECORD_ID

SKETCH_SCHEMA = "url string, errors bigint, clients binary, day date"
SKETCH_BITS = 14
"""Sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%."""

SIZE_PERCENTS = (50, 95, 99)
SIZE_RANK_ACCURACY = 1_000
SAMPLE_ONE_IN = 10


def build_daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Return the error count and a HyperLogLog sketch of affected clients per URL and day."""
    # Sketches ignore empty strings, so hash the addresses to count the empty address too.
    client_sketch = F.hll_sketch_agg(F.xxhash64("ip"), SKETCH_BITS)
    return (
        requests.filter("is_error")
        .groupBy("url", utc_day("record_time").alias("day"))
        .agg(F.count("*").alias("errors"), client_sketch.alias("clients"))
    )


def estimate_affected_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients with errors per URL, for each day and, by merging sketches, across all days."""
    daily = sketches.select(
        "url", F.col("day").cast("string").alias("period"), "errors", "clients"
    )
    overall = sketches.groupBy("url").agg(
        F.lit(SUBTOTAL_MARKER).alias("period"),
        F.sum("errors").alias("errors"),
        F.hll_union_agg("clients").alias("clients"),
    )
    return daily.unionByName(overall).withColumn(
        "clients", F.least(F.hll_sketch_estimate("clients"), "errors")
    )


def estimate_size_quantiles(requests: DataFrame) -> DataFrame:
    """Approximate response-size percentiles per URL, separately for errors and successes."""
    quantiles = F.percentile_approx(
        "size", [percent / 100 for percent in SIZE_PERCENTS], SIZE_RANK_ACCURACY
    )
    return (
        requests.groupBy("url", "is_error")
        .agg(
            F.count("size").alias("responses"),
            *(
                quantiles[index].alias(f"size_p{percent}")
                for index, percent in enumerate(SIZE_PERCENTS)
            ),
        )
        .filter(F.col("responses") > 0)
    )


def downsample_requests(
    records: DataFrame, downsample_factor: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Keep all errors with ``weight`` 1 and one in ``downsample_factor`` other requests, weighted by that factor.

    Sampling uses a hash of the record's partition and offset, so it is deterministic across runs.
    """
    is_sampled = F.pmod(F.xxhash64(*RECORD_ID), F.lit(downsample_factor)) == 0
    sampled = parse_requests(records).filter(F.col("is_error") | is_sampled)
    # Parse the fields after deduplicating, so the shuffle carries only the raw line.
    deduplicated = sampled.select(*RECORD_ID, "record_time", "record_value").distinct()
    weight = F.when(F.col("is_error"), 1).otherwise(downsample_factor)
    return parse_requests(deduplicated).select(
        *RECORD_ID, "record_time", *REQUEST_FIELDS, weight.alias("weight")
    )
