"""Running totals per client and URL, updated incrementally by day."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day
from faultline.operators.counts import ENTITY_KEY, explode_by_dimension
from faultline.operators.parsing import parse_requests
from faultline.policy import ENTITY_RULES, GLOBAL, IP, is_dimension
from faultline.sources import files
from faultline.sources.tables import KeyedTable

TOTALS_SCHEMA = (
    "dimension string, entity string, total bigint, errors bigint, "
    "first_seen timestamp, last_seen timestamp, active_days bigint"
)


def partition_by_day(records: DataFrame, path: str) -> dict[date, DataFrame]:
    """Write records to a new table partitioned by UTC day, and return one DataFrame per day in date order."""
    projected_df = records.select("record_time", "record_value")
    projected_df.withColumn("day", utc_day("record_time")).write.parquet(
        path, partitionBy="day"
    )
    reader = records.sparkSession.read.schema(projected_df.schema)
    partition_dirs = (
        name
        for name in files.list_names(records.sparkSession, path)
        if name.startswith("day=")
    )
    return {
        date.fromisoformat(name.removeprefix("day=")): reader.parquet(f"{path}/{name}")
        for name in partition_dirs
    }


class RunningTotals:
    """A table of cumulative request and error counts per entity, which avoids rescanning history."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the totals across all merged days."""
        return self._table.read()

    def entity_counts(self) -> DataFrame:
        """Return the totals as calibration input. Each request has one client, so the global row sums the clients."""
        entity_totals = self.read().select(*ENTITY_KEY, "total", "errors")
        global_totals = entity_totals.filter(is_dimension(IP)).agg(
            F.lit(GLOBAL.dimension).alias("dimension"),
            F.lit("").alias("entity"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("total", "errors")),
        )
        return entity_totals.unionByName(global_totals).withColumn(
            "records", F.col("total")
        )

    def merge_day(self, records: DataFrame, day: date) -> bool:
        """Merge one UTC day of ``records``, or return False if already merged. Days can be merged in any order."""
        day_start = datetime.combine(day, time(), UTC)
        record_time = F.col("record_time")
        requests = parse_requests(
            records.filter(
                (record_time >= day_start)
                & (record_time < day_start + timedelta(days=1))
            )
        )
        daily_totals = (
            explode_by_dimension(requests, ["record_time", "is_error"], ENTITY_RULES)
            .groupBy(*ENTITY_KEY)
            .agg(
                F.count("*").alias("total"),
                F.count_if("is_error").alias("errors"),
                F.min(record_time).alias("first_seen"),
                F.max(record_time).alias("last_seen"),
                F.lit(1).alias("active_days"),
            )
        )
        return self._table.merge(daily_totals, _merge_totals, load=day.isoformat())


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*ENTITY_KEY).agg(
        F.sum("total").alias("total"),
        F.sum("errors").alias("errors"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("active_days").alias("active_days"),
    )
