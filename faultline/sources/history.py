"""Time-partitioned Parquet tables that let a streaming job read and write only the partitions it needs.

Time is measured in *ticks*: ten-second intervals since the epoch. Partition values are day or hour
indexes, also counted from the epoch.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from faultline.functions.clock import DAY, HOUR
from faultline.policy import BATCH_SECONDS
from faultline.sources import files
from faultline.sources.tables import empty_frame, read_or_empty, overwrite_partitions

TICK, DELIVERY = "tick", "delivery"

DELIVERIES_PER_PACK = 30

_TICKS_PER_UNIT = {"day": DAY // BATCH_SECONDS, "hour": HOUR // BATCH_SECONDS}
_FIRST_TICK, _LAST_TICK = -(2**63), 2**63 - 1
_MAX_RANGES = 8

# A filtered scan reads whole Parquet pages, which by default hold 20,000 rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def seconds_to_ticks(seconds: int) -> int:
    """Convert a duration in seconds to ticks, rounding up."""
    return -(-seconds // BATCH_SECONDS)


@dataclass(frozen=True)
class TickRanges:
    """A small set of inclusive tick ranges that can be pushed down to a scan as a filter."""

    ranges: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Build ranges covering every tick in ``rows``. Collects one row per non-empty hour to the driver."""
        hourly_bounds = (
            rows.groupBy(_tick_to_unit("hour")).agg(F.min(TICK), F.max(TICK)).collect()
        )
        return cls.around((start, end) for _, start, end in hourly_bounds)

    @classmethod
    def around(cls, ranges: Iterable[tuple[int, int]]) -> Self:
        """Merge ``ranges`` into at most ``_MAX_RANGES`` covering ranges, preserving only the widest gaps."""
        ranges = [
            (max(start, _FIRST_TICK), min(end, _LAST_TICK)) for start, end in ranges
        ]
        if not ranges:
            return cls()
        starts, ends = map(sorted, zip(*ranges))
        gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        boundaries = [(None, starts[0]), *widest_gaps, (ends[-1], None)]
        return cls(tuple((start, end) for (_, start), (end, _) in pairwise(boundaries)))

    def __or__(self, other: Self) -> Self:
        return self.around(self.ranges + other.ranges)

    def __and__(self, other: Self) -> Self:
        overlaps = (
            (max(start, low), min(end, high))
            for start, end in self.ranges
            for low, high in other.ranges
        )
        return self.around((start, end) for start, end in overlaps if start <= end)

    def widened(self, before: int = 0, after: int = 0) -> Self:
        """Pad each range by ``before`` ticks at the start and ``after`` ticks at the end."""
        return self.around((start - before, end + after) for start, end in self.ranges)

    def aligned(self, period: int) -> Self:
        """Expand each range to period boundaries, with ``period`` given in ticks."""
        return self.around(
            (start - start % period, end - end % period + period - 1)
            for start, end in self.ranges
        )

    def onwards(self) -> Self:
        """Return an open-ended range starting at the earliest tick."""
        return self.around((start, _LAST_TICK) for start, _ in self.ranges)

    def length(self) -> int:
        """Return the total number of ticks in the ranges."""
        return sum(end - start + 1 for start, end in self.ranges)

    def holds(self) -> Column:
        """Return a predicate for rows whose tick falls within any range."""
        return self._between(TICK, 1)

    def folders(self, spark: SparkSession, path: str, unit: str) -> list[str]:
        """List the day or hour partition directories under ``path`` that overlap any range."""
        return [
            f"{path}/{unit}={value}" for value in self.folder_numbers(spark, path, unit)
        ]

    def folder_numbers(self, spark: SparkSession, path: str, unit: str) -> list[int]:
        """List the day or hour partition values under ``path`` that overlap any range."""
        bounds = [
            (
                _truncating_div(start, _TICKS_PER_UNIT[unit]),
                _truncating_div(end, _TICKS_PER_UNIT[unit]),
            )
            for start, end in self.ranges
        ]
        partition_specs = (
            name.partition("=") for name in files.list_names(spark, path)
        )
        partition_values = (
            int(value) for key, _, value in partition_specs if key == unit
        )
        return [
            value
            for value in partition_values
            if any(low <= value <= high for low, high in bounds)
        ]

    def holds_day(self) -> Column:
        """Return a predicate for rows whose ``day`` partition overlaps any range."""
        return self._between("day", _TICKS_PER_UNIT["day"])

    def _between(self, name: str, ticks_per_unit: int) -> Column:
        predicates = (
            F.col(name).between(
                _truncating_div(start, ticks_per_unit),
                _truncating_div(end, ticks_per_unit),
            )
            for start, end in self.ranges
        )
        return reduce(or_, predicates, F.lit(False))


@dataclass(frozen=True)
class DeliveryTable:
    """A table of rows with a ``tick``, appended by one stream in micro-batches numbered by ``delivery``.

    Each micro-batch overwrites one slot in a ring buffer of directories under ``recent``, so retries are
    idempotent. Before the buffer wraps around, its micro-batches are compacted into hourly partitions under
    ``packed``. The file count therefore grows with time and data volume, not with the number of triggers.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(
        self, rows: DataFrame, delivery: int, order: Sequence[str] = ()
    ) -> DataFrame:
        """Write a micro-batch, even if it is empty, and return the rows read back from storage.

        Each file is sorted by the columns in ``order`` so that filters on them can skip most Parquet pages.
        """
        if delivery and delivery % DELIVERIES_PER_PACK == 0:
            completed_df = self._recent().filter(
                F.col(DELIVERY).between(delivery - DELIVERIES_PER_PACK, delivery - 1)
            )
            compacted_df = completed_df.withColumns(
                {"hour": _tick_to_unit("hour"), "packed_by": F.lit(delivery)}
            )
            overwrite_partitions(
                compacted_df, f"{self.path}/packed", ["day", "hour", "packed_by"]
            )

        slot_dir = self._slot(delivery)
        metadata_cols = {
            DELIVERY: F.lit(delivery).cast("long"),
            "day": _tick_to_unit("day"),
        }
        output_df = rows.to(self.schema).withColumns(metadata_cols)
        writer = (
            output_df.sortWithinPartitions("day", *order).write.options(
                **_SMALL_PAGE_OPTIONS
            )
            if order
            else output_df.write
        )
        writer.parquet(slot_dir, mode="overwrite", partitionBy="day")
        return self._load([slot_dir]).drop(DELIVERY)

    def written_by(self, delivery: int) -> DataFrame:
        """Read the rows of micro-batch ``delivery``, which must be the most recently appended one."""
        return self._load([self._slot(delivery)]).drop(DELIVERY)

    def written_before(self, delivery: int, spans: TickRanges) -> TickRanges:
        """Return ranges covering ``spans`` on days written by earlier micro-batches. Only lists directories."""
        slot_dirs = [
            self._slot(batch_id)
            for batch_id in range(max(0, delivery - DELIVERIES_PER_PACK), delivery)
        ]
        written_ranges = TickRanges()
        for directory in [*reversed(slot_dirs), f"{self.path}/packed"]:
            written_ranges |= spans & TickRanges.around(
                map(_day_tick_range, spans.folder_numbers(self.spark, directory, "day"))
            )
            if written_ranges == spans:
                break
        return written_ranges

    def read_before(self, delivery: int, spans: TickRanges) -> DataFrame:
        """Read the rows in ``spans`` written by earlier micro-batches, including the ``delivery`` column."""
        if delivery == 0 or not spans.ranges:
            return self._load([])
        compaction_cutoff = (delivery - 1) // DELIVERIES_PER_PACK * DELIVERIES_PER_PACK
        day_dirs = spans.folders(self.spark, f"{self.path}/packed", "day")
        compacted_df = self._load(
            [
                hour_dir
                for day_dir in day_dirs
                for hour_dir in spans.folders(self.spark, day_dir, "hour")
            ]
        )
        recent_df = self._recent().filter(
            spans.holds_day() & F.col(DELIVERY).between(compaction_cutoff, delivery - 1)
        )
        return (
            compacted_df.filter(F.col(DELIVERY) < compaction_cutoff)
            .union(recent_df.drop("day"))
            .filter(spans.holds())
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``delivery`` column."""
        compacted_df = read_or_empty(
            self.spark, f"{self.path}/packed", self._with_numbers(DELIVERY, "packed_by")
        )
        compaction_cutoff = compacted_df.agg(F.zeroifnull(F.max("packed_by"))).scalar()
        return compacted_df.drop("packed_by").union(
            self._recent().filter(F.col(DELIVERY) >= compaction_cutoff).drop("day")
        )

    def _slot(self, delivery: int) -> str:
        return f"{self.path}/recent/slot={delivery % (DELIVERIES_PER_PACK + 1)}"

    def _recent(self) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.path}/recent", self._with_numbers(DELIVERY, "day")
        )

    def _load(self, folders: list[str]) -> DataFrame:
        return _load(self.spark, folders, self._with_numbers(DELIVERY))

    def _with_numbers(self, *column_names: str) -> StructType:
        return StructType(
            [*self.schema, *(StructField(name, LongType()) for name in column_names)]
        )


def upsert_by_day(rows: DataFrame, path: str, spans: TickRanges) -> None:
    """Upsert ``rows``, replacing all existing rows with the same ticks. The ticks must fall within ``spans``.

    Affected day partitions are rewritten and the rest are untouched. This suits tables with few rows per batch.
    """
    existing_df = _load(
        rows.sparkSession, spans.folders(rows.sparkSession, path, "day"), rows.schema
    )
    combined_df = rows.withColumn("_is_old", F.lit(False)).union(
        existing_df.withColumn("_is_old", F.lit(True))
    )
    partitioned_df = combined_df.withColumn("day", _tick_to_unit("day")).repartition(
        "day"
    )
    ranked_df = partitioned_df.withColumn(
        "_rank", F.rank().over(Window.partitionBy("day", TICK).orderBy("_is_old"))
    )
    writer = ranked_df.filter(F.col("_rank") == 1).drop("_is_old", "_rank").write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="day"
    )


def _load(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def _tick_to_unit(unit: str) -> Column:
    return F.expr(f"{TICK} div {_TICKS_PER_UNIT[unit]}")


def _day_tick_range(day: int) -> tuple[int, int]:
    """Return the first and last tick of a day partition. Day 0 spans both sides of the epoch."""
    base_tick = day * _TICKS_PER_UNIT["day"]
    max_offset = _TICKS_PER_UNIT["day"] - 1
    return (base_tick if day > 0 else base_tick - max_offset), (
        base_tick if day < 0 else base_tick + max_offset
    )


def _truncating_div(dividend: int, divisor: int) -> int:
    """Divide integers, truncating toward zero like SQL's ``div``."""
    return dividend // divisor if dividend >= 0 else -(-dividend // divisor)
