"""Test partition pruning, upserts and file compaction for time-partitioned tables."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from faultline.sources import history
from faultline.sources.history import DeliveryTable, TickRanges, upsert_by_day
from tests.builders import make_df
from tests.compare import rows

SCHEMA = "tick bigint, value bigint"
TICKS_PER_DAY = 8_640


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_tick_ranges_limit_range_count_and_cover_all_inputs():
    ticks = [n**2 for n in range(30)]
    tick_ranges = TickRanges.around((tick, tick) for tick in ticks)
    assert tick_ranges.ranges == ((0, 22**2), *((tick, tick) for tick in ticks[23:]))
    assert TickRanges.around([(0, 9), (2, 3), (10, 11), (20, 20)]).ranges == (
        (0, 11),
        (20, 20),
    )
    assert TickRanges.around([(-1, 7)]).aligned(6).widened(before=1).ranges == (
        (-7, 11),
    )


@pytest.mark.parametrize("attempts", [1, 2])
def test_compaction_does_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch, attempts
):
    monkeypatch.setattr(history, "DELIVERIES_PER_PACK", 4)
    table, written_rows = (
        DeliveryTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA)),
        [],
    )
    for micro_batch_id in range(14):
        new_rows = (
            [] if micro_batch_id in (4, 7) else [(micro_batch_id % 3, micro_batch_id)]
        )
        for _ in range(attempts):
            assert rows(
                table.read_before(micro_batch_id, TickRanges.around([(0, 1)]))
            ) == sorted(r for r in written_rows if r[0] < 2)
            assert (
                rows(table.append(make_df(spark, new_rows, SCHEMA), micro_batch_id))
                == new_rows
            )
        written_rows += [(*row, micro_batch_id) for row in new_rows]
    assert rows(table.read()) == sorted(written_rows)
    assert len(list_data_files(tmp_path / "recent")) == 5
    assert len(list_data_files(tmp_path / "packed")) == 3


def test_read_before_prunes_other_day_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "DELIVERIES_PER_PACK", 1)
    table = DeliveryTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    for micro_batch_id in range(2):
        table.append(
            make_df(spark, [(0, 0), (TICKS_PER_DAY, 1)], SCHEMA), micro_batch_id
        )
    for file in list_data_files(tmp_path):
        if "day=0" in file.parts:
            file.write_text("made up for the test, so that reading it fails")
    second_day_df = table.read_before(
        2, TickRanges.around([(TICKS_PER_DAY, TICKS_PER_DAY)]).onwards()
    )
    assert rows(second_day_df) == [(TICKS_PER_DAY, 1, 0), (TICKS_PER_DAY, 1, 1)]


def test_written_before_covers_compacted_and_uncompacted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "DELIVERIES_PER_PACK", 2)
    table = DeliveryTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    day = TICKS_PER_DAY
    day_ranges = [
        (1 - day, day - 1),
        (1 - 3 * day, -2 * day),
        *((n * day, (n + 1) * day - 1) for n in (2, 4, 6, 8)),
    ]
    full_range = TickRanges.around([(-10 * day, 10 * day)])
    for micro_batch_id, bounds in enumerate(day_ranges):
        table.append(
            make_df(spark, [(tick, 0) for tick in bounds], SCHEMA), micro_batch_id
        )
        assert table.written_before(micro_batch_id, full_range) == TickRanges.around(
            day_ranges[:micro_batch_id]
        )
    assert table.written_before(5, TickRanges.around([(5, day + 5)])).ranges == (
        (5, day - 1),
    )
    assert table.written_before(5, TickRanges()) == TickRanges()


def test_written_before_covers_all_days_when_range_limit_is_exceeded(spark, tmp_path):
    table = DeliveryTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    stored_df = table.append(
        make_df(spark, [(n**2 * TICKS_PER_DAY, 0) for n in range(12)], SCHEMA), 0
    )
    assert (
        table.read_before(1, table.written_before(1, TickRanges.of(stored_df))).count()
        == 12
    )


def test_upsert_replaces_matching_ticks_without_rewriting_other_partitions(
    spark, tmp_path
):
    def upsert(*new_rows: tuple) -> None:
        updates_df = make_df(spark, new_rows, SCHEMA)
        upsert_by_day(updates_df, str(tmp_path), TickRanges.of(updates_df))

    upsert((0, 1), (0, 2), (1, 3), (TICKS_PER_DAY, 4))
    second_day_files = list_data_files(tmp_path / "day=1")
    upsert((0, 5), (2, 6))
    assert rows(spark.read.parquet(str(tmp_path)).drop("day")) == [
        (0, 5),
        (1, 3),
        (2, 6),
        (TICKS_PER_DAY, 4),
    ]
    assert list_data_files(tmp_path / "day=1") == second_day_files
    assert len(list_data_files(tmp_path)) == 2
