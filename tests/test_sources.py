"""Tests for topics, tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from faultline.sources import files
from faultline.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    shared_folder,
    tidy,
)
from faultline.sources.tables import AppendOnlyTable, KeyedTable
from faultline.sources.topics import (
    KafkaTopic,
    TextFolder,
    TopicArchive,
    from_kafka_rows,
)
from tests.builders import timestamp_at, make_df, records
from tests.compare import assert_same_rows, rows


def test_kafka_default_read_stream_and_write_options():
    topic = KafkaTopic("broker:9092", "logs")
    common_options = {"kafka.bootstrap.servers": "broker:9092"}
    source_options = common_options | {"subscribe": "logs"}
    assert topic.read_options() == source_options | {
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    assert topic.stream_options() == source_options | {
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert topic.write_options() == common_options | {
        "topic": "logs",
        "kafka.acks": "all",
    }


def test_kafka_options_override_the_defaults():
    topic = KafkaTopic(
        "broker:9092",
        "logs",
        {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000"},
    )
    assert topic.stream_options()["startingOffsets"] == "earliest"
    assert topic.stream_options()["maxOffsetsPerTrigger"] == "1000"


def test_kafka_rows_are_converted_to_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    actual_df = from_kafka_rows(
        make_df(spark, [(None, b"line", "topic", 2, 2**33, timestamp_at(0), 1)], schema)
    )
    expected_df = make_df(
        spark, records([(0, "line")], partition=2, first_offset=2**33)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("sink", [TextFolder, TopicArchive])
def test_sink_rejects_path_traversal_in_batch_name(spark, tmp_path, sink):
    messages_df = make_df(
        spark,
        [("key", "value", timestamp_at(0))],
        "key string, value string, sent_at timestamp",
    )
    with pytest.raises(ValueError, match="name"):
        sink(f"{tmp_path}/sink").send(messages_df, "monday/../../elsewhere")


def test_write_text_overwrites_without_leaving_temp_files_on_local_and_viewfs(
    spark, tmp_path
):
    for directory in (f"{tmp_path}/new", "viewfs://mounted/data/new"):
        for text in ("first", "sécond"):
            files.write_text(spark, f"{directory}/note.txt", text)
            assert files.read_text(spark, f"{directory}/note.txt") == text
        assert files.list_names(spark, directory) == ["note.txt"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_tidy_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_files = []

    @tidy
    def double_ids(df):
        intermediate_files.extend((df := materialize(df)).inputFiles())
        return df.select((df.id * 2).alias("id"))

    assert rows(double_ids(spark.range(2))) == [(0,), (2,)]
    assert intermediate_files and not any(
        Path(file.removeprefix("file://")).exists() for file in intermediate_files
    )


def test_append_only_table_skips_existing_keys_and_prunes_partitions(spark, tmp_path):
    schema = "key int, value string, part int"
    table = AppendOnlyTable(
        spark, str(tmp_path), schema, keys=["key"], split_by=["part"], grows_with="key"
    )
    table.insert_missing(make_df(spark, [(1, "old", 0), (11, "first", 1)], schema))
    for file in (tmp_path / "part=0").glob("*.parquet"):
        file.write_text("made up for the test, so that reading it fails")
    table.insert_missing(
        make_df(spark, [(11, "again", 1), (12, "new", 1), (21, "new", 2)], schema)
    )
    assert rows(table.read().filter("part > 0")) == [
        (11, "first", 1),
        (12, "new", 1),
        (21, "new", 2),
    ]


def test_keyed_table_cleans_up_only_versions_from_current_run(spark, tmp_path):
    schema = "key int, value int"
    KeyedTable(spark, str(tmp_path), schema).upsert(
        make_df(spark, [(0, 0)], schema), ["key"]
    )
    previous_run_versions = set((tmp_path / "rows").iterdir())

    table = KeyedTable(spark, str(tmp_path), schema)
    for value in range(4):
        table.upsert(make_df(spark, [(1, value)], schema), ["key"])
    assert rows(KeyedTable(spark, str(tmp_path), schema).read()) == [(0, 0), (1, 3)]
    versions = set((tmp_path / "rows").iterdir())
    assert previous_run_versions < versions
    assert len(versions) == 3
