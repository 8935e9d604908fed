"""Job state stored in plain Parquet with atomic commits."""

import json
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultline.sources import files


class Snapshot:
    """Named DataFrames and lightweight metadata, committed together under one path by one writer at a time.

    Data is always written to new directories. A versioned commit file, written last, lists the active
    directories, so an interrupted commit leaves the previous state readable. Files written by this
    instance are deleted once neither of the last two commits references them; no others are deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: set[str] = set()
        commit_files = [
            name
            for name in files.list_names(spark, f"{path}/commits")
            if name.endswith(".json")
        ]
        self._commit = {"version": 0, "note": {}, "frames": {}}
        if commit_files:
            self._commit = json.loads(
                files.read_text(spark, f"{path}/commits/{commit_files[-1]}")
            )

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits so far."""
        return self._commit["version"]

    @property
    def note(self) -> dict:
        """Metadata merged across commits, with the latest value for each key."""
        return self._commit["note"]

    def read(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read the named DataFrame, optionally limited to ``partition_ids``. Return None if nothing matches."""
        entry = self._commit["frames"].get(name, {"folders": []})
        paths = [
            f"{self.path}/{folder}"
            for folder in entry["folders"]
            if partition_ids is None or _parse_part_number(folder) in partition_ids
        ]
        return (
            self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(*paths)
            if paths
            else None
        )

    def commit(
        self,
        dataframes: Mapping[str, DataFrame],
        metadata: dict | None = None,
        partition_col: Column | None = None,
    ) -> None:
        """Overwrite the named DataFrames. With an integer ``partition_col``, overwrite only partitions with new rows."""
        manifest = dict(self._commit["frames"])
        for name, df in dataframes.items():
            folders = self._write(name, df, partition_col)
            if partition_col is not None and name in manifest:
                superseded = set(map(_parse_part_number, folders))
                folders += [
                    folder
                    for folder in manifest[name]["folders"]
                    if _parse_part_number(folder) not in superseded
                ]
            manifest[name] = {"schema": df.schema.jsonValue(), "folders": folders}

        commit = {
            "version": self.version + 1,
            "note": self.note | (metadata or {}),
            "frames": manifest,
        }
        files.write_text(
            self.spark, f"{self.path}/{_commit_file(commit)}", json.dumps(commit)
        )
        self._written.add(_commit_file(commit))

        retained_paths = _referenced_paths(self._commit) | _referenced_paths(commit)
        self._commit = commit
        for superseded in self._written - retained_paths:
            files.delete_owned_path(self.spark, f"{self.path}/{superseded}")
        self._written &= retained_paths

    def _write(
        self, name: str, df: DataFrame, partition_col: Column | None
    ) -> list[str]:
        folder = f"{name}/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/{folder}"
        if partition_col is None:
            df.write.parquet(path)
            written_folders = [folder]
        else:
            df.withColumn("part", partition_col).hint(
                "rebalance", "part"
            ).write.parquet(path, partitionBy="part")
            written_folders = [
                f"{folder}/{entry}"
                for entry in files.list_names(self.spark, path)
                if entry.startswith("part=")
            ]
        self._written.add(folder)
        return written_folders


def _parse_part_number(folder: str) -> int:
    return int(folder.partition("/part=")[2])


def _commit_file(commit: dict) -> str:
    return f"commits/{commit['version']:012d}.json"


def _referenced_paths(commit: dict) -> set[str]:
    folders = (
        folder for entry in commit["frames"].values() for folder in entry["folders"]
    )
    return {
        _commit_file(commit),
        *(folder.partition("/part=")[0] for folder in folders),
    }
