"""Builders for small test inputs. All addresses, URLs and log lines in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultline.operators.parsing import parse_requests
from faultline.sources.topics import RECORD_SCHEMA, TopicArchive

START_TIME = datetime(2024, 2, 27, tzinfo=UTC)
FIRST_BATCH_ID = int(START_TIME.timestamp()) // 10

Entry = tuple[float, str | bytes | None]
"""A record's arrival time, in seconds after ``START_TIME``, and its value."""


class Record(NamedTuple):
    record_offset: int
    record_partition: int
    topic: str
    record_time: datetime
    timestamp_type: int
    record_key: bytes | None
    record_value: bytes | None


def timestamp_at(second: float) -> datetime:
    return START_TIME + timedelta(seconds=second)


def make_log_line(
    ip="10.0.0.1",
    url="/home",
    status=200,
    second=0.0,
    method="GET",
    size=512,
    referrer="-",
    agent="probe/1.0",
):
    timestamp = timestamp_at(second).strftime("%d/%b/%Y:%H:%M:%S %z")
    return f'{ip} - - [{timestamp}] "{method} {url} HTTP/1.1" {status} {size} "{referrer}" "{agent}"'


def make_traffic(
    ip: str, url: str, num_requests: int, num_errors: int, second: float = 0
) -> list[Entry]:
    """Build simultaneous requests from one client to one URL, of which ``num_errors`` fail."""
    return [
        (second, make_log_line(ip, url, 500 if i < num_errors else 200, second))
        for i in range(num_requests)
    ]


def make_alert_json(
    batch_id=1,
    entity="10.0.0.1",
    kind="ip",
    severity="MEDIUM",
    second=None,
    **overrides,
) -> str:
    """Build an alert's JSON payload. Fields set to ``...`` in ``overrides`` are omitted."""
    sent_at = timestamp_at(batch_id * 10 if second is None else second)
    payload = {
        "timestamp": sent_at.replace(tzinfo=None).isoformat(),
        "type": f"{kind.upper()}_ERROR_RATE",
        "severity": severity,
        "message": "too many errors",
        **({} if kind == "global" else {kind: entity, "total_requests": 10}),
        "value": 0.6,
        "threshold": 0.3,
        "batch_id": batch_id,
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in payload.items() if value is not ...}
    )


def records(
    entries: Iterable[Entry], partition: int = 0, first_offset: int = 100
) -> list[Record]:
    """Convert entries to records with consecutive offsets in one partition."""
    return [
        Record(
            offset,
            partition,
            "topic",
            timestamp_at(second),
            1,
            None,
            value.encode() if isinstance(value, str) else value,
        )
        for offset, (second, value) in enumerate(entries, first_offset)
    ]


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_requests_df(spark: SparkSession, entries: Iterable[Entry]) -> DataFrame:
    return parse_requests(make_df(spark, records(entries)))


def append_parquet_file(
    directory: Path | str, rows: Iterable[tuple], schema: str = RECORD_SCHEMA
) -> None:
    """Append rows to a directory as a new Parquet part file."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / ".draft"
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(directory / f"part-{len(list(directory.iterdir()))}.parquet")


def make_topic_archive(
    directory: Path, *parts: Iterable[Record], **options
) -> TopicArchive:
    """Create a topic archive with one Parquet file per list of records."""
    directory.mkdir(parents=True, exist_ok=True)
    for part in parts:
        append_parquet_file(directory, part)
    return TopicArchive(str(directory), **options)
