"""Compare the log and alert parsers with pure-Python reference implementations on fuzzed synthetic input."""

import json
import random
import re
from datetime import UTC, datetime

from faultline.operators.payloads import decode_alerts
from tests import plain
from tests.builders import (
    make_alert_json,
    make_df,
    make_log_line,
    records,
    make_requests_df,
)
from tests.compare import assert_same_rows

FUZZ_BYTES = [
    bytes([byte]) for byte in b' \t\r\n\v"\\{}[],:.-+0159eEtn\x00\x85\xe9\xff'
]
FUZZ_BYTES += ["é".encode(), b'" 404 ', b"null"]


def make_fuzzed_entries(seed_inputs: list[str], count: int) -> list[tuple]:
    rng = random.Random(16)
    entries = []
    for _ in range(count):
        payload = bytearray(rng.choice(seed_inputs).encode())
        for _ in range(rng.choice([1, 1, 2, 4])):
            start = rng.randrange(len(payload) + 1)
            payload[start : start + rng.choice([0, 0, 1, 1, 3, 20])] = rng.choice(
                [b"", *FUZZ_BYTES]
            )
        entries.append((0, bytes(payload)))
    return entries


def parse_alert(payload: bytes) -> tuple | None:
    try:
        fields = json.loads(payload.decode())
        fields["global"] = ""
        dimension = re.fullmatch("(GLOBAL|IP|URL)_ERROR_RATE", fields["type"])[1]
        timestamp = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", fields["timestamp"]
        )[0]
        batch_id = fields["batch_id"]
        entity = fields[dimension.lower()]
        numeric_values = (fields["value"], fields["threshold"])
        has_valid_types = (
            type(batch_id) is int
            and type(entity) is str
            and {*map(type, numeric_values)} <= {int, float}
        )
        if has_valid_types and fields["severity"] in ("HIGH", "MEDIUM"):
            return (
                datetime.fromisoformat(timestamp).replace(tzinfo=UTC),
                batch_id,
                entity,
                *map(float, numeric_values),
            )
    except (ValueError, KeyError, TypeError):
        pass
    return None


def test_log_parser_matches_reference(spark):
    entries = make_fuzzed_entries(
        [
            make_log_line(),
            make_log_line("::1", "/é?a=1", 503, method="DELETE", size=2**31 - 1),
        ],
        20_000,
    )
    columns = (
        "record_time",
        "record_partition",
        "record_offset",
        "ip",
        "url",
        "status",
        "size",
    )
    assert_same_rows(
        make_requests_df(spark, entries).select(*columns),
        plain.parse_log_records(records(entries)),
    )


def test_alert_parser_matches_reference(spark):
    topic = records(
        make_fuzzed_entries(
            [
                make_alert_json(),
                make_alert_json(52, "/é", "url", "HIGH", 0.25),
                make_alert_json(7, kind="global"),
            ],
            20_000,
        )
    )
    expected = [
        (row.record_offset, *fields)
        for row in topic
        if (fields := parse_alert(row.record_value))
    ]
    assert 1_000 < len(expected) < 10_000
    valid_df = decode_alerts(make_df(spark, topic)).filter("valid")
    columns = (
        "record_offset",
        "alert_time",
        "batch_id",
        "entity",
        "error_rate",
        "threshold",
    )
    assert_same_rows(valid_df.select(*columns), expected)
