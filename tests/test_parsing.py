"""Test log line parsing, log line rendering and number formatting. The malformed lines are synthetic."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from faultline.functions import addresses, lines
from faultline.functions.numbers import format_percent, rate, round_half_even
from faultline.operators.parsing import parse_lines, with_line_time
from tests import awkward, plain
from tests.builders import (
    timestamp_at,
    make_df,
    make_log_line,
    records,
    make_requests_df,
)
from tests.compare import assert_same_rows, rows


def apply_column_function(spark, column_fn, texts) -> dict:
    return dict(
        rows(
            make_df(spark, [(text,) for text in texts], "text string").select(
                "text", column_fn(F.col("text"))
            )
        )
    )


def test_parses_fields_of_edge_case_requests(spark):
    expected = {
        make_log_line(status=399): ("10.0.0.1", "GET", "/home", 399, 512, False),
        make_log_line(status=400, method="PATCH"): (
            "10.0.0.1",
            "PATCH",
            "/home",
            400,
            512,
            True,
        ),
        make_log_line(status="007"): ("10.0.0.1", "GET", "/home", 7, 512, False),
        make_log_line(method="HEAD"): ("10.0.0.1", "HEAD", "", 200, 512, False),
        make_log_line(method="get"): ("10.0.0.1", "get", "", 200, 512, False),
        make_log_line(method="HEAD", agent='"PUT /x'): (
            "10.0.0.1",
            "HEAD",
            '/x"',
            200,
            512,
            False,
        ),
        " " + make_log_line(): ("", "GET", "/home", 200, 512, False),
        make_log_line(ip="a\vb"): ("a", "GET", "/home", 200, 512, False),
        make_log_line(url="/a b"): ("10.0.0.1", "GET", "/a b", 200, 512, False),
        make_log_line(size="-"): ("10.0.0.1", "GET", "/home", 200, None, False),
        make_log_line(size=2**31): ("10.0.0.1", "GET", "/home", 200, None, False),
        make_log_line(size="0" * 30 + "5"): ("10.0.0.1", "GET", "/home", 200, 5, False),
        make_log_line(status=503, size="-")
        + make_log_line(size=9): ("10.0.0.1", "GET", "/home", 503, 9, True),
        '" 500 ': ('"', "", "", 500, None, True),
    }
    parsed_df = make_requests_df(spark, [(0, text) for text in expected])
    fields_df = parsed_df.select(
        "log_line", F.struct("ip", "method", "url", "status", "size", "is_error")
    )
    assert dict(rows(fields_df)) == expected


def test_records_without_a_status_are_dropped(spark):
    values = [
        None,
        "",
        b"\xff\x00",
        '"GET / HTTP/1.1" 200',
        '"GET / HTTP/1.1" 2000 5',
        '"GET / HTTP/1.1" ２００ 5',
    ]
    assert make_requests_df(spark, [(0, value) for value in values]).isEmpty()


def test_invalid_bytes_become_replacement_characters(spark):
    invalid_utf8 = [
        b"\xe9",
        b"\xe2\x82",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\x80\x80",
    ]
    entries = [
        (0, make_log_line(url="/<>x").encode().replace(b"<>", sequence))
        for sequence in invalid_utf8
    ]
    expected = [
        (text := value.decode(errors="replace"), text.split()[6])
        for _, value in entries
    ]
    assert_same_rows(
        make_requests_df(spark, entries).select("log_line", "url"), expected
    )


def test_parser_matches_python_reference_on_malformed_lines(spark):
    entries = [(0, value) for value in awkward.DAMAGED_LINES]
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


def test_line_time_requires_valid_timestamp_in_first_brackets(spark):
    expected = {
        "[29/Feb/2024:23:59:59 +0000]": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "[01/Mar/2024:00:00:00 +0530]": datetime(2024, 2, 29, 18, 30, tzinfo=UTC),
        "x\n[31/Dec/1969:16:00:00 -0800]": datetime(1970, 1, 1, tzinfo=UTC),
        "[29/Feb/2023:00:00:00 +0000]": None,
        "[01/Mar/2024:24:00:00 +0000]": None,
        "[01/Mar/2024:00:00:60 +0000]": None,
        "[01/MAR/2024:00:00:00 +0000]": None,
        "[01/Mai/2024:00:00:00 +0000]": None,
        "[1/Mar/2024:00:00:00 +0000]": None,
        "[01/Mar/2024:00:00:00]": None,
        "[::1] [01/Mar/2024:00:00:00 +0000]": None,
    }
    assert apply_column_function(spark, lines.line_time, expected) == expected


def test_log_line_render_and_parse_round_trip(spark):
    schema = "ip string, line_time timestamp, method string, url string, status int, size int"
    methods = ("GET", "POST", "PUT", "DELETE", "PATCH")
    requests = [
        (
            "2001:db8::1",
            timestamp_at(i * 3_000_017),
            method,
            "/é?p=1%s",
            200 + 101 * i,
            i or None,
        )
        for i, method in enumerate(methods)
    ]
    requests_df = make_df(spark, requests, schema)
    fields = dict(
        zip(
            ("ip", "time", "method", "url", "status", "size"),
            map(F.col, requests_df.columns),
            strict=True,
        )
    )
    rendered_df = requests_df.select(
        lines.format_log_line(**fields, agent=F.lit(None)).alias("log_line")
    )
    assert_same_rows(
        with_line_time(parse_lines(rendered_df)).select(requests_df.columns), requests
    )


def test_routes_replace_whole_numeric_segments(spark):
    expected = {
        "/a/1/22?x=3": "/a/{id}/{id}",
        "/v2/7/#9": "/v2/{id}/",
        "12/a1": "{id}/a1",
        "/٣": "/٣",
        "?1": "",
    }
    assert apply_column_function(spark, addresses.url_route, expected) == expected


def test_only_valid_ipv4_addresses_map_to_subnets(spark):
    expected = {"10.255.0.9": ("10.255.0.0/16", "10.255.0.0/24")}
    expected |= dict.fromkeys(
        ["10.256.0.9", "10.01.0.9", "10.0.0", "10.0.0.1\n", "::1", ""], ("other",)
    )
    assert apply_column_function(spark, addresses.networks, expected) == expected


def test_percent_formatting_and_rounding_match_python_for_small_denominators(spark):
    pairs = [
        (errors, total)
        for total in [*range(1, 130), 400, 800, 2_000]
        for errors in range(total + 1)
    ]
    error_rate = rate("errors", "total")
    formatted_df = make_df(spark, pairs, "errors bigint, total bigint").select(
        "*",
        format_percent(error_rate, 2),
        format_percent(error_rate, 1),
        round_half_even(error_rate, 3),
    )
    expected = [
        (e, t, f"{e / t:.2%}", f"{e / t:.1%}", round(e / t * 1000) / 1000)
        for e, t in pairs
    ]
    assert rows(formatted_df) == sorted(expected)
