"""Test the calibration job and its threshold file."""

import json
import random
from datetime import datetime

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from faultline.jobs.calibrate import calibrate, validate
from faultline.operators.calibration import (
    THRESHOLD_COLUMNS,
    derive_thresholds,
    round_calibration,
)
from faultline.operators.documents import parse_documents
from faultline.policy import DEFAULT_THRESHOLDS
from faultline.sources import scratch
from faultline.sources.threshold_file import InvalidThresholdFile, load_thresholds
from faultline.sources.topics import TopicArchive
from tests import awkward
from tests.builders import (
    make_topic_archive,
    timestamp_at,
    make_df,
    records,
    make_traffic,
)
from tests.compare import assert_same_rows, rows

# Synthetic threshold file contents, each malformed in one way.
MALFORMED_BODIES = [
    "",
    "null",
    '{"global": 0.1, "ip": 0.3, "url": 0.5}],"x":[1',
    '{}],"documents":[{"global": 0.1, "ip": 0.3, "url": 0.5}',
    '{"global": 0.1, "ip": 0.3}',
    '{"global": 0.1, "ip": 0.3, "url": "0.5"}',
    '{"global": 0.1, "ip": 0.3, "url": true}',
    '{"global": 0.1, "ip": 0.3, "url": NaN}',
    '{"global": 0.1, "ip": 0.3, "url": 0.5,}',
    '{"global": 0.1, "ip": 0.3, "url": 0.5} {}',
    '{"global": 0.1, "ip": 0.3, "url": 0.5}, {}',
]


def make_twenty_client_traffic() -> list:
    """Build log records in which client ``n`` makes 25 requests to its own URL and ``n`` of them fail."""
    return records(
        entry
        for n in range(20)
        for entry in make_traffic(f"10.0.0.{n}", f"/page/{n}", 25, n)
    )


def test_calibration_saves_reports_and_validates_thresholds(spark, tmp_path):
    output_paths = [
        tmp_path / "new" / "folder" / "thresholds.json",
        tmp_path / "monitor.json",
    ]
    output_paths[1].write_text("an earlier document")
    source = make_topic_archive(tmp_path / "log", make_twenty_client_traffic())
    calibration = calibrate(
        spark, source, list(map(str, output_paths)), period_minutes=45
    )

    document, document_copy = (json.loads(path.read_text()) for path in output_paths)
    assert document == document_copy == calibration.document
    assert datetime.fromisoformat(document["metadata"].pop("calculated_at"))
    top_error_ids = range(19, 14, -1)
    assert document == {
        "global": 0.076,
        "ip": 0.752,
        "url": 0.752,
        "metadata": {
            "method": "percentile_99",
            "total_logs_analyzed": 500,
            "total_errors": 190,
            "global_error_rate": 0.38,
            "analysis_period_minutes": 45,
            "ips_analyzed": 20,
            "urls_analyzed": 20,
            "top_error_ips": [
                {"ip": f"10.0.0.{n}", "error_rate": n / 25, "total_requests": 25}
                for n in top_error_ids
            ],
            "top_error_urls": [
                {"url": f"/page/{n}", "error_rate": n / 25, "total_requests": 25}
                for n in top_error_ids
            ],
        },
    }
    assert load_thresholds(spark, str(output_paths[1])) == {
        "global": 0.076,
        "ip": 0.752,
        "url": 0.752,
    }
    assert [line for line in calibration.report if line.startswith("- ")] == [
        f"- {prefix}{n}: {4 * n}.0% (25 req)"
        for prefix in ("10.0.0.", "/page/")
        for n in (19, 18, 17)
    ]
    assert_same_rows(
        calibration.validation, [(0.076, 0.752, 0.752, 500, True, 1, 1, 3, 60.0)]
    )


@pytest.mark.parametrize(
    ("entries", "method", "requests", "thresholds"),
    [
        ([], "default_values", 0, (0.1, 0.3, 0.5)),
        ([(0, None), (0, "no status")], "insufficient_data", 0, (0.1, 0.3, 0.5)),
        (make_traffic("a", "/", 99, 99), "insufficient_data", 99, (0.1, 0.3, 0.5)),
        (make_traffic("a", "/", 100, 0), "percentile_99", 100, (0.05, 0.2, 0.3)),
        (
            [entry for n in range(25) for entry in make_traffic(str(n), f"/{n}", 4, 4)],
            "percentile_99",
            100,
            (0.2, 0.3, 0.5),
        ),
    ],
    ids=["empty", "junk", "too few requests", "floors", "no entity qualifies"],
)
def test_sparse_history_produces_valid_thresholds(
    spark, tmp_path, entries, method, requests, thresholds
):
    path = str(tmp_path / "thresholds.json")
    calibration = calibrate(
        spark, make_topic_archive(tmp_path / "log", records(entries)), [path]
    )
    metadata = calibration.document["metadata"]
    assert (metadata["method"], metadata["total_logs_analyzed"]) == (method, requests)
    assert tuple(load_thresholds(spark, path).values()) == thresholds
    assert calibration.validation.count() == min(requests, 1)


@pytest.mark.parametrize("source", ["missing", "damaged.parquet"])
def test_unreadable_source_falls_back_to_defaults_and_records_error(
    spark, tmp_path, source
):
    (tmp_path / "damaged.parquet").write_text("made up for the test, and not Parquet")
    path = str(tmp_path / "thresholds.json")
    metadata = calibrate(spark, TopicArchive(str(tmp_path / source)), [path]).document[
        "metadata"
    ]
    assert metadata["method"] == "error_fallback"
    assert source in metadata["error"]
    assert load_thresholds(spark, path) == DEFAULT_THRESHOLDS


def test_calibration_respects_source_time_bounds(spark, tmp_path):
    log = records(
        entry
        for second in (9.999999, 10, 19.999999, 20)
        for entry in make_traffic("a", "/", 1, 0, second)
    )
    source = make_topic_archive(
        tmp_path / "log", log, since=timestamp_at(10), until=timestamp_at(20)
    )
    assert (
        calibrate(spark, source, [str(tmp_path / "out.json")]).document["metadata"][
            "total_logs_analyzed"
        ]
        == 2
    )


@pytest.mark.usefixtures("spread_out")
def test_percentiles_match_numpy(spark):
    rng = random.Random(4)
    errors = {
        client_count: [rng.randrange(200, 1_000) for _ in range(client_count)]
        for client_count in (1, 2, 57, 100, 101, 3_000)
    }
    counts = [(scope, "global", "", 100, 100, 0) for scope in errors]
    counts += [
        (scope, "ip", str(n), 1_000, 1_000, count)
        for scope in errors
        for n, count in enumerate(errors[scope])
    ]
    schema = "scope int, dimension string, entity string, records bigint, total bigint, errors bigint"
    thresholds_df = derive_thresholds(make_df(spark, counts, schema), ["scope"]).select(
        "scope", "ip_threshold", "ips_analyzed"
    )
    assert_same_rows(
        thresholds_df,
        [(scope, np.percentile(errors[scope], 99) / 1_000, scope) for scope in errors],
    )


def test_small_dataset_matches_hand_computed_thresholds(spark):
    ip_counts = [(35, 13), (27, 8)] + [(34, 5)] * 98
    url_counts = [(52, 17), (64, 16)] + [(60, 9)] * 55
    counts_by_dimension = {"global": [(3_416, 539)], "ip": ip_counts, "url": url_counts}
    counts = [
        (dimension, total, total, errors)
        for dimension in counts_by_dimension
        for total, errors in counts_by_dimension[dimension]
    ]
    thresholds_df = derive_thresholds(
        make_df(
            spark,
            counts,
            "dimension string, records bigint, total bigint, errors bigint",
        )
    )
    assert rows(round_calibration(thresholds_df)) == [
        (0.05, 0.297, 0.3, "percentile_99", 3_416, 539, 100, 57, 0.1578)
    ]


def test_validation_of_hand_written_file_uses_monitor_minimum_volumes(spark, tmp_path):
    (tmp_path / "edited.json").write_text('{"global": 1, "ip": 0.5, "url": 0.5}')
    log = records(
        [
            *make_traffic("a", "/a", 5, 5),
            *make_traffic("b", "/b", 4, 4),
            *make_traffic("c", "/c", 2, 2),
        ]
    )
    validation_df = validate(
        spark, make_topic_archive(tmp_path / "log", log), str(tmp_path / "edited.json")
    )
    assert_same_rows(validation_df, [(1.0, 0.5, 0.5, 11, False, 1, 2, 3, 300.0)])


def test_missing_file_falls_back_to_defaults_with_warning(spark, tmp_path, caplog):
    assert load_thresholds(spark, str(tmp_path / "none.json")) == {
        "global": 0.1,
        "ip": 0.3,
        "url": 0.5,
    }
    assert "none.json" in caplog.text


@pytest.mark.parametrize("body", MALFORMED_BODIES)
def test_malformed_file_is_rejected(spark, tmp_path, body):
    (tmp_path / "broken.json").write_text(body)
    with pytest.raises(InvalidThresholdFile):
        load_thresholds(spark, str(tmp_path / "broken.json"))


def test_threshold_file_and_stored_version_parse_identically(spark, tmp_path):
    def load_via_file(version_id: int, body: str | None) -> tuple:
        path = tmp_path / f"{version_id}.json"
        if body is not None:
            path.write_text(body)
        try:
            return version_id, *load_thresholds(spark, str(path)).values()
        except InvalidThresholdFile:
            return version_id, None, None, None

    duplicate_key_bodies = [
        '{"global": 0.1, "ip": 0.3, "url": 0.5, "metadata": {"method": "a", "method": "b"}}',
        '{"global": 0.1, "ip": 0.3, "url": 0.5, "ip": 0.4}',
        '{"global": 0.1, "ip": 0.3, "url": 0.5, "ip": null}',
    ]
    versions = list(
        enumerate([*awkward.THRESHOLD_BODIES, *MALFORMED_BODIES, *duplicate_key_bodies])
    )
    parsed_df = parse_documents(make_df(spark, versions, "number int, body string"))
    assert_same_rows(
        parsed_df.select("number", *THRESHOLD_COLUMNS.values()),
        [load_via_file(*version) for version in versions],
    )


def test_scratch_directory_failure_preserves_existing_thresholds(
    spark, tmp_path, monkeypatch
):
    thresholds_path = tmp_path / "thresholds.json"
    thresholds_path.write_text('{"global": 0.2, "ip": 0.4, "url": 0.6}')
    monkeypatch.setattr(
        scratch, "shared_folder", lambda _: f"{thresholds_path}/under-a-file"
    )
    with pytest.raises(Py4JJavaError):
        calibrate(
            spark,
            make_topic_archive(tmp_path / "log", records(make_traffic("a", "/", 5, 1))),
            [str(thresholds_path)],
        )
    assert load_thresholds(spark, str(thresholds_path)) == {
        "global": 0.2,
        "ip": 0.4,
        "url": 0.6,
    }
