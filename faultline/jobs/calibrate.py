"""Calibration job: derive thresholds from the full history, then save, report and backtest them."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faultline.functions.numbers import round_half_even
from faultline.operators.calibration import (
    ERROR_FALLBACK,
    PERCENTILE,
    THRESHOLD_COLUMNS,
    derive_thresholds,
    backtest_thresholds,
    round_calibration,
)
from faultline.operators.counts import (
    count_by_entity,
    top_offenders,
    drop_rare_entities,
)
from faultline.operators.documents import REPORT_LINE_TEMPLATE
from faultline.operators.parsing import parse_records
from faultline.policy import (
    DEFAULT_THRESHOLDS,
    ENTITY_RULES,
    PERIOD_MINUTES,
    REPORTED_OFFENDERS,
)
from faultline.sources import files
from faultline.sources.scratch import materialize
from faultline.sources.tables import empty_frame
from faultline.sources.threshold_file import load_thresholds, save_document
from faultline.sources.topics import RECORD_SCHEMA, Source

log = logging.getLogger(__name__)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)

DOCUMENT_SCHEMA = """
    `global` double, ip double, url double,
    metadata struct<
        calculated_at: string, method: string, total_logs_analyzed: bigint, total_errors: bigint,
        global_error_rate: double, analysis_period_minutes: int, ips_analyzed: bigint, urls_analyzed: bigint,
        top_error_ips: array<struct<ip: string, error_rate: double, total_requests: bigint>>,
        top_error_urls: array<struct<url: string, error_rate: double, total_requests: bigint>>,
        error: string
    >
"""


@dataclass(frozen=True)
class CalibrationResult:
    """The threshold document, report and backtest result of a calibration run."""

    document: dict
    report: list[str]
    validation: DataFrame

    @property
    def source_failed(self) -> bool:
        """Whether the defaults were saved because the source couldn't be read."""
        return self.document["metadata"]["method"] == ERROR_FALLBACK


def calibrate(
    spark: SparkSession,
    source: Source,
    output_paths: Sequence[str],
    period_minutes: int = PERIOD_MINUTES,
) -> CalibrationResult:
    """Calibrate on the entire source and save the threshold document to each of ``output_paths``.

    The source is read once; thresholds, top offenders and the backtest all use its entity counts.
    If the read fails, the default thresholds and the error are saved so that a monitor can still
    start. Any other failure is raised and leaves the files unchanged. ``period_minutes`` is only
    recorded as metadata and does not filter the input: to use less history, bound the source.
    """
    try:
        counts = materialize(_count_eligible_entities(source.read(spark)))
    except _SPARK_ERRORS:
        if (error := _probe_read_error(spark, source)) is None:
            raise
        log.error("The source can't be read; saving the default thresholds: %s", error)
        return _save_and_replay(
            _build_fallback_document(error),
            _count_eligible_entities(empty_frame(spark, RECORD_SCHEMA)),
            output_paths,
        )
    return _save_and_replay(
        _build_calibration_document(counts, period_minutes), counts, output_paths
    )


def calibrate_on_counts(
    counts: DataFrame, output_paths: Sequence[str], period_minutes: int = PERIOD_MINUTES
) -> CalibrationResult:
    """Like ``calibrate``, but use precomputed entity counts (e.g. running totals) instead of reading the log."""
    counts = materialize(drop_rare_entities(counts))
    return _save_and_replay(
        _build_calibration_document(counts, period_minutes), counts, output_paths
    )


def validate(spark: SparkSession, source: Source, threshold_file: str) -> DataFrame:
    """Backtest a saved or hand-edited threshold file against the entire source."""
    return backtest_thresholds(
        _count_eligible_entities(source.read(spark)),
        load_thresholds(spark, threshold_file),
    )


def read_calibration(spark: SparkSession, path: str) -> DataFrame:
    """Read a document saved by ``calibrate`` as a single row of thresholds and metadata."""
    json_text = F.lit(files.read_text(spark, path))
    document = spark.range(1, numPartitions=1).select(
        F.from_json(json_text, DOCUMENT_SCHEMA).alias("document")
    )
    thresholds = (
        F.col("document")[dimension].alias(name)
        for dimension, name in THRESHOLD_COLUMNS.items()
    )
    return document.select(*thresholds, "document.metadata.*")


def _probe_read_error(spark: SparkSession, source: Source) -> Exception | None:
    """Scan the source without shuffling or writing, and return the read error, if any."""
    try:
        source.read(spark).select("record_value").write.save(
            format="noop", mode="overwrite"
        )
    except _SPARK_ERRORS as error:
        return error
    return None


def _count_eligible_entities(records: DataFrame) -> DataFrame:
    return drop_rare_entities(count_by_entity(parse_records(records)))


def _save_and_replay(
    document: dict, counts: DataFrame, output_paths: Sequence[str]
) -> CalibrationResult:
    spark = counts.sparkSession
    for path in output_paths:
        save_document(spark, path, document)
    # Collect the single-row backtest result so it isn't recomputed when the caller reads it.
    validation = spark.createDataFrame(
        backtest_thresholds(counts, load_thresholds(spark, output_paths[0])).toArrow()
    )
    report = [
        *_summary(document),
        *_format_top_offenders(document["metadata"]),
        _format_replay_summary(validation.first()),
    ]
    log.info("Saved %s\n%s", " and ".join(output_paths), "\n".join(report))
    return CalibrationResult(document, report, validation)


def _now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


def _build_fallback_document(error: Exception) -> dict:
    cause = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    metadata = {
        "calculated_at": _now(),
        "method": ERROR_FALLBACK,
        "total_logs_analyzed": 0,
        "error": cause,
    }
    return {**DEFAULT_THRESHOLDS, "metadata": metadata}


def _build_calibration_document(counts: DataFrame, period_minutes: int) -> dict:
    stats = round_calibration(derive_thresholds(counts)).first().asDict()
    thresholds = {
        dimension: stats.pop(name) for dimension, name in THRESHOLD_COLUMNS.items()
    }
    if stats["method"] == PERCENTILE:
        metadata = {
            **stats,
            "analysis_period_minutes": period_minutes,
            **_collect_top_offenders(counts),
        }
    else:
        metadata = {name: stats[name] for name in ("method", "total_logs_analyzed")}
    return {**thresholds, "metadata": {"calculated_at": _now(), **metadata}}


def _collect_top_offenders(counts: DataFrame) -> dict[str, list[dict]]:
    offenders = {f"top_error_{rule.dimension}s": [] for rule in ENTITY_RULES}
    ranked_df = top_offenders(counts).withColumn(
        "error_rate", round_half_even(F.col("error_rate"), 3)
    )
    for row in sorted(ranked_df.collect(), key=lambda row: row.rank):
        entry = {
            row.dimension: row.entity,
            "error_rate": row.error_rate,
            "total_requests": row.total_requests,
        }
        offenders[f"top_error_{row.dimension}s"].append(entry)
    return offenders


def _summary(document: dict) -> list[str]:
    return [
        "Thresholds: global {global}, ip {ip}, url {url}".format_map(document),
        "Method {method} on {total_logs_analyzed} requests, at {calculated_at}".format_map(
            document["metadata"]
        ),
    ]


def _format_top_offenders(metadata: dict) -> Iterator[str]:
    for rule in ENTITY_RULES:
        entries = metadata.get(f"top_error_{rule.dimension}s", [])
        if entries:
            yield f"Highest error rates by {rule.dimension}:"
        for entry in entries[:REPORTED_OFFENDERS]:
            rate = format(entry["error_rate"], ".1%")
            yield REPORT_LINE_TEMPLATE.format(
                entity=entry[rule.dimension], rate=rate, total=entry["total_requests"]
            )


def _format_replay_summary(backtest: Row | None) -> str:
    if backtest is None:
        return "Replay: no requests"
    return (
        f"Replay: {backtest.total_alerts} alerts ({backtest.alert_rate_pct:.2f}%), of which "
        f"{int(backtest.global_alert)} global, {backtest.ip_alerts} by ip, {backtest.url_alerts} by url"
    )
