"""Threshold documents: the JSON files that calibration saves and operators edit by hand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.numbers import format_percent
from faultline.functions.reuse import built_once
from faultline.functions.strict_json import (
    json_integer,
    json_array,
    json_member,
    json_number,
    json_object,
    json_string,
)
from faultline.functions.text import render_template
from faultline.operators.calibration import THRESHOLD_COLUMNS
from faultline.operators.ordered import with_previous
from faultline.operators.parsing import with_column_evaluated_once
from faultline.policy import ENTITY_RULES, REPORTED_OFFENDERS, RULES

_THRESHOLD_SCHEMA = "`global` variant, ip variant, url variant"
_METADATA_FIELDS = ("method", "total_logs_analyzed", "top_error_ips", "top_error_urls")

LOADED = "loaded"
DEFAULT = "default"
INVALID = "invalid"

SMALL_VERSION_LIMIT = 200

# Format of one offender line in the operator report.
REPORT_LINE_TEMPLATE = "- {entity}: {rate} ({total} req)"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each ``body``, adding ``state``, thresholds, ``metadata``, ``method`` and ``total_logs_analyzed``.

    A null body means the file is missing, so the defaults apply. A body that lacks any of the three
    numeric thresholds is invalid and gets null thresholds, since defaults would mask the error.
    """
    return with_column_evaluated_once(documents, "_document", _parse_body()).select(
        *documents.columns, *_document_fields()
    )


@built_once
def _parse_body() -> Column:
    return json_object(F.col("body"), _THRESHOLD_SCHEMA)


@built_once
def _document_fields() -> tuple[Column, ...]:
    document = F.col("_document")
    thresholds = {rule: json_number(document[rule.dimension]) for rule in RULES}
    is_missing = F.col("body").isNull()
    is_loaded = F.least(*(threshold.isNotNull() for threshold in thresholds.values()))
    # Parse each metadata field separately so that a malformed one cannot affect the thresholds or other fields.
    metadata = {
        name: F.when(
            is_loaded,
            json_object(F.col("body"), f"metadata struct<{name}: variant>")["metadata"][
                name
            ],
        )
        for name in _METADATA_FIELDS
    }
    return (
        F.when(is_missing, DEFAULT)
        .when(is_loaded, LOADED)
        .otherwise(INVALID)
        .alias("state"),
        *(
            F.when(is_missing, rule.default_threshold)
            .when(is_loaded, threshold)
            .alias(THRESHOLD_COLUMNS[rule.dimension])
            for rule, threshold in thresholds.items()
        ),
        F.struct(*(field.alias(name) for name, field in metadata.items())).alias(
            "metadata"
        ),
        json_string(metadata["method"]).alias("method"),
        json_integer(metadata["total_logs_analyzed"]).alias("total_logs_analyzed"),
    )


def get_usable_versions(versions: DataFrame) -> DataFrame:
    """The saved versions of the threshold file that a monitor can run on, parsed."""
    return parse_documents(versions).filter(F.col("state") != INVALID)


def get_latest_body(versions: DataFrame) -> str | None:
    """Return the body of the latest usable version, or None if it is a deletion or no such version exists."""
    return (
        get_usable_versions(versions)
        .agg(F.max_by("body", F.struct("saved_at", "version_id")))
        .first()[0]
    )


def saved_thresholds(versions: DataFrame) -> DataFrame:
    """Return one row per usable version and ``dimension``, with its ``saved_threshold``."""
    threshold_cols = [
        F.col(name).alias(dimension) for dimension, name in THRESHOLD_COLUMNS.items()
    ]
    return get_usable_versions(versions).unpivot(
        ["version_id", "saved_at"], threshold_cols, "dimension", "saved_threshold"
    )


def with_effective_version(
    df: DataFrame,
    as_of: Column,
    tiebreak_col: str,
    versions: DataFrame,
    broadcast_limit: int = SMALL_VERSION_LIMIT,
) -> DataFrame:
    """Add the ``version_id`` in effect at ``as_of`` and its ``saved_threshold`` for the row's ``dimension``.

    Both are null before the first usable version. This as-of join broadcasts up to ``broadcast_limit``
    versions. Above that, versions are unioned with the rows and forward-filled, and ``tiebreak_col``
    lets rows with the same timestamp be split across partitions.
    """
    changes = saved_thresholds(versions)
    if versions.count() <= broadcast_limit:
        version_window = Window.partitionBy("dimension").orderBy(
            "saved_at", "version_id"
        )
        intervals = changes.withColumn(
            "replaced_at", F.lead("saved_at").over(version_window)
        )
        intervals = F.broadcast(intervals.withColumnRenamed("dimension", "saved_for"))
        is_effective = (as_of >= F.col("saved_at")) & F.coalesce(
            as_of < F.col("replaced_at"), F.lit(True)
        )
        joined = df.join(
            intervals, (F.col("dimension") == F.col("saved_for")) & is_effective, "left"
        )
        return joined.select(*df.columns, "version_id", "saved_threshold")

    changes = changes.withColumnRenamed("saved_at", "_time")
    timeline = df.withColumn("_time", as_of).unionByName(
        changes, allowMissingColumns=True
    )
    version = F.when(
        F.col("version_id").isNotNull(), F.struct("version_id", "saved_threshold")
    )
    order_by = ["_time", F.asc_nulls_last("version_id"), tiebreak_col]
    return (
        with_previous(timeline, ["dimension"], order_by, version, "_version")
        .filter(F.col("version_id").isNull())
        .select(*df.columns, "_version.*")
    )


def offender_report(documents: DataFrame) -> DataFrame:
    """Format the first entries of each document's offender lists as report lines, ranked in stored order."""
    keys = [name for name in documents.columns if name != "body"]
    offender_arrays = [
        json_array(F.col("metadata")[f"top_error_{rule.dimension}s"]).alias(
            rule.dimension
        )
        for rule in ENTITY_RULES
    ]
    entries = parse_documents(documents).unpivot(
        keys, offender_arrays, "dimension", "entries"
    )
    entries = entries.select(
        "*",
        F.posexplode(F.slice("entries", 1, REPORTED_OFFENDERS)).alias("index", "entry"),
    )

    entry = F.col("entry")
    entity = json_string(
        F.try_variant_get(entry, F.concat(F.lit("$."), "dimension"), "variant")
    )
    error_rate = json_number(json_member(entry, "error_rate"))
    total = json_integer(json_member(entry, "total_requests"))
    return entries.select(
        *keys,
        "dimension",
        (F.col("index") + 1).alias("rank"),
        entity.alias("entity"),
        error_rate.alias("error_rate"),
        total.alias("total_requests"),
        render_template(
            REPORT_LINE_TEMPLATE,
            entity=entity,
            rate=format_percent(error_rate, 1),
            total=total,
        ).alias("report_line"),
    )
