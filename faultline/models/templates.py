"""Mining of URL templates such as ``/catalog/lamps/{number}`` from the paths in the log.

A *slot* is a position in the path tree: the segments that share a prefix, kind and file extension.
Endpoint names have low cardinality and identifiers have high cardinality, so a slot with enough
distinct values is variable. Replacing those values with a placeholder merges their subtrees, which
can reveal more variable slots below, so the step repeats until it reaches a fixed point.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.addresses import url_path
from faultline.operators.counts import with_error_rate
from faultline.sources.scratch import materialize, tidy

MIN_VALUES = {"{number}": 3, "{token}": 6, "{slug}": 30}
"""Minimum distinct values for a slot to be variable, by kind: all digits, some digits, or no digits."""

NAME_POPULARITY = 20
"""A slug with at least this many times its slot's geometric mean requests is an endpoint name and stays literal."""


@tidy
def mine_templates(
    requests: DataFrame, min_values: Mapping[str, int] = MIN_VALUES
) -> DataFrame:
    """Return each template with its number of ``paths``, an ``example``, and its request and error counts."""
    templates = materialize(
        requests.groupBy(url_path("url").alias("template"))
        .agg(F.count("*").alias("total"), F.count_if("is_error").alias("errors"))
        .withColumns({"paths": F.lit(1).cast("bigint"), "example": F.col("template")})
    )
    while True:
        segments = _explode_segments(templates)
        variable_segments = materialize(_find_variable_segments(segments, min_values))
        if variable_segments.isEmpty():
            return with_error_rate(templates).select(
                "template", "paths", "example", "total", "errors", "error_rate"
            )
        templates = materialize(
            _generalize_templates(
                templates,
                segments.join(variable_segments, ["slot", "segment"], "left_semi"),
            )
        )


def _template_id() -> Column:
    return F.unhex(F.md5("template")).alias("template_id")


def _explode_segments(templates: DataFrame) -> DataFrame:
    """Return one row per literal segment, with its ``slot`` and the ``placeholder`` that could replace it."""
    segment = F.col("segment")
    extension = F.regexp_extract(segment, r".(\.[A-Za-z]\w{0,4})\z", 1)
    stem = F.left(segment, F.length(segment) - F.length(extension))
    kind = (
        F.when(stem.rlike(r"^\d+\z"), "{number}")
        .when(stem.rlike(r"\d"), "{token}")
        .otherwise("{slug}")
    )
    return (
        templates.select("template", _template_id(), "total")
        .select("*", F.posexplode(F.split("template", "/")).alias("depth", "segment"))
        .filter((segment != "") & ~segment.startswith("{"))
        .withColumn("kind", kind)
        .withColumn("placeholder", F.concat("kind", extension))
        .withColumn(
            "slot",
            F.xxhash64(
                "depth", F.expr("substring_index(template, '/', depth)"), "placeholder"
            ),
        )
        .drop("template")
    )


def _find_variable_segments(
    segments: DataFrame, min_values: Mapping[str, int]
) -> DataFrame:
    """Return the (slot, segment) pairs to replace with placeholders."""
    segment_totals = materialize(
        segments.groupBy("slot", "kind", "segment").agg(F.sum("total").alias("total"))
    )
    min_cardinality = F.coalesce(
        *(F.when(F.col("kind") == kind, count) for kind, count in min_values.items())
    )
    geometric_mean = F.exp(F.avg(F.log("total")))
    slots = segment_totals.groupBy("slot", "kind").agg(
        F.count("*").alias("values"), geometric_mean.alias("typical")
    )
    slots = materialize(slots.filter(F.col("values") >= min_cardinality))
    is_endpoint_name = (F.col("kind") == "{slug}") & (
        F.col("total") >= NAME_POPULARITY * F.col("typical")
    )
    return (
        segment_totals.join(slots, ["slot", "kind"])
        .filter(~is_endpoint_name)
        .select("slot", "segment")
    )


def _generalize_templates(
    templates: DataFrame, variable_segments: DataFrame
) -> DataFrame:
    """Replace variable segments with placeholders and aggregate the templates that become identical."""
    placeholders_by_depth = F.map_from_entries(
        F.collect_list(F.struct("depth", "placeholder"))
    )
    replacements = variable_segments.groupBy("template_id").agg(
        placeholders_by_depth.alias("by_depth")
    )
    parts = F.transform(
        F.split("template", "/"),
        lambda part, depth: F.coalesce(F.try_element_at("by_depth", depth), part),
    )
    return (
        templates.withColumn("template_id", _template_id())
        .join(replacements, "template_id", "left")
        .groupBy(F.array_join(parts, "/").alias("template"))
        .agg(
            *(F.sum(name).alias(name) for name in ("paths", "total", "errors")),
            F.min("example").alias("example")
        )
    )
