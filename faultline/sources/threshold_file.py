"""Read and write the threshold file, which passes calibration results to the monitor."""

import json
import logging

from pyspark.sql import SparkSession

from faultline.policy import DEFAULT_THRESHOLDS, Thresholds
from faultline.sources import files

log = logging.getLogger(__name__)


class InvalidThresholdFile(ValueError):
    """The file exists but isn't a JSON object with numeric ``global``, ``ip`` and ``url`` fields."""


def save_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON document, creating its directory and atomically replacing any existing file."""
    files.write_text(spark, path, json.dumps(document, indent=2) + "\n")


def load_thresholds(spark: SparkSession, path: str) -> Thresholds:
    """Load the thresholds, or the defaults if the file is missing. Raise ``InvalidThresholdFile`` if malformed."""
    text = files.read_text(spark, path)
    if text is None:
        log.warning("There is no threshold file at %s; using the defaults", path)
        return DEFAULT_THRESHOLDS
    try:
        document = json.loads(
            text, parse_int=float, parse_constant=_reject_json_constant
        )
    except ValueError as error:
        raise InvalidThresholdFile(f"{path} is not JSON: {error}") from error
    if not isinstance(document, dict) or not all(
        isinstance(document.get(name), float) for name in DEFAULT_THRESHOLDS
    ):
        raise InvalidThresholdFile(
            f"{path} must be a JSON object with the numbers global, ip and url"
        )
    return {name: document[name] for name in DEFAULT_THRESHOLDS}


def _reject_json_constant(constant: str) -> float:
    raise ValueError(f"{constant} is not a number")
