"""Maintain the per-period threshold history and the per-URL threshold table."""

from pyspark.sql import DataFrame

from faultline.analyses.estimators import estimate_url_thresholds
from faultline.operators.calibration import thresholds_by_period
from faultline.operators.parsing import parse_records, parse_requests
from faultline.sources.tables import KeyedTable


def save_period_thresholds(records: DataFrame, path: str) -> DataFrame:
    """Calibrate and upsert thresholds for each period in ``records``. Return the updated table."""
    return _upsert(thresholds_by_period(parse_records(records)), path, "period_start")


def save_url_thresholds(records: DataFrame, path: str) -> DataFrame:
    """Calibrate and upsert a threshold for each URL in ``records``. Return the updated table."""
    return _upsert(estimate_url_thresholds(parse_requests(records)), path, "url")


def _upsert(df: DataFrame, path: str, key_column: str) -> DataFrame:
    table = KeyedTable(df.sparkSession, path, df.schema)
    table.upsert(df, [key_column])
    return table.read()
