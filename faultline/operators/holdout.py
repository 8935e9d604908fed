"""Time-based train/test split that holds out the last day."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day


def last_day_start(df: DataFrame, time_col: str) -> datetime:
    """Return the start of the latest UTC day in ``time_col``, or the epoch if there are no rows."""
    last_day = df.agg(utc_day(F.max(time_col))).first()[0]
    return (
        datetime.fromtimestamp(0, UTC)
        if last_day is None
        else datetime.combine(last_day, time(), UTC)
    )
