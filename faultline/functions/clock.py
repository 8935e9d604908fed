"""UTC date and time arithmetic on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.text import zero_pad
from faultline.policy import BATCH_SECONDS

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def batch_number(timestamp: Column | str) -> Column:
    """Return the ID of the ten-second alerting batch that contains ``timestamp``."""
    return period_number(timestamp, BATCH_SECONDS)


def batch_start(batch_id: Column) -> Column:
    """Return the start timestamp of an alerting batch."""
    return F.timestamp_seconds(batch_id * BATCH_SECONDS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def format_utc_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as HH:MM:SS in UTC, truncating fractional seconds."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    parts = (
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return F.concat_ws(":", *(zero_pad(part, 2) for part in parts))


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO 8601 in UTC, without an offset or fractional seconds."""
    return F.concat(
        utc_day(timestamp).cast("string"), F.lit("T"), format_utc_time(timestamp)
    )


def parse_utc_iso(text: Column) -> Column:
    """Parse an ISO 8601 string with no offset and up to six fractional digits as UTC; return null for other input."""
    is_well_formed = text.rlike(
        r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
    )
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))
