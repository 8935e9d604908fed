"""Parse and format Combined Log Format lines.

Fields are extracted independently, so one malformed field doesn't prevent parsing the others.
Missing string fields are empty; missing numbers and timestamps are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day, format_utc_time
from faultline.functions.text import render_template, zero_pad

# Regex for each log field. The field's value is the capture group of the first match.
IP_PATTERN = r"^(\S+)"
METHOD_PATTERN = r'"(\w+)\s'
URL_PATTERN = r'"(?:GET|POST|PUT|DELETE|PATCH)\s(\S+)'
STATUS_PATTERN = r'" (\d{3}) '
SIZE_PATTERN = r'" \d{3} (\d+)'
REFERRER_PATTERN = r'" \d{3} \S+ "([^"]*)"'
AGENT_PATTERN = r'" "([^"]*)"\s*\z'
TIME_PATTERN = r"^[^\[]*\[(\d\d/[A-Z][a-z]{2}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]"

# Output line template, input timestamp format, and the fallback for a missing user agent.
LINE_FORMAT = '{ip} - - [{day}/{month}/{year}:{clock} +0000] "{method} {url} HTTP/1.1" {status} {size} "-" "{agent}"'
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss xx"
DEFAULT_AGENT = "Mozilla/5.0"

NO_REFERRER = ("", "-")


def _extract_or_null(line: Column | str, pattern: str) -> Column:
    """Extract the capture group, or null if empty. Casting an empty string would trigger a slow exception."""
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit(""))


def decode_line(value: Column) -> Column:
    """Decode record bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def client_ip(line: Column | str) -> Column:
    """Extract the client IP, or an empty string if the line starts with whitespace."""
    return F.regexp_extract(line, IP_PATTERN, 1)


def http_method(line: Column | str) -> Column:
    """Extract the HTTP method without validating it."""
    return F.regexp_extract(line, METHOD_PATTERN, 1)


def request_url(line: Column | str) -> Column:
    """Extract the URL of a GET, POST, PUT, DELETE or PATCH request, or an empty string for other methods."""
    return F.regexp_extract(line, URL_PATTERN, 1)


def status_code(line: Column | str) -> Column:
    """Extract the HTTP status code, or null if the line is not a request."""
    return _extract_or_null(line, STATUS_PATTERN).try_cast("int")


def response_size(line: Column | str) -> Column:
    """Extract the response size in bytes, or null if it is ``-`` or overflows a 32-bit integer."""
    return _extract_or_null(line, SIZE_PATTERN).try_cast("int")


def referrer(line: Column | str) -> Column:
    """Extract the referrer URL."""
    return F.regexp_extract(line, REFERRER_PATTERN, 1)


def is_direct(line: Column | str) -> Column:
    """Return whether the request has no referrer."""
    return referrer(line).isin(*NO_REFERRER)


def agent_product(line: Column | str) -> Column:
    """Extract the first token of the user agent, usually a product name and version."""
    return F.substring_index(F.regexp_extract(line, AGENT_PATTERN, 1), " ", 1)


def line_time(line: Column | str) -> Column:
    """Parse the timestamp in the line's first square brackets, returning null if it is invalid."""
    return F.try_to_timestamp(_extract_or_null(line, TIME_PATTERN), F.lit(TIME_FORMAT))


def format_log_line(
    *,
    ip: Column,
    time: Column,
    method: Column,
    url: Column,
    status: Column,
    size: Column,
    agent: Column
) -> Column:
    """Format a request as a log line without escaping. Only ``size`` and ``agent`` may be null."""
    day = utc_day(time)
    return render_template(
        LINE_FORMAT,
        ip=ip,
        day=zero_pad(F.dayofmonth(day), 2),
        month=F.monthname(day),
        year=zero_pad(F.year(day), 4),
        clock=format_utc_time(time),
        method=method,
        url=url,
        status=status,
        size=F.coalesce(size.cast("string"), F.lit("-")),
        agent=F.coalesce(agent, F.lit(DEFAULT_AGENT)),
    )
