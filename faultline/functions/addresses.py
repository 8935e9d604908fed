"""Map client IPs to subnets and normalize URLs to routes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_NETWORK = "other"

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"


def networks(ip: Column) -> Column:
    """Return the /16 and /24 subnets of a valid IPv4 address, or ``["other"]`` for any other value."""
    subnet_16 = F.concat(F.substring_index(ip, ".", 2), F.lit(".0.0/16"))
    subnet_24 = F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
    return F.when(ip.rlike(_IPV4), F.array(subnet_16, subnet_24)).otherwise(
        F.array(F.lit(OTHER_NETWORK))
    )


def url_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def url_route(url: Column | str) -> Column:
    """Return the URL path with every all-digit segment replaced by ``{id}``."""
    return F.regexp_replace(url_path(url), r"(?<![^/])[0-9]+(?![^/])", "{id}")
