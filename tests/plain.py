"""Pure-Python record parsing for the brute-force reference implementations of the jobs."""

import re
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from faultline.functions.lines import (
    IP_PATTERN,
    SIZE_PATTERN,
    STATUS_PATTERN,
    URL_PATTERN,
)
from tests.builders import Record


class Request(NamedTuple):
    time: datetime
    partition: int
    offset: int
    ip: str
    url: str
    status: int
    size: int | None

    @property
    def is_error(self) -> bool:
        return self.status >= 400


def _extract_field(pattern: str, text: str) -> str:
    match = re.search(pattern, text, re.ASCII)
    return match[1] if match else ""


def parse_log_records(records: Iterable[Record]) -> list[Request]:
    requests = []
    for record in records:
        text = (record.record_value or b"").decode(errors="replace")
        ip, url, status, size = (
            _extract_field(p, text)
            for p in (IP_PATTERN, URL_PATTERN, STATUS_PATTERN, SIZE_PATTERN)
        )
        if status:
            metadata = record.record_time, record.record_partition, record.record_offset
            requests.append(
                Request(
                    *metadata,
                    ip,
                    url,
                    int(status),
                    int(size) if size and int(size) < 2**31 else None
                )
            )
    return requests


def compute_error_rates(
    requests: list[Request], dimension: str, min_requests: int
) -> dict[str, float]:
    """Return the error rate for each ``ip`` or ``url`` with at least ``min_requests`` requests."""
    totals = Counter(getattr(request, dimension) for request in requests)
    errors = Counter(
        getattr(request, dimension) for request in requests if request.is_error
    )
    return {
        entity: errors[entity] / total
        for entity, total in totals.items()
        if total >= min_requests
    }
