"""Small synthetic tables that cover edge cases, including intentionally malformed records."""

import json
import random
from functools import cache

from tests.builders import (
    Entry,
    Record,
    make_alert_json,
    timestamp_at,
    make_log_line,
    records,
)

DAY = 86_400
HOT_CLIENT, HOT_URL = "192.0.2.1", "/home"

CLIENTS = [f"10.{i % 2}.{i % 3}.{i}" for i in range(24)]
CLIENTS += ["2001:db8::7", "10.01.0.1", "10.0.0.256"]
# The first two URLs sort in opposite orders by code point and by UTF-16 code unit.
URLS = [
    "/～",
    "/😀",
    "/Home",
    "/a/1/22?x=3",
    "/a/7/8#top",
    "/7/",
    "?q=1",
    "/café",
    "/café",
    "/" + "x" * 9_000,
]
URLS += [f"/item/{i}" for i in range(12)]

DAMAGED_LINES = [
    None,
    "",
    b"\xff\xfe\x00 junk",
    "worker 3 restarted",
    make_log_line()[:60],
    make_log_line().replace(" ", "\t"),
    " " + make_log_line(status=500),
    make_log_line(status=404, method="HEAD"),
    make_log_line(status=503, method="get"),
    make_log_line(size="-"),
    make_log_line(size=2**31),
    make_log_line(size=2**31 - 1),
    make_log_line(status="007"),
    make_log_line(status=999) + "\r\n",
    make_log_line(status=410, referrer="/old") + make_log_line(),
    make_log_line(agent='say "hi" twice'),
    make_log_line(agent=""),
    make_log_line(url="/café", status=500).encode("latin-1"),
    make_log_line().replace("27/Feb", "30/Feb"),
    make_log_line().replace("Feb", "feb"),
    make_log_line().replace("2024", "2099"),
    make_log_line().replace("2024", "1969"),
    make_log_line(second=3_600).replace("+0000", "+0100"),
    "[x] " + make_log_line(),
]

MALFORMED_ALERTS = [
    None,
    "",
    "[]",
    "null",
    make_alert_json()[:-1],
    make_alert_json() + " trailing",
    make_alert_json() + make_alert_json(),
    f"[{make_alert_json()}]",
    make_alert_json().replace('"', "'"),
    make_alert_json(entity="café").replace("\\u00e9", "é").encode("latin-1"),
    make_alert_json(timestamp="2024-02-30T00:00:00"),
    make_alert_json(timestamp="2024-02-27T00:00:00Z"),
    make_alert_json(timestamp="2024-02-27 00:00:00"),
    make_alert_json(timestamp="2024-02-27T00:00:00.1234567"),
    make_alert_json(timestamp=20240227),
    make_alert_json(type="ip_error_rate"),
    make_alert_json(type="URL_ERROR_RATE"),
    make_alert_json(severity="LOW"),
    make_alert_json(entity=7),
    make_alert_json(entity=None),
    make_alert_json(value="0.6"),
    make_alert_json(value="NaN"),
    make_alert_json(value=True),
    make_alert_json(threshold=...),
    make_alert_json("1", second=10),
    make_alert_json(1.5),
]

_TOP_ERROR_METADATA = {
    "top_error_ips": [
        {"ip": "10.0.0.1", "error_rate": 0.0625, "total_requests": 16},
        {"ip": "", "error_rate": 1, "total_requests": 12},
        {"error_rate": 0.5, "total_requests": 10},
        {"ip": "10.0.0.4", "error_rate": 0.9, "total_requests": 10},
    ],
    "top_error_urls": [{"url": "/café", "error_rate": 0.1235}],
}
THRESHOLD_BODIES = [
    json.dumps(
        {
            "global": 0.05,
            "ip": 0.25,
            "url": 0.6,
            "metadata": {"method": "percentile_99", **_TOP_ERROR_METADATA},
        }
    ),
    None,
    "",
    '{"global": 0.1, "ip": 0.3',
    '[{"global": 0.1, "ip": 0.3, "url": 0.5}]',
    '{"url": 0, "extra": [1], "ip": 1, "global": 30, "metadata": {"method": 5, "total_logs_analyzed": "7"}}',
    '{"global": "0.1", "ip": 0.3, "url": 0.5}',
    '{"GLOBAL": 0.1, "IP": 0.3, "URL": 0.5}',
    '{"global": 0.4, "ip": 0.4, "url": 0.4, "metadata": "none"}',
    '\n{"global": 2e-1, "ip": 0.5, "url": 0.75, "metadata": {"total_logs_analyzed": 7}}\n',
    '{"global": 0.1, "ip": null, "url": 0.5}',
]


def _to_topic_records(entries: list[Entry], rng: random.Random) -> list[Record]:
    """Distribute entries across three partitions in shuffled order, with offset gaps and duplicate rows."""
    offsets = [7, 2**32 - 300, 90_000]
    rows = []
    for entry in sorted(entries, key=lambda entry: entry[0]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 60 + [2, 70, 200])
        rows += records([entry], partition, offsets[partition]) * rng.choice(
            [1] * 20 + [2, 3]
        )
    rng.shuffle(rows)
    return rows


def _generate_traffic_burst(start: float, rng: random.Random) -> list[Entry]:
    """Generate a 90-second burst with random error rates. The hot client and hot URL each get about a third of it."""
    clients = [HOT_CLIENT, *rng.sample(CLIENTS, 2)]
    urls = [HOT_URL, *rng.sample(URLS, 2)]
    error_rates = {url: rng.choice([0, 0, 0.1, 0.6, 1]) for url in urls}
    entries = []
    for _ in range(rng.choice([10, 60, 160])):
        arrival_time, url = start + rng.randrange(180) / 2, rng.choice(urls)
        status = rng.choice(
            [404, 410, 403, 500, 500, 503]
            if rng.random() < error_rates[url]
            else [200, 200, 399]
        )
        event_time = arrival_time - rng.choice(
            [0] * 20 + [1, 600, 601, 5_000, -600, -601]
        )
        value = make_log_line(
            rng.choice(clients),
            url,
            status,
            event_time,
            method=rng.choice(["GET"] * 6 + ["POST", "HEAD"]),
            size=rng.randrange(5_000),
            referrer=rng.choice(["-", "", "/news", "/blog"]),
            agent=rng.choice(["probe/1.0", "Probe/1.0 (test)", "-"]),
        )
        delays = rng.choice([[0]] * 30 + [[0, 0], [0, 600, 1_200], [0, 600.000001]])
        entries += [(arrival_time + delay, value) for delay in delays]
    return entries


@cache
def log_records() -> list[Record]:
    """Generate four days of logs with bursts, malformed lines, and gaps at the session, retry and inactivity limits."""
    rng = random.Random(1)
    burst_starts = [
        day * DAY + second
        for day in (0, 1, 3)
        for second in (0, 200, 1_750, 2_400, 3_700, 40_000, DAY - 800)
    ]
    entries = [
        entry for start in burst_starts for entry in _generate_traffic_burst(start, rng)
    ]
    entries += [(i / 4, value) for i, value in enumerate(DAMAGED_LINES)]
    entries += [(20_000, None), (50_000, "stopping")]
    for i, gap in enumerate([0, 60, 60.000001, 300, 300.000001, 1_800, 1_800.000001]):
        second, client = 10_000 + 7 * i, f"10.9.9.{i}"
        entries += [
            (second, make_log_line(client, "/pay", 500, second)),
            (second + gap, make_log_line(client, "/pay", 200, second)),
        ]
    return _to_topic_records(entries, rng)


@cache
def alert_records() -> list[Record]:
    """Generate three days of alerts with retries, late arrivals, an alert storm on all URLs, and malformed records."""
    rng = random.Random(2)
    entities = [("global", "")] + [
        ("ip", ip) for ip in ["", HOT_CLIENT, "10.8.8.8", "10.9.9.1", *CLIENTS[:3]]
    ]
    entities += [("url", url) for url in ["", HOT_URL, *URLS[:9]]]
    entries: list[Entry] = list(enumerate(MALFORMED_ALERTS))
    batch_id = 0
    for _ in range(120):
        batch_id += rng.choice([1, 1, 1, 2, 6, 7, 29, 30, 2_000])
        for kind, entity in rng.sample(
            entities, rng.choice([1, 3, 5, 5, len(entities)])
        ):
            for delay in rng.choice([[0]] * 10 + [[0, 0], [0, 4.25]]):
                sent_at = batch_id * 10 + delay
                metrics = {
                    "value": rng.randrange(1, 21) / 20,
                    "threshold": rng.choice([0.05, 0.25, 0.3, 0.5]),
                }
                value = make_alert_json(
                    batch_id,
                    entity,
                    kind,
                    rng.choice(["HIGH", "MEDIUM"]),
                    sent_at,
                    **metrics,
                )
                entries.append((sent_at + rng.choice([0] * 10 + [900]), value))
    return _to_topic_records(entries, rng)


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(3)
    lines = [
        row.record_value.decode(errors="replace")
        for row in log_records()
        if row.record_value
    ]
    file_contents = [
        "\n".join(lines[:700]),
        "\r\n".join(lines[700:1_300]) + "\r\n",
        "\r".join(lines[1_300:]),
        "",
        None,
    ]
    positions = [
        (0, 0),
        (0, 10**6),
        *((row.record_partition, row.record_offset + 1) for row in log_records()[:12]),
    ]
    served_requests = [
        (1, timestamp_at(0.9), "10.0.0.1", "GET", "/a b", 200, 2**40, 'say "hi"'),
        (1, timestamp_at(0.9), "10.0.0.1", "GET", "/a b", 200, 2**40, 'say "hi"'),
        (2, timestamp_at(5 * DAY - 1), "", "", "/100%s", 7, None, None),
        (3, timestamp_at(0), "10.0.0.1", "GET", "/", 200, 0, ""),
        (4, timestamp_at(0), None, "GET", "/", 200, 0, "probe"),
        (5, timestamp_at(0), "10.0.0.1", "GET", "/", None, 0, "probe"),
        (6, timestamp_at(0), "10.0.0.1", "GET", "/", 200, 0, "two\nlines"),
        (7, timestamp_at(0), "10.0.0.1", "GET", "/\r", 200, 0, None),
    ]
    return {
        "log_records": log_records(),
        "alert_records": alert_records(),
        "threshold_files": [
            (i, timestamp_at(30 + i // 2 * 43_205), body)
            for i, body in enumerate(THRESHOLD_BODIES)
        ],
        "offset_commits": [
            (
                i,
                rng.choice(["monitor", "Monitor", "audit", ""]),
                *position,
                timestamp_at(rng.randrange(3)),
            )
            for i, position in enumerate(positions)
        ],
        "log_files": [
            (f"web/{i}.log", timestamp_at(0), text)
            for i, text in enumerate([*file_contents, file_contents[0]])
        ],
        "served_requests": served_requests,
        "client_labels": [
            (
                i,
                ip,
                rng.choice([0, 0, 1, None, 2]),
                timestamp_at(rng.randrange(3) * DAY),
            )
            for i, ip in enumerate(
                [*CLIENTS, *CLIENTS, "", HOT_CLIENT + " ", "10.7.7.7"]
            )
        ],
    }
