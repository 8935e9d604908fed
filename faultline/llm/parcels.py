"""Shuffle many small records between numbered blocks using few Spark rows.

Operators that process every shingle or byte window emit a record for every few bytes of text. As
Spark rows these would be many times the size of the corpus, so records with the same next hop are
batched into one compressed row, a *packet*. Records with the same sender and receiver form a *segment*
and keep their order. The ``parcel`` column holds a packet's payload, and ``lots`` its segment count.

With one packet per pair of blocks, a large corpus would again need a row per record. Each block
therefore sends to a bounded number of routing nodes (``stop``), which repack and forward their input,
as in a butterfly network. Each hop replaces one more digit of the sender's id with the receiver's, so
every node handles about as much data as a block sends or receives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from faultline.llm.arrays import lengths_to_offsets, ranges, find_runs
from faultline.llm.frames import Columns, arrow_schema, to_record_batch

PACKET_SCHEMA = "stop int, lots int, records int, parcel binary"

FAN_OUT = 2**13
"""Each hop is a shuffle, worthwhile once packets would hold only dozens of records. Two reach 67 million blocks."""

_SEGMENT_HEADER_DTYPE = np.dtype(
    [("sender", np.uint32), ("receiver", np.uint32), ("records", np.uint32)]
)


@dataclass(frozen=True)
class Routes:
    """Routing plan between blocks. Each stride is the place value of the id digit resolved by that hop."""

    strides: tuple[int, ...]

    @classmethod
    def between(cls, n_blocks: int, fan_out: int = FAN_OUT) -> "Routes":
        """Plan the fewest hops such that no block or routing node sends more than ``fan_out`` packets."""
        if fan_out < 2:
            raise ValueError("a block must be able to address at least two others")
        hops = next(hops for hops in count(1) if fan_out**hops >= n_blocks)
        base = next(base for base in count(1) if base**hops >= n_blocks)
        return cls(tuple(base**digit for digit in reversed(range(hops))))

    def pack(self, items: np.ndarray, receivers: np.ndarray, sender: int) -> Columns:
        """Pack one block's records into packets for the first hop."""
        return _pack(
            items,
            np.full(len(items), sender),
            receivers.astype(np.int64),
            self.strides[0],
        )

    def deliver(self, parcels: DataFrame, layout: np.dtype) -> DataFrame:
        """Route packets through the remaining hops, after which each packet's ``stop`` is its receiver."""
        for stride in self.strides[1:]:
            parcels = exchange_packets(parcels, partial(_repack, layout, stride))
        return parcels


def exchange_packets(
    parcels: DataFrame, handler: Callable[[int, pa.Table], Columns]
) -> DataFrame:
    """Group packets by ``stop`` and return the packets that ``handler`` produces from each key and group."""
    schema = arrow_schema(PACKET_SCHEMA)

    def apply_handler(received):
        return pa.table(
            to_record_batch(handler(received["stop"][0].as_py(), received), schema)
        )

    return parcels.groupBy("stop").applyInArrow(apply_handler, PACKET_SCHEMA)


def records(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from field arrays. Fields are numeric, except for an optional final ``text``."""
    result = np.empty(len(fields[layout.names[0]]), layout)
    for name, values in fields.items():
        result[name] = values
    return result


def unpack(parcels: pa.Table, layout: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in one receiver's packets, ordered by sender, and the sender of each record."""
    items, headers = _open(parcels, layout)
    order = np.argsort(headers["sender"])
    sizes = headers["records"].astype(np.int64)
    return items.take(
        ranges(lengths_to_offsets(sizes)[order], sizes[order])
    ), np.repeat(headers["sender"][order], sizes[order])


def _repack(layout: np.dtype, stride: int, stop: int, parcels: pa.Table) -> Columns:
    items, headers = _open(parcels, layout)
    senders, receivers = (
        np.repeat(headers[field].astype(np.int64), headers["records"])
        for field in ("sender", "receiver")
    )
    return _pack(items, senders, receivers, stride)


def _pack(
    items: np.ndarray, senders: np.ndarray, receivers: np.ndarray, stride: int
) -> Columns:
    next_hops = receivers // stride * stride + senders % stride
    segment_keys = senders << 32 | receivers
    order = np.lexsort((segment_keys, next_hops))
    segment_starts, sizes = find_runs(segment_keys[order])
    first_rows = order[segment_starts]
    offsets = lengths_to_offsets(sizes)
    headers = _as_bytes(
        records(
            _SEGMENT_HEADER_DTYPE,
            sender=senders[first_rows],
            receiver=receivers[first_rows],
            records=sizes,
        )
    )
    starts, segment_counts = find_runs(next_hops[first_rows])

    compressor = zstandard.ZstdCompressor(level=1)
    item_bytes = _as_bytes(items)
    numeric_width = _numeric_field_bytes(items.dtype)
    payloads = []
    for start, end in zip(starts, starts + segment_counts):
        rows = item_bytes[order[offsets[start] : offsets[end]]]
        # Byte-shuffle numeric fields: they compress best when bytes of equal significance are adjacent.
        parts = headers[start:end].T, rows[:, :numeric_width].T, rows[:, numeric_width:]
        payloads.append(compressor.compress(b"".join(part.tobytes() for part in parts)))
    record_counts = offsets[starts + segment_counts] - offsets[starts]
    return {
        "stop": next_hops[first_rows[starts]],
        "lots": segment_counts,
        "records": record_counts,
        "parcel": payloads,
    }


def _open(parcels: pa.Table, layout: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packets and return their concatenated records and segment headers."""
    item_offsets, header_offsets = (
        lengths_to_offsets(parcels[name].to_numpy()) for name in ("records", "lots")
    )
    items = np.empty(item_offsets[-1], layout)
    headers = np.empty(header_offsets[-1], _SEGMENT_HEADER_DTYPE)
    item_bytes = _as_bytes(items)
    header_bytes = _as_bytes(headers)
    numeric_width = _numeric_field_bytes(layout)
    decompressor = zstandard.ZstdDecompressor()
    for i, payload in enumerate(parcels["parcel"].to_pylist()):
        buffer = np.frombuffer(decompressor.decompress(payload), np.uint8)
        rows = item_bytes[item_offsets[i] : item_offsets[i + 1]]
        for part in (
            header_bytes[header_offsets[i] : header_offsets[i + 1]].T,
            rows[:, :numeric_width].T,
            rows[:, numeric_width:],
        ):
            part[...], buffer = (
                buffer[: part.size].reshape(part.shape),
                buffer[part.size :],
            )
    return items, headers


def _as_bytes(items: np.ndarray) -> np.ndarray:
    return items.view(np.uint8).reshape(-1, items.itemsize)


def _numeric_field_bytes(layout: np.dtype) -> int:
    return layout.fields["text"][1] if "text" in layout.names else layout.itemsize
