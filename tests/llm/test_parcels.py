"""Tests that routing delivers records intact and in order, regardless of the number of hops."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from faultline.llm.frames import arrow_schema, to_record_batch
from faultline.llm.parcels import FAN_OUT, PACKET_SCHEMA, Routes, records, unpack

RECORD_DTYPE = np.dtype([("number", np.int64), ("text", np.uint8, 3)])


def make_numbered_records(count: int) -> np.ndarray:
    return records(
        RECORD_DTYPE,
        number=np.arange(count),
        text=np.arange(count)[:, None] % 200 + np.arange(3),
    )


@pytest.mark.parametrize(("fan_out", "hops"), [(23, 1), (22, 2), (3, 3)])
def test_records_are_delivered_in_sender_then_input_order(spark, fan_out, hops):
    num_blocks, rng = 23, np.random.default_rng(0)
    routes = Routes.between(num_blocks, fan_out)
    assert len(routes.strides) == hops

    # Skew the data: the first block sends nothing and the last receives about a third of all records.
    destinations = [
        rng.integers(num_blocks * 3 // 2, size=9 * sender).clip(max=num_blocks - 1)
        for sender in range(num_blocks)
    ]
    packed = [
        routes.pack(make_numbered_records(len(receivers)), receivers, sender)
        for sender, receivers in enumerate(destinations)
    ]
    sent = pa.Table.from_batches(
        [to_record_batch(columns, arrow_schema(PACKET_SCHEMA)) for columns in packed]
    ).combine_chunks()
    delivered = routes.deliver(spark.createDataFrame(sent), RECORD_DTYPE).toArrow()

    for block in range(num_blocks):
        received = delivered.filter(pc.field("stop") == block)
        assert max(len(received), len(packed[block]["stop"])) <= fan_out
        unpacked, senders = unpack(received, RECORD_DTYPE)
        assert list(zip(senders, unpacked["number"])) == [
            (sender, number)
            for sender in range(num_blocks)
            for number in np.flatnonzero(destinations[sender] == block)
        ]
        assert np.array_equal(
            unpacked, make_numbered_records(9 * num_blocks)[unpacked["number"]]
        )


@pytest.mark.parametrize("blocks", [1, FAN_OUT, FAN_OUT + 1, 25_000_000])
def test_packets_per_block_never_exceed_fan_out(blocks):
    receivers = np.random.default_rng(0).integers(blocks, size=100_000)
    packed = Routes.between(blocks).pack(
        make_numbered_records(len(receivers)), receivers, blocks - 1
    )
    assert len(packed["parcel"]) <= FAN_OUT
    assert packed["records"].sum() == len(receivers)


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="at least two"):
        Routes.between(5, fan_out=1)
