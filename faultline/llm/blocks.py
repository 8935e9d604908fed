"""Hash-partition a corpus into blocks of a few megabytes that exchange small records in packets."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from faultline.llm.frames import (
    Columns,
    arrow_schema,
    document_id,
    text_hash,
    to_record_batch,
    valid_utf8_text,
)
from faultline.llm.parcels import (
    PACKET_SCHEMA,
    Routes,
    records,
    exchange_packets,
    unpack,
)
from faultline.llm.texts import TextBatch

BLOCK_BYTES = 2**22

_ENTRY_DTYPE = np.dtype([("key", np.uint32), ("note", np.uint16)])
_RESPONSE_DTYPE = np.dtype([("answer", np.uint8)])


@dataclass(frozen=True)
class Block:
    """The rows of one block, sorted deterministically by value."""

    number: int
    keys: dict[str, pa.Array]
    texts: TextBatch

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build a block from ``table``, sorted by ``doc_id`` (nulls last) and then ``text``."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        keys = {name: table[name].combine_chunks() for name in ("doc_id", "text_hash")}
        return cls(table["block"][0].as_py(), keys, TextBatch.of(table["text"]))


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents grouped by a hash of ID and text, which distributes duplicates and sources evenly.

    All passes in a query reuse the same shuffle of the texts, and a retried task sees the same block.
    """

    grouped: GroupedData
    count: int
    routes: Routes

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int, fan_out: int) -> Self:
        """Measure the corpus and partition it into blocks of about ``block_bytes``, each sending to ``fan_out`` others."""
        row_overhead = 32
        total_bytes = (
            docs.agg(
                F.sum(F.octet_length(valid_utf8_text()).cast("long") + row_overhead)
            ).first()[0]
            or 0
        )
        num_blocks = max(
            total_bytes // block_bytes + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        df = docs.select(document_id(), text_hash(), valid_utf8_text())
        block_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_blocks)).cast(
            "int"
        )
        return cls(
            df.withColumn("block", block_id).groupBy("block"),
            num_blocks,
            Routes.between(num_blocks, fan_out),
        )

    def census(
        self,
        map_fn: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]],
        reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Aggregate payloads by fingerprint across blocks, and send each block one byte per fingerprint it emitted.

        ``map_fn`` returns a block's 64-bit fingerprints in ascending order, each with a 16-bit payload.
        ``reduce_fn`` takes the fingerprints, reindexed from 0, and their payloads, and returns one byte per
        fingerprint. Only 32 bits are shuffled beyond those that select the receiver, so about one fingerprint
        in 10,000 collides and is aggregated with another. Read the result with ``read_responses``.
        """
        num_blocks = self.count
        routes = self.routes
        packet_schema = arrow_schema(PACKET_SCHEMA)

        def map_block(table):
            block = Block.of(table)
            fingerprints, payloads = map_fn(block.texts)
            routing_keys = fingerprints // np.uint64(2**32 // num_blocks + 1)
            entries = records(_ENTRY_DTYPE, key=routing_keys, note=payloads)
            return pa.table(
                to_record_batch(
                    routes.pack(entries, routing_keys >> 32, block.number),
                    packet_schema,
                )
            )

        def reduce_entries(block_id: int, packets: pa.Table) -> Columns:
            entries, senders = unpack(packets, _ENTRY_DTYPE)
            _, keys = np.unique(entries["key"], return_inverse=True)
            return routes.pack(
                records(_RESPONSE_DTYPE, answer=reduce_fn(keys, entries["note"])[keys]),
                senders,
                block_id,
            )

        entry_packets = routes.deliver(
            self.grouped.applyInArrow(map_block, PACKET_SCHEMA), _ENTRY_DTYPE
        )
        return routes.deliver(
            exchange_packets(entry_packets, reduce_entries), _RESPONSE_DTYPE
        )

    def receive(
        self,
        packets: DataFrame,
        compute: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the packets delivered to it and apply ``compute``."""
        output_schema = arrow_schema(schema)

        def process_block(table, block_packets):
            return pa.table(
                to_record_batch(compute(Block.of(table), block_packets), output_schema)
            )

        return self.grouped.cogroup(packets.groupBy("stop")).applyInArrow(
            process_block, schema
        )


def read_responses(packets: pa.Table) -> np.ndarray:
    """Unpack one block's ``census`` responses, in the order of that block's entries."""
    return unpack(packets, _RESPONSE_DTYPE)[0]["answer"]
