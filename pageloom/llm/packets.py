"""Compact serialization for shuffling small per-word records at a few bytes each.

A Spark row is several times larger than a word, so each task batches all of a text block's records
for one shard into a single row, called a *packet*. Records are stored as byte planes, so ids,
positions and counts, whose high bytes rarely vary, compress very well.

With a very large shard count, a block would have only one or two records per shard.
``ShuffleRouter`` keeps packets large in that case by routing them through a multi-stage shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pageloom.llm.kernels.arrays import find_runs, stable_argsort

PACKET_SCHEMA = "shard bigint, payload binary"

# Target number of records per shard.
RECORDS_PER_SHARD = 1_000_000
# Maximum number of shards that one sender writes to in a single shuffle.
FAN_OUT = 1024

Records = dict[str, np.ndarray]


def pack(
    layout: np.dtype, shard_ids: np.ndarray, records: Mapping[str, np.ndarray | int]
) -> pa.RecordBatch:
    """Serialize the ``layout`` fields into one packet per shard. Scalars apply to every record."""
    shard_ids = shard_ids.astype(np.int64)
    order = stable_argsort(shard_ids - shard_ids.min(initial=0))
    planes = np.empty((layout.itemsize, len(order)), np.uint8)
    for name, (dtype, offset) in layout.fields.items():
        values = np.asarray(records[name]).astype(dtype, copy=False)
        values = values[order] if values.ndim else values.reshape(1)
        planes[offset : offset + dtype.itemsize] = (
            values.view(np.uint8).reshape(-1, dtype.itemsize).T
        )

    shard_ids = shard_ids[order]
    compressor = zstandard.ZstdCompressor(level=1)
    starts, counts = find_runs(shard_ids)
    payloads = [
        compressor.compress(planes[:, start:end].ravel())
        for start, end in zip(starts.tolist(), (starts + counts).tolist())
    ]
    return pa.record_batch(
        {"shard": shard_ids[starts], "payload": pa.array(payloads, pa.binary())}
    )


def unpack_records(layout: np.dtype, payloads: Iterable[bytes]) -> Records:
    """Deserialize one or more packet payloads into columnar records."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(layout.itemsize, -1)
        for payload in payloads
    ]
    records = {}
    for name, (dtype, offset) in layout.fields.items():
        planes = np.concatenate(
            [chunk[offset : offset + dtype.itemsize] for chunk in chunks], axis=1
        )
        values = np.zeros(planes.shape[::-1], np.uint8)
        for byte_idx in np.flatnonzero(planes.max(axis=1)):
            values[:, byte_idx] = planes[byte_idx]
        records[name] = values.view(dtype).ravel()
    return records


def take(records: Records, rows: np.ndarray) -> Records:
    """Select the given rows from every column."""
    return {name: values[rows] for name, values in records.items()}


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to ``shards`` in stages with bounded fan-out, as in a butterfly network.

    Each stage replaces one more leading digit of the sender id with that of the destination, so
    each intermediate shard holds about one shard's worth of records. ``spans`` holds the place
    values of those digits, and is empty if a sender can write to all shards directly.
    """

    shards: int
    spans: tuple[int, ...]

    @classmethod
    def between(cls, num_shards: int) -> ShuffleRouter:
        """Build a router with the fewest stages of equal fan-out that stay within ``FAN_OUT``."""
        num_stages = 1
        while FAN_OUT**num_stages < num_shards:
            num_stages += 1
        fan_out = min(FAN_OUT, math.ceil(num_shards ** (1 / num_stages)))
        return cls(
            num_shards, tuple(fan_out**stage for stage in range(num_stages - 1, 0, -1))
        )

    def send(
        self,
        layout: np.dtype,
        sender_id: int,
        to: np.ndarray,
        records: Mapping[str, np.ndarray | int],
    ) -> pa.RecordBatch:
        """Pack records for the first hop towards their destination shards, given by ``to``."""
        if not self.spans:
            return pack(layout, to, records)
        span = self.spans[0]
        next_hop = to.astype(np.int64) % self.shards // span * span + sender_id % span
        return pack(_with_destination_field(layout), next_hop, {**records, "to": to})

    def forward(self, layout: np.dtype, packets: pa.Table) -> pa.Table:
        """Merge one intermediate shard's packets and repack them for the next hop.

        Packets with a negative shard id pass through unchanged.
        """
        if (shard_id := packets["shard"][0].as_py()) < 0:
            return packets
        records = unpack_records(
            _with_destination_field(layout), packets["payload"].to_pylist()
        )
        return pa.table(self.onward.send(layout, shard_id, records["to"], records))

    def carry(self, layout: np.dtype, packets: DataFrame) -> DataFrame:
        """Route packets from ``send`` through all stages, until ``shard`` is their destination."""
        if not self.spans:
            return packets
        by_shard = packets.groupBy("shard")
        forwarded_df = by_shard.applyInArrow(
            lambda group: self.forward(layout, group), PACKET_SCHEMA
        )
        return self.onward.carry(layout, forwarded_df)

    @property
    def onward(self) -> ShuffleRouter:
        """The router for the stages remaining after the first."""
        return ShuffleRouter(self.shards, self.spans[1:])


def _with_destination_field(layout: np.dtype) -> np.dtype:
    return np.dtype([*layout.descr, ("to", "<i8")])
