"""Multi-stage shuffle of many small integer records in compressed blocks.

Records are stored in columnar form, as one equal-length array per field. A shuffle block is one
Spark row holding a sender's records for one address. If every sender wrote to every destination,
the block count would be quadratic in the corpus size and each block nearly empty. Instead, an
address covers a range of destinations, and each relay stage narrows the range until one remains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mixledger.llm.text import mark_run_starts

PACKED_SCHEMA = "struct<count: int, bases: array<bigint>, planes: array<array<binary>>>"
SHUFFLE_BLOCK_SCHEMA = f"address bigint, packed {PACKED_SCHEMA}"

Records = Sequence[np.ndarray]

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_RECORDS_PER_BLOCK = 512


def pack(*columns: np.ndarray) -> dict:
    """Compress equal-length integer columns into one ``PACKED_SCHEMA`` value.

    Each column is frame-of-reference encoded: stored as offsets from its minimum, in as few bytes
    as needed. Byte planes are compressed separately, and a constant column needs none.
    """
    codec, bases, planes = pa.Codec("zstd", 1), [], []
    for column in columns:
        bases.append(int(column.min()) if len(column) else 0)
        offsets = np.subtract(column, bases[-1], dtype="<i8")
        byte_width = (int(offsets.max(initial=0)).bit_length() + 7) // 8
        byte_planes = offsets.view("u1").reshape(-1, 8).T[:byte_width]
        planes.append(
            [codec.compress(plane.copy(), asbytes=True) for plane in byte_planes]
        )
    return {"count": len(columns[0]), "bases": bases, "planes": planes}


def unpack(packed: pa.StructScalar) -> np.ndarray:
    codec, value = pa.Codec("zstd"), packed.as_py()
    columns = np.zeros((len(value["bases"]), value["count"]), dtype="<i8")
    for column, base, planes in zip(
        columns, value["bases"], value["planes"], strict=True
    ):
        for i, plane in enumerate(planes):
            column.view("u1")[i::8] = np.frombuffer(
                codec.decompress(plane, len(column)), np.uint8
            )
        column += base
    return columns


def to_packed_array(values: list[dict]) -> pa.Array:
    planes_type = pa.list_(pa.list_(pa.binary()))
    fields = {"count": pa.int32(), "bases": pa.list_(pa.int64()), "planes": planes_type}
    return pa.array(values, pa.struct(fields))


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def batch_parts(parts: Iterable[Records], min_records: int) -> Iterator[list[Records]]:
    """Group consecutive parts into batches of at least ``min_records``; the last may be smaller."""
    batch, record_count = [], 0
    for part in parts:
        batch.append(part)
        record_count += len(part[0])
        if record_count >= min_records:
            yield batch
            batch, record_count = [], 0
    if batch:
        yield batch


def partition_by_address(blocks_df: DataFrame) -> DataFrame:
    """Partition and sort blocks by address. A skewed address may be split across tasks."""
    return blocks_df.hint("rebalance", "address").sortWithinPartitions("address")


@dataclass(frozen=True)
class HashRouter:
    """Routes each record to one of ``destinations`` partitions by hashing its ``key``.

    Each sender or relay writes to at most ``fan_out`` addresses. ``ascending`` is the index of a
    mostly sorted column, which is delta-encoded. ``combine`` concatenates several parts and may
    aggregate their records.
    """

    destinations: int
    fan_out: int
    key: Callable[[Records], np.ndarray]
    ascending: int
    combine: Callable[[list[Records]], Records] = np.hstack

    def __post_init__(self) -> None:
        if self.destinations < 1 or self.fan_out < 2:
            raise ValueError(
                "Need at least one destination and a fan-out of two or more."
            )

    @property
    def relays(self) -> int:
        num_relays = 0
        while self.fan_out ** (num_relays + 1) < self.destinations:
            num_relays += 1
        return num_relays

    def destination_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> 32) * self.destinations >> 32

    def send(self, records: Records) -> pa.RecordBatch:
        """Pack records into ``SHUFFLE_BLOCK_SCHEMA`` rows for the first shuffle stage."""
        return self._parcels(records, self.relays)

    def send_all(self, parts: Iterable[Records]) -> Iterator[pa.RecordBatch]:
        """Like ``send``, but first combine parts that are too small to fill blocks on their own."""
        return map(self.send, self._gathered(parts))

    def relayed(self, blocks_df: DataFrame) -> DataFrame:
        """Run the relay stages and return blocks addressed to their final destination."""
        for stages_left in reversed(range(self.relays)):
            blocks_df = partition_by_address(blocks_df).mapInArrow(
                partial(self._relay, stages_left), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks_df

    def opened(self, block: pa.StructScalar) -> np.ndarray:
        records = unpack(block["packed"])
        np.cumsum(records[self.ascending], out=records[self.ascending])
        return records

    def arrivals(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Yield each address in a ``partition_by_address`` partition with its decoded blocks."""
        for address, blocks in groupby(iter_batch_rows(batches), itemgetter("address")):
            yield address.as_py(), map(self.opened, blocks)

    def _relay(
        self, stages_left: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, parts in self.arrivals(batches):
            yield from (
                self._parcels(records, stages_left) for records in self._gathered(parts)
            )

    def _gathered(self, parts: Iterable[Records]) -> Iterator[Records]:
        return map(self.combine, batch_parts(parts, self.fan_out * _RECORDS_PER_BLOCK))

    def _parcels(self, records: Records, stages_left: int) -> pa.RecordBatch:
        addresses = self.destination_of(self.key(records)) // self.fan_out**stages_left
        addresses = addresses.astype(np.min_scalar_type(self.destinations))
        order = np.argsort(addresses, kind="stable")
        starts = np.flatnonzero(mark_run_starts(addresses[order]))
        packed = []
        for indices in np.split(order, starts)[1:]:
            part = [column[indices] for column in records]
            part[self.ascending] = np.diff(part[self.ascending], prepend=0)
            packed.append(pack(*part))
        block_addresses = addresses[order[starts]].astype(np.int64)
        return pa.record_batch(
            {"address": block_addresses, "packed": to_packed_array(packed)}
        )
