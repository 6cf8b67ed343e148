"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a document's position is the hash of its text.
In each round, unassigned documents are routed clockwise to the next shard that is not full, which
accepts them up to its capacity. Every round but the last fills at least one more shard, and each
processes only the previous round's overflow. The ring limits data movement when shards are added,
and the capacity guarantees balance even if one text makes up most of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.llm.rows import row_key, join_decisions, with_prefix_sums
from mixledger.llm.text import as_numpy
from mixledger.operators.frames import union_by_name
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import materialized, materialize_with_metrics


@dataclass(frozen=True)
class HashRing:
    """A hash ring whose shard capacity is ``1 + slack`` times the mean load, in rows or bytes.

    Without slack, row counts differ by at most one. When balancing bytes, a shard exceeds its
    capacity by less than the size of its last document. More slack keeps more documents on their
    first-choice shard.
    """

    shards: int
    balance: Literal["rows", "bytes"] = "rows"
    slack: float = 0.0
    virtual_nodes: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "Need at least one shard and virtual node, and no negative slack."
            )
        if self.balance not in ("rows", "bytes"):
            raise ValueError("balance must be 'rows' or 'bytes'.")

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ring positions of the virtual nodes in clockwise order and their shard ids."""
        node_names = (
            f"{s}/{n}" for s in range(self.shards) for n in range(self.virtual_nodes)
        )
        hashes = (xxhash.xxh64_intdigest(name, self.seed) for name in node_names)
        positions = np.fromiter(hashes, np.uint64).view(np.int64)
        order = np.argsort(positions, kind="stable")
        return positions[order], (order // self.virtual_nodes).astype(np.int32)

    def capacities(self, total_load: int) -> np.ndarray:
        base_capacity, remainder = divmod(
            total_load + math.ceil(total_load * self.slack), self.shards
        )
        return base_capacity + (np.arange(self.shards) < remainder)


def assign_shards(
    docs: DataFrame,
    ring: HashRing,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a manifest of each input row's id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. Slots are consecutive
    from 0 within each shard. Larger groups of identical texts are assigned first, so a group stays
    together unless its shard fills up before any unique texts are assigned to it.

    Null text is treated as empty. Duplicate rows and rows with null ids each get a slot, with ties
    broken by id and content. Empty input produces an empty manifest.
    """
    manifest_df = _build_manifest(docs, ring, id_column, text_column)
    return manifest_df.select(
        F.col("key.id").alias(id_column), *manifest_df.drop("key").columns
    )


def write_shards(
    docs: DataFrame,
    ring: HashRing,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the rows as Parquet to new ``<path>/shard=N`` partitions, ordered by ``slot``.

    Multiple tasks write each shard. Input columns named ``shard`` or ``slot`` are replaced.
    """
    assignments_df = _build_manifest(docs, ring, id_column, text_column).select(
        "key", "shard", "slot"
    )
    sharded_df = join_decisions(docs, assignments_df, id_column).orderBy(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def _build_manifest(
    docs: DataFrame, ring: HashRing, id_column: str, text_column: str
) -> DataFrame:
    load = F.col("size") if ring.balance == "bytes" else F.lit(1)
    pending_df, totals = materialize_with_metrics(
        _hash_to_ring(docs, ring, id_column, text_column),
        rows=F.count("*"),
        load=F.sum(load),
    )
    nodes = ring.nodes()
    remaining_capacity = ring.capacities(totals["load"] or 0)
    row_counts = np.zeros(ring.shards, dtype=np.int64)
    assigned_dfs = []
    while True:
        routed_df = pending_df.withColumn(
            "host",
            _find_next_available_shard(
                *nodes, remaining_capacity.copy(), row_counts.copy()
            ),
        )
        ranked_df = materialized(
            with_prefix_sums(
                routed_df.select(*pending_df.columns, "host.*"),
                ["shard"],
                [F.desc("copies"), F.xxhash64("position"), "key"],
                rows_ahead=F.lit(1),
                load_ahead=load,
            )
        )
        has_capacity = F.col("load_ahead") < F.col("room")
        assigned_dfs.append(ranked_df.filter(has_capacity))
        shard_totals_df = (
            assigned_dfs[-1].groupBy("shard").agg(F.count("*"), F.sum(load))
        )
        for shard, assigned_rows, assigned_load in shard_totals_df.collect():
            row_counts[shard] += assigned_rows
            remaining_capacity[shard] -= assigned_load
        if row_counts.sum() == totals["rows"]:
            slot = (F.col("held") + F.col("rows_ahead")).alias("slot")
            return union_by_name(assigned_dfs).select(
                "key", "size", "text_crc32", "shard", slot
            )
        pending_df = ranked_df.filter(~has_capacity).select(*pending_df.columns)


def _hash_to_ring(
    docs: DataFrame, ring: HashRing, id_column: str, text_column: str
) -> DataFrame:
    """Return narrow rows with each document's ring ``position`` and the count of ``copies`` there."""
    content = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    hashed_df = materialized(
        docs.select(
            row_key(docs, id_column),
            (F.length(content).cast("bigint") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(F.lit(ring.seed), content).alias("position"),
        )
    )
    duplicate_counts_df = (
        hashed_df.groupBy("position")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return hashed_df.join(
        prepare_for_skew_join(duplicate_counts_df), "position", "left"
    ).fillna({"copies": 1})


def _find_next_available_shard(
    positions: np.ndarray,
    shards: np.ndarray,
    remaining_capacity: np.ndarray,
    row_counts: np.ndarray,
) -> Column:
    """Find the next ``shard`` clockwise that is not full.

    The returned struct also has the shard's remaining capacity (``room``) and row count (``held``).
    """
    has_capacity = remaining_capacity[shards] > 0
    positions, shards = positions[has_capacity], shards[has_capacity]

    @F.arrow_udf("shard int, room bigint, held bigint")
    def lookup_shard(doc_positions: pa.Array) -> pa.Array:
        shard = shards.take(
            np.searchsorted(positions, as_numpy(doc_positions)), mode="wrap"
        )
        fields = {
            "shard": shard,
            "room": remaining_capacity[shard],
            "held": row_counts[shard],
        }
        return pa.record_batch(fields).to_struct_array()

    return lookup_shard("position")
