"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Texts are read once. Fingerprints are deduplicated, so any number of copies becomes one point. The
upper levels of a vantage-point tree partition the points into shards that overlap at their
boundaries, and each shard is searched with its own tree. The search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from mixledger.llm.rows import row_key, join_decisions
from mixledger.llm.text import as_numpy, apply_text_udf
from mixledger.llm.vantage_tree import BITS, find_close_pairs, build_tree
from mixledger.operators.components import connected_components
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import materialized

_SAMPLES_PER_SHARD = 64
_MIN_SAMPLE_SIZE = 4 * _SAMPLES_PER_SHARD
# Beyond this distance, the tree's branches overlap so much that nothing is pruned.
_MAX_SUPPORTED_DISTANCE = 4


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``shard_rows`` is the target number of fingerprints per shard. Each tree is built from a sample
    of at most about ``sample_rows``, and oversized shards are split again with their own trees,
    level by level. These two settings affect only load balancing, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_rows: int = 16_384
    sample_rows: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= _MAX_SUPPORTED_DISTANCE
        ):
            raise ValueError(
                f"Need shingle_words >= 1, 0 <= max_distance <= {_MAX_SUPPORTED_DISTANCE}."
            )
        if self.shard_rows < 1 or self.sample_rows < _MIN_SAMPLE_SIZE:
            raise ValueError(
                f"Need shard_rows >= 1 and sample_rows >= {_MIN_SAMPLE_SIZE}."
            )


def fingerprint(text: Column, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a bigint SimHash: the bits set in over half of the XXH64 hashes of the shingles.

    A-Z are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle is
    treated as one shingle. Returns 0 for null text or text without words.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingle_size = min(config.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(config.seed)), "u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view("u1")).reshape(-1, BITS).sum(axis=0, dtype="u4")
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(map(hash_text, as_numpy(texts.cast(pa.binary()))))
        return pa.array(np.frombuffer(fingerprint_bytes, dtype=np.int64))

    return apply_text_udf(hash_batch, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the row's connected component of matches. Null and empty
    texts have fingerprint 0 and are matched like any other. Rows with a null id are also matched,
    but never supply the component id. Long texts are not truncated, duplicate rows are all returned
    and other columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, config, F.col(id_column), text_column)
    components_df = _label_components(fingerprints_df, config)
    component_ids_df = components_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled_df = components_df.join(
        prepare_for_skew_join(component_ids_df), "component"
    )
    return fingerprints_df.join(labelled_df, "fingerprint").select(
        F.col("name").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id.

    Null ids sort last. Ties between rows with the same id are broken by a content digest.
    """
    sort_key = F.struct(
        F.col(id_column).isNull().alias("unnamed"), row_key(docs, id_column)
    )
    components_df = _label_components(
        _compute_fingerprints(docs, config, sort_key, text_column), config
    )
    retained_keys_df = components_df.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    return join_decisions(docs, retained_keys_df.select("key"), id_column)


def find_fingerprint_pairs(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each matching pair ``low < high`` of ``fingerprint`` values with its ``distance``.

    Fingerprints are deduplicated first, so each has at most 2,080 neighbours within two bits.
    """

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        points = np.sort(as_numpy(shard["fingerprint"]))
        index_pairs = [
            np.empty((2, 0), dtype=np.int64),
            *find_close_pairs(points, config.max_distance),
        ]
        return pa.table(list(points[np.hstack(index_pairs)]), ["low", "high"])

    distinct_df = materialized(
        fingerprints_df.select("fingerprint").dropna().distinct()
    )
    pairs_df = (
        _group_by_shard(distinct_df, config)
        .applyInArrow(find_shard_pairs, "low bigint, high bigint")
        .distinct()
    )
    return pairs_df.withColumn(
        "distance", F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    )


def _compute_fingerprints(
    docs: DataFrame, config: SimHashConfig, row_id: Column, text_column: str
) -> DataFrame:
    simhash = fingerprint(F.col(text_column), config)
    return materialized(docs.select(row_id.alias("name"), simhash.alias("fingerprint")))


def _label_components(fingerprints_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum ``name`` (``first``) and its ``component``.

    Each shard emits its local connected components rather than all pairs, so a dense cluster of
    near-duplicates yields one row per point.
    """

    def find_local_components(shard: pa.Table) -> pa.Table:
        points = np.sort(as_numpy(shard["fingerprint"]))
        roots = _find_component_roots(
            len(points), find_close_pairs(points, config.max_distance)
        )
        has_match = np.bincount(roots)[roots] > 1
        return pa.table(
            {"group": points[roots[has_match]], "member": points[has_match]}
        )

    distinct_df = materialized(
        fingerprints_df.groupBy("fingerprint").agg(F.min("name").alias("first"))
    )
    local_components_df = _group_by_shard(distinct_df, config).applyInArrow(
        find_local_components, "group bigint, member bigint"
    )
    components_df = connected_components(materialized(local_components_df))
    return distinct_df.join(
        components_df, F.col("fingerprint") == F.col("member"), "left"
    ).select(
        "fingerprint",
        "first",
        F.coalesce("component", "fingerprint").alias("component"),
    )


def _group_by_shard(distinct_df: DataFrame, config: SimHashConfig) -> GroupedData:
    points_df = distinct_df.select("fingerprint")
    min_sample_skip = config.shard_rows // _SAMPLES_PER_SHARD
    sample_skip = max(min_sample_skip, points_df.count() // config.sample_rows)
    sample_df = points_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_skip + 1)) == 0
    )
    sample = np.sort(
        as_numpy(sample_df.limit(config.sample_rows).toArrow()["fingerprint"])
    )
    tree = build_tree(sample, config.max_distance, _SAMPLES_PER_SHARD)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaves, points in tree.leaves_of(as_numpy(batch["fingerprint"])):
                yield pa.record_batch({"shard": leaves, "fingerprint": points})

    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sharded_df = points_df.mapInArrow(
        route_to_shards, "shard bigint, fingerprint bigint"
    )
    while sample_skip > min_sample_skip:
        estimated_shard_rows = _SAMPLES_PER_SHARD * (sample_skip + 1)
        sample_skip = max(min_sample_skip, estimated_shard_rows // config.sample_rows)
        num_slices = math.ceil(estimated_shard_rows / config.sample_rows)
        sharded_df = _split_shards(
            materialized(sharded_df), sample_skip, num_slices, config.max_distance
        )
    return sharded_df.repartition(num_partitions, "shard").groupBy("shard")


def _split_shards(
    sharded_df: DataFrame, sample_skip: int, num_slices: int, max_distance: int
) -> DataFrame:
    """Split each shard using a tree built from about one in ``sample_skip + 1`` of its points.

    Each shard is salted into ``num_slices`` slices, which all build the same tree.
    """

    def route_to_leaves(
        key: tuple[pa.Scalar, ...], shard_slice: pa.Table, sample: pa.Table
    ) -> pa.Table:
        tree = build_tree(
            np.sort(as_numpy(sample["drawn"])), max_distance, _SAMPLES_PER_SHARD
        )
        leaf_batches = tree.leaves_of(as_numpy(shard_slice["fingerprint"]))
        leaves, points = np.hstack([np.empty((2, 0), dtype=np.int64), *leaf_batches])
        shards = np.full(len(points), key[0].as_py())
        return pa.table({"shard": shards, "leaf": leaves, "fingerprint": points})

    row_hash = F.xxhash64("fingerprint", "shard")
    samples_df = (
        sharded_df.filter(F.pmod(row_hash, F.lit(sample_skip + 1)) == 0)
        .toDF("sampled_shard", "drawn")
        .withColumn(
            "for_slice",
            F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1).cast("bigint"))),
        )
    )
    return (
        sharded_df.withColumn("slice", F.pmod(F.xxhash64(row_hash), F.lit(num_slices)))
        .groupBy("shard", "slice")
        .cogroup(samples_df.groupBy("sampled_shard", "for_slice"))
        .applyInArrow(route_to_leaves, "shard bigint, leaf bigint, fingerprint bigint")
        .select(F.xxhash64("shard", "leaf").alias("shard"), "fingerprint")
    )


def _find_component_roots(
    count: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each of ``count`` nodes to the smallest node in its component, using union-find."""
    parents = np.arange(count)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(parent_nodes := parents[nodes], nodes):
            parents[nodes] = parents[parent_nodes]
            nodes = parents[nodes]
        return nodes

    for left, right in edges:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(count))
