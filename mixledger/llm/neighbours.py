"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Each vector is hashed to one bucket per table, and a query probes its own buckets plus the most
promising perturbed ones. Buckets are grouped into task-sized cells, and a query is only sent to the
cells containing its probed buckets. Candidates are ranked by exact inner product, and the per-table
results are merged. Skewed cells are split into blocks of vectors and queries rather than truncated.
Blocks are searched in rounds of increasing size and only return candidates that can still enter a
query's top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from mixledger.llm.stable_hashing import HashTables, project_to_unit_sphere
from mixledger.llm.text import as_numpy, mark_run_starts
from mixledger.operators.ranking import top_n_per_group
from mixledger.runtime import keeps_only_result, materialized, materialize_with_metrics

_HASH_BATCH_ROWS = 256
_MAX_SCORES_PER_BLOCK = 2**20
_ROUNDING_TOLERANCE = 1e-12
_WIDTH_PER_DISTANCE = 2.5
_MIN_SLOT_WIDTH = 1e-3
_PROBE_GROWTH_FACTOR = 8
_NEIGHBOURS_SCHEMA = "array<struct<shortfall: double, id: bigint>>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``neighbours`` per query in ``probes`` buckets of each of ``tables``.

    The slot width and number of hashes are tuned on ``tuning_queries`` queries, whose true
    neighbours are found by brute force, to make buckets as small as ``target_recall`` allows.
    Vectors without structure get large buckets, which increases runtime instead of reducing
    recall. ``cell_rows`` is the target number of vectors per cell.
    """

    neighbours: int = 20
    tables: int = 8
    probes: int = 64
    max_hashes: int = 24
    target_recall: float = 0.95
    tuning_queries: int = 200
    cell_rows: int = 2**14
    seed: int = 0


@keeps_only_result
def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each ``query_id``'s neighbours with 1-based ``rank``, integer id and exact ``score``.

    A vector with the same id as the query is excluded, and ties go to the smaller id. A query whose
    buckets hold too few candidates falls back to brute-force search to fill its list.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the maximum vector. Other columns are ignored, and an empty input gives an empty result.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    shape_metrics = {
        "rows": F.count("*"),
        "dimensions": F.zeroifnull(F.max(F.size("vector"))),
    }
    # Among duplicate vectors, only the smallest ids can win a tie. Keep one extra, as one of them
    # may be the query itself.
    candidates = top_n_per_group(
        _get_valid_vectors(vectors, id_column, vector_column),
        ["vector"],
        ["id"],
        config.neighbours + 1,
    )
    index_df, index_stats = materialize_with_metrics(
        candidates.select("id", "vector"), norm=F.max(norm), **shape_metrics
    )
    query_df, query_stats = materialize_with_metrics(
        _get_valid_vectors(queries, id_column, vector_column), **shape_metrics
    )

    results = query_df.select("id", F.array().cast(_NEIGHBOURS_SCHEMA).alias("found"))
    if index_stats["rows"] and query_stats["rows"]:
        dimensions = max(index_stats["dimensions"], query_stats["dimensions"])
        tables = _fit_hash_tables(
            query_df, index_df, dimensions, index_stats["norm"], config
        )
        num_cells = math.ceil(index_stats["rows"] / config.cell_rows)
        is_incomplete = F.size("found") < config.neighbours
        results, result_stats = materialize_with_metrics(
            _searched(query_df, index_df, tables, num_cells, config),
            short=F.count_if(is_incomplete),
        )
        if result_stats["short"]:
            single_bucket = HashTables.draw(
                1, 0, dimensions, 1.0, index_stats["norm"], config.seed
            )
            incomplete_queries = query_df.join(
                results.filter(is_incomplete), "id", "left_semi"
            )
            exact_results = _searched(
                incomplete_queries, index_df, single_bucket, 1, config
            )
            results = results.filter(~is_incomplete).unionByName(exact_results)
    return results.select(
        "id", F.posexplode("found").alias("place", "neighbour")
    ).select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("neighbour.id").alias(id_column),
        (-F.col("neighbour.shortfall")).alias("score"),
    )


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector_df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vector_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _fit_hash_tables(
    query_df: DataFrame,
    index_df: DataFrame,
    dimensions: int,
    max_norm: float,
    config: SearchConfig,
) -> HashTables:
    sample = (
        query_df.orderBy(F.xxhash64("id"), "id").limit(config.tuning_queries).toArrow()
    )
    query_ids = as_numpy(sample["id"])
    queries = _to_matrix(sample["vector"], dimensions)

    def scan_top_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(queries), config.neighbours), -np.inf)
        for batch in batches:
            scores = queries @ _to_matrix(batch["vector"], dimensions).T
            scores[query_ids[:, None] == as_numpy(batch["id"])] = -np.inf
            top_scores = _update_top_scores(top_scores, scores)
            query_idx, vector_idx = np.nonzero(
                (scores >= top_scores[:, :1]) & (scores > -np.inf)
            )
            selected = batch.take(vector_idx).append_column(
                "query", pa.array(query_idx)
            )
            yield selected.append_column(
                "score", pa.array(scores[query_idx, vector_idx])
            )

    schema = index_df.schema[:].add("query", "long").add("score", "double")
    candidates = index_df.mapInArrow(scan_top_candidates, schema)
    ground_truth = top_n_per_group(
        candidates, ["query"], [F.desc("score"), "id"], config.neighbours
    ).toArrow()
    query_idx = as_numpy(ground_truth["query"])
    neighbours = _to_matrix(ground_truth["vector"], dimensions)

    offsets = project_to_unit_sphere(queries)[query_idx] - project_to_unit_sphere(
        neighbours, max_norm
    )
    distances = np.linalg.norm(offsets, axis=1)
    width = max(
        _WIDTH_PER_DISTANCE * np.quantile([0, *distances], 0.9), _MIN_SLOT_WIDTH
    )
    finest_tables = HashTables.draw(
        config.tables, config.max_hashes, dimensions, width, max_norm, config.seed
    )
    for num_hashes in range(1, config.max_hashes + 1):
        tables = finest_tables.coarsened(num_hashes)
        probed_buckets = tables.probes(queries, config.probes)[query_idx]
        hits = (probed_buckets == tables.buckets(neighbours)[..., None]).any(
            axis=(1, 2)
        )
        if hits.sum() < config.target_recall * len(hits):
            return finest_tables.coarsened(num_hashes - 1)
    return finest_tables


def _searched(
    query_df: DataFrame,
    index_df: DataFrame,
    tables: HashTables,
    num_cells: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's ``id`` and the top candidates ``found`` in its buckets, best first.

    Once a query's list is full, its lowest score becomes the pruning threshold for the next round.
    Rounds grow geometrically, so each returns about the same number of entries per query regardless
    of how many blocks it searches.
    """
    dimensions = tables.directions.shape[1] - 1

    def bucket_to_cell(bucket: Column) -> Column:
        return F.pmod(F.xxhash64(bucket), F.lit(num_cells))

    buckets = _apply_vector_udf(tables.buckets, "array<bigint>", dimensions)
    bucketed_vectors = (
        materialized(index_df.withColumn("buckets", buckets))
        .select("id", "vector", F.posexplode("buckets").alias("table", "bucket"))
        .withColumn("cell", bucket_to_cell(F.col("bucket")))
    )
    compute_probes = partial(tables.probes, count=config.probes)
    probes = _apply_vector_udf(compute_probes, "array<array<bigint>>", dimensions)
    query_probes = (
        materialized(query_df.withColumn("by_table", probes))
        .select("id", "vector", F.posexplode("by_table").alias("table", "probes"))
        .withColumn(
            "cell", F.explode(F.array_distinct(F.transform("probes", bucket_to_cell)))
        )
        .withColumn(
            "probes",
            F.filter("probes", lambda bucket: bucket_to_cell(bucket) == F.col("cell")),
        )
    )

    def find_skewed_cells(df: DataFrame, count_column: str) -> DataFrame:
        num_blocks = F.ceil(F.count("*") / (2 * config.cell_rows)).alias(count_column)
        return (
            df.groupBy("table", "cell").agg(num_blocks).filter(F.col(count_column) > 1)
        )

    skewed_cells = find_skewed_cells(bucketed_vectors, "down").join(
        find_skewed_cells(query_probes, "across"), ["table", "cell"], "full"
    )
    skewed_cells, max_blocks = materialize_with_metrics(
        skewed_cells, down=F.coalesce(F.max("down"), F.lit(1))
    )
    total_cells = len(tables.directions) * num_cells

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        # Spread a skewed cell's blocks over the whole schedule, so they are also searched in rounds
        # of increasing size.
        schedule_position = (
            F.col("down") * total_cells + F.col("table") * num_cells + F.col("cell")
        ) / F.col("depth")
        return (
            df.join(skewed_cells, ["table", "cell"], "left")
            .fillna(1, [salt_column, replica_column])
            .withColumn("depth", F.col("down"))
            .withColumn(salt_column, F.pmod(F.xxhash64("id"), F.col(salt_column)))
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
            .withColumn("turn", schedule_position)
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        block_keys = ("table", "cell", "down", "across")
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            df.drop("depth", "turn")
            .repartition(num_partitions, *block_keys)
            .groupBy(*block_keys)
        )

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_buckets(query_block, vector_block, dimensions, config.neighbours)

    salted_queries = salt_and_replicate(query_probes, "across", "down")
    salted_vectors = salt_and_replicate(bucketed_vectors, "down", "across")
    negated_kth_score = F.get("found", config.neighbours - 1)["shortfall"]
    threshold = F.coalesce(-negated_kth_score, F.lit(-math.inf)).alias("floor")
    results = query_df.select("id", F.array().cast(_NEIGHBOURS_SCHEMA).alias("found"))
    begin, end = 0.0, 1 / max_blocks["down"]
    while begin < total_cells:
        results = materialized(results) if begin else results
        in_round = (F.col("turn") >= begin) & (F.col("turn") < end)
        round_results = (
            group_by_block(
                salted_queries.filter(in_round).join(
                    results.select("id", threshold), "id"
                )
            )
            .cogroup(group_by_block(salted_vectors.filter(in_round)))
            .applyInArrow(search_block, f"id bigint, found {_NEIGHBOURS_SCHEMA}")
            .filter(F.size("found") > 0)
        )
        results = _merge_top_k(results.unionByName(round_results), config.neighbours)
        begin, end = end, end * _PROBE_GROWTH_FACTOR
    return results


def _merge_top_k(partial_results: DataFrame, count: int) -> DataFrame:
    """Merge the ``found`` lists for each ``id`` into its top ``count`` distinct entries.

    A query may get a list from every block it probes. Spark applies the rank limit within each task
    before the shuffle, and the unmerged lists are never collected into a single row.
    """
    entries = partial_results.select(
        F.col("id").alias("query"), F.inline_outer("found")
    )
    window = Window.partitionBy("query").orderBy(F.asc_nulls_last("shortfall"), "id")
    top_k = entries.withColumn("rank", F.dense_rank().over(window)).filter(
        F.col("rank") <= count
    )
    entry = F.when(F.col("id").isNotNull(), F.struct("shortfall", "id"))
    return (
        top_k.groupBy("query")
        .agg(F.sort_array(F.collect_set(entry)))
        .toDF("id", "found")
    )


def _search_buckets(
    query_block: pa.Table, vector_block: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Return the top ``count`` vectors in each query's probed buckets, pruned at its ``floor``.

    Candidates are shortlisted by matrix multiplication, then rescored by summing in component
    order, so that a pair gets an identical score in every block and equal vectors tie.
    """
    vector_block = vector_block.sort_by("bucket")
    queries, vectors = (
        _to_matrix(side["vector"], dimensions) for side in (query_block, vector_block)
    )
    query_ids = as_numpy(query_block["id"])
    vector_ids = as_numpy(vector_block["id"])
    tolerances = (
        _ROUNDING_TOLERANCE
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max(initial=0)
    )
    thresholds = as_numpy(query_block["floor"])
    top_scores = np.full((len(queries), count), np.finfo(float).min)
    shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for batch_idx, bucket in _iter_bucket_queries(
        query_block["probes"], as_numpy(vector_block["bucket"])
    ):
        scores = queries[batch_idx] @ vectors[bucket].T
        scores[query_ids[batch_idx, None] == vector_ids[bucket]] = -np.inf
        top_scores[batch_idx] = _update_top_scores(top_scores[batch_idx], scores)
        query_idx, vector_idx = np.nonzero(
            scores >= top_scores[batch_idx, :1] - tolerances[batch_idx, None]
        )
        shortlist.append(
            (
                batch_idx[query_idx],
                bucket.start + vector_idx,
                scores[query_idx, vector_idx],
            )
        )
    query_idx, vector_idx, approx_scores = map(
        np.concatenate, zip(*shortlist, strict=True)
    )
    meets_threshold = (
        approx_scores
        >= np.fmax(top_scores[:, 0], thresholds)[query_idx] - tolerances[query_idx]
    )
    query_idx = query_idx[meets_threshold]
    vector_idx = vector_idx[meets_threshold]

    exact_scores = np.zeros(len(vector_idx))
    for query_component, vector_component in zip(queries.T, vectors.T, strict=True):
        exact_scores += query_component[query_idx] * vector_component[vector_idx]
    order = np.lexsort((vector_ids[vector_idx], -exact_scores, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < count
    ]
    entries = pa.record_batch(
        {"shortfall": -exact_scores[order], "id": vector_ids[vector_idx[order]]}
    ).to_struct_array()
    offsets = np.searchsorted(query_idx[order], np.arange(len(queries) + 1))
    return pa.table(
        {"id": query_ids, "found": pa.ListArray.from_arrays(offsets, entries)}
    )


def _iter_bucket_queries(
    probes: pa.ChunkedArray, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield batches of query indices for each non-empty bucket, with its slice of ``buckets``."""
    probed, query_idx = as_numpy(pc.list_flatten(probes)), as_numpy(
        pc.list_parent_indices(probes)
    )
    order = np.argsort(probed)
    probed, query_idx = probed[order], query_idx[order]
    run_starts = np.flatnonzero(mark_run_starts(probed))
    run_ends = np.append(run_starts[1:], len(probed))
    bucket_starts, bucket_ends = (
        np.searchsorted(buckets, probed[run_starts], side) for side in ("left", "right")
    )
    for i in np.flatnonzero(bucket_starts < bucket_ends):
        batch_size = max(
            1, _MAX_SCORES_PER_BLOCK // (bucket_ends[i] - bucket_starts[i])
        )
        for start in range(run_starts[i], run_ends[i], batch_size):
            yield query_idx[start : min(start + batch_size, run_ends[i])], slice(
                bucket_starts[i], bucket_ends[i]
            )


def _update_top_scores(top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Merge ``scores`` into each row's running top k, with the k-th best score in column 0."""
    return np.partition(np.hstack([top_scores, scores]), scores.shape[1], axis=1)[
        :, scores.shape[1] :
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = np.arange(dimensions) < as_numpy(pc.list_value_length(vectors))[:, None]
    matrix[has_value] = as_numpy(pc.list_flatten(vectors))
    return matrix


def _apply_vector_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str, dimensions: int
) -> Column:
    """Apply ``func`` to the ``vector`` column, converting extra result axes to nested arrays."""

    @F.arrow_udf(return_type)
    def apply_in_batches(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(
            _to_matrix(vectors, dimensions), len(vectors) // _HASH_BATCH_ROWS + 1
        )
        result = np.concatenate(list(map(func, batches)))
        nested = pa.array(result.ravel())
        for length in reversed(result.shape[1:]):
            nested = pa.ListArray.from_arrays(
                np.arange(0, len(nested) + 1, length), nested
            )
        return nested

    return apply_in_batches("vector")
