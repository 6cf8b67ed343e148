"""Test nearest neighbour search against brute-force results."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from mixledger.llm import queries
from mixledger.llm.neighbours import SearchConfig, nearest_neighbours
from mixledger.llm.stable_hashing import HashTables, project_to_unit_sphere
from mixledger.operators.frames import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpus import with_clashing_columns


def make_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")


def compute_recall(neighbours_df, vectors, query_ids, count):
    """Return recall@k, asserting each query has `count` ranked neighbours with exact scores."""
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert [row.rank for row in rows] == list(range(1, count + 1))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        retrieved_ids = [row.vec_id for row in rows]
        assert retrieved_ids == sorted(set(retrieved_ids), key=exact_ranking.index)
        hits += len(set(retrieved_ids) & set(exact_ranking[:count]))
    return hits / (count * len(rows_by_query))


def test_recall_on_sample_data(spark, large_dir):
    table = (
        queries.read_table(spark, large_dir, "embeddings").toArrow().sort_by("vec_id")
    )
    vectors = np.array(table["embedding"].to_pylist())
    neighbours_df = queries.find_embedding_neighbours(spark, large_dir)
    assert compute_recall(neighbours_df, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_with_varying_norms_duplicates_and_skewed_cells(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12)).repeat(40, axis=0) + 0.3 * rng.normal(
        size=(1_200, 12)
    )
    vectors *= rng.uniform(0.2, 3, size=(1_200, 1))
    vectors[:400] = 4 * vectors[0]
    vectors[200:400] += 1e-3 * rng.normal(size=(200, 12))
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    config = SearchConfig(neighbours=5, tables=4, tuning_queries=100, cell_rows=64)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 3 = 0"), embeddings_df, config
    )
    assert compute_recall(neighbours_df, vectors, range(0, 1_200, 3), 5) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-1, 0]),
        (3, [0, 2]),
        (4, [0, 2]),
        (5, [3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 6), (None, [9, 9])]
    )
    embeddings_df = with_clashing_columns(embeddings_df)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id NOT BETWEEN 2 AND 5"), embeddings_df
    )
    assert collect_sorted(neighbours_df) == [
        (1, 1, 5, 3.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, 0.0),
        (1, 4, 2, -1.0),
    ]


def test_deduplicates_across_blocks_and_tables_and_breaks_ties_by_smallest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(0, [1, 0]), *((i, [0, i]) for i in range(1, 120))]
    )
    config = SearchConfig(neighbours=4, target_recall=1.0, cell_rows=4)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0"), embeddings_df, config
    )
    assert collect_sorted(neighbours_df) == [(0, i, i, 0.0) for i in range(1, 5)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    assert nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    ).isEmpty()


def test_buckets_are_probed_in_distance_order():
    tables = HashTables.draw(1, 5, 3, 0.7, 1.0, seed=2)
    query = np.array([[0.3, -1.0, 2.0]])
    position = (
        project_to_unit_sphere(query) @ tables.directions[0] + tables.offsets[0]
    )[0]
    slots = np.floor(position).astype(np.int64) + np.array(
        list(product((-1, 0, 1), repeat=5))
    )
    squared_distances = ((np.clip(position, slots, slots + 1) - position) ** 2).sum(
        axis=1
    )
    expected = (slots @ tables.multipliers[0])[np.argsort(squared_distances)[:25]]
    assert tables.probes(query, 25)[0, 0].tolist() == expected.tolist()
