"""Test that the number of candidates per query does not grow with the number of cells."""

import numpy as np

from mixledger.llm.neighbours import SearchConfig, nearest_neighbours
from mixledger.session import settings
from tests.llm.test_neighbours import make_embeddings_df, compute_recall
from tests.traffic import traffic


def test_blocks_prune_candidates_outside_top_k(spark):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(2_560, 8))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    config = SearchConfig(tables=1, max_hashes=0, cell_rows=20)
    no_window_group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": "-1"}
    with settings(spark, no_window_group_limit_conf), traffic(spark) as shuffle_metrics:
        neighbours_df = nearest_neighbours(
            embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, config
        )
    assert compute_recall(neighbours_df, vectors, range(0, 2_560, 20), 20) == 1
    num_queries, num_blocks = 128, 64
    assert shuffle_metrics["rows"] < 0.6 * num_queries * num_blocks * config.neighbours
