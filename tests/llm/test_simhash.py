"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mixledger.llm import queries
from mixledger.llm.simhash import (
    SimHashConfig,
    _group_by_shard,
    drop_near_duplicates,
    find_fingerprint_pairs,
    near_duplicate_groups,
)
from mixledger.llm.vantage_tree import find_close_pairs, distance, build_tree
from mixledger.operators.frames import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    prose,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes or [0]))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns), 2
    )


def reference_groups(texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    group_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2 and group_ids[
            left
        ] != group_ids[right]:
            target_id, source_id = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: target_id if group_id == source_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        ((doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in fingerprints),
        key=repr,
    )


def generate_clustered_fingerprints():
    """Generate random fingerprints, chains of one- or two-bit flips, and one dense cluster."""
    rng = random.Random(5)
    points = [rng.getrandbits(64) for _ in range(1_500)]
    for step in range(1_000):
        points.append(
            points[-200] ^ 1 << rng.randrange(64) ^ (step % 2) << rng.randrange(64)
        )
    points += [points[0] ^ rng.getrandbits(11) for _ in range(900)]
    return np.unique(np.array(points, dtype=np.uint64).view(np.int64))


def brute_force_pairs(points, max_distance):
    is_close = np.triu(distance(points[:, None], points) <= max_distance, 1)
    return {
        (int(points[i]), int(points[j]))
        for i, j in zip(*np.nonzero(is_close), strict=True)
    }


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(texts)
    ]
    assert (
        collect_sorted(queries.find_near_duplicate_groups(spark, sample_dir))
        == expected
    )


def test_edge_cases_and_chained_near_duplicates_match_brute_force(spark):
    words = prose(1, 1_500).split()
    sliding_windows = [" ".join(words[start : start + 1_200]) for start in range(300)]
    texts = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *sliding_windows,
                prose(2).upper(),
                prose(2).upper() + " ",
            ],
            -5,
        )
    )
    docs_df = with_clashing_columns(documents(spark, texts))
    actual = collect_sorted(near_duplicate_groups(docs_df, SimHashConfig(shard_rows=1)))
    assert [
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ] == reference_groups(texts)


@pytest.mark.parametrize("reach", [1, 2, 3])
def test_vantage_tree_finds_all_close_pairs(reach):
    points = generate_clustered_fingerprints()
    batches = (
        zip(points[i].tolist(), points[j].tolist())
        for i, j in find_close_pairs(points, reach)
    )
    assert {pair for batch in batches for pair in batch} == brute_force_pairs(
        points, reach
    )


def test_shard_size_is_bounded_without_missing_pairs(spark):
    points = generate_clustered_fingerprints()
    leaves = np.concatenate(
        [leaves for leaves, _ in build_tree(points, 2, 300).leaves_of(points)]
    )
    assert np.bincount(leaves).max() <= 300

    fingerprints_df = create_literal_df(
        spark, [(None,), *zip(points.tolist() * 2)], "fingerprint bigint"
    )
    pairs = collect_sorted(
        find_fingerprint_pairs(fingerprints_df, SimHashConfig(shard_rows=256)),
        "low",
        "high",
    )
    assert pairs == sorted(brute_force_pairs(points, 2), key=repr)


def test_shard_size_is_bounded_when_one_sample_cannot_determine_all_boundaries(spark):
    points = generate_clustered_fingerprints()
    config = SimHashConfig(shard_rows=64, sample_rows=256)
    fingerprints_df = create_literal_df(
        spark, zip(points.tolist()), "fingerprint bigint"
    )
    assert max(
        collect_sorted(_group_by_shard(fingerprints_df, config).count(), "count")
    ) <= (4 * config.shard_rows,)
    pairs = collect_sorted(
        find_fingerprint_pairs(fingerprints_df, config), "low", "high"
    )
    assert pairs == sorted(brute_force_pairs(points, 2), key=repr)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_rows = [(doc_id, prose(1)) for doc_id in (9, 3, 3, None)]
    null_id_rows = [(None, prose(2)), (None, prose(2)), (None, prose(3))]
    docs_df = with_clashing_columns(
        documents(spark, [*duplicate_rows, *null_id_rows, (7, None), (8, "")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, prose(1)), (7, None), (None, prose(2)), (None, prose(3))]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sorted(
        expected, key=repr
    )
    groups = collect_sorted(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [
        (3, 3),
        (3, 3),
        (7, 7),
        (8, 7),
        (9, 3),
        (None, 3),
        *[(None, None)] * 3,
    ]


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
