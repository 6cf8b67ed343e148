"""Tests for shard balance, contiguous slots and bounded reassignment when resharding."""

import zlib
from collections import Counter, defaultdict

from mixledger.llm import queries
from mixledger.llm.sharding import HashRing, assign_shards, write_shards
from mixledger.operators.frames import create_literal_df
from mixledger.session import settings
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns


def assert_balanced_and_contiguous(manifest, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in manifest if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(manifest)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_sharding_balances_sample_colocates_duplicates_and_limits_reassignment(
    spark, sample_dir
):
    manifest = queries.build_shard_manifest(spark, sample_dir).collect()
    assert_balanced_and_contiguous(manifest, 8)
    shards_by_content = defaultdict(set)
    for row in manifest:
        shards_by_content[row.size, row.text_crc32].add(row.shard)
    assert {len(shards) for shards in shards_by_content.values()} == {1}

    docs_df = queries.read_table(spark, sample_dir, "documents")
    new_assignments = dict(
        collect_sorted(assign_shards(docs_df, HashRing(9)), "doc_id", "shard")
    )
    assert sum(
        new_assignments[row.doc_id] != row.shard for row in manifest
    ) < 2 / 9 * len(manifest)


def test_hot_key_and_edge_cases_are_balanced_regardless_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(i % 5 or None, "the same") for i in range(60)],
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    manifest_df = assign_shards(docs_df, HashRing(3))
    assert_balanced_and_contiguous(manifest_df.collect(), 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert collect_sorted(manifest_df, "doc_id", "size", "text_crc32") == sorted(
        expected, key=repr
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted(
            assign_shards(docs_df.repartition(3), HashRing(3))
        ) == collect_sorted(manifest_df)


def test_shard_bytes_exceed_capacity_by_at_most_one_document(spark):
    docs_df = documents(spark, [(i, "x" * i) for i in range(200)])
    bytes_by_shard = Counter()
    for row in assign_shards(
        docs_df, HashRing(3, "bytes", slack=0.05, virtual_nodes=2)
    ).collect():
        bytes_by_shard[row.shard] += row.size
    assert max(bytes_by_shard.values()) <= 1.05 * bytes_by_shard.total() / 3 + 200


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None), (2, "b")])
    )
    write_shards(docs_df, HashRing(2), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df.collect(), 2)
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(
        docs_df.collect()
    )


def test_handles_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), HashRing(8)).isEmpty()
    assert collect_sorted(
        assign_shards(documents(spark, [(1, "a")]), HashRing(8)), "slot"
    ) == [(0,)]


def test_write_shards_preserves_rows_with_same_id_and_string_representation(
    spark, tmp_path
):
    rows = [
        (1, None, "web", ["a"]),
        (1, "null", "web", ["a"]),
        (1, "web", None, ["a"]),
        (None, "one, two", "three", ["a"]),
        (None, "one", "two, three", ["a"]),
        (2, "tagged", "web", ["a, b"]),
        (2, "tagged", "web", ["a", "b"]),
    ]
    docs_df = create_literal_df(
        spark, rows, "doc_id long, text string, source string, tags array<string>"
    )
    write_shards(docs_df, HashRing(2), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, *docs_df.columns) == collect_sorted(docs_df)
