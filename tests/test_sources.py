"""Round-trip and interrupted-write tests for files and database tables."""

import json
import uuid
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mixledger.schemas import FACT_TRACK_POPULARITY, SNAPSHOTS, Table
from mixledger.sources.archive import JSON_LINES
from mixledger.sources.csv_files import CSV, read_lookup_csv
from mixledger.sources.dataset import Dataset
from mixledger.sources.folders import Folder
from mixledger.sources.versioned import VersionedTable, list_superseded_paths
from tests.builders import day, get_file_mtimes, make_df, item, collect_sorted, snapshot

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def make_popularity_df(spark, *rows):
    facts = [
        {"track_id": t, "date": day(d), "track_popularity": score}
        for t, d, score in rows
    ]
    return make_df(spark, FACT_TRACK_POPULARITY, facts)


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES], ids=lambda f: f.name)
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, file_format):
    alphabet = 'a",\n\r\\ \t#\x00﻿é'
    texts = [None, "", "\\N", "None", "007"]
    texts += [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    table = Table("texts", {"first": "string", "last": "string"})
    df = make_df(spark, table, [{"first": text, "last": text} for text in texts])
    versioned_table = VersionedTable(spark, str(tmp_path), table, file_format)
    versioned_table.write(df)
    assert collect_sorted(versioned_table.read()) == collect_sorted(df)


def test_read_lookup_csv_preserves_spreadsheet_values(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_bytes(
        b'playlist_id,track_genre,genre_category\r\np, Rock ,"a,\nb"\r\np,"",\r\n,,\r\np,x,y\r\n'
    )
    assert set(collect_sorted(read_lookup_csv(spark, str(path)))) == {
        ("p", " Rock ", "a,\nb"),
        ("p", "", None),
        (None, None, None),
        ("p", "x", "y"),
    }
    with pytest.raises(SPARK_EXCEPTIONS):
        read_lookup_csv(spark, str(path), line_end="\n").collect()


def test_fact_upsert_writes_only_affected_partitions(spark, warehouse):
    facts = warehouse.table(FACT_TRACK_POPULARITY.name)
    facts.write(make_popularity_df(spark, ("a", 1, 10), ("a", 2, 20), ("b", 2, 30)))
    before_df = facts.read()
    mtimes_before = get_file_mtimes(warehouse.root)
    facts.upsert(make_popularity_df(spark, ("a", 2, None), ("a", 3, 40)))

    expected_df = make_popularity_df(
        spark, ("a", 1, 10), ("a", 2, None), ("b", 2, 30), ("a", 3, 40)
    )
    assert collect_sorted(facts.read()) == collect_sorted(expected_df)
    assert before_df.count() == 3
    assert mtimes_before.items() <= get_file_mtimes(warehouse.root).items()
    assert sorted(Path(path).parts[-2:] for path in facts.current_paths()) == [
        ("version=000001", "date=2025-09-01"),
        ("version=000002", "date=2025-09-02"),
        ("version=000002", "date=2025-09-03"),
    ]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    facts = warehouse.table(FACT_TRACK_POPULARITY.name)
    initial_df = make_popularity_df(spark, ("a", 1, 10))
    facts.write(initial_df, note="first")
    failing_df = facts.read().withColumn(
        "track_popularity", F.raise_error("lost").cast("int")
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        facts.write(failing_df, days=[day(1)], note="second", rebalance=False)
    assert collect_sorted(facts.read()) == collect_sorted(initial_df)

    facts.upsert(make_popularity_df(spark, ("b", 1, 20)))
    assert facts.read().count() == 2
    assert facts.note() == "first"


def test_appended_rows_resolve_by_run_date_across_writes_and_compaction(
    spark, warehouse
):
    facts = warehouse.table(FACT_TRACK_POPULARITY.name)

    def append(run_day, *rows):
        facts.append(
            make_popularity_df(spark, *rows).withColumn("ds", F.lit(day(run_day)))
        )

    facts.write(make_popularity_df(spark, ("a", 1, 10), ("a", 2, 20)))
    append(5, ("a", 1, 15), ("b", 3, 35))
    facts.write(make_popularity_df(spark, ("c", 2, 22)))
    append(4, ("a", 1, 14), ("d", 1, 44))
    expected = collect_sorted(
        make_popularity_df(
            spark, ("a", 1, 15), ("d", 1, 44), ("c", 2, 22), ("b", 3, 35)
        )
    )
    assert collect_sorted(facts.read()) == expected

    facts.compact()
    assert collect_sorted(facts.read()) == expected
    assert not any("appended=" in path for path in facts.read().inputFiles())
    assert (
        sum(
            "appended=" in path for path in list_superseded_paths(spark, warehouse.root)
        )
        == 2
    )


def test_partition_read_checks_only_latest_version(spark, warehouse, monkeypatch):
    facts = warehouse.table(FACT_TRACK_POPULARITY.name)
    for day_num in (1, 2, 3):
        facts.upsert(make_popularity_df(spark, ("a", day_num, 0)))
    visited, original_has = set(), Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: visited.add(name) or original_has(folder, name),
    )
    assert facts.read([day(1), day(9)]).count() == 1
    assert all("000003" in name for name in visited if name)


def test_empty_overwrite_clears_partition(spark, warehouse):
    facts = warehouse.table(FACT_TRACK_POPULARITY.name)
    facts.write(make_popularity_df(spark, ("a", 1, 10), ("a", 2, 20)))
    facts.write(make_popularity_df(spark), days=[day(2)])
    assert collect_sorted(facts.read(), "date") == [(day(1),)]
    assert facts.read([day(2)]).isEmpty()


def test_only_superseded_versions_and_partitions_are_listed_for_cleanup(
    spark, warehouse
):
    facts = warehouse.table(FACT_TRACK_POPULARITY.name)
    for days in ([1, 2], [3], [2, 3], []):
        facts.upsert(
            make_popularity_df(spark, *[("a", day_num, 0) for day_num in days])
        )
    for row_count in (1, 2):
        warehouse.publish("audit", "numbers", spark.range(row_count))
    assert warehouse.published("audit", "numbers").count() == 2
    superseded_paths = list_superseded_paths(spark, warehouse.root)
    assert sorted(path.removeprefix(warehouse.root) for path in superseded_paths) == [
        "/audit/numbers/version=000001",
        "/tables/fact_track_popularity/version=000001/date=2025-09-02",
        "/tables/fact_track_popularity/version=000002",
    ]


def test_archive_rerun_replaces_only_matching_playlist_and_date(spark, warehouse):
    archive = warehouse.documents
    snapshots = [
        snapshot(name, day_num, [item("old")])
        for name in ("mix", "gym")
        for day_num in (1, 2)
    ]
    archive.land(make_df(spark, SNAPSHOTS, snapshots))
    rerun_snapshots = [
        snapshot("mix", 2, [item("new")], hour=9),
        snapshot("gym", 2, [], hour=5),
    ]
    archive.land(make_df(spark, SNAPSHOTS, rerun_snapshots))
    assert collect_sorted(
        archive.read(), "playlist_id", "ds", "tracks.items.track.id"
    ) == [
        ("gym", day(1), ["old"]),
        ("gym", day(2), ["old"]),
        ("mix", day(1), ["old"]),
        ("mix", day(2), ["new"]),
    ]
    assert all("ds=2025-09-01" in path for path in archive.read([day(1)]).inputFiles())
    json_path = next(
        Path(warehouse.root).glob("documents/playlist/*/ds=2025-09-01/*.json")
    )
    assert json.loads(json_path.read_text().splitlines()[0])["description"] is None


def test_missing_input_table_error_includes_table_name(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    assert not list(dataset)
    with pytest.raises(KeyError, match="no table snapshots"):
        dataset["snapshots"]
