"""Test loading externally written files. All contents, including malformed ones, are synthetic."""

import json
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mixledger.cli import main
from mixledger.jobs.plain_files import load_csv_folder
from mixledger.jobs.process import write_extracts
from mixledger.jobs.refresh import load_extracts
from mixledger.schemas import SNAPSHOTS, STORED_TABLES
from mixledger.session import settings
from mixledger.sources.dated_files import read_dated_csv, read_dated_json
from tests.builders import artist, day, make_df, item, collect_sorted, snapshot

TIMESTAMP = "2025-09-01T07:00:00Z"


def write_files(folder, contents):
    for name, text in contents.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(text.encode())
    return str(folder)


def test_csv_load_orders_by_day_and_folder_and_quarantines_invalid_records(
    warehouse, tmp_path
):
    def make_csv(*records, line_end="\n"):
        return line_end.join(
            ["header", *(f"{record},,{TIMESTAMP}" for record in records), ""]
        )

    quoted_records = [
        'a,"Two\n\n""lines"",\n",{},1,10',
        'b,stray"quote,{},2,20',
        'c,"x\n","\n",3,30',
    ]
    folder = write_files(
        tmp_path / "files",
        {
            "1/dim_artists_2025-09-01.csv": make_csv(
                *quoted_records, "d,Early,{},4,40"
            ),
            "2/dim_artists_2025-09-01.csv": make_csv(
                "d,Late,,5,50", "e,,,n/a,", line_end="\r\n"
            ),
            "dim_artists_2025-09-02.csv": make_csv("c,Next day,{},6,"),
            "dim_tracks_2025-09-02.csv": make_csv(),
            "dim_artists_2025-09-03.csv": make_csv("a,Not asked for,{},7,70"),
            "notes.txt": "no extract",
        },
    )
    assert collect_sorted(load_csv_folder(folder, warehouse, [day(1), day(2)])) == [
        ("dim_artists", day(1), 6, 2, 3, 0, 2, 66),
        ("dim_artists", day(2), 1, 0, 0, 1, 1, 6),
        ("dim_tracks", day(2), 0, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted(warehouse["dim_artists"], "artist_id", "artist_name") == [
        ("a", 'Two\n\n"lines",\n'),
        ("c", "Next day"),
        ("d", "Late"),
    ]
    assert collect_sorted(warehouse.quarantine.read(), "file_name", "reason") == [
        ("dim_artists_2025-09-01.csv", "bad_value"),
        ("dim_artists_2025-09-01.csv", "cell_count"),
    ]


def test_json_load_from_flat_folder_populates_all_eight_tables(warehouse, tmp_path):
    playlist = {
        "id": "mix",
        "name": "",
        "tracks": {"items": [item("one", "ash"), item(None)]},
    }
    folder = write_files(
        tmp_path / "files",
        {
            "playlist_json_data_2025-09-01.json": json.dumps(playlist),
            "playlist_artist_json_data_2025-09-01.json": json.dumps(
                {"artists": [artist("ash", "grunge")]}
            ),
            "playlist_json_data_2025-09-02.json": '{"id": "cut sho',
        },
    )
    main(
        [
            "load-json",
            "--files",
            folder,
            "--data",
            folder,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert [warehouse[name].count() for name in STORED_TABLES] == [1] * 8
    playlists = collect_sorted(
        warehouse["dim_playlists"], "playlist_name", "last_updated_at"
    )
    assert playlists == [("", datetime(2025, 9, 1, 7))]
    reasons = collect_sorted(warehouse.quarantine.read(), "reason")
    assert reasons == [("null_key",), ("null_key",), ("unreadable_document",)]


def test_extracts_round_trip_and_corrupt_record_is_quarantined(spark, warehouse):
    names = [None, "", *map("".join, product('a",\n\r\\ #', repeat=2))]
    valid_snapshots = [
        snapshot(f"{n}{name}", 1, []) | {"name": name} for n, name in enumerate(names)
    ]
    snapshot_to_corrupt = snapshot("damaged", 1, []) | {"followers": {"total": 123_456}}
    warehouse.documents.land(
        make_df(spark, SNAPSHOTS, [*valid_snapshots, snapshot_to_corrupt])
    )
    write_extracts(warehouse, [day(1)])
    for path in list(Path(warehouse.root).glob("extracts/dim_playlists/*/*/*.csv")):
        corrupted_bytes = path.read_bytes().replace(b"123456", b"?")
        path.with_name(f"edited-{path.name}").write_bytes(corrupted_bytes)
        path.unlink()

    load_extracts(warehouse, [day(1)])
    expected = sorted(
        ((row["playlist_id"], row["name"]) for row in valid_snapshots), key=repr
    )
    assert (
        collect_sorted(warehouse["dim_playlists"], "playlist_id", "playlist_name")
        == expected
    )
    rejected = collect_sorted(warehouse.quarantine.read(), "playlist_id", "reason")
    assert rejected == [("damaged", "bad_value")]


def override_block_size(spark, block_bytes):
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, overrides)


@pytest.mark.parametrize("block_bytes", [7, 64])
def test_csv_file_splits_across_partitions_even_within_quoted_fields(
    spark, tmp_path, block_bytes
):
    fields = [
        "é",
        '"two\n\n""lines"",\n"',
        'stray"quote',
        '"x\n","\n"',
        '"' + "long,\n" * 25 + '"',
    ]
    records = [
        "header",
        *(f"{n},{field}" for n, field in enumerate(fields * 3)),
        "",
        "last",
    ]
    folder = write_files(tmp_path, {"dim_artists_2025-09-01.csv": "\r\n".join(records)})
    with override_block_size(spark, block_bytes):
        actual = (
            read_dated_csv(spark, folder)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    expected = [(line_no, record) for line_no, record in enumerate(records) if record]
    assert sorted((row.line_no, row.line) for row in actual) == expected
    assert len({row.task for row in actual}) > 1


def test_json_line_numbers_are_consecutive_across_partitions(spark, tmp_path):
    text = "\n \n".join(json.dumps({"id": str(line_no)}) for line_no in range(1, 61))
    folder = write_files(tmp_path, {"playlist_json_data_2025-09-01.json": text})
    with override_block_size(spark, 64):
        actual = (
            read_dated_json(spark, folder)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    expected = [(line_no, str(line_no)) for line_no in range(1, 61)]
    assert sorted((row.line_no, row.document.id) for row in actual) == expected
    assert len({row.task for row in actual}) > 1
