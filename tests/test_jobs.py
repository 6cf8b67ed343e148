"""Test the batch jobs on a playlist small enough to verify by hand."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from mixledger.jobs import refresh as chain
from mixledger.jobs.catch_up import catch_up, get_loaded_days
from mixledger.jobs.category_counts import COUNTED_COLUMNS, CategoryCounts
from mixledger.jobs.fetch import land_responses
from mixledger.jobs.load import (
    RejectedRecordsError,
    batch_of_snapshots,
    load_batch,
    load_records,
)
from mixledger.jobs.process import write_extracts
from mixledger.jobs.refresh import load_snapshots, replay_day, run_pipeline
from mixledger.jobs.transform import build_and_test, register_reports
from mixledger.plans.responses import find_missing_pages, parse_responses
from mixledger.schemas import API_RESPONSES, EXTRACT_LINES, GENRE_CATEGORIES, SNAPSHOTS
from mixledger.sources.versioned import VersionedTable
from mixledger.sources.warehouse import Warehouse
from tests.builders import (
    artist,
    day,
    get_file_mtimes,
    make_first_page,
    make_df,
    item,
    make_record,
    response,
    collect_sorted,
    snapshot,
)

BIRCH = artist("birch", "indie rock", "indie pop", "zydeco", popularity=40)
FIRST_DAY_SNAPSHOT = snapshot(
    "mix",
    1,
    [
        item("one", "ash", "birch", popularity=50),
        item("two", "cedar", popularity=70),
        item("three", "ash"),
        item("one", "ash", "birch", popularity=55),
        item(None),
    ],
    [
        artist("ash", "indie rock", "grunge", popularity=60),
        BIRCH,
        artist("cedar", popularity=10),
    ],
)
SECOND_DAY_SNAPSHOT = snapshot(
    "mix",
    2,
    [item("one", "ash", "birch", popularity=58), item("three", "ash")],
    [artist("ash", "indie rock", popularity=61), BIRCH],
)
CATEGORY_BY_GENRE = {
    "(blank)": "(blank)",
    "grunge": "alternative",
    "indie rock": "indie",
    "indie pop": "indie",
}
BUILT_AT = datetime(2025, 9, 2, 8, tzinfo=UTC)


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [
        {"playlist_id": "mix", "track_genre": genre, "genre_category": category}
        for genre, category in CATEGORY_BY_GENRE.items()
    ]
    return make_df(spark, GENRE_CATEGORIES, rows)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("two_days")))
    for daily_snapshot in (FIRST_DAY_SNAPSHOT, SECOND_DAY_SNAPSHOT):
        load_snapshots(make_df(spark, SNAPSHOTS, [daily_snapshot]), warehouse)
    return warehouse


@pytest.fixture(scope="module")
def build(loaded, lookup):
    return build_and_test(lookup, loaded, BUILT_AT)


def make_popularity_record(artist_id, day_number, popularity):
    line = f"{artist_id},2025-09-01,{popularity},5,2025-09-0{day_number}T07:00:00Z"
    return make_record(
        "fact_artist_popularity", line, day_number, line_no=ord(artist_id)
    )


def test_load_retains_existing_rows_and_accumulates_facts(loaded):
    assert {
        name: df.count() for name, df in loaded.items() if name != "genre_categories"
    } == {
        "dim_playlists": 1,
        "dim_tracks": 3,
        "dim_track_artists": 4,
        "dim_artists": 3,
        "dim_artist_genres": 5,
        "fact_playlist_popularity_and_size": 2,
        "fact_track_popularity": 5,
        "fact_artist_popularity": 5,
    }
    assert collect_sorted(
        loaded.quarantine.read(), "table_name", "line_no", "reason", "column_name"
    ) == [
        ("dim_tracks", 5, "null_key", "track_id"),
        ("fact_track_popularity", 5, "null_key", "track_id"),
    ]


def test_genre_report_aggregates_by_category(build):
    assert collect_sorted(build.reports["playlist_genre_report"]) == [
        ("Mix", "(blank)", 1, Decimal("0.125"), ["(blank)"]),
        ("Mix", "(uncategorized)", 1, Decimal("0.125"), ["zydeco"]),
        ("Mix", "alternative", 2, Decimal("0.250"), ["grunge"]),
        ("Mix", "indie", 4, Decimal("0.500"), ["indie pop", "indie rock"]),
    ]


@pytest.mark.parametrize(
    "prefix", ["", "default."], ids=["session views", "catalog views"]
)
def test_report_views_sort_nulls_first_and_omit_ids(spark, loaded, build, prefix):
    register_reports(loaded, "default")
    tracks_df = spark.table(f"{prefix}tracks_by_popularity")
    assert [(row.track_name, row.track_popularity) for row in tracks_df.collect()] == [
        ("Three", None),
        ("Two", 70),
        ("One", 58),
    ]
    artists_df = spark.table(f"{prefix}artists_by_popularity")
    assert [tuple(row) for row in artists_df.collect()] == [
        ("Mix", "Ash", ["alternative", "indie"], ["grunge", "indie rock"], 61),
        (
            "Mix",
            "Birch",
            ["(uncategorized)", "indie"],
            ["indie pop", "indie rock", "zydeco"],
            40,
        ),
        ("Mix", "Cedar", ["(blank)"], ["(blank)"], 10),
    ]
    assert not [
        name for name in tracks_df.columns + artists_df.columns if name.endswith("_id")
    ]


def test_build_publishes_separate_layers_with_timestamps_and_passing_checks(
    loaded, build
):
    layers = ("staging", "intermediate", "presentation")
    assert [len(list(Path(loaded.root, layer).iterdir())) for layer in layers] == [
        8,
        6,
        3,
    ]
    staged_df = loaded.published("staging", "stg_fact_track_popularity")
    assert all("/date=2025-09-0" in path for path in staged_df.inputFiles())
    timestamps = (
        build.models["playlist_genre_share"].select("table_created_at").toArrow()[0]
    )
    assert set(timestamps.to_pylist()) == {BUILT_AT}
    assert (
        collect_sorted(loaded.published("audit", "checks"), "passed") == [(True,)] * 42
    )


def test_replay_rolls_back_dimensions_and_keeps_all_facts(spark, loaded, tmp_path):
    warehouse_copy = Warehouse(spark, str(tmp_path), opening=loaded)
    replay_day(
        make_df(spark, SNAPSHOTS, [FIRST_DAY_SNAPSHOT, SECOND_DAY_SNAPSHOT]),
        warehouse_copy,
        day(1),
    )
    assert ("one", 55) in collect_sorted(
        warehouse_copy["dim_tracks"], "track_id", "track_popularity"
    )
    assert collect_sorted(warehouse_copy["fact_track_popularity"]) == collect_sorted(
        loaded["fact_track_popularity"]
    )


def test_incremental_category_counts_match_full_rebuild(
    spark, loaded, lookup, tmp_path
):
    counts = CategoryCounts(spark, str(tmp_path))
    counts.rebuild(loaded, lookup)
    moved_track_df = make_df(
        spark, SNAPSHOTS, [snapshot("gym", 3, [item("two", "cedar")])]
    )
    warehouse_copy = Warehouse(spark, str(tmp_path), opening=loaded)
    changes_df = counts.apply(
        load_batch(batch_of_snapshots(moved_track_df, COUNTED_COLUMNS), warehouse_copy),
        lookup,
    )
    assert collect_sorted(changes_df) == [
        ("gym", "(uncategorized)", 0, 1),
        ("mix", "(blank)", 1, 0),
    ]
    incremental_counts = collect_sorted(counts.table.read())
    counts.rebuild(warehouse_copy, lookup)
    assert incremental_counts == collect_sorted(counts.table.read())


def test_strict_load_fails_before_writing_any_table(spark, warehouse):
    lines_df = make_df(
        spark,
        EXTRACT_LINES,
        [make_popularity_record("a", 1, "10"), make_popularity_record("b", 1, "n/a")],
    )
    with pytest.raises(RejectedRecordsError, match="bad_value"):
        load_records(lines_df, warehouse, strict=True)
    assert not Path(warehouse.root, "tables").exists()
    assert Path(
        warehouse.root, "quarantine/target=fact_artist_popularity/ds=2025-09-01"
    ).is_dir()


def test_strict_snapshot_load_validates_all_tables_before_merging(spark, warehouse):
    with pytest.raises(RejectedRecordsError, match="null_key"):
        load_snapshots(
            make_df(spark, SNAPSHOTS, [FIRST_DAY_SNAPSHOT]), warehouse, strict=True
        )
    assert not Path(warehouse.root, "tables").exists()


def test_catch_up_resumes_after_crash_and_skips_completed_loads(
    spark, warehouse, monkeypatch
):
    table_name = "fact_artist_popularity"
    lines_df = make_df(
        spark,
        EXTRACT_LINES,
        [
            make_popularity_record("a", 2, 20),
            make_popularity_record("a", 1, 10),
            make_popularity_record("b", 1, 11),
        ],
    )
    original_append = VersionedTable.append

    def fail_before_second_day_commit(table, df):
        if collect_sorted(df, "ds") == [(day(2),)]:
            raise OSError("the machine went away")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "append", fail_before_second_day_commit)
        catch_up(lines_df, warehouse)
    assert get_loaded_days(warehouse, table_name) == {day(1)}
    assert get_loaded_days(warehouse, "dim_tracks") == {day(1), day(2)}
    assert collect_sorted(warehouse[table_name], "artist_id", "artist_popularity") == [
        ("a", 10),
        ("b", 11),
    ]

    dim_tracks_mtimes = get_file_mtimes(f"{warehouse.root}/tables/dim_tracks")
    assert catch_up(lines_df, Warehouse(spark, warehouse.root)) == 0
    assert collect_sorted(warehouse[table_name], "artist_id", "artist_popularity") == [
        ("a", 20),
        ("b", 11),
    ]
    assert get_file_mtimes(f"{warehouse.root}/tables/dim_tracks") == dim_tracks_mtimes

    warehouse_mtimes = get_file_mtimes(warehouse.root)
    catch_up(lines_df, warehouse)
    assert get_file_mtimes(warehouse.root) == warehouse_mtimes


def test_catch_up_applies_late_records_in_order_and_skips_tables_without_data(
    spark, warehouse
):
    on_time_records = [
        make_popularity_record("a", 1, 10),
        make_popularity_record("a", 2, 20),
        make_popularity_record("a", 3, 30),
    ]
    assert (
        catch_up(
            make_df(spark, EXTRACT_LINES, on_time_records), warehouse, max_merges=8
        )
        == 16
    )
    assert get_loaded_days(warehouse, "fact_artist_popularity") == {day(1)}

    late_records = [
        make_popularity_record("a", 1, 12),
        make_popularity_record("b", 1, 11),
        make_popularity_record("c", 1, "n/a"),
    ]
    late_records = [record | {"playlist_id": "zen"} for record in late_records]
    for records in (on_time_records, on_time_records + late_records):
        assert catch_up(make_df(spark, EXTRACT_LINES, records), warehouse) == 0
    facts_df = warehouse["fact_artist_popularity"]
    assert collect_sorted(facts_df, "artist_id", "artist_popularity") == [
        ("a", 30),
        ("b", 11),
    ]
    assert collect_sorted(warehouse.quarantine.read(), "reason") == [("bad_value",)]
    assert not Path(warehouse.root, "tables/dim_tracks").exists()


def test_non_object_array_elements_parse_as_null(spark):
    # These malformed response bodies are synthetic.
    bodies = [
        {
            "items": [7, item("a"), "text", [1], None, {"track": 5, "added_at": "now"}],
            "total": 6,
        },
        '{"items":[{"track":{"id":"a"}}]}],"x":[1',
        {"items": 3},
    ]
    responses = [response("page", seq, body) for seq, body in enumerate(bodies)]
    parsed_df = parse_responses(make_df(spark, API_RESPONSES, responses))
    assert collect_sorted(parsed_df, "seq", "problem", "body.items.track.id") == [
        (0, None, [None, "a", None, None, None, None]),
        (1, "unreadable_body", None),
        (2, "missing_list", None),
    ]


@pytest.mark.parametrize(
    ("total", "missing"), [(0, []), (100, []), (101, [(1, 100, 1, 429)])]
)
def test_extra_pages_are_required_only_when_total_exceeds_limit(spark, total, missing):
    responses = [
        make_first_page(total, 100, []),
        response("page", 1, "slow down", status=429),
    ]
    missing_pages_df = find_missing_pages(make_df(spark, API_RESPONSES, responses))
    assert collect_sorted(missing_pages_df.drop("playlist_id", "ds")) == missing


# One synthetic run, with a retry, a deliberately truncated body and a page beyond the total.
RUN_RESPONSES = [
    response("page", 2, {"items": [item("three", "ash")]}),
    response("page", 1, {"items": [item("stale")]}, minute=1),
    response("page", 1, {"items": [item("two", "cedar")]}, minute=2),
    response("page", 1, '{"items": [{"track": ', minute=3),
    response("page", 3, {"items": [item("beyond the total")]}),
    make_first_page(3, 1, [item("one", "ash")]),
    response("artists", 0, {"artists": [artist("ash", "grunge"), artist("cedar")]}),
]


def test_run_lands_only_when_all_responses_are_present(spark, warehouse):
    status_df = land_responses(
        make_df(spark, API_RESPONSES, RUN_RESPONSES[:-1]), warehouse
    )
    assert collect_sorted(status_df, "missing_requests", "landed") == [(1, False)]
    assert warehouse.documents.read().isEmpty()

    land_responses(make_df(spark, API_RESPONSES, RUN_RESPONSES), warehouse)
    (document,) = warehouse.documents.read().collect()
    assert [entry.track.id for entry in document.tracks["items"]] == [
        "one",
        "two",
        "three",
    ]
    assert document.tracks[2:5] == (None, None, 3)
    assert document.artist_requests == 1
    unusable_df = warehouse.published("audit", "unusable_responses")
    assert collect_sorted(unusable_df, "seq", "problem") == [(1, "unreadable_body")]


def test_reprocessing_a_day_overwrites_only_its_partition(spark, warehouse):
    warehouse.documents.land(
        make_df(spark, SNAPSHOTS, [FIRST_DAY_SNAPSHOT, SECOND_DAY_SNAPSHOT])
    )
    write_extracts(warehouse, [day(1), day(2)])
    warehouse.documents.land(
        make_df(spark, SNAPSHOTS, [snapshot("mix", 2, [], hour=9)])
    )
    write_extracts(warehouse, [day(2)])
    assert (
        collect_sorted(warehouse.extract("dim_tracks").read(), "ds") == [(day(1),)] * 5
    )


def test_pipeline_stops_on_failure_and_restarts_from_failed_stage(
    spark, warehouse, lookup, monkeypatch
):
    def fail(*_):
        raise OSError("the disk is full")

    responses_df = make_df(spark, API_RESPONSES, RUN_RESPONSES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(chain, "load_extracts", fail)
        run_pipeline(responses_df, lookup, warehouse)
    assert not Path(warehouse.root, "staging").exists()

    upstream_mtimes = get_file_mtimes(warehouse.root)
    build = run_pipeline(responses_df, lookup, warehouse, start_at="load")
    assert upstream_mtimes.items() <= get_file_mtimes(warehouse.root).items()
    assert collect_sorted(
        build.reports["tracks_by_popularity"], "track_name", "genre_categories"
    ) == [
        ("One", ["alternative"]),
        ("Three", ["alternative"]),
        ("Two", ["(blank)"]),
    ]
