"""Test trends, taste reports and audits against hand-computed results for a synthetic catalog."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from mixledger.jobs.refresh import load_snapshots
from mixledger.jobs.retention import (
    count_archived_rows,
    archive_stale,
    restore_reactivated,
)
from mixledger.queries.listing import all_queries
from mixledger.queries.workspace import open_workspace
from mixledger.schemas import SNAPSHOTS, STORED_TABLES
from mixledger.sources.versioned import VersionedTable
from tests.awkward_data import write_tables
from tests.builders import (
    artist,
    day,
    make_first_page,
    make_df,
    item,
    moment,
    response,
    collect_sorted,
    snapshot,
)

D1, D2, D3, D4, D5, D6, D7, D8 = map(day, range(1, 9))
BLANK, UNFILED = "(blank)", "(uncategorized)"
ADDED = datetime(2025, 9, 3, 23, 30, tzinfo=UTC)
PLACEHOLDER = datetime(1970, 1, 1, tzinfo=UTC)
NOW, LONG_AGO = moment(8), datetime(2024, 1, 1)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


CATALOG = {
    "dim_playlists": table(
        "playlist_id playlist_owner_id last_updated_at",
        *[("p", "kim", LONG_AGO), ("q", None, LONG_AGO)],
    ),
    "dim_tracks": table(
        "track_id track_name track_artist_id track_additional_artists playlist_id "
        "track_added_to_playlist_at track_popularity last_updated_at",
        (
            "t1",
            "Song  One",
            "a",
            '{"2": {"track_artist_id": "b"}}',
            "p",
            ADDED,
            50,
            LONG_AGO,
        ),
        ("t2", " song one", "a", "{}", "p", PLACEHOLDER, 70, NOW),
        ("t3", "Other", "ghost", '{"2', "gone", None, None, None),
    ),
    "dim_track_artists": table(
        "track_id track_artist_id track_artist_order",
        *[("t1", "a", 1), ("t1", "b", 2), ("t2", "a", 1), ("t2", "c", 2)],
    ),
    "dim_artists": table(
        "artist_id artist_name artist_genres last_updated_at",
        ("a", "Ash", '{"1": "rock", "2": "jazz"}', LONG_AGO),
        ("b", "Birch", '{"1": "rock"}', LONG_AGO),
    ),
    "dim_artist_genres": table(
        "artist_id artist_genre artist_genre_order",
        *[("a", "rock", 1), ("b", "rock", 1), ("b", "folk", 2)],
    ),
    "genre_categories": table(
        "playlist_id track_genre genre_category",
        *[("p", "rock", "loud"), ("p", "rock", "guitar"), ("q", "folk", "quiet")],
    ),
    "fact_track_popularity": table(
        "track_id date track_popularity",
        *[("t1", D1, 10), ("t1", D2, None), ("t1", D5, 30), ("t1", D8, 20)],
        *[("t2", D1, 70), ("t2", D2, 60)],
    ),
    "fact_artist_popularity": table(
        "artist_id date artist_popularity artist_total_followers",
        *[("a", D1, 40, 100), ("a", D2, 60, None), ("a", D8, None, 150)],
        *[("b", D1, 10, 300), ("c", D1, 5, 0)],
    ),
    "fact_playlist_popularity_and_size": table(
        "playlist_id date playlist_total_tracks playlist_total_followers",
        *[("p", D1, 2, None), ("p", D3, None, 7), ("p", D4, 5, 9)],
    ),
    "snapshots": [
        snapshot(
            "p",
            1,
            [item("t1", "b", "a"), item("t2", "a"), item("t1", "b", "a"), item(None)],
            [artist("a", "rock")],
        ),
        snapshot("p", 2, [item("rerun later that day")], hour=5),
        snapshot("p", 2, [], [artist("a", "rock")])
        | {"tracks": {"total": 3, "items": [item("t1", "a")]}},
        snapshot(
            "p",
            4,
            [item("t2", "a"), item("t3")],
            [artist("a", "jazz", "pop", "jazz"), artist("b", "folk")],
        ),
    ],
    "api_responses": [
        make_first_page(1, 100, [item("choir", *(f"n{index}" for index in range(51)))]),
        response("artists", 0, {"artists": []}),
        response("artists", 1, "slow down", status=429),
    ],
}

EXPECTED = {
    "track_popularity_trend": [
        ("t1", D1, 10, None, None, 10.0, 10),
        ("t1", D2, None, D1, None, 10.0, 10),
        ("t1", D5, 30, D1, 20, 20.0, 30),
        ("t1", D8, 20, D5, -10, 25.0, 30),
        ("t2", D1, 70, None, None, 70.0, 70),
        ("t2", D2, 60, D1, -10, 65.0, 70),
    ],
    "weekly_top_movers": [
        (D1, "up", 1, "t1", "Song  One", None, 20),
        (D1, "down", 1, "t2", " song one", None, -10),
    ],
    "artist_follower_growth": [
        ("a", D1, 100, 50.0, None, None),
        ("a", D8, 150, None, 50, 0.5),
        ("b", D1, 300, 10.0, None, None),
        ("c", D1, 0, 5.0, None, None),
    ],
    "playlist_daily_growth": [
        ("p", D1, True, 2, None, None, None),
        ("p", D2, False, 2, None, 0, None),
        ("p", D3, True, 2, 7, 0, None),
        ("p", D4, True, 5, 9, 3, 2),
    ],
    "genre_popularity_by_day": [
        ("rock", D1, 2, 25.0, 400, 17.5),
        ("rock", D2, 1, 60.0, None, None),
        ("rock", D8, 1, None, 150, None),
        ("folk", D1, 1, 10.0, 300, 10.0),
        (BLANK, D1, 1, 5.0, 0, None),
    ],
    "popularity_since_added": [("t1", "p", D3, D1, 10, D8, 20, 10)],
    "playlist_track_changes": [
        ("p", D4, "t1", "removed", D1),
        ("p", D4, "t3", "added", D1),
    ],
    "playlist_track_spans": [
        ("p", "t1", D1, D2, 2, D4),
        ("p", "t2", D1, D4, 2, None),
        ("p", "t3", D4, D4, 1, None),
    ],
    "genre_share_by_day": [
        *[("p", D1, category, 2, Decimal("0.400")) for category in ("loud", "guitar")],
        ("p", D1, UNFILED, 1, Decimal("0.200")),
        *[("p", D2, category, 1, Decimal("0.500")) for category in ("loud", "guitar")],
        ("p", D4, UNFILED, 3, Decimal("1.000")),
    ],
    "genre_mix_by_year_added": [
        *[("p", 2025, category, 1, 0.4, 0.4) for category in ("loud", "guitar")],
        ("p", 2025, UNFILED, 1, 0.2, 0.2),
        *[
            ("p", None, category, 1, 0.3333, 0.3333)
            for category in ("loud", "guitar", UNFILED)
        ],
        ("gone", None, UNFILED, 1, 1.0, 1.0),
    ],
    "top_tracks_per_category": [
        (category, *ranked_track)
        for category in ("loud", "guitar", UNFILED)
        for ranked_track in [
            (1, "t2", " song one", None, 70),
            (2, "t1", "Song  One", None, 50),
        ]
    ],
    "top_artists_per_playlist": [
        ("p", 1, "a", "Ash", 2, 2, 1.0),
        ("p", 2, "b", "Birch", 1, 0, 0.5),
        ("p", 3, "c", None, 1, 0, 0.5),
    ],
    "playlist_taste_profile": [
        ("p", 2, 3, 2, 1.5613, "guitar", 60.0),
        ("gone", 1, 0, 0, 0.0, UNFILED, None),
    ],
    "owner_category_subtotals": [
        *[
            ("owner_category", "kim", category, 3, 1, 2, 2)
            for category in ("loud", "guitar")
        ],
        ("owner_category", "kim", UNFILED, 2, 1, 2, 2),
        ("owner_category", None, UNFILED, 1, 1, 1, 0),
        ("owner", "kim", None, 8, 1, 2, 3),
        ("owner", None, None, 1, 1, 1, 0),
        *[("category", None, category, 3, 1, 2, 2) for category in ("loud", "guitar")],
        ("category", None, UNFILED, 3, 2, 3, 2),
        ("all", None, None, 9, 2, 3, 3),
    ],
    "orphan_references": [
        ("dim_tracks", "playlist_id", "gone", "dim_playlists", 1),
        ("dim_tracks", "track_artist_id", "ghost", "dim_artists", 1),
        ("dim_track_artists", "track_artist_id", "c", "dim_artists", 1),
        ("fact_artist_popularity", "artist_id", "c", "dim_artists", 1),
    ],
    "lookup_conflicts": [("p", "rock", 2, ["guitar", "loud"], 3, 3)],
    "uncategorized_genres": [
        ("p", "folk", 1, "quiet", 1),
        ("p", BLANK, 1, None, 0),
        ("gone", BLANK, 1, None, 0),
    ],
    "stale_bridge_links": [
        ("dim_track_artists", "t2", "c", "stale"),
        ("dim_track_artists", "t3", "ghost", "missing"),
        ("dim_artist_genres", "a", "jazz", "missing"),
        ("dim_artist_genres", "b", "folk", "stale"),
    ],
    "fact_date_gaps": [
        ("fact_playlist_popularity_and_size", "p", D2, D2, 1),
        ("fact_track_popularity", "t1", D3, D4, 2),
        ("fact_track_popularity", "t1", D6, D7, 2),
        ("fact_artist_popularity", "a", D3, D7, 5),
    ],
    "snapshot_completeness": [
        ("p", D1, 4, 4, 1, 1, 2, 1, False),
        ("p", D2, 3, 1, 0, 0, 1, 0, False),
        ("p", D4, 2, 2, 0, 0, 1, 0, True),
    ],
    "duplicate_track_groups": [
        (track_id, "a", "song one", "t2", 2) for track_id in ("t1", "t2")
    ],
    "sync_artist_genres": [
        ("a", "jazz", 3, moment(4), "inserted"),
        ("a", "pop", 2, moment(4), "inserted"),
        ("a", "rock", 1, None, "deleted"),
        ("b", "rock", 1, None, "deleted"),
        ("b", "folk", 1, moment(4), "updated"),
    ],
    "artist_attribute_history": [
        ("a", 1, "A", ["rock"], D1, D4, 2),
        ("a", 2, "A", ["jazz", "pop", "jazz"], D4, None, 1),
        ("b", 1, "B", ["folk"], D4, None, 1),
    ],
    "artist_request_batches": [
        ("p", D1, 0, 2, "b,a"),
        ("p", D2, 0, 1, "a"),
        ("p", D4, 0, 1, "a"),
    ],
    "missing_artist_plan": [("mix", D1, 1, 1, "n50", 1, 429)],
}


@pytest.fixture(scope="module")
def catalog_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("catalog"), CATALOG)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, catalog_dir, name):
    actual = [
        tuple(
            round(value, 4) + 0.0 if isinstance(value, float) else value
            for value in row
        )
        for row in all_queries()[name](spark, catalog_dir).collect()
    ]
    assert sorted(actual, key=repr) == sorted(EXPECTED[name], key=repr)


def test_quality_report_flags_duplicates_null_keys_and_empty_tables(spark, tmp_path):
    invalid_catalog = CATALOG | {
        "dim_playlists": CATALOG["dim_playlists"] * 2,
        "dim_artists": [*CATALOG["dim_artists"], {"artist_id": None}],
        "fact_track_popularity": [],
        "genre_categories": [],
    }
    report_df = all_queries()["quality_report"](
        spark, write_tables(tmp_path, invalid_catalog)
    )
    assert collect_sorted(report_df.filter("NOT passed").drop("passed")) == [
        # The track with no artist credits produces a null artist_id.
        ("artist_genre_sets", "not_null", "artist_id", 1),
        ("artist_summary", "not_null", "artist_id", 1),
        ("fact_track_popularity", "not_empty", None, 1),
        ("stg_dim_artists", "not_null", "artist_id", 1),
        ("stg_dim_playlists", "unique", "playlist_id", 2),
    ]


def test_archive_stale_skips_referenced_rows_and_is_lossless_and_idempotent(
    spark, catalog_dir
):
    dataset, warehouse = open_workspace(spark, catalog_dir)
    for _ in range(2):
        archive_stale(warehouse)
        assert collect_sorted(count_archived_rows(warehouse)) == [
            ("dim_artist_genres", "b", 2),
            ("dim_artists", "b", 1),
            ("dim_playlists", "q", 1),
            ("dim_track_artists", "t1", 2),
            ("dim_tracks", "t1", 1),
            ("fact_artist_popularity", "b", 1),
            ("fact_track_popularity", "t1", 4),
        ]
    for table_name in STORED_TABLES:
        combined_df = warehouse[table_name].union(warehouse.archived(table_name).read())
        assert collect_sorted(combined_df) == collect_sorted(dataset[table_name])


def test_restore_reactivated_recovers_track_history_and_artists_after_interruption(
    spark, catalog_dir, monkeypatch
):
    dataset, warehouse = open_workspace(spark, catalog_dir)
    archive_stale(warehouse)
    reactivation_snapshot = snapshot("p", 8, [item("t1", "a", popularity=99)])
    load_snapshots(make_df(spark, SNAPSHOTS, [reactivation_snapshot]), warehouse)

    def fail_on_remove(table, ids):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "remove", fail_on_remove)
        restore_reactivated(warehouse)
    restore_reactivated(warehouse)

    assert collect_sorted(count_archived_rows(warehouse)) == [("dim_playlists", "q", 1)]
    popularity_df = warehouse["fact_track_popularity"].filter("track_id = 't1'")
    history = collect_sorted(popularity_df, "date", "track_popularity")
    assert history == [(D1, 10), (D2, None), (D5, 30), (D8, 99)]
    assert collect_sorted(
        warehouse["dim_tracks"].filter("track_id = 't1'"), "track_popularity"
    ) == [(99,)]
    track_artists_df = warehouse["dim_track_artists"].filter("track_id = 't1'")
    assert collect_sorted(track_artists_df, "track_artist_id") == [("a",), ("b",)]
    for table_name in ("dim_artists", "dim_artist_genres", "fact_artist_popularity"):
        assert collect_sorted(warehouse[table_name]) == collect_sorted(
            dataset[table_name]
        )
