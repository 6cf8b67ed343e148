"""Tests for sketch-based estimates against exact results."""

from datetime import date, timedelta

import pytest

from mixledger.analytics.estimates import (
    build_daily_track_sketches,
    estimate_rolling_distinct_tracks,
)
from mixledger.queries import estimates
from mixledger.schemas import FACT_TRACK_POPULARITY, SNAPSHOTS
from tests.builders import make_df, collect_sorted
from tests.comparison import run_duckdb


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_genre_reach_approximates_exact_distinct_counts(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        """
        SELECT coalesce(artist_genre, '(blank)') AS genre, count(*) AS genre_rows,
               count(DISTINCT track_id) AS tracks, count(DISTINCT l.track_artist_id) AS artists,
               count(DISTINCT playlist_id) AS playlists
        FROM dim_tracks LEFT JOIN dim_track_artists l USING (track_id)
        LEFT JOIN dim_artist_genres ON artist_id = l.track_artist_id GROUP BY ALL
        """,
    ).to_pylist()
    estimated = {
        row.genre: row
        for row in estimates.approx_genre_reach(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for row in exact:
        assert estimated[row["genre"]].genre_rows == row["genre_rows"]
        for column in ("tracks", "artists", "playlists"):
            assert estimated[row["genre"]][column] == approx_count(row[column])


def test_rolling_counts_approximate_exact_distinct_counts(spark, data_dir):
    daily_tracks = run_duckdb(
        data_dir,
        """
        FROM (SELECT date, track_id FROM fact_track_popularity
              UNION SELECT ds, unnest([item.track.id FOR item IN tracks.items]) FROM snapshots)
        WHERE track_id IS NOT NULL
        """,
    ).to_pylist()

    def expected_count(start, end):
        return approx_count(
            len(
                {row["track_id"] for row in daily_tracks if start <= row["date"] <= end}
            )
        )

    estimated = estimates.approx_rolling_distinct_tracks(spark, data_dir).collect()
    assert sorted(row.date for row in estimated) == sorted(
        {row["date"] for row in daily_tracks}
    )
    for day, *counts in estimated:
        assert counts == [
            expected_count(day, day),
            expected_count(day - timedelta(6), day),
            expected_count(date.min, day),
        ]


def test_running_counts_span_year_boundaries(spark):
    tracks_by_day = {
        date(2023, 5, 1): "ab",
        date(2024, 12, 30): "bc",
        date(2025, 1, 2): "d",
    }
    facts = [
        {"track_id": track, "date": day}
        for day, tracks in tracks_by_day.items()
        for track in tracks
    ]
    sketches_df = build_daily_track_sketches(
        make_df(spark, SNAPSHOTS, []), make_df(spark, FACT_TRACK_POPULARITY, facts)
    )
    counts = [
        row[1:] for row in collect_sorted(estimate_rolling_distinct_tracks(sketches_df))
    ]
    assert counts == [(2, 2, 2), (2, 2, 3), (1, 3, 4)]


def test_follower_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        """
        SELECT coalesce(artist_genre, '(blank)'), list_sort(list(artist_total_followers))
        FROM dim_artists LEFT JOIN dim_artist_genres USING (artist_id)
        WHERE artist_total_followers IS NOT NULL GROUP BY ALL
        """,
    )
    followers_by_genre = dict(
        zip(exact[0].to_pylist(), exact[1].to_pylist(), strict=True)
    )
    estimated = estimates.approx_follower_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(followers_by_genre)
    for genre, count, *quantiles in estimated:
        assert count == len(followers_by_genre[genre])
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(followers_by_genre[genre], 1)
                if value == estimate
            ]
            assert min(abs(rank - q * count) for rank in ranks) <= 0.005 * count + 1
