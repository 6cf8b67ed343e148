"""Tests that genre rows are shuffled sparingly and without their surrogate keys."""

import pytest

from mixledger.analytics.taste import compute_mix_by_year_added
from mixledger.plans import genres
from mixledger.plans.genres import genre_rows
from mixledger.plans.models import build_model_plan
from tests.traffic import traffic

NUM_GENRE_ROWS = 1_000 * 20


@pytest.fixture
def tables(spark):
    tracks_df = spark.range(1_000).selectExpr(
        "string(id) AS track_id",
        "string(id % 10) AS playlist_id",
        "'Mix' AS playlist_name",
        "string(id % 10) AS track_artist_id",
        "timestamp_seconds(id + 1) AS track_added_to_playlist_at",
    )
    genre_pairs_df = spark.range(200).selectExpr(
        "string(id % 10) AS owner", "string(id DIV 10) AS genre"
    )
    lookup_df = genre_pairs_df.select("*", "genre").toDF(
        "playlist_id", "track_genre", "genre_category"
    )
    return {
        "dim_tracks": tracks_df,
        "dim_track_artists": tracks_df,
        "dim_artist_genres": genre_pairs_df.toDF("artist_id", "artist_genre"),
        "genre_categories": lookup_df,
    }


def model(name, tables):
    return build_model_plan(
        name, tables | {f"stg_{table}": df for table, df in tables.items()}
    )


def test_track_genres_are_aggregated_before_final_shuffle(spark, tables):
    with traffic(spark) as shuffle_metrics:
        result_df = model("track_genre_sets", tables)
        assert [len(row.genre_categories) for row in result_df.collect()] == [
            20
        ] * 1_000
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        "Join [" in line and "track_genre#" in line for line in plan.splitlines()
    )
    assert shuffle_metrics["rows"] < 1.5 * NUM_GENRE_ROWS


def test_surrogate_keys_are_computed_after_lookup_join(spark, tables):
    with traffic(spark) as shuffle_metrics:
        rows = model("track_genres_categorized", tables).collect()
    assert len({row.table_id for row in rows}) == NUM_GENRE_ROWS
    assert shuffle_metrics["bytes"] < 30 * NUM_GENRE_ROWS


def test_track_weights_avoid_shuffle_by_track_and_category(spark, tables):
    result_df = compute_mix_by_year_added(genre_rows(tables), tables["dim_tracks"])
    with traffic(spark):
        assert [row.share for row in result_df.collect()] == pytest.approx([0.05] * 200)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    track_exchanges = (
        line for line in plan.splitlines() if "hashpartitioning(track_id" in line
    )
    assert not any("genre_category" in line for line in track_exchanges)


@pytest.mark.parametrize(
    ("name", "sets"), [("track_genre_sets", 1_000), ("artist_genre_sets", 10)]
)
def test_genre_set_partition_count_scales_with_track_count(
    spark, tables, monkeypatch, name, sets
):
    monkeypatch.setattr(genres, "TRACKS_PER_BUCKET", 10)
    with traffic(spark) as shuffle_metrics:
        result_df = model(name, tables)
        assert [len(row.genre_categories) for row in result_df.collect()] == [20] * sets
    assert result_df.rdd.getNumPartitions() >= 100
    assert shuffle_metrics["rows"] < NUM_GENRE_ROWS / 4
