"""Tests that a build partitions genre rows by playlist once and validates keys by fingerprint."""

import pytest
from pyspark.sql import functions as F

from mixledger.jobs.transform import build_and_test, publish_models
from mixledger.plans import checks, genres
from mixledger.plans.models import MODELS
from mixledger.schemas import ALL_TABLES
from mixledger.sources.warehouse import Warehouse
from tests.builders import collect_sorted
from tests.traffic import generate_rows, traffic

NUM_TRACKS = 2_000
NUM_GENRE_ROWS = NUM_TRACKS * 20


@pytest.fixture
def catalog(spark, tmp_path):
    """Build a synthetic warehouse: 10 playlists, each with one artist in 20 categorized genres."""
    row_id = F.col("id")
    group_id = row_id % 10
    genre = F.floor(row_id / 10)
    table_specs = {
        "dim_tracks": (NUM_TRACKS, {"track_id": row_id, "playlist_id": group_id}),
        "dim_track_artists": (
            NUM_TRACKS,
            {"track_id": row_id, "track_artist_id": group_id},
        ),
        "dim_artist_genres": (200, {"artist_id": group_id, "artist_genre": genre}),
        "genre_categories": (
            200,
            {
                "playlist_id": group_id,
                "track_genre": genre,
                "genre_category": genre % 2,
            },
        ),
        "fact_track_popularity": (
            20_000,
            {"track_id": row_id, "date": F.lit("2025-09-01")},
        ),
    }
    initial_tables = {
        name: generate_rows(spark, ALL_TABLES[name], count, **columns)
        for name, (count, columns) in table_specs.items()
    }
    return Warehouse(spark, str(tmp_path / "my warehouse"), initial_tables)


def test_published_genre_rows_are_not_reshuffled(spark, catalog):
    selected_models = [
        m for m in MODELS.values() if m.layer != "presentation" and not m.day_column
    ]
    with traffic(spark) as shuffle_metrics:
        models = publish_models(catalog, selected_models)
    assert shuffle_metrics["rows"] < NUM_GENRE_ROWS / 4
    assert (
        catalog.published("intermediate", "track_genres_categorized").count()
        == NUM_GENRE_ROWS
    )
    assert (
        collect_sorted(models["playlist_genre_counts"], "genre_count")
        == [(NUM_TRACKS // 10,)] * 200
    )
    assert (
        collect_sorted(models["artist_genre_sets"], "genre_categories")
        == [(["0", "1"],)] * 10
    )
    assert not spark.catalog.listTables(pattern="mixledger_*")


def test_facts_are_partitioned_by_day_without_shuffling_surrogate_keys(spark, catalog):
    with traffic(spark) as shuffle_metrics:
        (staged_df,) = publish_models(
            catalog, [MODELS["stg_fact_track_popularity"]]
        ).values()
    assert staged_df.select("table_id").distinct().count() == 20_000
    assert shuffle_metrics["bytes"] < 20 * 20_000


def test_build_is_complete_with_oversized_playlists(catalog, monkeypatch):
    monkeypatch.setattr(genres, "CROWDED_BUCKET_TRACKS", 100)
    assert genres.estimate_playlist_buckets(catalog["dim_tracks"]) is None
    build = build_and_test(catalog["genre_categories"], catalog)
    assert build.models["track_genres_categorized"].count() == NUM_GENRE_ROWS
    assert (
        collect_sorted(build.models["track_summary"], "genre_categories")
        == [(["0", "1"],)] * NUM_TRACKS
    )


def test_bucketed_table_is_fully_replaced(spark, warehouse):
    first_df, second_df = (
        warehouse.publish_in_buckets("audit", "numbers", spark.range(size), "id", 3)
        for size in (5, 2)
    )
    assert (first_df.count(), second_df.count()) == (5, 2)
    assert collect_sorted(warehouse.published("audit", "numbers")) == [(0,), (1,)]


def measure_failing_values(spark, warehouse):
    digests_df = spark.range(20_000).select(
        F.md5(F.col("id").cast("string")).alias("table_id")
    )
    edge_case_df = spark.range(1).select(
        F.explode(F.lit(["ab", "ab", "AB", "é", "é", "é", None]))
    )
    model_df = warehouse.publish(
        "intermediate", "track_genres_joined", digests_df.union(edge_case_df)
    )
    with traffic(spark) as shuffle_metrics:
        failures_df = checks.find_failing_key_values(
            {"track_genres_joined": model_df}, written=True
        )
        failures = set(collect_sorted(failures_df, "key_value", "occurrences"))
    return failures, shuffle_metrics


def test_written_keys_are_shuffled_as_fingerprints(spark, warehouse):
    failures, shuffle_metrics = measure_failing_values(spark, warehouse)
    assert failures == {("ab", 2), ("é", 3), (None, 1)}
    assert shuffle_metrics["bytes"] < 12 * 20_000


def test_fingerprint_collisions_are_not_reported_as_duplicates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(checks, "FINGERPRINT_BITS", 4)
    assert measure_failing_values(spark, warehouse)[0] == {
        ("ab", 2),
        ("é", 3),
        (None, 1),
    }
