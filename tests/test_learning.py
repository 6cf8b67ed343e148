"""Test that models are evaluated on held-out data without data leakage."""

import hashlib
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixledger.learning.clusters import taste_clusters
from mixledger.learning.forecast import backtest
from mixledger.learning.genres import suggest_categories
from mixledger.operators.frames import create_literal_df
from mixledger.sources.dataset import Dataset
from tests.builders import collect_sorted
from tests.comparison import run_duckdb


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def fetch_pairs(data_dir, sql):
    return zip(
        *(column.to_pylist() for column in run_duckdb(data_dir, sql).columns),
        strict=True,
    )


def genres_by_artist(data_dir):
    sql = "SELECT artist_id, list(artist_genre) FROM dim_artist_genres GROUP BY ALL"
    return {artist: set(genres) for artist, genres in fetch_pairs(data_dir, sql)}


def test_suggestions_do_not_depend_on_held_out_labels(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    baseline_df = suggest_categories(
        dataset["dim_artist_genres"], dataset["genre_categories"]
    )
    assert dict(collect_sorted(baseline_df, "genre", "held_out")) == {
        row.genre: row.known_category is not None and md5(row.genre)[0] in "0123"
        for row in baseline_df.collect()
    }
    perturbed_category = F.when(F.md5("track_genre") < "4", "elsewhere").otherwise(
        F.col("genre_category")
    )
    lookup_df = dataset["genre_categories"].withColumn(
        "genre_category", perturbed_category
    )
    columns = ("genre", "suggested_category", "confidence")
    perturbed_df = suggest_categories(dataset["dim_artist_genres"], lookup_df)
    assert collect_sorted(perturbed_df, *columns) == collect_sorted(
        baseline_df, *columns
    )


def test_empty_training_set_yields_no_suggestions(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    suggestions_df = suggest_categories(
        dataset["dim_artist_genres"], dataset["genre_categories"].limit(0)
    )
    assert set(collect_sorted(suggestions_df.drop("genre"))) == {
        (None, False, None, None)
    }


def test_clustering_uses_all_categories_at_high_cardinality(spark):
    # All playlists share 1,100 categories; only three rare, heavily weighted ones distinguish them.
    rows = [
        (f"list{i}", genre)
        for i in range(12)
        for genre in [*map(str, range(1_100)), *[f"taste{i % 3}"] * 300]
    ]
    playlist_genres_df = create_literal_df(
        spark, rows, "playlist_id string, track_genre string"
    )
    lookup_df = playlist_genres_df.distinct().withColumn(
        "genre_category", F.col("track_genre")
    )
    assignments = taste_clusters(
        playlist_genres_df.withColumn("playlist_name", F.lit("")), lookup_df
    ).collect()
    assert sorted(Counter(row.cluster_id for row in assignments).values()) == [4, 4, 4]
    assert max(row.distance for row in assignments) < 1e-9


def test_forecasts_stay_in_range_and_do_not_depend_on_test_week(spark, awkward_dir):
    facts_df = Dataset(spark, awkward_dir)["fact_track_popularity"]
    observed = {
        (row.track_id, row.date): row.track_popularity for row in facts_df.collect()
    }
    cutoff = max(day for _, day in observed) - timedelta(7)
    last_observed = {
        t: v
        for (t, day), v in sorted(observed.items())
        if day <= cutoff and v is not None
    }
    test_week = [cutoff + timedelta(horizon) for horizon in range(1, 8)]
    baseline_rows = collect_sorted(backtest(facts_df))
    assert [row[:4] for row in baseline_rows] == sorted(
        (
            (track, day, last_observed[track], observed.get((track, day)))
            for track in last_observed
            for day in test_week
        ),
        key=repr,
    )
    assert all(0 <= row[4] <= 100 for row in baseline_rows)

    perturbed_popularity = F.when(F.col("date") > cutoff, 1).otherwise(
        F.col("track_popularity")
    )
    perturbed_rows = collect_sorted(
        backtest(facts_df.withColumn("track_popularity", perturbed_popularity))
    )
    assert [row[4] for row in perturbed_rows] == [row[4] for row in baseline_rows]
