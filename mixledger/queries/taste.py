"""Queries for rankings and profiles of playlist contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixledger.analytics import taste
from mixledger.plans.genres import genre_rows
from mixledger.sources.dataset import Dataset


def genre_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's category shares as of each day, excluding removed tracks and genres."""
    data = Dataset(spark, data_dir)
    return taste.compute_shares_from_snapshots(
        data["snapshots"], data["genre_categories"]
    )


def genre_mix_by_year_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's genre mix by the year tracks were added, weighting tracks equally."""
    data = Dataset(spark, data_dir)
    return taste.compute_mix_by_year_added(genre_rows(data), data["dim_tracks"])


def top_tracks_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most popular tracks in each genre category."""
    data = Dataset(spark, data_dir)
    return taste.get_top_tracks(genre_rows(data), data["dim_tracks"])


def top_artists_per_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most credited artists in each playlist."""
    data = Dataset(spark, data_dir)
    return taste.get_top_artists(
        data["dim_tracks"], data["dim_track_artists"], data["dim_artists"]
    )


def playlist_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, genre diversity and track popularity metrics for each playlist."""
    data = Dataset(spark, data_dir)
    return taste.build_playlist_profiles(
        data["dim_tracks"],
        data["dim_track_artists"],
        data["dim_artist_genres"],
        data["genre_categories"],
    )


def owner_category_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate playlists by owner and genre category, with subtotals for each and a grand total."""
    data = Dataset(spark, data_dir)
    return taste.compute_owner_subtotals(genre_rows(data), data["dim_playlists"])
