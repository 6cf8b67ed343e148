"""Time series queries for tracks, artists, genres and playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixledger.analytics import history, trends
from mixledger.sources.dataset import Dataset


def track_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily track popularity with its change, seven-day average and running maximum."""
    return trends.compute_popularity_trend(
        Dataset(spark, data_dir)["fact_track_popularity"]
    )


def weekly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty gains and drops in track popularity for each week."""
    data = Dataset(spark, data_dir)
    return trends.find_weekly_movers(data["fact_track_popularity"], data["dim_tracks"])


def artist_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week followers and popularity for each artist."""
    return trends.compute_follower_growth(
        Dataset(spark, data_dir)["fact_artist_popularity"]
    )


def playlist_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of playlist size and followers, with day-over-day changes."""
    facts_df = Dataset(spark, data_dir)["fact_playlist_popularity_and_size"]
    return trends.build_daily_playlist_series(facts_df)


def genre_popularity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily popularity and audience size per genre, aggregated from its artists."""
    data = Dataset(spark, data_dir)
    return trends.compute_genre_popularity(
        data["fact_artist_popularity"], data["dim_artist_genres"]
    )


def popularity_since_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's popularity when it was added to its playlist and the change since."""
    data = Dataset(spark, data_dir)
    return trends.popularity_since_added(
        data["dim_tracks"], data["fact_track_popularity"]
    )


def playlist_track_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of tracks added to and removed from each playlist."""
    return history.detect_track_changes(Dataset(spark, data_dir)["snapshots"])
