"""Approximate queries based on data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixledger.analytics import estimates
from mixledger.plans.genres import build_track_genres
from mixledger.queries.workspace import open_workspace
from mixledger.sources.dataset import Dataset
from mixledger.sources.versioned import VersionedTable


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tracks, artists and playlists per genre."""
    return estimates.estimate_genre_reach(build_track_genres(Dataset(spark, data_dir)))


def approx_rolling_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and all-time distinct tracks."""
    data, warehouse = open_workspace(spark, data_dir)
    sketch_table = VersionedTable(spark, warehouse.root, estimates.DAILY_TRACK_SKETCHES)
    sketch_table.write(
        estimates.build_daily_track_sketches(
            data["snapshots"], data["fact_track_popularity"]
        )
    )
    return estimates.estimate_rolling_distinct_tracks(sketch_table.read())


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of artist follower counts per genre."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_follower_quantiles(
        data["dim_artists"], data["dim_artist_genres"]
    )


def approx_most_playlisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks and artists that account for at least 0.1% of all playlist entries."""
    return estimates.find_most_playlisted(Dataset(spark, data_dir)["snapshots"])
