"""Queries for the three reports and their upstream models."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.jobs.transform import publish_models
from mixledger.operators.frames import union_by_name
from mixledger.operators.ranking import with_descending_rank
from mixledger.plans.genres import compute_category_shares, build_track_genres
from mixledger.plans.models import (
    ARTIST_REPORT,
    GENRE_REPORT,
    MODELS,
    STAGING,
    TRACK_REPORT,
    build_model_plan,
)
from mixledger.queries.workspace import open_workspace
from mixledger.runtime import checkpoint_reliably
from mixledger.schemas import STORED_TABLES
from mixledger.sources.dataset import Dataset


def _with_deduplicated_lookup(data: Dataset) -> Mapping[str, DataFrame]:
    """Return the tables with the genre lookup deduplicated.

    Duplicate lookup rows fan out the genre join but do not affect set aggregations.
    """
    return ChainMap({"genre_categories": data["genre_categories"].distinct()}, data)


def playlist_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre categories per playlist name, with counts and shares across all playlists."""
    return GENRE_REPORT.publish(
        build_model_plan(GENRE_REPORT.model, Dataset(spark, data_dir))
    )


def tracks_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's categories, genres and rank, and publish a view sorted by rank."""
    data = Dataset(spark, data_dir)
    summary_df = build_model_plan(TRACK_REPORT.model, _with_deduplicated_lookup(data))
    TRACK_REPORT.publish(summary_df)
    ranked_df = with_descending_rank(
        summary_df,
        "track_popularity",
        "popularity_rank",
        ["track_id"],
        data["dim_tracks"],
    )
    return ranked_df.select(
        "track_id", *[name for name in ranked_df.columns if name != "track_id"]
    )


def artists_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories, genres and rank per playlist artist, and publish a view sorted by rank."""
    summary_df = checkpoint_reliably(
        build_model_plan(
            ARTIST_REPORT.model, _with_deduplicated_lookup(Dataset(spark, data_dir))
        )
    )
    ARTIST_REPORT.publish(summary_df)
    return with_descending_rank(
        summary_df, "artist_popularity", "popularity_rank", ["playlist_id", "artist_id"]
    )


def genre_share_per_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category shares per playlist ID, so playlists with the same name stay separate."""
    data = Dataset(spark, data_dir)
    shares_df = compute_category_shares(
        build_track_genres(data), data["genre_categories"]
    )
    return shares_df.join(data["dim_playlists"], "playlist_id", "left").select(
        "playlist_id",
        "genre_category",
        "playlist_name",
        "genre_category_count",
        "total_genres_count",
        "genre_category_pct",
        "genre_category_sub_genres",
    )


def stage_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight staging tables and return each staged row's natural and surrogate keys."""
    _, warehouse = open_workspace(spark, data_dir)
    staging_models = [model for model in MODELS.values() if model.layer == STAGING]
    published = publish_models(warehouse, staging_models)

    def with_key_columns(model_name: str, table_name: str) -> DataFrame:
        natural_key = enumerate(STORED_TABLES[table_name].key, start=1)
        return published[model_name].withColumns(
            {"model": F.lit(model_name)}
            | {
                f"key_{index}": F.col(name).cast("string")
                for index, name in natural_key
            }
        )

    return union_by_name(
        with_key_columns(model.name, *model.inputs) for model in staging_models
    ).select("model", "key_1", "key_2", "table_id", "last_updated_at")


def track_genres_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks joined to their artists' genres, before the category lookup."""
    return build_model_plan("track_genres_joined", Dataset(spark, data_dir))


def track_genres_categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track genres mapped to per-playlist categories, the base model for all reports."""
    return build_model_plan("track_genres_categorized", Dataset(spark, data_dir))


def playlist_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre counts per playlist, with the category total and the grand total."""
    return build_model_plan("playlist_genre_counts", Dataset(spark, data_dir))


def playlist_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres, category and grand totals and a surrogate key per playlist name and category."""
    return build_model_plan("playlist_category_rollup", Dataset(spark, data_dir))


def track_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories and genres for each track."""
    return build_model_plan(
        "track_genre_sets", _with_deduplicated_lookup(Dataset(spark, data_dir))
    )


def artist_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories and genres for each playlist artist."""
    return build_model_plan(
        "artist_genre_sets", _with_deduplicated_lookup(Dataset(spark, data_dir))
    )
