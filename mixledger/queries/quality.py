"""Data quality checks and audits that identify records to repair."""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mixledger.analytics import audits
from mixledger.analytics.profile import profile_columns
from mixledger.plans import checks
from mixledger.plans.genres import build_track_genres
from mixledger.plans.models import MODELS, build_model_plan
from mixledger.runtime import materialized, run_concurrently
from mixledger.schemas import STORED_TABLES
from mixledger.sources.dataset import Dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 42 checks on the stored tables and their models, without publishing the models."""
    data = Dataset(spark, data_dir)
    joined_df = materialized(build_model_plan("track_genres_joined", data))
    tables = ChainMap({"track_genres_joined": joined_df}, data)
    tables |= run_concurrently(
        spark,
        {
            name: partial(materialized, build_model_plan(name, tables))
            for name in ("track_genres_categorized", "playlist_genre_counts")
        },
    )
    for name in MODELS:
        tables[name] = build_model_plan(name, tables)
    return checks.run_checks(data, {name: tables[name] for name in MODELS})


def failing_check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in the three models where these errors first appear."""
    data = Dataset(spark, data_dir)
    model_names = (
        "track_genres_categorized",
        "playlist_genre_counts",
        "artist_genre_sets",
    )
    return checks.find_failing_key_values(
        {name: build_model_plan(name, data) for name in model_names}
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row."""
    return audits.find_orphan_ids(Dataset(spark, data_dir))


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys and count the extra report rows each causes through join fan-out."""
    data = Dataset(spark, data_dir)
    return audits.lookup_conflicts(build_track_genres(data), data["genre_categories"])


def uncategorized_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uncategorized genres for the lookup maintainer, with the category most used by others."""
    data = Dataset(spark, data_dir)
    return audits.find_uncategorized_genres(
        build_track_genres(data), data["genre_categories"]
    )


def stale_bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale or missing bridge rows by comparing them with the dimensions' JSON columns."""
    return audits.find_bridge_mismatches(Dataset(spark, data_dir))


def fact_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing dates in each playlist's, track's and artist's history."""
    return audits.find_date_gaps(Dataset(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each snapshot has all its items and an entry for every credited artist."""
    return audits.snapshot_completeness(Dataset(spark, data_dir)["snapshots"])


def duplicate_track_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-releases, where the same artist and title appear under multiple track ids."""
    return audits.find_rereleases(Dataset(spark, data_dir)["dim_tracks"])


def profile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored column: null count, distinct count, minimum, maximum and mode."""
    data = Dataset(spark, data_dir)
    return profile_columns({name: data[name] for name in STORED_TABLES})
