"""Queries that validate extracts and merge them into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.analytics import history
from mixledger.jobs.catch_up import catch_up
from mixledger.jobs.load import load_batch, load_records, set_aside
from mixledger.operators.frames import repartition_small_input
from mixledger.operators.merge import last_per_key
from mixledger.plans.records import (
    build_batch_for_table,
    validate_records,
    get_rejected_records,
    cast_valid_records,
)
from mixledger.queries.workspace import open_workspace
from mixledger.runtime import checkpoint_reliably
from mixledger.schemas import DIM_ARTISTS, DIM_TRACKS, FACT_TABLES, LOAD_ORDER
from mixledger.sources.dataset import Dataset
from mixledger.sources.warehouse import Warehouse


def _get_distinct_valid_records(data: Dataset, table: str) -> DataFrame:
    return cast_valid_records(
        validate_records(data["extract_lines"].distinct(), [table]), table
    )


def conform_track_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw track records, cast to the track dimension's schema."""
    return _get_distinct_valid_records(
        Dataset(spark, data_dir), DIM_TRACKS.name
    ).select(
        "run_playlist_id",
        "ds",
        "ts",
        F.col("list_position").alias("line_no"),
        *DIM_TRACKS.columns,
    )


def rejected_extract_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid records with their rejection reason. If ``strict``, fail if any exist."""
    data, warehouse = open_workspace(spark, data_dir)
    validated_df = validate_records(repartition_small_input(data["extract_lines"]))
    set_aside(get_rejected_records(validated_df), warehouse.quarantine, strict)
    return warehouse.quarantine.read().drop("file_name")


def batch_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's latest record in the pending batch, with the record count per artist."""
    valid_df = _get_distinct_valid_records(Dataset(spark, data_dir), DIM_ARTISTS.name)
    latest_df = last_per_key(
        valid_df, DIM_ARTISTS.key, LOAD_ORDER, F.count("*").alias("records")
    )
    return latest_df.drop(*LOAD_ORDER)


def _upsert(data: Dataset, warehouse: Warehouse, table: str) -> DataFrame:
    merges = load_batch(build_batch_for_table(data["extract_lines"], table), warehouse)
    return merges[table].with_actions()


def upsert_dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending track extracts into the track dimension."""
    return _upsert(*open_workspace(spark, data_dir), "dim_tracks")


def upsert_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending track-artist links, updating positions and retaining links removed upstream."""
    return _upsert(*open_workspace(spark, data_dir), "dim_track_artists")


def upsert_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending artist-genre links, retaining links removed upstream."""
    return _upsert(*open_workspace(spark, data_dir), "dim_artist_genres")


def upsert_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write popularity history by day, then upsert new and late data into only the affected partitions."""
    data, warehouse = open_workspace(spark, data_dir)
    warehouse.table("fact_track_popularity").write(data["fact_track_popularity"])
    return _upsert(data, warehouse, "fact_track_popularity")


def load_extracts_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load stage on all eight tables and return each table's control totals."""
    data, warehouse = open_workspace(spark, data_dir)
    return load_records(data["extract_lines"], warehouse)


def resume_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a catch-up load before the last day is merged into the fact tables, then resume it.

    Returns the artist popularity history, which matches the result of an uninterrupted load.
    """
    data, warehouse = open_workspace(spark, data_dir)
    catch_up(data["extract_lines"], warehouse, max_merges=-len(FACT_TABLES))
    reopened_warehouse = Warehouse(spark, warehouse.root, opening=data)
    catch_up(data["extract_lines"], reopened_warehouse)
    return reopened_warehouse["fact_artist_popularity"]


def sync_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with deletes so that each fetched artist's stored genres match its latest genre list."""
    data, warehouse = open_workspace(spark, data_dir)
    bridge_table = warehouse.table("dim_artist_genres")
    links = checkpoint_reliably(
        history.synced_artist_genres(bridge_table.read(), data["snapshots"])
    )
    bridge_table.write(links.filter(F.col("action") != "deleted"))
    return links.drop("artist_name")


def artist_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of the attributes that the artist dimension overwrites."""
    data, warehouse = open_workspace(spark, data_dir)
    versions = history.build_artist_versions(data["snapshots"])
    return warehouse.publish("history", "artist_versions", versions)


def playlist_track_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bridge table of playlist-track membership history, which the track dimension lacks."""
    data, warehouse = open_workspace(spark, data_dir)
    return warehouse.publish(
        "history", "playlist_tracks", history.build_track_spans(data["snapshots"])
    )
