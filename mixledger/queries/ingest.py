"""Ingestion queries that archive API responses as documents and flatten them into extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.functions.lists import coalesce_to_empty
from mixledger.jobs.fetch import land_responses
from mixledger.jobs.process import compute_extract_stats, write_extracts
from mixledger.operators.frames import union_by_name
from mixledger.operators.key_filter import bloom_semi_join, bloom_anti_join
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.plans import responses, snapshots
from mixledger.plans.flatten import flatten
from mixledger.queries.workspace import open_workspace
from mixledger.runtime import materialized
from mixledger.schemas import DIM_PLAYLISTS, DIM_TRACKS, RUN_KEY, STORED_TABLES
from mixledger.sources.dataset import Dataset

# Maps common column names to the source column names in each fact table.
FACT_COLUMNS = {
    "fact_track_popularity": {
        "entity_id": "track_id",
        "popularity": "track_popularity",
    },
    "fact_artist_popularity": {
        "entity_id": "artist_id",
        "popularity": "artist_popularity",
        "total_followers": "artist_total_followers",
    },
    "fact_playlist_popularity_and_size": {
        "entity_id": "playlist_id",
        "total_followers": "playlist_total_followers",
        "total_tracks": "playlist_total_tracks",
    },
}


def response_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily successful, rate-limited and failed responses, with the maximum retry delay."""
    return responses.summarize_response_statuses(
        Dataset(spark, data_dir)["api_responses"]
    )


def missing_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist pages that still need to be fetched."""
    return responses.find_missing_pages(Dataset(spark, data_dir)["api_responses"])


def missing_artist_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending artist requests and the artist ids to fetch in each."""
    return responses.find_missing_artist_requests(
        Dataset(spark, data_dir)["api_responses"]
    )


def assemble_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each run's pages into one row, preserving the order of track ids."""
    usable_df = responses.get_latest_usable_responses(
        Dataset(spark, data_dir)["api_responses"]
    )
    return responses.assemble_playlists(usable_df).select(
        *RUN_KEY,
        F.col("name").alias("playlist_name"),
        F.col("tracks.total").alias("total_tracks"),
        "tracks.total_number_of_requests",
        (F.col("missing_pages") == 0).alias("complete"),
        F.array_size("tracks.items").alias("item_count"),
        F.array_compact(snapshots.extract_track_ids()).alias("track_ids"),
    )


def artist_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each playlist's distinct artists into requests of up to 50 ids, in first-seen order."""
    return snapshots.artist_request_batches(Dataset(spark, data_dir)["snapshots"])


def assemble_artist_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each run's artist responses, with its position in the run."""
    return responses.explode_artist_entries(
        responses.get_latest_usable_responses(Dataset(spark, data_dir)["api_responses"])
    )


def land_api_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch stage and report whether each run's documents were landed."""
    data, warehouse = open_workspace(spark, data_dir)
    return land_responses(data["api_responses"], warehouse)


def json_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each day's first runs, overwrite them with any reruns and summarize the archive."""
    data, warehouse = open_workspace(spark, data_dir)
    runs = data["snapshots"]
    archive = warehouse.documents
    first_runs = prepare_for_skew_join(
        runs.groupBy(*RUN_KEY).agg(F.min("ts").alias("ts"))
    )
    run_keys = runs.select(*first_runs.columns)
    rerun_keys = materialized(
        run_keys.join(first_runs, run_keys.columns, "left_anti").distinct()
    )
    archive.land(bloom_anti_join(runs, rerun_keys))
    archive.land(bloom_semi_join(runs, rerun_keys))
    archived_df = archive.read(
        of_playlist=[
            "name",
            "description",
            F.array_size("tracks.items").alias("item_count"),
            coalesce_to_empty(F.array_compact("tracks.items.track.name")).alias(
                "track_names"
            ),
        ],
        of_artists=[F.array_size("artists").alias("artist_count")],
    )
    return archived_df.select(*archived_df.drop("track_names").columns, "track_names")


def flatten_snapshots_to_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the snapshots, run the process stage and return counts for each extract's files."""
    data, warehouse = open_workspace(spark, data_dir)
    warehouse.documents.land(data["snapshots"])
    days = warehouse.documents.playlists.days()
    write_extracts(warehouse, days)
    return compute_extract_stats(warehouse, days)


def _flatten_daily_rows(
    data: Dataset, table: str, *document_fields: Column | str
) -> DataFrame:
    return flatten(
        snapshots.get_latest_daily_runs(data["snapshots"], *document_fields), table
    )


def _round_trip_csv(
    spark: SparkSession, data_dir: str, table: str, *fields: Column | str
) -> DataFrame:
    data, warehouse = open_workspace(spark, data_dir)
    extract = warehouse.extract(table)
    extract.write(_flatten_daily_rows(data, table, *fields))
    return extract.read()


def _select_with_run_columns(
    rows: DataFrame, table: str, position_alias: str
) -> DataFrame:
    return rows.select(
        F.col("run_playlist_id").alias("playlist_id"),
        "ds",
        F.col("list_position").alias(position_alias),
        *STORED_TABLES[table].columns,
    )


def extract_dim_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily playlist extract as CSV and read it back."""
    tracks_total = F.struct("tracks.total").alias("tracks")
    fields = (
        "name",
        "description",
        "owner",
        "followers",
        "external_urls",
        tracks_total,
    )
    rows = _round_trip_csv(spark, data_dir, DIM_PLAYLISTS.name, *fields)
    return rows.select("ds", *DIM_PLAYLISTS.columns)


def extract_dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily track extract as CSV, with additional artists as JSON, and read it back."""
    rows = _round_trip_csv(spark, data_dir, DIM_TRACKS.name, "name", "tracks")
    return rows.select(
        "ds", F.col("list_position").alias("item_position"), *DIM_TRACKS.columns
    )


def extract_dim_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the daily bridge rows from tracks to album artists, with their positions."""
    rows = _flatten_daily_rows(Dataset(spark, data_dir), "dim_track_artists", "tracks")
    return _select_with_run_columns(rows, "dim_track_artists", "item_position")


def extract_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the daily artist rows, with genres as JSON keyed by position."""
    rows = _flatten_daily_rows(Dataset(spark, data_dir), "dim_artists", "artists")
    return _select_with_run_columns(rows, "dim_artists", "artist_position")


def extract_dim_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the daily bridge rows from artists to genres, with their positions."""
    rows = _flatten_daily_rows(Dataset(spark, data_dir), "dim_artist_genres", "artists")
    return _select_with_run_columns(rows, "dim_artist_genres", "artist_position")


def extract_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily playlist, track and artist metrics into one table."""
    items = F.arrays_zip(
        F.arrays_zip("tracks.items.track.id", "tracks.items.track.popularity").alias(
            "track"
        )
    )
    daily_metrics = snapshots.get_latest_daily_runs(
        Dataset(spark, data_dir)["snapshots"],
        "followers",
        F.struct("tracks.total", items.alias("items")).alias("tracks"),
        F.arrays_zip("artists.id", "artists.popularity", "artists.followers").alias(
            "artists"
        ),
    )
    facts = union_by_name(
        flatten(daily_metrics, table).select(
            F.lit(table).alias("table_name"),
            F.col("run_playlist_id").alias("playlist_id"),
            "date",
            "list_position",
            "last_updated_at",
            *[
                F.col(source_name).alias(common_name)
                for common_name, source_name in column_mapping.items()
            ],
        )
        for table, column_mapping in FACT_COLUMNS.items()
    )
    return facts.select(*facts.drop("last_updated_at").columns, "last_updated_at")
