"""Archive stale rows and restore reactivated ones while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import union_by_name
from mixledger.operators.key_filter import bloom_semi_join
from mixledger.runtime import (
    materialize_all,
    materialized,
    passing_steps,
    run_concurrently,
)
from mixledger.schemas import STORED_TABLES
from mixledger.sources.warehouse import Warehouse

# Child tables whose rows move with each dimension's rows. They share its key column name.
DEPENDENT_TABLES = {
    "dim_tracks": ("dim_track_artists", "fact_track_popularity"),
    "dim_playlists": ("fact_playlist_popularity_and_size",),
    "dim_artists": ("dim_artist_genres", "fact_artist_popularity"),
}


def archive_stale(warehouse: Warehouse, days: int = 180) -> None:
    """Archive tracks, playlists and artists last updated over ``days`` before the latest update.

    The latest update is taken across all three dimensions. A playlist or artist is retained while
    an active track or credit references it. Rows are archived before they are deleted, and
    dimensions are processed last, so an interrupted run is safe to retry.
    """

    def archive_rows(name: str, ids: DataFrame) -> None:
        active_table = warehouse.table(name)
        warehouse.archived(name).upsert(bloom_semi_join(active_table.read(), ids))
        active_table.remove(ids)

    with passing_steps(warehouse.spark):
        _move_with_dependents(
            warehouse, _find_ids_to_archive(warehouse, days), archive_rows
        )


def restore_reactivated(warehouse: Warehouse) -> None:
    """Restore entities reloaded or referenced since archival, along with their dependent rows.

    Restoring a track cascades to its archived credits and their artists. On a key conflict, the
    reloaded row is kept and the archived row is dropped. Rows are written before they are deleted
    from the archive, so an interrupted run is safe to retry.
    """

    def restore_rows(name: str, ids: DataFrame) -> None:
        active_table = warehouse.table(name)
        archive_table = warehouse.archived(name)
        archived_df = materialized(bloom_semi_join(archive_table.read(), ids))
        if not archived_df.isEmpty():
            key = list(active_table.table.key)
            reloaded_keys = bloom_semi_join(
                active_table.read().select(*key), archived_df.select(*key)
            )
            active_table.upsert(
                materialized(archived_df.join(reloaded_keys, key, "left_anti"))
            )
            archive_table.remove(ids)

    with passing_steps(warehouse.spark):
        _move_with_dependents(warehouse, _find_ids_to_restore(warehouse), restore_rows)


def count_archived_rows(warehouse: Warehouse) -> DataFrame:
    """Count archived rows per table and playlist, track or artist."""
    ids = union_by_name(
        warehouse.archived(name)
        .read()
        .select(
            F.lit(name).alias("table_name"), F.col(table.columns[0]).alias("entity_id")
        )
        for name, table in STORED_TABLES.items()
    )
    return ids.groupBy(*ids.columns).agg(F.count("*").alias("rows_archived"))


def _move_with_dependents(
    warehouse: Warehouse,
    ids_by_dim: Mapping[str, DataFrame],
    move_rows: Callable[[str, DataFrame], None],
) -> None:
    """Move the rows matching ``ids_by_dim``, first in dependent tables and then in dimensions."""
    ids_by_dependent = {
        name: ids_by_dim[dim]
        for dim, names in DEPENDENT_TABLES.items()
        for name in names
    }
    for ids_by_table in (ids_by_dependent, ids_by_dim):
        run_concurrently(
            warehouse.spark,
            {n: partial(move_rows, n, ids) for n, ids in ids_by_table.items()},
        )


def _find_ids_to_archive(
    tables: Mapping[str, DataFrame], days: int
) -> dict[str, DataFrame]:
    """Return the ids to archive for each dimension."""
    timestamps = union_by_name(
        tables[name].select("last_updated_at") for name in DEPENDENT_TABLES
    )
    latest_update = timestamps.agg(F.max("last_updated_at")).scalar()
    is_stale = latest_update - F.col("last_updated_at") > F.make_dt_interval(
        F.lit(days)
    )

    def get_stale_ids(name: str) -> DataFrame:
        return tables[name].filter(is_stale).select(*STORED_TABLES[name].key)

    track_ids = materialized(get_stale_ids("dim_tracks"))
    active_tracks, active_credits = (
        tables[name].join(track_ids, "track_id", "left_anti")
        for name in ("dim_tracks", "dim_track_artists")
    )
    referenced_playlists = active_tracks.select("playlist_id").distinct()
    referenced_artists = union_by_name(
        df.select("track_artist_id") for df in (active_tracks, active_credits)
    ).distinct()
    playlist_ids, artist_ids = materialize_all(
        get_stale_ids("dim_playlists").join(
            referenced_playlists, "playlist_id", "left_anti"
        ),
        get_stale_ids("dim_artists").join(
            referenced_artists.toDF("artist_id"), "artist_id", "left_anti"
        ),
    )
    return {
        "dim_tracks": track_ids,
        "dim_playlists": playlist_ids,
        "dim_artists": artist_ids,
    }


def _find_ids_to_restore(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the archived ids that have been reloaded or referenced, for each dimension."""

    def get_reactivated_ids(name: str, *references: DataFrame) -> DataFrame:
        (key,) = STORED_TABLES[name].key
        active_ids = union_by_name(
            ids.toDF(key) for ids in (warehouse[name].select(key), *references)
        )
        return (
            warehouse.archived(name)
            .read()
            .select(key)
            .join(active_ids.distinct(), key, "left_semi")
        )

    track_ids = materialized(get_reactivated_ids("dim_tracks"))
    archived_credits = bloom_semi_join(
        warehouse.archived("dim_track_artists").read(), track_ids
    )
    artist_ref_dfs = (
        warehouse["dim_tracks"],
        warehouse["dim_track_artists"],
        archived_credits,
    )
    playlist_ids, artist_ids = materialize_all(
        get_reactivated_ids(
            "dim_playlists", warehouse["dim_tracks"].select("playlist_id")
        ),
        get_reactivated_ids(
            "dim_artists", *(df.select("track_artist_id") for df in artist_ref_dfs)
        ),
    )
    return {
        "dim_tracks": track_ids,
        "dim_playlists": playlist_ids,
        "dim_artists": artist_ids,
    }
