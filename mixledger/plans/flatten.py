"""Flatten nested playlist and artist documents into rows for the eight stored tables.

Nothing is filtered or deduplicated here: null and duplicate entries also produce rows. Every row
includes the ``LOAD_ORDER`` columns, which are used later to deduplicate rows with the same key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.functions.cells import parse_cell
from mixledger.functions.documents import to_position_keyed_json
from mixledger.schemas import LOAD_ORDER, STORED_TABLES

# Columns that identify where ``explode_list_entries`` observed an entry, in sort key order.
OBSERVATION_FIELDS = {
    "ds": "date",
    "ts": "timestamp_ntz",
    "playlist_id": "string",
    "list_position": "int",
}
OBSERVATION_ORDER = tuple(OBSERVATION_FIELDS)


def explode_list_entries(
    documents: DataFrame, path: str, *extra_columns: Column, **fields: str
) -> DataFrame:
    """Explode the array at ``path``, keeping the run columns and adding a 1-based ``list_position``.

    ``fields`` maps output column names to paths within an entry. They are zipped before the array
    is exploded, which lets the Parquet scan prune all other nested fields.
    """
    zipped = F.arrays_zip(
        *[F.col(f"{path}.{field}").alias(name) for name, field in fields.items()]
    )
    exploded = documents.select(
        "playlist_id", "ds", "ts", *extra_columns, F.posexplode(zipped)
    )
    return exploded.select(
        *exploded.columns[:-2], (F.col("pos") + 1).alias("list_position"), "col.*"
    )


def _flatten_playlist_metrics(documents: DataFrame, **extra_fields: str) -> DataFrame:
    return documents.select(
        "playlist_id",
        "ds",
        "ts",
        F.lit(1).alias("list_position"),
        F.col("tracks.total").alias("playlist_total_tracks"),
        F.col("followers.total").alias("playlist_total_followers"),
        *[F.col(field).alias(name) for name, field in extra_fields.items()],
    )


def _flatten_playlists(documents: DataFrame) -> DataFrame:
    return _flatten_playlist_metrics(
        documents,
        playlist_name="name",
        playlist_description="description",
        playlist_owner_id="owner.id",
        playlist_external_url="external_urls.web",
    )


def _flatten_tracks(documents: DataFrame) -> DataFrame:
    items = explode_list_entries(
        documents,
        "tracks.items",
        F.col("name").alias("playlist_name"),
        added_at="added_at",
        track_id="track.id",
        track_name="track.name",
        track_album_id="track.album.id",
        track_album_name="track.album.name",
        credits="track.album.artists",
        track_popularity="track.popularity",
        track_external_url="track.external_urls.web",
    )
    credits = F.transform(
        "credits",
        lambda credit: F.struct(
            credit["id"].alias("track_artist_id"),
            credit["name"].alias("track_artist_name"),
        ),
    )
    return items.withColumns(
        {
            "track_artist_id": F.get("credits", 0)["id"],
            "track_artist_name": F.get("credits", 0)["name"],
            "track_additional_artists": to_position_keyed_json(credits, first=2),
            "track_added_to_playlist_at": parse_cell(F.col("added_at"), "timestamp"),
        }
    )


def _flatten_track_artists(documents: DataFrame) -> DataFrame:
    items = explode_list_entries(
        documents,
        "tracks.items",
        track_id="track.id",
        track_name="track.name",
        credits="track.album.artists",
    )
    return items.select(
        "*", F.posexplode("credits").alias("index", "credit")
    ).withColumns(
        {
            "track_artist_id": F.col("credit.id"),
            "track_artist_name": F.col("credit.name"),
            "track_artist_order": F.col("index") + 1,
            "sublist_position": F.col("index") + 1,
        }
    )


def _flatten_track_metrics(documents: DataFrame) -> DataFrame:
    return explode_list_entries(
        documents,
        "tracks.items",
        track_id="track.id",
        track_popularity="track.popularity",
    )


def _flatten_artist_metrics(documents: DataFrame, **extra_fields: str) -> DataFrame:
    return explode_list_entries(
        documents,
        "artists",
        artist_id="id",
        artist_popularity="popularity",
        artist_total_followers="followers.total",
        **extra_fields,
    )


def _flatten_artists(documents: DataFrame) -> DataFrame:
    entries = _flatten_artist_metrics(
        documents,
        artist_name="name",
        genres="genres",
        artist_external_url="external_urls.web",
    )
    return entries.withColumn("artist_genres", to_position_keyed_json(F.col("genres")))


def _flatten_artist_genres(documents: DataFrame) -> DataFrame:
    entries = explode_list_entries(
        documents, "artists", artist_id="id", artist_name="name", genres="genres"
    )
    return entries.select(
        "*", F.posexplode("genres").alias("index", "artist_genre")
    ).withColumns(
        {
            "artist_genre_order": F.col("index") + 1,
            "sublist_position": F.col("index") + 1,
        }
    )


Flattener = Callable[[DataFrame], DataFrame]

PLAYLIST_FLATTENERS: dict[str, Flattener] = {
    "dim_playlists": _flatten_playlists,
    "dim_tracks": _flatten_tracks,
    "dim_track_artists": _flatten_track_artists,
    "fact_playlist_popularity_and_size": _flatten_playlist_metrics,
    "fact_track_popularity": _flatten_track_metrics,
}
ARTIST_FLATTENERS: dict[str, Flattener] = {
    "dim_artists": _flatten_artists,
    "dim_artist_genres": _flatten_artist_genres,
    "fact_artist_popularity": _flatten_artist_metrics,
}


def flatten(documents: DataFrame, table_name: str) -> DataFrame:
    """Flatten documents or snapshots into a stored table's columns, followed by ``LOAD_ORDER``."""
    df = (PLAYLIST_FLATTENERS | ARTIST_FLATTENERS)[table_name](documents)
    metadata_columns = {
        "date": F.col("ds"),
        "last_updated_at": F.col("ts"),
        "run_playlist_id": F.col("playlist_id"),
        "sublist_position": F.lit(1),
    }
    output_columns = [*STORED_TABLES[table_name].columns, *LOAD_ORDER]
    return df.select(
        *[
            c if c in df.columns else metadata_columns[c].alias(c)
            for c in output_columns
        ]
    )
