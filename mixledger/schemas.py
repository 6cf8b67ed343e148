"""Explicit schemas for all input and stored tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types, key and date partition column."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    day_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    def extended(self, types: Mapping[str, str]) -> Table:
        """Return a copy of this table definition with the given columns appended."""
        return replace(self, types={**self.types, **types})


# Schemas for the subset of the music API's JSON that is read. Other fields are ignored.
URLS_TYPE = "struct<web: string>"
FOLLOWERS_TYPE = "struct<total: int>"
ALBUM_TYPE = (
    "struct<id: string, name: string, artists: array<struct<id: string, name: string>>>"
)
TRACK_TYPE = f"struct<id: string, name: string, popularity: int, external_urls: {URLS_TYPE}, album: {ALBUM_TYPE}>"
ITEMS_TYPE = f"array<struct<added_at: string, track: {TRACK_TYPE}>>"
ARTISTS_TYPE = (
    "array<struct<id: string, name: string, popularity: int, genres: array<string>, "
    f"followers: {FOLLOWERS_TYPE}, external_urls: {URLS_TYPE}>>"
)
PLAYLIST_FIELDS = {
    "name": "string",
    "description": "string",
    "owner": "struct<id: string>",
    "followers": FOLLOWERS_TYPE,
    "external_urls": URLS_TYPE,
    "tracks": (
        "struct<total: int, limit: int, offset: int, next: string, "
        f"total_number_of_requests: int, items: {ITEMS_TYPE}>"
    ),
}

# A run fetches one playlist on a given date (``ds``) and timestamp (``ts``), in several requests.
RUN_KEY = ("playlist_id", "ds")
REQUEST_KEY = (*RUN_KEY, "kind", "seq")
RUN_FIELDS = {"playlist_id": "string", "ds": "date", "ts": "timestamp_ntz"}

# Columns that order rows within a load. For duplicate keys, the last row in this order is kept.
LOAD_ORDER_FIELDS = {
    "ds": "date",
    "ts": "timestamp_ntz",
    "run_playlist_id": "string",
    "list_position": "int",
    "sublist_position": "int",
}
LOAD_ORDER = tuple(LOAD_ORDER_FIELDS)

API_RESPONSES = Table(
    "api_responses",
    {
        "playlist_id": "string",
        "ds": "date",
        "kind": "string",
        "seq": "int",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "retry_after": "int",
        "body": "string",
    },
    key=(*REQUEST_KEY, "fetched_at"),
)

SNAPSHOTS = Table(
    "snapshots",
    {
        **RUN_FIELDS,
        **PLAYLIST_FIELDS,
        "artists": ARTISTS_TYPE,
        "artist_requests": "int",
    },
    key=(*RUN_KEY, "ts"),
)

EXTRACT_LINES = Table(
    "extract_lines",
    {"table_name": "string", **RUN_FIELDS, "line_no": "int", "line": "string"},
    key=("table_name", *RUN_KEY, "ts", "line_no"),
)

GENRE_CATEGORIES = Table(
    "genre_categories",
    {"playlist_id": "string", "track_genre": "string", "genre_category": "string"},
)

DIM_PLAYLISTS = Table(
    "dim_playlists",
    {
        "playlist_id": "string",
        "playlist_name": "string",
        "playlist_description": "string",
        "playlist_owner_id": "string",
        "playlist_total_tracks": "int",
        "playlist_total_followers": "int",
        "playlist_external_url": "string",
        "last_updated_at": "timestamp_ntz",
    },
    key=("playlist_id",),
)

DIM_TRACKS = Table(
    "dim_tracks",
    {
        "track_id": "string",
        "track_name": "string",
        "track_album_id": "string",
        "track_album_name": "string",
        "track_artist_id": "string",
        "track_artist_name": "string",
        "track_additional_artists": "string",
        "playlist_id": "string",
        "playlist_name": "string",
        "track_added_to_playlist_at": "timestamp",
        "track_popularity": "int",
        "track_external_url": "string",
        "last_updated_at": "timestamp_ntz",
    },
    key=("track_id",),
)

DIM_TRACK_ARTISTS = Table(
    "dim_track_artists",
    {
        "track_id": "string",
        "track_name": "string",
        "track_artist_id": "string",
        "track_artist_name": "string",
        "track_artist_order": "int",
        "last_updated_at": "timestamp_ntz",
    },
    key=("track_id", "track_artist_id"),
)

DIM_ARTISTS = Table(
    "dim_artists",
    {
        "artist_id": "string",
        "artist_name": "string",
        "artist_genres": "string",
        "artist_popularity": "int",
        "artist_total_followers": "int",
        "artist_external_url": "string",
        "last_updated_at": "timestamp_ntz",
    },
    key=("artist_id",),
)

DIM_ARTIST_GENRES = Table(
    "dim_artist_genres",
    {
        "artist_id": "string",
        "artist_name": "string",
        "artist_genre": "string",
        "artist_genre_order": "int",
        "last_updated_at": "timestamp_ntz",
    },
    key=("artist_id", "artist_genre"),
)

FACT_PLAYLIST_POPULARITY_AND_SIZE = Table(
    "fact_playlist_popularity_and_size",
    {
        "playlist_id": "string",
        "date": "date",
        "playlist_total_tracks": "int",
        "playlist_total_followers": "int",
        "last_updated_at": "timestamp_ntz",
    },
    key=("playlist_id", "date"),
    day_column="date",
)

FACT_TRACK_POPULARITY = Table(
    "fact_track_popularity",
    {
        "track_id": "string",
        "date": "date",
        "track_popularity": "int",
        "last_updated_at": "timestamp_ntz",
    },
    key=("track_id", "date"),
    day_column="date",
)

FACT_ARTIST_POPULARITY = Table(
    "fact_artist_popularity",
    {
        "artist_id": "string",
        "date": "date",
        "artist_popularity": "int",
        "artist_total_followers": "int",
        "last_updated_at": "timestamp_ntz",
    },
    key=("artist_id", "date"),
    day_column="date",
)

STORED_TABLES = {
    table.name: table
    for table in (
        DIM_PLAYLISTS,
        DIM_TRACKS,
        DIM_TRACK_ARTISTS,
        DIM_ARTISTS,
        DIM_ARTIST_GENRES,
        FACT_PLAYLIST_POPULARITY_AND_SIZE,
        FACT_TRACK_POPULARITY,
        FACT_ARTIST_POPULARITY,
    )
}
FACT_TABLES = {name: table for name, table in STORED_TABLES.items() if table.day_column}
INPUT_TABLES = {
    table.name: table
    for table in (API_RESPONSES, SNAPSHOTS, EXTRACT_LINES, GENRE_CATEGORIES)
}
ALL_TABLES = {**INPUT_TABLES, **STORED_TABLES}
