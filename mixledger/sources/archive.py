"""Date-partitioned JSON archive of raw playlist and artist documents."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from mixledger.runtime import run_concurrently
from mixledger.schemas import ARTISTS_TYPE, PLAYLIST_FIELDS, RUN_KEY, RUN_FIELDS, Table
from mixledger.sources.versioned import FileFormat, VersionedTable

_JSON_OPTIONS = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_LINES = FileFormat(
    "json",
    write_options={**_JSON_OPTIONS, "encoding": "UTF-8", "ignoreNullFields": "false"},
    read_options={**_JSON_OPTIONS, "mode": "FAILFAST"},
)

PLAYLIST_DOCUMENTS = Table(
    "playlist", {**RUN_FIELDS, **PLAYLIST_FIELDS}, RUN_KEY, day_column="ds"
)
ARTIST_DOCUMENTS = Table(
    "artists",
    {**RUN_FIELDS, "artists": ARTISTS_TYPE, "total_number_of_requests": "int"},
    RUN_KEY,
    day_column="ds",
)


class DocumentArchive:
    """Stores one playlist document and one artist document per playlist and day.

    Each document type has its own table, partitioned by day.
    """

    def __init__(self, spark: SparkSession, root: str, compression: str = "none"):
        self._spark = spark
        file_format = JSON_LINES.compressed(compression)
        self.playlists, self.artists = (
            VersionedTable(
                spark, root, table, file_format, order={"ts": RUN_FIELDS["ts"]}
            )
            for table in (PLAYLIST_DOCUMENTS, ARTIST_DOCUMENTS)
        )

    def land(self, snapshots_df: DataFrame) -> None:
        """Upsert snapshots, keeping the latest run per playlist and day. Other keys are unchanged."""
        runs_df = snapshots_df.withColumnRenamed(
            "artist_requests", "total_number_of_requests"
        )
        run_concurrently(
            self._spark,
            {
                doc_table.table.name: partial(doc_table.keep_latest, runs_df)
                for doc_table in (self.playlists, self.artists)
            },
        )

    def read(
        self,
        days: Collection[date] | None = None,
        of_playlist: Sequence[Column | str] = (),
        of_artists: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Join playlist and artist documents into snapshots, reading only partitions for ``days``.

        If given, ``of_playlist`` and ``of_artists`` select the columns of each side before the join.
        """
        join_keys = [*RUN_KEY, "ts"]
        playlists_df, artists_df = (
            (
                doc_table.read(days).select(*join_keys, *columns)
                if columns
                else doc_table.read(days)
            )
            for doc_table, columns in (
                (self.playlists, of_playlist),
                (self.artists, of_artists),
            )
        )
        joined_df = playlists_df.join(artists_df, join_keys, "left")
        return joined_df.withColumnRenamed(
            "total_number_of_requests", "artist_requests"
        )
