"""Incremental updates to the per-playlist category counts, recounting only changed tracks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.jobs.load import MergeResult
from mixledger.operators.frames import union_by_name
from mixledger.operators.key_filter import bloom_semi_join
from mixledger.plans.genres import with_counted_categories, with_genres
from mixledger.runtime import materialized
from mixledger.schemas import Table
from mixledger.sources.versioned import VersionedTable

CATEGORY_COUNTS = Table(
    "playlist_category_counts",
    {"playlist_id": "string", "genre_category": "string", "genre_rows": "bigint"},
    key=("playlist_id", "genre_category"),
)

# Stored table columns that the counts depend on.
COUNTED_COLUMNS = {
    "dim_tracks": ["track_id", "playlist_id"],
    "dim_track_artists": ["track_id", "track_artist_id"],
    "dim_artist_genres": ["artist_id", "artist_genre"],
}


def _build_weighted_genre_rows(
    tables: Mapping[str, DataFrame], weight: int
) -> DataFrame:
    tracks, track_artists, genres = (
        tables[name].select(cols) for name, cols in COUNTED_COLUMNS.items()
    )
    genre_rows = with_genres(
        tracks.join(track_artists, "track_id", "left"), genres, "track_artist_id"
    )
    return genre_rows.select(
        "playlist_id", "track_genre", F.lit(weight).alias("weight")
    )


def _sum_by_category(weighted_df: DataFrame, lookup: DataFrame) -> DataFrame:
    by_genre = weighted_df.groupBy("playlist_id", "track_genre").agg(
        F.sum("weight").alias("weight")
    )
    total = F.sum(F.col("weight") * F.col("copies")).alias("genre_rows")
    return (
        with_counted_categories(by_genre, lookup)
        .groupBy(*CATEGORY_COUNTS.key)
        .agg(total)
    )


def _find_affected_tracks(merges: Mapping[str, MergeResult]) -> DataFrame:
    """Find tracks that are new, changed playlist, or have a new artist or artist genre."""

    def find_new_rows(name: str, columns: list[str]) -> DataFrame:
        upserted_df = merges[name].winners.select(columns)
        return upserted_df.join(
            bloom_semi_join(merges[name].before, upserted_df), columns, "left_anti"
        )

    changed_tracks, new_links, new_genres = (
        find_new_rows(name, columns) for name, columns in COUNTED_COLUMNS.items()
    )
    artists = new_genres.select(F.col("artist_id").alias("track_artist_id"))
    artist_tracks = bloom_semi_join(
        merges["dim_track_artists"].before, materialized(artists)
    )
    return union_by_name(
        df.select("track_id") for df in (changed_tracks, new_links, artist_tracks)
    ).distinct()


class CategoryCounts:
    """Persisted counts of genre rows per playlist and category."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, CATEGORY_COUNTS)

    def rebuild(self, tables: Mapping[str, DataFrame], lookup: DataFrame) -> None:
        """Recompute all counts. Required on the first run and whenever the lookup changes."""
        self.table.write(
            _sum_by_category(_build_weighted_genre_rows(tables, 1), lookup)
        )

    def apply(self, merges: Mapping[str, MergeResult], lookup: DataFrame) -> DataFrame:
        """Update the counts after a load and return the (playlist, category) pairs that changed.

        The stored counts must reflect the tables before the load. Each affected track's old genre
        rows are subtracted and its new ones added.
        """
        affected_tracks = materialized(_find_affected_tracks(merges))

        def build_deltas(tables: dict[str, DataFrame], weight: int) -> DataFrame:
            for name in ("dim_tracks", "dim_track_artists"):
                tables[name] = bloom_semi_join(tables[name], affected_tracks)
            return _build_weighted_genre_rows(tables, weight)

        old_rows = build_deltas(
            {name: merges[name].before for name in COUNTED_COLUMNS}, -1
        )
        new_rows = build_deltas(
            {name: merges[name].after for name in COUNTED_COLUMNS}, 1
        )
        stored_counts = self.table.read().withColumn("stored", F.col("genre_rows"))
        counts = materialized(
            union_by_name(
                [
                    stored_counts,
                    _sum_by_category(old_rows.unionByName(new_rows), lookup),
                ]
            )
            .groupBy(*CATEGORY_COUNTS.key)
            .agg(
                F.coalesce(F.sum("stored"), F.lit(0)).alias("count_before"),
                F.sum("genre_rows").alias("count_after"),
            )
        )
        positive_counts = counts.filter(F.col("count_after") > 0)
        self.table.write(positive_counts.withColumnRenamed("count_after", "genre_rows"))
        return counts.filter(F.col("count_before") != F.col("count_after"))
