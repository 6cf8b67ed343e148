"""Select the latest playlist runs and extract ids from their snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.functions.lists import distinct_non_null, sorted_distinct
from mixledger.operators.frames import filter_non_null_keys
from mixledger.operators.merge import last_per_key
from mixledger.schemas import RUN_KEY

# Maximum number of artist ids that the API accepts per request.
ARTISTS_PER_REQUEST = 50


def extract_track_ids(items_col: str = "tracks.items") -> Column:
    """Return each item's track id, keeping nulls and duplicates, or null if the array is null."""
    return F.col(f"{items_col}.track.id")


def extract_album_artist_ids(items_col: str = "tracks.items") -> Column:
    """Return all items' album artist ids in order. Album artists are used as the track's artists."""
    return F.flatten(F.array_compact(f"{items_col}.track.album.artists")).getField("id")


def extract_track_credits() -> Column:
    """Return the artist id of each distinct (track, album artist) pair in a snapshot.

    A track with no artists contributes one null. Items without a track id are skipped.
    """

    def build_track_artist_pairs(track_id: Column, artists: Column) -> Column:
        artist_ids = distinct_non_null(
            F.when(track_id.isNotNull(), artists.getField("id"))
        )
        return F.transform(
            artist_ids,
            lambda artist_id: F.struct(track_id.alias("track"), artist_id.alias("id")),
        )

    pairs = F.flatten(
        F.zip_with(
            extract_track_ids(),
            "tracks.items.track.album.artists",
            build_track_artist_pairs,
        )
    )
    uncredited_track_ids = F.array_except(
        distinct_non_null(extract_track_ids()), pairs.getField("track")
    )
    null_artist_ids = F.array_repeat(
        F.lit(None).cast("string"), F.array_size(uncredited_track_ids)
    )
    return F.concat(sorted_distinct(pairs).getField("id"), null_artist_ids)


def get_latest_daily_runs(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest run per playlist and day, projecting to ``columns`` before the shuffle."""
    projected_df = snapshots.select(*RUN_KEY, "ts", *columns) if columns else snapshots
    return last_per_key(filter_non_null_keys(projected_df, RUN_KEY), RUN_KEY, ["ts"])


def get_current_runs(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from each playlist's latest run with a non-null items array."""
    runs_with_items = snapshots.filter(extract_track_ids().isNotNull()).select(
        *RUN_KEY, "ts", *columns
    )
    return last_per_key(runs_with_items, ["playlist_id"], ["ds", "ts"])


def artist_request_batches(
    snapshots: DataFrame, batch_size: int = ARTISTS_PER_REQUEST
) -> DataFrame:
    """Split each daily run's distinct artist ids into comma-separated batches, in first-seen order."""
    runs = get_latest_daily_runs(
        snapshots, distinct_non_null(extract_album_artist_ids()).alias("ids")
    )
    batch_starts = F.sequence(F.lit(1), F.array_size("ids"), F.lit(batch_size))
    batches = F.transform(batch_starts, lambda start: F.slice("ids", start, batch_size))
    exploded_batches = F.posexplode(F.when(F.array_size("ids") > 0, batches)).alias(
        "batch_no", "batch"
    )
    return runs.select(*RUN_KEY, exploded_batches).select(
        *RUN_KEY,
        "batch_no",
        F.array_size("batch").alias("id_count"),
        F.array_join("batch", ",").alias("artist_ids"),
    )
