"""Reconstruct from snapshots the change history that the stored tables overwrite or omit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.functions.lists import distinct_non_null, coalesce_to_empty
from mixledger.operators.merge import last_per_key
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.plans.flatten import OBSERVATION_ORDER, explode_list_entries
from mixledger.plans.snapshots import get_latest_daily_runs, extract_track_ids
from mixledger.runtime import materialized


def synced_artist_genres(artist_genres: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sync the artist-genre bridge table with each fetched artist's latest genre list.

    Returns every existing or incoming link with its ``action``: ``inserted``, ``updated``,
    ``deleted``, or ``kept`` if no snapshot has a genre list for its artist.
    """
    observations = explode_list_entries(
        snapshots, "artists", artist_id="id", artist_name="name", genres="genres"
    ).dropna(subset=["artist_id", "genres"])
    latest_artists = last_per_key(observations, ["artist_id"], OBSERVATION_ORDER)
    merge_key = ["artist_id", "artist_genre"]
    incoming = (
        latest_artists.select(
            "*", F.posexplode("genres").alias("index", "artist_genre")
        )
        .filter(F.col("artist_genre").isNotNull())
        .groupBy(*merge_key, "artist_name", F.col("ts").alias("last_updated_at"))
        .agg((F.max("index") + 1).alias("artist_genre_order"))
    )
    attributes = F.struct("artist_name", "artist_genre_order", "last_updated_at")
    existing = artist_genres.select(*merge_key, attributes.alias("old")).join(
        latest_artists.select("artist_id", F.col("ts").alias("fetched_at")),
        "artist_id",
        "left",
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNotNull(), "updated")
        .when(F.col("fetched_at").isNotNull(), "deleted")
        .otherwise("kept")
    )
    return (
        existing.join(
            incoming.select(*merge_key, attributes.alias("new")), merge_key, "full"
        )
        .select(
            *merge_key, F.coalesce("new", "old").alias("link"), action.alias("action")
        )
        .select(*merge_key, "link.*", "action")
    )


def build_artist_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an artist's name and genre list.

    Observations are first deduplicated to one per artist and day, so each window partition is
    bounded by the number of days, regardless of how many playlists credit the artist.
    """
    observations = explode_list_entries(
        snapshots, "artists", artist_id="id", artist_name="name", genres="genres"
    ).filter(F.col("artist_id").isNotNull())
    state = F.struct(
        "artist_name", coalesce_to_empty(F.array_compact("genres")).alias("genres")
    )
    daily_states = last_per_key(
        observations, ["artist_id", "ds"], OBSERVATION_ORDER
    ).withColumn("state", state)

    artist_window = Window.partitionBy("artist_id")
    has_changed = ~F.col("state").eqNullSafe(
        F.lag("state").over(artist_window.orderBy("ds"))
    )
    return (
        daily_states.withColumn("changed", has_changed)
        .withColumn(
            "version_no",
            F.count_if("changed").over(artist_window.orderBy("ds")).cast("int"),
        )
        .groupBy("artist_id", "version_no", "state.artist_name", "state.genres")
        .agg(F.min("ds").alias("valid_from"), F.count("*").alias("days_seen"))
        .select(
            "artist_id",
            "version_no",
            "artist_name",
            "genres",
            "valid_from",
            F.lead("valid_from")
            .over(artist_window.orderBy("version_no"))
            .alias("valid_to"),
            "days_seen",
        )
    )


def detect_track_changes(snapshots: DataFrame) -> DataFrame:
    """Detect tracks added to or removed from each playlist between consecutive complete snapshots.

    Snapshots with fewer items than their reported total are skipped, so a partial fetch does not
    produce false removals.
    """
    is_complete = F.array_size(extract_track_ids()) >= F.coalesce(
        "tracks.total", F.lit(0)
    )
    track_ids = F.when(is_complete, distinct_non_null(extract_track_ids())).alias(
        "members"
    )
    window = Window.partitionBy("playlist_id").orderBy("ds")
    runs_with_previous = (
        get_latest_daily_runs(snapshots, track_ids)
        .filter(F.col("members").isNotNull())
        .withColumns(
            {
                "previous": F.lag("members").over(window),
                "previous_ds": F.lag("ds").over(window),
            }
        )
    )

    def diff_tracks(left_col: str, right_col: str, change_type: str) -> Column:
        return F.transform(
            F.array_except(left_col, right_col),
            lambda track: F.struct(
                track.alias("track_id"), F.lit(change_type).alias("change_type")
            ),
        )

    changes = F.concat(
        diff_tracks("members", "previous", "added"),
        diff_tracks("previous", "members", "removed"),
    )
    return runs_with_previous.select(
        "playlist_id", "ds", F.inline(changes), "previous_ds"
    )


def build_track_spans(snapshots: DataFrame) -> DataFrame:
    """Return first seen, last seen and days seen for each playlist's current and past tracks.

    ``removed_on`` is the first day after ``last_seen`` with a complete snapshot, because a partial
    fetch can confirm that a track is present but not that it was removed. Only the latest run of
    each day is used.
    """
    is_complete = F.array_size(extract_track_ids()) >= F.zeroifnull("tracks.total")
    track_ids = distinct_non_null(extract_track_ids()).alias("ids")
    runs = materialized(
        get_latest_daily_runs(snapshots, track_ids, is_complete.alias("whole"))
    )
    complete_days = (
        runs.filter("whole")
        .groupBy("playlist_id")
        .agg(F.collect_list("ds").alias("days"))
    )
    removed_on = F.array_min(F.filter("days", lambda day: day > F.col("last_seen")))
    return (
        runs.select("playlist_id", "ds", F.explode("ids").alias("track_id"))
        .groupBy("playlist_id", "track_id")
        .agg(
            F.min("ds").alias("first_seen"),
            F.max("ds").alias("last_seen"),
            F.count("*").alias("days_seen"),
        )
        .join(prepare_for_skew_join(complete_days), "playlist_id", "left")
        .withColumn("removed_on", removed_on)
        .drop("days")
    )
