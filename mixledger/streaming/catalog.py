"""Streaming jobs that monitor tracks and playlists from incoming snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixledger.analytics.taste import compute_shares_from_credits
from mixledger.functions.numbers import subtract_as_bigint
from mixledger.operators.skew import filter_by_values
from mixledger.plans.flatten import OBSERVATION_FIELDS, explode_list_entries
from mixledger.plans.snapshots import get_current_runs, extract_track_credits
from mixledger.schemas import SNAPSHOTS, Table
from mixledger.sources.warehouse import Warehouse
from mixledger.streaming.job import StreamJob

KNOWN_TRACKS = Table("known_tracks", {"track_id": "string"})
FIRST_OBSERVATIONS = Table(
    "first_sightings",
    {
        "track_id": "string",
        "track_name": "string",
        "track_popularity": "int",
        **OBSERVATION_FIELDS,
    },
    key=("track_id",),
)
POPULARITY_READINGS = Table(
    "readings",
    {"track_id": "string", "track_popularity": "int", **OBSERVATION_FIELDS},
    key=("track_id", "ds"),
    day_column="ds",
)
ALERTS = Table(
    "alerts",
    {
        "track_id": "string",
        "ds": "date",
        "track_popularity": "int",
        "previous_ds": "date",
        "previous_popularity": "int",
        "popularity_change": "bigint",
    },
    key=("track_id", "ds"),
)
CURRENT_SHARES = Table(
    "shares",
    {
        "playlist_id": "string",
        "genre_category": "string",
        "ds": "date",
        "genre_category_count": "bigint",
        "genre_category_pct": "decimal(4,3)",
    },
    key=("playlist_id", "genre_category"),
)


class NewTracks(StreamJob):
    """Detects tracks that were not in the track dimension when the stream first ran.

    The baseline track IDs are saved once. Each micro-batch then appends only its earliest
    observation of each track, so a new track is still reported, and can still be corrected by late
    data, after it has been loaded into the dimension.
    """

    name = "new_tracks"
    source = SNAPSHOTS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._known = self._own_table(KNOWN_TRACKS)
        self._sightings = self._own_table(
            FIRST_OBSERVATIONS, OBSERVATION_FIELDS, first_wins=True
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return explode_list_entries(
            stream_df,
            "tracks.items",
            track_id="track.id",
            track_name="track.name",
            track_popularity="track.popularity",
        ).dropna(subset="track_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._known.current_paths():
            self._known.write(self.warehouse["dim_tracks"])
        self._sightings.append(batch_df)

    def announcements(self) -> DataFrame:
        """Return each new track with the date and playlist of its first appearance."""
        new_tracks_df = self._sightings.read().join(
            self._known.read(), "track_id", "left_anti"
        )
        return new_tracks_df.select(
            "track_id",
            F.col("ds").alias("first_ds"),
            F.col("playlist_id").alias("first_playlist_id"),
            "track_name",
            "track_popularity",
        )


class PopularityJumps(StreamJob):
    """Maintains ``alerts``: daily readings that differ from the previous by at least ``threshold``.

    A late or rerun snapshot can insert, update or delete alerts for its tracks, so their alerts are
    recomputed from the stored readings. Other tracks are unaffected.
    """

    name = "popularity_jumps"
    source = SNAPSHOTS

    def __init__(self, warehouse: Warehouse, threshold: int = 10):
        super().__init__(warehouse)
        self._points = threshold
        self._readings = self._own_table(POPULARITY_READINGS, OBSERVATION_FIELDS)
        self.alerts = self._own_groups(ALERTS, ["track_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return explode_list_entries(
            stream_df,
            "tracks.items",
            track_id="track.id",
            track_popularity="track.popularity",
        ).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._readings.append(batch_df)
        track_window = Window.partitionBy("track_id").orderBy("ds")
        previous = F.lag("track_popularity").over(track_window)
        alerts_df = (
            filter_by_values(self._readings.read(), batch_df, "track_id")
            .select(
                "track_id",
                "ds",
                "track_popularity",
                F.lag("ds").over(track_window).alias("previous_ds"),
                previous.alias("previous_popularity"),
                subtract_as_bigint(F.col("track_popularity"), previous).alias(
                    "popularity_change"
                ),
            )
            .filter(F.abs("popularity_change") >= self._points)
        )
        self.alerts.replace(batch_df, alerts_df, batch_id)


class CurrentGenreShare(StreamJob):
    """Maintains ``shares``: each playlist's genre category counts as of its latest snapshot.

    The state store holds one snapshot's credits per playlist. Artist genres and the category lookup
    are reread from the warehouse for each micro-batch.
    """

    name = "current_genre_share"
    source = SNAPSHOTS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.shares = self._own_groups(CURRENT_SHARES, ["playlist_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_current_runs(stream_df, extract_track_credits().alias("credits"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        shares_df = compute_shares_from_credits(
            batch_df,
            self.warehouse["dim_artist_genres"],
            self.warehouse["genre_categories"],
        )
        self.shares.replace(batch_df, shares_df, batch_id)
