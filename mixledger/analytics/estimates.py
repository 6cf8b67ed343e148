"""Approximate counts and quantiles computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.operators.frames import union_by_name
from mixledger.plans.genres import with_genres
from mixledger.plans.snapshots import (
    extract_album_artist_ids,
    get_latest_daily_runs,
    extract_track_ids,
)
from mixledger.runtime import checkpoint_reliably
from mixledger.schemas import Table

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8% and uses at most 16 KiB.
HLL_LG_CONFIG_K = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

DAILY_TRACK_SKETCHES = Table(
    "daily_track_sketches", {"date": "date", "sketch": "binary"}, key=("date",)
)


def _hll_sketch_agg(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_genre_reach(track_genres: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct tracks, artists and playlists per genre."""
    return track_genres.groupBy(F.col("track_genre").alias("genre")).agg(
        F.count("*").alias("genre_rows"),
        F.hll_sketch_estimate(_hll_sketch_agg("track_id")).alias("tracks"),
        F.hll_sketch_estimate(_hll_sketch_agg("track_artist_id")).alias("artists"),
        F.hll_sketch_estimate(_hll_sketch_agg("playlist_id")).alias("playlists"),
    )


def build_daily_track_sketches(
    snapshots: DataFrame, track_facts: DataFrame
) -> DataFrame:
    """Build one HLL sketch per day from the track ids in that day's fact rows and snapshots."""
    snapshot_tracks = snapshots.select(
        F.col("ds").alias("date"), F.explode(extract_track_ids()).alias("track_id")
    )
    observations = union_by_name(
        [snapshot_tracks.dropna(), track_facts.select("date", "track_id")]
    )
    return observations.groupBy("date").agg(_hll_sketch_agg("track_id").alias("sketch"))


def estimate_rolling_distinct_tracks(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct tracks using only daily sketches.

    Each sketch is replicated to the following six days for the 7-day count. The cumulative count
    merges the year-to-date sketch with one sketch per prior year.
    """
    window_end = F.explode(F.sequence("date", F.date_add("date", 6))).alias("until")
    rolling_sketches = (
        sketches.select("date", "sketch", window_end)
        .groupBy("until")
        .agg(
            F.max(F.when(F.col("date") == F.col("until"), F.col("sketch"))).alias(
                "of_day"
            ),
            F.hll_union_agg("sketch").alias("of_week"),
        )
        .filter(F.col("of_day").isNotNull())
    )
    yearly_sketches = sketches.groupBy(F.year("date").alias("year")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    ytd_window = Window.partitionBy(F.year("until")).orderBy("until")
    cumulative_sketch = F.aggregate(
        F.filter("years", lambda x: x.year < F.year("until")),
        F.col("of_year"),
        lambda acc, x: F.hll_union(acc, x.sketch),
    )
    return (
        rolling_sketches.withColumn(
            "of_year", F.hll_union_agg("of_day").over(ytd_window)
        )
        .withColumn(
            "years",
            yearly_sketches.agg(F.collect_list(F.struct("year", "sketch"))).scalar(),
        )
        .select(
            F.col("until").alias("date"),
            F.hll_sketch_estimate("of_day").alias("tracks_1d"),
            F.hll_sketch_estimate("of_week").alias("tracks_7d"),
            F.hll_sketch_estimate(cumulative_sketch).alias("tracks_to_date"),
        )
    )


def estimate_follower_quantiles(
    artists: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of artist follower counts per genre."""
    follower_counts = artists.select("artist_id", "artist_total_followers").dropna()
    quantiles = F.percentile_approx(
        "artist_total_followers", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        with_genres(follower_counts, artist_genres, "artist_id", "genre")
        .groupBy("genre")
        .agg(
            F.count("*").alias("artists"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def find_heavy_hitters(
    occurrences: DataFrame, column: str, min_share: float
) -> DataFrame:
    """Find and count the values of ``column`` that occur in at least ``min_share`` of the rows.

    ``freqItems`` returns at most ``2 / min_share`` candidates, so they are safe to broadcast, and
    they include every heavy hitter. A second pass counts the candidates and groups all other values
    into a single bucket that only contributes to the total.
    """
    frequent_items = occurrences.freqItems([column], min_share / 2)
    candidates = frequent_items.select(
        F.explode(frequent_items.columns[0]).alias("candidate")
    )
    counts = (
        occurrences.join(
            F.broadcast(candidates), F.col(column) == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias(column))
        .agg(F.count("*").alias("estimated_occurrences"))
    )
    return (
        counts.agg(
            F.collect_list(F.struct(*counts.columns)).alias("counts"),
            F.sum("estimated_occurrences").alias("total_occurrences"),
        )
        .select(F.inline("counts"), "total_occurrences")
        .filter(F.col(column).isNotNull())
        .filter(
            F.col("estimated_occurrences") / F.col("total_occurrences") >= min_share
        )
    )


def find_most_playlisted(snapshots: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the tracks and artists that make up at least ``min_share`` of all playlist entries."""
    ids_by_kind = {"track": extract_track_ids(), "artist": extract_album_artist_ids()}
    runs = checkpoint_reliably(
        get_latest_daily_runs(
            snapshots,
            *[F.array_compact(ids).alias(kind) for kind, ids in ids_by_kind.items()],
        )
    )
    return union_by_name(
        find_heavy_hitters(
            runs.select(F.explode(kind).alias("entity_id")), "entity_id", min_share
        ).select(F.lit(kind).alias("kind"), "*")
        for kind in ids_by_kind
    )
