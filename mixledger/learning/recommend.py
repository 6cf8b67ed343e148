"""Recommend tracks by collaborative filtering over all playlists that share a track.

Scores are exact. Playlists with identical track sets are deduplicated and weighted by their count.
Votes from shared hot tracks (``hits``) are aggregated once per combination of hot tracks, so a
track that appears in every playlist does not cause an all-pairs join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.functions.lists import (
    distinct_non_null,
    coalesce_to_empty,
    collect_sorted_set,
)
from mixledger.operators.frames import union_by_name
from mixledger.operators.ranking import top_n_per_group
from mixledger.operators.skew import NUM_SALTS, fan_out_join, prepare_for_skew_join
from mixledger.plans.snapshots import get_current_runs, extract_track_ids
from mixledger.runtime import (
    materialize_all,
    keeps_only_result,
    materialized,
    materialize_with_metrics,
)

MIN_TRACKS_FOR_HOLDOUT = 5
HOT_TRACK_THRESHOLD = 32

# Decimal sums are deterministic regardless of row order and grouping.
_VOTE_DECIMAL_TYPE = "decimal(28,12)"


@keeps_only_result
def recommend_tracks(
    snapshots: DataFrame, top_n: int = 10, hit_holders: int = HOT_TRACK_THRESHOLD
) -> DataFrame:
    """Rank the ``top_n`` unseen tracks for each playlist, using a leave-one-out holdout.

    A track's score is the sum of cosine similarities between the target playlist and every
    playlist containing the track. Short lists are padded with the most popular tracks at score 0.
    A track is hot if it appears in more than ``hit_holders`` distinct track sets; this threshold
    only controls how the work is split and does not affect the results.
    """
    playlists, metrics = materialize_with_metrics(
        _split_leave_one_out(snapshots), longest=F.max(F.size("tracks"))
    )
    max_playlist_size = metrics["longest"] or 0
    playlist_tracks = playlists.select(F.explode("tracks").alias("track_id"))
    track_sets, popularity = materialize_all(
        _deduplicate_track_sets(playlists),
        playlist_tracks.groupBy("track_id").agg(F.count("*").alias("popularity")),
    )
    members = track_sets.select(
        "set_id", "votes", F.explode("tracks").alias("track_id")
    )
    track_sets = materialized(_with_hot_tracks(track_sets, members, hit_holders))

    combinations = track_sets.select("combination", "hits").distinct()
    hot_queries = combinations.selectExpr(
        "combination", "hits AS through", "hits AS own"
    )
    tail_queries = track_sets.selectExpr(
        "set_id",
        "combination",
        "array_except(tracks, hits) AS through",
        "tracks AS own",
    )
    hot_votes = materialized(
        _compute_votes(hot_queries, ["combination"], members, track_sets)
        .groupBy("combination", "track_id")
        .agg(_sum_votes().alias("hit_votes"))
    )
    raw_candidates = union_by_name(
        [
            _compute_votes(
                tail_queries, ["set_id", "combination"], members, track_sets
            ),
            _get_hot_track_candidates(
                track_sets,
                hot_votes.join(popularity, "track_id"),
                top_n,
                max_playlist_size,
            ),
            _get_popular_candidates(track_sets, popularity, top_n, max_playlist_size),
        ]
    )
    candidates = (
        raw_candidates.groupBy("set_id", "combination", "track_id")
        .agg(_sum_votes().alias("votes"))
        .join(hot_votes, ["combination", "track_id"], "left")
        .withColumn("votes", F.zeroifnull("votes") + F.zeroifnull("hit_votes"))
        .join(popularity, "track_id")
    )
    order_by = [F.desc("votes"), F.desc("popularity"), "track_id"]
    set_playlists = playlists.join(
        track_sets.select("tracks", "set_id"), "tracks"
    ).select("set_id", "playlist_id", "hidden", F.sqrt(F.size("tracks")).alias("norm"))
    return (
        prepare_for_skew_join(
            top_n_per_group(candidates, ["set_id"], order_by, top_n, "list_position")
        )
        .join(set_playlists, "set_id")
        .select(
            "playlist_id",
            "list_position",
            "track_id",
            (F.col("votes").cast("double") / F.col("norm")).alias("score"),
            F.col("track_id").eqNullSafe(F.col("hidden")).alias("is_hidden"),
        )
    )


def _array_min_by(array_col: str, key_func: Callable[[Column], Column]) -> Column:
    keyed_values = F.transform(
        array_col, lambda value: F.struct(key_func(value), value.alias("value"))
    )
    return F.array_min(keyed_values)["value"]


def _split_leave_one_out(snapshots: DataFrame) -> DataFrame:
    """Split each current playlist into training ``tracks`` and a held-out track (``hidden``)."""
    held_out_track = _array_min_by(
        "all", lambda track: F.md5(F.concat_ws("-", "playlist_id", track))
    )
    return (
        get_current_runs(snapshots, distinct_non_null(extract_track_ids()).alias("all"))
        .filter(F.size("all") > 0)
        .withColumn(
            "hidden", F.when(F.size("all") >= MIN_TRACKS_FOR_HOLDOUT, held_out_track)
        )
        .withColumn("tracks", F.sort_array(F.array_except("all", F.array("hidden"))))
        .select("playlist_id", "hidden", "tracks")
    )


def _deduplicate_track_sets(playlists: DataFrame) -> DataFrame:
    """Deduplicate on ``tracks``, with ``votes`` as the copies' total weight per shared track."""
    votes = F.count("*") * (1 / F.sqrt(F.size("tracks"))).cast("decimal(13,12)")
    return playlists.groupBy("tracks").agg(
        F.min("playlist_id").alias("set_id"),
        votes.cast(_VOTE_DECIMAL_TYPE).alias("votes"),
    )


def _with_hot_tracks(
    track_sets: DataFrame, members: DataFrame, hit_holders: int
) -> DataFrame:
    """Add each set's hot tracks (``hits``) and a hash key identifying them (``combination``)."""
    hot_tracks = (
        members.groupBy("track_id").count().filter(F.col("count") > hit_holders)
    )
    hot_members = members.join(
        prepare_for_skew_join(hot_tracks), "track_id", "left_semi"
    )
    hot_tracks_by_set = hot_members.groupBy("set_id").agg(
        collect_sorted_set("track_id").alias("hits")
    )
    return (
        track_sets.join(hot_tracks_by_set, "set_id", "left")
        .withColumn("hits", coalesce_to_empty(F.col("hits")))
        .withColumn("combination", F.unhex(F.sha2(F.to_json("hits"), 256)))
    )


def _sum_votes() -> Column:
    return F.sum("votes").cast(_VOTE_DECIMAL_TYPE)


def _compute_votes(
    queries: DataFrame, key_cols: list[str], members: DataFrame, track_sets: DataFrame
) -> DataFrame:
    """Return ``votes`` from each set that overlaps ``through``, for its tracks not in ``own``."""
    query_tracks = queries.select(*key_cols, F.explode("through").alias("track_id"))
    return (
        fan_out_join(
            query_tracks, members.withColumnRenamed("set_id", "voter"), "track_id"
        )
        .groupBy(*key_cols, "voter")
        .agg(_sum_votes().alias("votes"))
        .join(
            track_sets.select(
                F.col("set_id").alias("voter"), F.col("tracks").alias("theirs")
            ),
            "voter",
        )
        .join(prepare_for_skew_join(queries.select(*key_cols, "own")), key_cols)
        .select(
            *key_cols,
            F.explode(F.array_except("theirs", "own")).alias("track_id"),
            "votes",
        )
    )


def _get_hot_track_candidates(
    track_sets: DataFrame, hot_votes: DataFrame, top_n: int, max_playlist_size: int
) -> DataFrame:
    """Return each set's ``top_n`` unseen tracks, ranked by hot-track votes alone.

    Other votes can only increase a score, so no track without other votes can outrank these.
    """
    order_by = [F.desc("hit_votes"), F.desc("popularity"), "track_id"]
    top_tracks = hot_votes.withColumn(
        "part", F.pmod(F.hash("track_id"), F.lit(NUM_SALTS))
    )
    for group_cols in (["combination", "part"], ["combination"]):
        top_tracks = top_n_per_group(
            top_tracks, group_cols, order_by, max_playlist_size + top_n
        )
    entries = F.sort_array(F.collect_list(F.struct("chart_position", "track_id")))
    rankings = top_tracks.groupBy("combination").agg(entries.alias("chart"))
    return _get_top_unseen_tracks(
        track_sets.join(prepare_for_skew_join(rankings), "combination"),
        F.col("chart"),
        top_n,
    )


def _get_popular_candidates(
    track_sets: DataFrame, popularity: DataFrame, top_n: int, max_playlist_size: int
) -> DataFrame:
    """Return each set's ``top_n`` unseen tracks, ranked by overall popularity."""
    top_tracks = popularity.orderBy(F.desc("popularity"), "track_id").limit(
        max_playlist_size + top_n
    )
    entry = F.struct(-F.col("popularity"), "track_id")
    return _get_top_unseen_tracks(
        track_sets, top_tracks.agg(F.sort_array(F.collect_list(entry))).scalar(), top_n
    )


def _get_top_unseen_tracks(
    track_sets: DataFrame, ranking: Column, top_n: int
) -> DataFrame:
    top_track_ids = F.slice(ranking, 1, F.size("tracks") + top_n)["track_id"]
    unseen_track_ids = F.slice(F.array_except(top_track_ids, "tracks"), 1, top_n).alias(
        "offers"
    )
    return track_sets.select("set_id", "combination", unseen_track_ids).select(
        "set_id", "combination", F.explode("offers").alias("track_id")
    )
