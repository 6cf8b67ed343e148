"""Graph and similarity analytics for artists, genres and playlists.

Two artists are collaborators if they share a track, and two genres are connected by an edge if they
share an artist.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.functions.lists import distinct_non_null
from mixledger.operators.communities import modularity_communities
from mixledger.operators.components import connected_components
from mixledger.operators.groups import (
    deduplicate_groups,
    generate_member_pairs,
    count_neighbours,
)
from mixledger.operators.label_spreading import spread_labels
from mixledger.operators.page_rank import page_rank
from mixledger.operators.set_similarity import (
    CandidateGenerator,
    by_prefixes,
    find_similar_pairs,
)
from mixledger.plans.snapshots import get_current_runs
from mixledger.runtime import (
    materialize_all,
    keeps_only_result,
    materialized,
    run_concurrently,
)


def _get_track_memberships(track_artists: DataFrame) -> DataFrame:
    return track_artists.select("track_id", "track_artist_id").toDF("group", "member")


def _build_genre_edges(artist_genres: DataFrame) -> DataFrame:
    genres_by_artist = artist_genres.select("artist_id", "artist_genre").toDF(
        "group", "member"
    )
    return (
        generate_member_pairs(genres_by_artist)
        .groupBy(F.col("member").alias("genre_a"), F.col("other").alias("genre_b"))
        .agg(F.count("*").alias("shared_artists"))
    )


def compute_genre_cooccurrence(artist_genres: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and lift for each pair of genres that share an artist."""
    genre_counts = artist_genres.groupBy("artist_genre").count()
    total_artists = artist_genres.agg(F.count_distinct("artist_id")).scalar()
    shared = F.col("shared_artists")
    count_a = F.col("a")
    count_b = F.col("b")
    return (
        _build_genre_edges(artist_genres)
        .join(genre_counts.toDF("genre_a", "a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            shared,
            (shared / (count_a + count_b - shared)).alias("jaccard"),
            (
                shared.cast("double")
                * total_artists
                / (count_a.cast("double") * count_b)
            ).alias("lift"),
        )
    )


def detect_genre_communities(artist_genres: DataFrame) -> DataFrame:
    """Return each genre's weighted degree and modularity-based community."""
    both_directions = F.array(
        F.array("genre_a", "genre_b"), F.array("genre_b", "genre_a")
    )
    edges = (
        _build_genre_edges(artist_genres)
        .select(
            F.explode(both_directions).alias("ends"),
            F.col("shared_artists").alias("weight"),
        )
        .select(
            F.col("ends")[0].alias("node"), F.col("ends")[1].alias("other"), "weight"
        )
    )
    genres = artist_genres.select(F.col("artist_genre").alias("node")).distinct()
    return genres.join(modularity_communities(edges), "node", "left").select(
        F.col("node").alias("genre"),
        F.coalesce("strength", F.lit(0)).alias("link_weight"),
        F.coalesce("community", "node").alias("community"),
    )


def find_collaborations(track_artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return shared track and album counts and average track popularity per collaborator pair."""
    track_details = tracks.select(
        F.col("track_id").alias("group"), "track_album_id", "track_popularity"
    )
    return (
        generate_member_pairs(_get_track_memberships(track_artists))
        .join(track_details, "group", "left")
        .groupBy(F.col("member").alias("artist_a"), F.col("other").alias("artist_b"))
        .agg(
            F.count("*").alias("shared_tracks"),
            F.count_distinct("track_album_id").alias("shared_albums"),
            F.avg("track_popularity").alias("average_popularity"),
        )
    )


@keeps_only_result
def collaboration_circles(track_artists: DataFrame) -> DataFrame:
    """Return the id and size of each artist's connected component in the collaboration graph."""
    components = connected_components(_get_track_memberships(track_artists))
    return components.select("member", "component", "size").toDF(
        "artist_id", "component_id", "component_size"
    )


def influence(track_artists: DataFrame) -> DataFrame:
    """Return the collaborator count and PageRank of each artist with at least one collaborator."""
    artist_groups = materialized(
        deduplicate_groups(_get_track_memberships(track_artists))
    )
    results = run_concurrently(
        track_artists.sparkSession,
        {
            "sizes": lambda: count_neighbours(artist_groups),
            "ranks": lambda: page_rank(artist_groups),
        },
    )
    metrics = results["sizes"].join(results["ranks"], "member")
    return metrics.toDF("artist_id", "collaborators", "influence")


def infer_artist_genres(
    track_artists: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Propagate the nearest collaborators' primary genre to each credited artist without one."""
    memberships = _get_track_memberships(track_artists)
    order = F.col("artist_genre_order")
    primary_genre = F.min_by(
        "artist_genre", F.struct(order.isNull(), order, "artist_genre")
    )
    seeds = artist_genres.groupBy(F.col("artist_id").alias("member")).agg(
        primary_genre.alias("label")
    )
    unlabeled = (
        memberships.select("member").distinct().join(seeds, "member", "left_anti")
    )
    artist_groups, unlabeled = materialize_all(
        deduplicate_groups(memberships), unlabeled
    )
    inferred = unlabeled.join(
        spread_labels(artist_groups, seeds, unlabeled), "member", "left"
    )
    return inferred.toDF("artist_id", "inferred_genre", "hops")


def find_similar_playlists(
    snapshots: DataFrame,
    ids: Column,
    threshold: Fraction,
    candidate_generator: CandidateGenerator = by_prefixes,
    min_size: int = 5,
) -> DataFrame:
    """Find playlist pairs whose current sets of ``ids`` have Jaccard similarity >= ``threshold``."""
    playlist_sets = (
        get_current_runs(snapshots, distinct_non_null(ids).alias("members"))
        .filter(F.size("members") >= min_size)
        .withColumnRenamed("playlist_id", "id")
    )
    pairs = find_similar_pairs(playlist_sets, threshold, candidate_generator)
    return pairs.withColumnsRenamed({"id_a": "playlist_a", "id_b": "playlist_b"})
