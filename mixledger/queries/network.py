"""Graph and similarity queries for artist collaborations, related genres and playlist overlap."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from mixledger.analytics import network
from mixledger.operators.set_similarity import by_minhash_bands
from mixledger.plans.snapshots import extract_album_artist_ids, extract_track_ids
from mixledger.sources.dataset import Dataset


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often genres co-occur on the same artist, as a guide to grouping them."""
    return network.compute_genre_cooccurrence(
        Dataset(spark, data_dir)["dim_artist_genres"]
    )


def genre_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of genres that share many artists, as candidate categories."""
    return network.detect_genre_communities(
        Dataset(spark, data_dir)["dim_artist_genres"]
    )


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of co-credited artists, with the count and popularity of shared tracks."""
    data = Dataset(spark, data_dir)
    return network.find_collaborations(data["dim_track_artists"], data["dim_tracks"])


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into the connected components of the collaboration graph."""
    return network.collaboration_circles(Dataset(spark, data_dir)["dim_track_artists"])


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's centrality in the collaboration graph, accurate to within 1%."""
    return network.influence(Dataset(spark, data_dir)["dim_track_artists"])


def spread_genres_to_blank_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a genre for each artist that has none, based on its nearest collaborators."""
    data = Dataset(spark, data_dir)
    return network.infer_artist_genres(
        data["dim_track_artists"], data["dim_artist_genres"]
    )


def playlist_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all playlist pairs whose track sets have a Jaccard similarity of at least 0.5."""
    snapshots = Dataset(spark, data_dir)["snapshots"]
    return network.find_similar_playlists(
        snapshots, extract_track_ids(), Fraction(1, 2)
    ).withColumnsRenamed(
        {"size_a": "tracks_a", "size_b": "tracks_b", "shared": "shared_tracks"}
    )


def approx_similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlist pairs whose artist sets have a Jaccard similarity of at least 0.4.

    Artists recur across many playlists, so candidate pairs are generated with MinHash LSH banding.
    Reported similarities are exact, but about 1% of pairs right at the threshold are missed.
    """
    snapshots = Dataset(spark, data_dir)["snapshots"]
    artist_ids = extract_album_artist_ids()
    pairs = network.find_similar_playlists(
        snapshots, artist_ids, Fraction(2, 5), by_minhash_bands
    )
    return pairs.select("playlist_a", "playlist_b", "jaccard")
