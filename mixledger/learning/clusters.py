"""Cluster playlists by their distribution of genre categories.

Categories are free text, so their cardinality is unbounded. K-means first runs on a fixed-width
random projection of all categories. Exact Lloyd iterations on the original shares, implemented as
joins and aggregations, then run until almost no playlist is closer to another cluster's centroid.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.operators.skew import broadcast_or_salted_join
from mixledger.plans.genres import count_genres
from mixledger.runtime import keeps_only_result, materialized, materialize_with_metrics

PROJECTION_DIM = 128
PLAYLISTS_PER_TASK = 20_000
MIN_TASKS = 4
SEED = 7

_EXACT_DECIMAL_TYPE = "decimal(28,24)"


@keeps_only_result
def taste_clusters(
    joined_df: DataFrame,
    lookup: DataFrame,
    num_clusters: int = 12,
    tolerance: float = 0.015,
) -> DataFrame:
    """Return each playlist's ``cluster_id`` and Euclidean ``distance`` to that cluster's centroid.

    ``tolerance`` is the maximum fraction of playlists that may be closer to another centroid.
    """
    shares_df, totals = materialize_with_metrics(
        _compute_category_shares(joined_df, lookup), playlists=F.count("*")
    )
    if not totals["playlists"]:
        return shares_df.drop("mix").withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )
    assignments = materialized(
        _assign_clusters(shares_df, totals["playlists"], num_clusters)
    )
    while True:
        num_reassigned = F.count_if(F.col("nearest") != F.col("cluster_id"))
        distances_df, metrics = materialize_with_metrics(
            _with_centroid_distances(assignments), moves=num_reassigned
        )
        if metrics["moves"] <= tolerance * totals["playlists"]:
            return distances_df.select(
                "playlist_id", "genre_rows", "cluster_id", "distance"
            )
        assignments = distances_df.withColumn("cluster_id", F.col("nearest")).select(
            *assignments.columns
        )


def _compute_category_shares(joined_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each playlist's ``genre_rows`` count and a map from category to its share of them."""
    counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("genre_category", "rows")))
    )
    shares = F.transform_values("counts", lambda _, count: count / F.col("genre_rows"))
    return (
        count_genres(joined_df.dropna(subset="playlist_id"), lookup)
        .groupBy("playlist_id", "genre_category")
        .agg(F.sum("genre_count").alias("rows"))
        .groupBy("playlist_id")
        .agg(F.sum("rows").alias("genre_rows"), counts.alias("counts"))
        .select("playlist_id", "genre_rows", shares.alias("mix"))
    )


def _assign_clusters(
    shares_df: DataFrame, num_playlists: int, num_clusters: int
) -> DataFrame:
    """Fit k-means on a signed random projection of the shares and assign each playlist a cluster.

    K-means initialization samples per partition, so the input is repartitioned deterministically,
    independent of the executor count and file layout.
    """

    def project(axis: Column) -> Column:
        def add_signed_share(acc: Column, entry: Column) -> Column:
            return acc + F.signum(F.xxhash64(axis, entry["key"])) * entry["value"]

        return (
            F.aggregate(F.map_entries("mix"), F.lit(0.0), add_signed_share)
            / PROJECTION_DIM**0.5
        )

    projection = F.transform(F.sequence(F.lit(1), F.lit(PROJECTION_DIM)), project)
    features_df = shares_df.withColumn("features", array_to_vector(projection))
    num_partitions = max(ceil(num_playlists / PLAYLISTS_PER_TASK), MIN_TASKS)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=SEED,
        maxIter=100,
        tol=2e-3,
        solver="row",
        predictionCol="cluster_id",
    )
    train_df = features_df.repartition(
        num_partitions, "playlist_id"
    ).sortWithinPartitions("playlist_id")
    return kmeans.fit(train_df).transform(features_df).drop("features")


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Add each playlist's ``distance`` to its assigned centroid and its ``nearest`` cluster id.

    Distances are computed sparsely: categories absent from a playlist contribute the remainder of
    the centroid's squared norm. Sums use decimals so that they do not depend on row order.
    """

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast(_EXACT_DECIMAL_TYPE))

    cluster_sizes = dict(assignments.groupBy("cluster_id").count().collect())
    centroid_cols = {cluster: f"mean_{cluster}" for cluster in sorted(cluster_sizes)}
    entries = F.explode("mix").alias("category", "share")
    shares = assignments.select("playlist_id", "cluster_id", entries)

    def mean_share(cluster: int) -> Column:
        total = exact_sum(
            F.when(F.col("cluster_id") == cluster, F.col("share")).otherwise(0)
        )
        return (total.cast("double") / cluster_sizes[cluster]).alias(
            centroid_cols[cluster]
        )

    centroids, squared_norms = materialize_with_metrics(
        shares.groupBy("category").agg(*map(mean_share, centroid_cols)),
        **{
            name: exact_sum(F.col(name) ** 2).cast("string")
            for name in centroid_cols.values()
        },
    )

    def build_distance_struct(cluster: int) -> Column:
        centroid = F.col(centroid_cols[cluster])
        remainder = F.lit(squared_norms[centroid_cols[cluster]]).cast(
            _EXACT_DECIMAL_TYPE
        ) - exact_sum(centroid**2).cast(_EXACT_DECIMAL_TYPE)
        squared_distance = remainder + exact_sum((F.col("share") - centroid) ** 2).cast(
            _EXACT_DECIMAL_TYPE
        )
        is_other_cluster = (F.col("cluster_id") != cluster).alias("other")
        return F.struct(
            squared_distance.alias("squared"),
            is_other_cluster,
            F.lit(cluster).alias("id"),
        )

    assigned_entry = F.filter("gaps", lambda entry: ~entry["other"])[0]
    return (
        broadcast_or_salted_join(shares, centroids, "category", ["playlist_id"])
        .groupBy("playlist_id", "cluster_id")
        .agg(F.array(*map(build_distance_struct, centroid_cols)).alias("gaps"))
        .withColumns(
            {
                "distance": F.sqrt(assigned_entry["squared"]),
                "nearest": F.array_min("gaps")["id"],
            }
        )
        .drop("gaps", "cluster_id")
        .join(assignments, "playlist_id")
    )
