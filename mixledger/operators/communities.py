"""Community detection on a weighted graph by local modularity optimization.

Each iteration is a few joins and aggregations over the edges, so no task has to hold a whole
community or graph. It finds the best move for each node and the best merge for each community, then
applies those that are guaranteed to increase modularity when applied together. The search therefore
terminates, and its result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixledger.operators.components import connected_components
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import keeps_only_result, materialized, materialize_with_metrics


@keeps_only_result
def modularity_communities(edges_df: DataFrame, min_gain: float = 9e-5) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community`` (the community's smallest node).

    ``edges_df`` has ``node``, ``other`` and an integer ``weight``, with every edge in both
    directions. Each community is connected, and no single move or merge increases modularity by
    more than ``min_gain``.
    """
    edges_df, edge_metrics = materialize_with_metrics(edges_df, weight=F.sum("weight"))
    initial_community = F.col("node").alias("community")
    nodes_df = materialized(
        edges_df.groupBy("node").agg(
            F.sum("weight").alias("strength"), initial_community
        )
    )
    while edge_metrics["weight"]:
        candidates_df = _compute_move_gains(
            edges_df, nodes_df, edge_metrics["weight"]
        ).filter(F.col("gain") > min_gain)
        moves_df, move_metrics = materialize_with_metrics(
            _select_compatible_moves(candidates_df, edge_metrics["weight"]),
            changes=F.count("*"),
        )
        if move_metrics["changes"]:
            nodes_df = materialized(_apply_moves(nodes_df, moves_df))
            continue
        components_df = materialized(_find_community_components(edges_df, nodes_df))
        num_communities, num_components = components_df.agg(
            *map(F.count_distinct, ("community", "component"))
        ).first()
        nodes_df = components_df.select(
            "node", "strength", F.col("component").alias("community")
        )
        if num_communities == num_components:
            break
    return nodes_df


def _join_edge_communities(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    targets_df = nodes_df.select("node", "community").toDF("other", "target")
    return edges_df.join(targets_df, "other").join(nodes_df, "node")


def _compute_move_gains(
    edges_df: DataFrame, nodes_df: DataFrame, total_weight: int
) -> DataFrame:
    """Compute the modularity ``gain`` of moving each ``node`` to a ``target`` community.

    A null ``node`` represents merging the whole community into the target. Weights are summed as
    integers, so the gains are deterministic.
    """
    is_internal = F.col("target") == F.col("community")
    target_weights_df = (
        _join_edge_communities(edges_df, nodes_df)
        .withColumn("node", F.explode(F.array("node", F.lit(None))))
        .groupBy("node", "community", "target")
        .agg(F.sum("weight").alias("pull"), F.max("strength").alias("strength"))
    )
    volumes_df = prepare_for_skew_join(
        nodes_df.groupBy("community").agg(F.sum("strength").alias("volume"))
    )
    is_merge = F.col("node").isNull()
    source_window = Window.partitionBy(
        "node", "community", F.when(is_merge, F.col("target"))
    )
    internal_weight = F.sum(F.when(is_internal, F.col("pull")).otherwise(0)).over(
        source_window
    )
    volume_penalty = (
        F.col("target_volume") - F.col("volume") + F.col("strength")
    ) / total_weight
    gain = (
        2
        * (F.col("pull") - F.col("hold") - F.col("strength") * volume_penalty)
        / total_weight
    )
    return (
        target_weights_df.withColumn("hold", internal_weight)
        .filter(~is_internal)
        .join(volumes_df, "community")
        .join(volumes_df.toDF("target", "target_volume"), "target")
        .withColumn(
            "strength", F.when(is_merge, F.col("volume")).otherwise(F.col("strength"))
        )
        .filter(~is_merge | (F.col("volume") <= F.col("target_volume")))
        .select("node", "community", "target", "strength", gain.alias("gain"))
    )


def _select_compatible_moves(candidates_df: DataFrame, total_weight: int) -> DataFrame:
    """Select the best candidate move and all others that do not conflict with a better one.

    Within an iteration, a community is either a source or a target, and a source either merges
    whole or loses individual nodes. Two moves then interact only if they share an endpoint, costing
    at most twice the product of their weight shares per endpoint. The lower-ranked move's gain must
    exceed that cost. A candidate's gain is at most twice its edges' share of the total weight, so
    there are at most ``4 / min_gain`` candidates regardless of graph size.
    """
    sort_key = F.struct("gain", "node", "community", "target")
    best_moves_df = candidates_df.groupBy("node", "community").agg(
        F.max(sort_key).alias("merit"), F.max("strength").alias("strength")
    )
    endpoints_df = best_moves_df.select(
        "merit", "strength", F.posexplode(F.array("community", "merit.target"))
    )
    endpoint_window = Window.partitionBy("col").orderBy(F.desc("merit"))
    role = F.struct("pos", (F.col("pos") == 0) & F.col("merit.node").isNull())
    preceding_strength = F.sum("strength").over(endpoint_window) - F.col("strength")
    interaction_cost = (
        2 * (F.max("strength") / total_weight) * (F.sum("ahead") / total_weight)
    )
    return (
        endpoints_df.withColumns(
            {
                "fits": role == F.first(role).over(endpoint_window),
                "ahead": preceding_strength,
            }
        )
        .groupBy("merit")
        .agg(
            (F.bool_and("fits") & (F.col("merit.gain") > interaction_cost)).alias(
                "is_safe"
            )
        )
        .filter("is_safe")
        .select("merit.node", "merit.community", "merit.target")
    )


def _apply_moves(nodes_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    node_moves_df = moves_df.select("node", F.col("target").alias("moved_to"))
    merges_df = moves_df.filter(F.col("node").isNull()).drop("node")
    return (
        nodes_df.join(node_moves_df, "node", "left")
        .join(merges_df, "community", "left")
        .select("node", "strength", F.coalesce("moved_to", "target", "community"))
        .toDF(*nodes_df.columns)
    )


def _find_community_components(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add each node's connected ``component``, using only intra-community edges."""
    internal_edges_df = _join_edge_communities(edges_df, nodes_df).filter(
        F.col("target") == F.col("community")
    )
    memberships_df = internal_edges_df.select("node", "other").union(
        nodes_df.select("node", "node")
    )
    components_df = connected_components(memberships_df.toDF("group", "member"))
    return nodes_df.join(components_df, F.col("node") == F.col("member"))
