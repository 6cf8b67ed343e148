"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import materialized, materialize_with_metrics


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component`` and that component's ``size``.

    A component is identified by its smallest member.
    """
    min_members_df = memberships_df.groupBy("group").agg(
        F.min("member").alias("parent")
    )
    edges_df = materialized(
        memberships_df.join(prepare_for_skew_join(min_members_df), "group")
        .filter(F.col("member") != F.col("parent"))
        .select("member", "parent")
        .distinct()
    )
    while True:
        edges_df, metrics = materialize_with_metrics(
            _small_star(_large_star(edges_df)), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            break

    assignments_df = (
        memberships_df.select("member")
        .distinct()
        .join(edges_df, "member", "left")
        .select("member", F.coalesce("parent", "member").alias("component"))
    )
    sizes_df = edges_df.groupBy(F.col("parent").alias("component")).agg(
        (F.count("*") + 1).alias("size")
    )
    return assignments_df.join(
        prepare_for_skew_join(sizes_df), "component", "left"
    ).fillna({"size": 1})


def _get_min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Return each member's smallest parent. Edges always point from a member to a smaller one."""
    min_parents_df = edges_df.groupBy(F.col("member").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return prepare_for_skew_join(min_parents_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    return edges_df.join(_get_min_parents(edges_df, "parent"), "parent", "left").select(
        "member",
        F.coalesce("lowest", "parent").alias("parent"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each member's smallest parent, and attach its other parents to that one."""
    is_extra_parent = F.col("parent") != F.col("lowest")
    return (
        edges_df.join(_get_min_parents(edges_df, "member"), "member")
        .select(
            F.when(is_extra_parent, F.col("parent"))
            .otherwise(F.col("member"))
            .alias("member"),
            F.col("lowest").alias("parent"),
            (F.col("moved") | is_extra_parent).alias("moved"),
        )
        .groupBy("member", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )
