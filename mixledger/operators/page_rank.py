"""Weighted PageRank over shared groups, where an edge's weight is the number of groups shared.

Each iteration aggregates by group and joins the sums back to the members, so it costs one pass over
the memberships rather than over all pairs. The solver computes each member's ``flow``: its rank
divided by its strength (weighted degree).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import union_by_name
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import (
    materialize_all,
    keeps_only_result,
    materialized,
    materialize_with_metrics,
)

_STEPS_PER_CYCLE = 6
_STEPS_PER_PLAN = 4


@keeps_only_result
def page_rank(
    groups_df: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each ``member`` with its ``rank``, normalized to a mean of 1.

    ``groups_df`` is the output of ``deduplicate_groups``. Iteration stops once the residual
    guarantees that every rank's relative error is within ``tolerance``. The check sums two bounds:
    a residual of ``a * (1 - damping) / strength`` at every member implies an error of at most ``a``
    times each flow, and a residual of ``b * (1 - damping)`` at every member implies an error of at
    most ``b``.
    """
    members_df, group_ids_df = materialize_all(*_assign_numeric_ids(groups_df))
    terms_df = materialized(
        _build_residual_terms(groups_df, members_df, group_ids_df, damping)
    )
    # Initialize with the result of one iteration from ranks proportional to strength.
    initial_flow = (1 - damping) / F.col("strength") + damping / members_df.agg(
        F.avg("strength")
    ).scalar()
    flows_df = members_df.select("node", initial_flow.alias("flow"))
    error_budget = 0.45 * tolerance
    excess_residual = F.abs("residual") / (1 - damping) - error_budget / F.col(
        "strength"
    )
    while True:
        for step, step_size in enumerate(_chebyshev_step_sizes(damping), start=1):
            flows_df = _update_flows(terms_df, flows_df, step_size)
            if step % _STEPS_PER_PLAN == 0:
                flows_df = materialized(flows_df)
        flows_df, metrics = materialize_with_metrics(
            _update_flows(terms_df, flows_df, 1.0),
            excess=F.max(excess_residual),
            flow=F.min("flow"),
        )
        if (
            metrics["flow"] is None
            or metrics["excess"] <= error_budget * metrics["flow"]
        ):
            ranks_df = flows_df.select(
                "node", (F.col("flow") * F.col("strength")).alias("rank")
            )
            return members_df.join(ranks_df, "node").select("member", "rank")


def _chebyshev_step_sizes(damping: float) -> list[float]:
    """Return Chebyshev step sizes, which cut iterations by two thirds on an undirected graph."""
    angles = (
        math.pi * (step + 0.5) / _STEPS_PER_CYCLE for step in range(_STEPS_PER_CYCLE)
    )
    return [1 / (1 + damping * math.cos(angle)) for angle in angles]


def _assign_numeric_ids(groups_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign numeric ids to members and groups, since these shuffle faster than strings.

    The ids are non-deterministic, so both DataFrames must be materialized before use.
    """
    members_df = groups_df.groupBy("member").agg(
        F.sum(F.col("weight") * (F.col("size") - 1)).alias("strength"),
        F.sum("weight").alias("appearances"),
    )
    return (
        members_df.withColumn("node", F.monotonically_increasing_id()),
        groups_df.select("group")
        .distinct()
        .withColumn("pool", F.monotonically_increasing_id()),
    )


def _build_residual_terms(
    groups_df: DataFrame, members_df: DataFrame, group_ids_df: DataFrame, damping: float
) -> DataFrame:
    """Build each node's residual terms: ``factor`` times a ``pool``'s total flow, plus ``base``.

    A ``pool`` is a numeric group id. Each node also gets a singleton pool with a negative id. That
    term subtracts the node's own flow from the group sums and carries it through the iteration, so
    the query plan reads the previous iteration only once.
    """
    strength = F.col("strength")
    group_terms_df = (
        groups_df.join(group_ids_df, "group")
        .join(members_df, "member")
        .select("node", "pool", (damping * F.col("weight") / strength).alias("factor"))
    )
    self_terms_df = members_df.select(
        "node",
        (-1 - F.col("node")).alias("pool"),
        (-1 - damping * F.col("appearances") / strength).alias("factor"),
        ((1 - damping) / strength).alias("base"),
        "strength",
    )
    return union_by_name([group_terms_df, self_terms_df])


def _update_flows(
    terms_df: DataFrame, flows_df: DataFrame, step_size: float
) -> DataFrame:
    """Update each flow by adding ``step_size`` times its residual."""
    pool_totals_df = (
        terms_df.join(prepare_for_skew_join(flows_df.select("node", "flow")), "node")
        .groupBy("pool")
        .agg(F.sum("flow").alias("total"))
    )
    residual = F.sum(F.col("factor") * F.col("total")) + F.max("base")
    previous_flow = F.max(F.when(F.col("pool") < 0, F.col("total")))
    return (
        terms_df.join(prepare_for_skew_join(pool_totals_df), "pool")
        .groupBy("node")
        .agg(
            (previous_flow + step_size * residual).alias("flow"),
            residual.alias("residual"),
            F.max("strength").alias("strength"),
        )
    )
