"""Breadth-first label propagation over shared groups.

At each BFS level, a member takes the most common label among its labelled neighbours, with ties
broken by the smallest label. Those neighbours were all labelled in the previous level, so only that
frontier sends votes. Each level is one Spark job that writes only the newly reached members.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.functions.numbers import argmax
from mixledger.operators.frames import union_by_name
from mixledger.operators.groups import build_neighbour_channels
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import keeps_only_result, materialized, materialize_with_metrics


@keeps_only_result
def spread_labels(
    groups_df: DataFrame, seeds_df: DataFrame, unlabelled_df: DataFrame
) -> DataFrame:
    """Return the ``label`` and ``hops`` of each unlabelled ``member`` reachable from the seeds."""
    channels_df = materialized(build_neighbour_channels(groups_df, unlabelled_df))
    frontiers = [seeds_df]
    for hops in count(1):
        # A neighbour of the frontier is either unvisited or in one of the last two frontiers.
        recently_visited_df = union_by_name(
            frontier_df.select("member") for frontier_df in frontiers[-2:]
        )
        votes_df = _aggregate_candidate_votes(channels_df, frontiers[-1]).join(
            recently_visited_df, "member", "left_anti"
        )
        labels_df = votes_df.groupBy("member").agg(
            argmax("label", "votes").alias("label")
        )
        frontier_df, metrics = materialize_with_metrics(
            labels_df.withColumn("hops", F.lit(hops)), members=F.count("*")
        )
        frontiers.append(frontier_df)
        if not metrics["members"]:
            return union_by_name(frontiers[1:])
        if hops == 2:
            # The first levels reach most members, so pruning them leaves little to scan later.
            channels_df = materialized(
                channels_df.join(recently_visited_df, "member", "left_anti")
            )


def _aggregate_candidate_votes(
    channels_df: DataFrame, frontier_df: DataFrame
) -> DataFrame:
    """Count votes for the labels that could win for each member.

    These are the top label on its shared ``home`` channel and any label on its private channel.
    """
    senders_df = channels_df.filter(~F.col("listens")).join(frontier_df, "member")
    label_counts_df = senders_df.groupBy("channel", "label").count()
    top_labels_df = label_counts_df.groupBy("channel").agg(
        argmax("label", "count").alias("label"), F.max("count").alias("votes")
    )
    receivers_df = channels_df.filter("listens").select("member", "channel", "home")
    is_shared_channel = F.col("channel") == F.col("home")
    private_candidates_df = (
        receivers_df.filter(~is_shared_channel)
        .join(label_counts_df, "channel")
        .join(
            prepare_for_skew_join(label_counts_df.toDF("home", "label", "at_home")),
            ["home", "label"],
            "left",
        )
        .withColumn("votes", F.col("count") + F.coalesce("at_home", F.lit(0)))
    )
    return union_by_name(
        [
            receivers_df.filter(is_shared_channel).join(
                prepare_for_skew_join(top_labels_df), "channel"
            ),
            private_candidates_df,
        ]
    )
