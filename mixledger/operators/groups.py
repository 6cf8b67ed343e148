"""Graphs represented as memberships: unique (``group``, ``member``) rows.

Members that share a group are neighbours. Enumerating all neighbour pairs is quadratic in the size
of the largest group, so the graph operators work directly on memberships. Only
``generate_member_pairs`` enumerates pairs, for reports that need them as output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import union_by_name
from mixledger.operators.skew import fan_out_join, prepare_for_skew_join
from mixledger.runtime import checkpoint_reliably, materialized

MAX_SMALL_GROUP_SIZE = 32


def deduplicate_groups(memberships_df: DataFrame) -> DataFrame:
    """Return the memberships of one group per distinct set of two or more members.

    ``size`` is the member count and ``weight`` is the number of groups with that exact member set.
    Sets are compared by an incrementally aggregated 128-bit hash, so they are never collected.
    """
    digests = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "member"))
        for seed in (1, 2)
    }
    unique_groups_df = (
        memberships_df.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            *[digest.alias(name) for name, digest in digests.items()],
        )
        .filter(F.col("size") > 1)
        .groupBy("size", *digests)
        .agg(F.min("group").alias("group"), F.count("*").alias("weight"))
    )
    return memberships_df.join(unique_groups_df, "group").select(
        "group", "member", "size", "weight"
    )


def generate_member_pairs(memberships_df: DataFrame) -> DataFrame:
    """Return each group's pairs with ``member`` < ``other``, keeping ``member``'s extra columns.

    Pair generation for a large group is distributed across many tasks.
    """
    others_df = memberships_df.select("group", F.col("member").alias("other"))
    return fan_out_join(memberships_df, others_df, "group").filter(
        F.col("member") < F.col("other")
    )


def build_neighbour_channels(
    groups_df: DataFrame, receivers_df: DataFrame | None = None
) -> DataFrame:
    """Build channels that deliver one message per distinct neighbour without listing all pairs.

    Each row marks a ``member`` as a receiver (``listens``) or a sender on a ``channel``. A member
    receives on two channels. The ``home`` channel is shared by all members with the same large
    groups or, if they have none, the same largest group. Each member of those groups sends on it
    once. A private channel covers the remaining neighbours, at most ``MAX_SMALL_GROUP_SIZE`` per
    group. Messages can then be aggregated once per channel for all its receivers.

    ``groups_df`` is the output of ``deduplicate_groups``. All members are receivers unless
    ``receivers_df`` restricts them.
    """
    receiver_groups_df = groups_df
    if receivers_df is not None:
        receiver_groups_df = prepare_for_skew_join(
            groups_df.join(receivers_df, "member", "left_semi")
        )
    is_large = F.col("size") > MAX_SMALL_GROUP_SIZE
    largest_group = F.max_by("group", F.struct("size", "group"))
    digests = (
        F.bit_xor(F.when(is_large, F.xxhash64(F.lit(seed), "group"))) for seed in (1, 2)
    )
    shared_channel = F.format_string("home %s %s %s", *digests, largest_group).alias(
        "home"
    )
    shared_channels_df = materialized(
        receiver_groups_df.groupBy("member").agg(
            largest_group.alias("largest"), shared_channel
        )
    )

    assigned_df = receiver_groups_df.join(shared_channels_df, "member")
    uses_shared_channel = is_large | (F.col("group") == F.col("largest"))
    group_members_df = groups_df.select("group", F.col("member").alias("other"))
    channel_groups_df = (
        assigned_df.filter(uses_shared_channel).select("home", "group").distinct()
    )
    shared_senders_df = materialized(
        fan_out_join(channel_groups_df, group_members_df, "group")
        .drop("group")
        .distinct()
    )
    private_senders_df = (
        assigned_df.filter(~uses_shared_channel)
        .join(group_members_df, "group")
        .select("member", "other", "home")
        .distinct()
        .join(shared_senders_df, ["home", "other"], "left_anti")
    )

    private_channel = F.concat(F.lit("member "), F.col("member").cast("string"))
    senders_df = shared_senders_df.select("other", "home").union(
        private_senders_df.select("other", private_channel)
    )
    subscriptions_df = shared_channels_df.select(
        "member", F.explode(F.array("home", private_channel)).alias("channel"), "home"
    )
    channels_df = union_by_name(
        [senders_df.toDF("member", "channel"), subscriptions_df]
    )
    return channels_df.withColumn("listens", F.col("home").isNotNull())


def count_neighbours(groups_df: DataFrame) -> DataFrame:
    """Count each member's distinct ``neighbours``: the senders on its channels, minus itself."""
    channels_df = checkpoint_reliably(build_neighbour_channels(groups_df))
    sender_counts_df = channels_df.filter(~F.col("listens")).groupBy("channel").count()
    received_counts_df = channels_df.filter("listens").join(
        prepare_for_skew_join(sender_counts_df), "channel"
    )
    return received_counts_df.groupBy("member").agg(
        (F.sum("count") - 1).alias("neighbours")
    )
