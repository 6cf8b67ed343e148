"""Jaccard similarity joins: generate candidate pairs by prefix filtering or LSH, then verify them.

Identical sets are deduplicated before comparison and always match each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.functions.lists import bind_once
from mixledger.operators.frames import union_by_name
from mixledger.operators.skew import fan_out_join, prepare_for_skew_join
from mixledger.runtime import materialized

CandidateGenerator = Callable[[DataFrame, Fraction], DataFrame]
"""Maps rows of ``set``, ``size`` and ``members`` to candidate pairs of ``set`` and ``other``."""


def by_prefixes(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs with no false negatives by prefix filtering (Xiao et al., 2008).

    Members are ordered rarest first, and both sets must have enough members remaining (``left``)
    from their first shared member onward. Very frequent members fall outside the prefixes and
    generate no pairs. Pairs from any other hot member are spread across tasks.
    """
    set_members = distinct_sets.select(
        "set", "size", F.explode("members").alias("member")
    )
    shared_members = set_members.groupBy("member").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("set").orderBy(F.desc("count"), "member")
    ranked = set_members.join(prepare_for_skew_join(shared_members), "member").select(
        "member", "set", "size", F.row_number().over(frequency_window).alias("left")
    )
    ranked = materialized(ranked)

    size, remaining = F.col("size"), F.col("left")
    probe_prefixes = ranked.filter(
        _meets_jaccard_threshold(remaining, size + remaining, threshold)
    )
    index_prefixes = ranked.filter(
        _meets_jaccard_threshold(remaining, 2 * size, threshold)
    ).toDF("member", "other", "other_size", "other_left")
    other_size = F.col("other_size")
    is_smaller = (other_size < size) | (
        (other_size == size) & (F.col("other") < F.col("set"))
    )
    return (
        fan_out_join(probe_prefixes, index_prefixes, "member")
        .filter(
            is_smaller
            & _meets_jaccard_threshold(
                F.least(remaining, "other_left"), size + other_size, threshold
            )
        )
        .select("set", "other")
        .distinct()
    )


def by_minhash_bands(
    distinct_sets: DataFrame,
    threshold: Fraction,
    rows_per_band: int = 3,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Generate candidate pairs by MinHash LSH: sets whose signatures match in at least one band.

    Dissimilar sets rarely collide. The number of bands is chosen so that the false negative rate
    for pairs at the threshold is at most ``miss_rate``.
    """
    collision_prob = float(threshold) ** rows_per_band
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )

    def compute_buckets(hashes: Column) -> Column:
        def compute_minhash(band: Column, row: int) -> Column:
            return F.array_min(
                F.transform(hashes, lambda x: F.xxhash64(band, F.lit(row), x))
            )

        def hash_band(band: Column) -> Column:
            return F.xxhash64(
                *(compute_minhash(band, row) for row in range(rows_per_band))
            )

        return F.transform(F.sequence(F.lit(1), F.lit(num_bands)), hash_band)

    member_hashes = F.transform("members", lambda member: F.xxhash64(member))
    bucketed = materialized(
        distinct_sets.select(
            "set", F.explode(bind_once(member_hashes, compute_buckets)).alias("bucket")
        )
    )
    collisions = fan_out_join(bucketed, bucketed.toDF("other", "bucket"), "bucket")
    return (
        collisions.filter(F.col("set") < F.col("other"))
        .select("set", "other")
        .distinct()
    )


def find_similar_pairs(
    sets: DataFrame,
    threshold: Fraction,
    generate_candidates: CandidateGenerator = by_prefixes,
) -> DataFrame:
    """Return the row pairs whose Jaccard similarity is at least ``threshold`` (must be positive).

    ``sets`` must have a unique ``id`` and a non-empty array of distinct ``members``. The result has
    ``id_a`` < ``id_b``, ``size_a``, ``size_b``, ``shared`` and ``jaccard``.
    """
    digest = F.sha2(F.to_json(F.sort_array("members")), 256).alias("set")
    keyed_sets = materialized(
        sets.select("id", "members", digest, F.size("members").alias("size"))
    )
    distinct_sets = keyed_sets.groupBy("set", "size").agg(
        F.any_value("members").alias("members")
    )
    duplicate_sets = (
        keyed_sets.groupBy("set", "size").count().filter(F.col("count") > 1)
    )
    matches = union_by_name(
        [
            _verify_candidates(
                generate_candidates(distinct_sets, threshold), distinct_sets, threshold
            ),
            duplicate_sets.select(
                "set", F.col("set").alias("other"), F.col("size").alias("shared")
            ),
        ]
    )

    id_and_size = F.struct("id", "size")
    left_df = matches.join(keyed_sets.select("set", id_and_size.alias("one")), "set")
    right_df = keyed_sets.select(F.col("set").alias("other"), id_and_size.alias("two"))
    a = F.least("one", "two")
    b = F.greatest("one", "two")
    return (
        fan_out_join(left_df, right_df, "other")
        .filter((F.col("set") != F.col("other")) | (F.col("one.id") < F.col("two.id")))
        .select(
            a["id"].alias("id_a"),
            b["id"].alias("id_b"),
            a["size"].alias("size_a"),
            b["size"].alias("size_b"),
            "shared",
            (F.col("shared") / (a["size"] + b["size"] - F.col("shared"))).alias(
                "jaccard"
            ),
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether sets sharing ``overlap`` members meet the threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("bigint") * (numerator + denominator)
        >= size_sum.cast("bigint") * numerator
    )


def _verify_candidates(
    candidates: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    other_sets = distinct_sets.toDF("other", "other_size", "other_members")
    return (
        candidates.join(distinct_sets, "set")
        .join(other_sets, "other")
        .withColumn("shared", F.size(F.array_intersect("members", "other_members")))
        .filter(
            _meets_jaccard_threshold(
                F.col("shared"), F.col("size") + F.col("other_size"), threshold
            )
        )
        .select("set", "other", "shared")
    )
