"""Classification by weighted voting: infer an entity's label from entities in the same contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.functions.numbers import argmax, deterministic_sum
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import keeps_only_result, materialized, materialize_with_metrics

VOTES_PER_TASK = 400_000
HOT_ENTITY_CONTEXT_THRESHOLD = 1_000


@keeps_only_result
def vote_through_contexts(
    contexts: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``targets`` with each ``entity``'s predicted ``label`` and a ``confidence`` in [0, 1].

    ``contexts`` has columns ``entity``, ``context`` and ``weight``; ``labels`` has ``entity`` and
    ``label``. Label frequencies are computed over each context's labelled members, and an entity's
    scores are the weighted sum over its contexts, so no pairwise join of entities is needed. Each
    context's member count is smoothed by adding one, which down-weights small contexts. An entity
    with no votes falls back to the most frequent label, with that label's share as its confidence.

    Votes are never sampled or truncated. Labels are encoded as order-preserving ids, and each
    context's votes stay packed in one map until they reach the task that aggregates the entity.
    """
    label_ids = labels.select("label").distinct().orderBy("label")
    label_ids = materialized(
        label_ids.withColumn("number", F.monotonically_increasing_id())
    )
    encoded_labels = labels.join(
        label_ids.toDF("name", "number"), F.col("label").eqNullSafe(F.col("name"))
    )
    entity_labels = encoded_labels.groupBy("entity").agg(
        F.collect_list("number").alias("numbers")
    )
    labelled = materialized(
        contexts.select("entity", "context").join(
            prepare_for_skew_join(entity_labels), "entity"
        )
    )
    voter_counts = labelled.groupBy("context").agg(
        (F.count_distinct("entity") + 1).alias("voters")
    )
    context_votes = (
        labelled.select("context", F.explode("numbers").alias("number"))
        .groupBy("context", "number")
        .count()
        .groupBy("context")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("number", "count"))).alias(
                "votes"
            )
        )
        .join(voter_counts, "context")
    )
    predictions = (
        _select_top_labels(contexts.join(targets, "entity", "left_semi"), context_votes)
        .filter(F.col("confidence").isNotNull())
        .join(label_ids, "number")
        .drop("number")
    )
    most_frequent_label = (
        labels.groupBy("label")
        .count()
        .agg(
            F.struct(
                argmax("label", "count").alias("label"),
                (F.max("count") / F.sum("count")).alias("confidence"),
            )
        )
    )
    return (
        targets.join(predictions, "entity", "left")
        .withColumn("fallback", most_frequent_label.scalar())
        .select(
            *targets.columns,
            F.coalesce("label", "fallback.label").alias("label"),
            F.coalesce("confidence", "fallback.confidence").alias("confidence"),
        )
    )


def _select_top_labels(memberships: DataFrame, context_votes: DataFrame) -> DataFrame:
    """Return each entity's top-scoring label id (``number``) and its ``confidence``.

    Entities with more than ``HOT_ENTITY_CONTEXT_THRESHOLD`` contexts are partially aggregated in
    their current partitions instead of being repartitioned into a single task.
    """
    hot_flags = memberships.groupBy("entity").agg(
        (F.count("*") > HOT_ENTITY_CONTEXT_THRESHOLD).alias("is_busy")
    )
    entity_votes, metrics = materialize_with_metrics(
        memberships.join(prepare_for_skew_join(hot_flags), "entity").join(
            prepare_for_skew_join(context_votes), "context"
        ),
        votes=F.zeroifnull(F.sum(F.size("votes"))),
    )

    def aggregate_votes(df: DataFrame) -> DataFrame:
        return (
            df.select(
                "entity",
                "weight",
                "voters",
                F.explode("votes").alias("number", "count"),
            )
            .groupBy("entity", "number")
            .agg(
                deterministic_sum(
                    F.col("weight") * F.col("count") / F.col("voters")
                ).alias("score")
            )
            .groupBy("entity")
            .agg(
                argmax("number", "score").alias("number"),
                F.try_divide(F.max("score"), deterministic_sum(F.col("score"))).alias(
                    "confidence"
                ),
            )
        )

    parallelism = entity_votes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["votes"] // VOTES_PER_TASK)
    non_hot_votes = entity_votes.filter(~F.col("is_busy")).repartition(
        num_partitions, "entity"
    )
    return aggregate_votes(non_hot_votes).unionByName(
        aggregate_votes(entity_votes.filter("is_busy"))
    )
