"""Test that vote aggregation avoids shuffling one row per vote."""

from mixledger.operators.voting import vote_through_contexts
from tests.builders import collect_sorted
from tests.traffic import traffic


def test_voting_limits_shuffle_rows_and_breaks_ties_by_smallest_label(spark):
    shared_context_df = spark.range(400).selectExpr(
        "id AS entity", "0L AS context", "1D AS weight"
    )
    skewed_entity_df = spark.range(1, 1_200).selectExpr(
        "399L AS entity", "id AS context", "1D AS weight"
    )
    labels_df = spark.range(200).selectExpr(
        "id AS entity", "string(1199 - id) AS label"
    )
    targets_df = spark.range(200, 400).toDF("entity")
    with traffic(spark) as shuffle_metrics:
        actual = collect_sorted(
            vote_through_contexts(
                shared_context_df.union(skewed_entity_df), labels_df, targets_df
            )
        )
    assert [(entity, label, round(share, 9)) for entity, label, share in actual] == [
        (entity, "1000", 0.005) for entity in range(200, 400)
    ]
    assert shuffle_metrics["rows"] < 200 * 200 / 2
