"""Test merge, ranking and skew join operators against simple reference implementations."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mixledger.operators.frames import create_literal_df
from mixledger.operators.merge import merge_latest_by_key, last_per_key, upsert
from mixledger.operators.ranking import with_descending_rank
from mixledger.operators.skew import fan_out_join, broadcast_or_salted_join
from tests.builders import collect_sorted

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)
scores = st.none() | st.sampled_from([-(2**31), -1, 0, 7, 2**20, 2**31 - 1])
keys = st.sampled_from(["a", "A", "a ", "b"])
KEYED_SCHEMA = "key string, value int, turn int"


@few_examples
@given(stored=st.dictionaries(keys, scores), arrivals=st.lists(st.tuples(keys, scores)))
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, arrivals):
    batch_df = create_literal_df(
        spark, [(*row, seq) for seq, row in enumerate(arrivals)], KEYED_SCHEMA
    )
    latest_df = last_per_key(batch_df, ["key"], ["turn"])
    merged_df = upsert(
        create_literal_df(spark, stored.items(), "key string, value int"),
        latest_df,
        ["key"],
    )
    expected = sorted((stored | dict(arrivals)).items(), key=repr)
    assert (
        collect_sorted(merged_df)
        == collect_sorted(upsert(merged_df, latest_df, ["key"]))
        == expected
    )


def test_merge_keeps_latest_row_and_prefers_batch_on_ties(spark):
    target_df = create_literal_df(
        spark, [("newer", 0, 9), ("tied", 0, 5), ("unplaced", 0, None)], KEYED_SCHEMA
    )
    batch_df = create_literal_df(
        spark, [(key, 1, 5) for key in ("newer", "tied", "unplaced")], KEYED_SCHEMA
    )
    merged_df = merge_latest_by_key(target_df, batch_df, ["key"], ["turn"])
    assert collect_sorted(merged_df) == [
        ("newer", 0, 9),
        ("tied", 1, 5),
        ("unplaced", 1, 5),
    ]


@few_examples
@given(values=st.lists(scores, min_size=4))
def test_descending_rank_counts_strictly_higher_scores_with_nulls_first(spark, values):
    df = create_literal_df(spark, enumerate(values), "id int, score int")
    sort_keys = [float("inf") if value is None else value for value in values]
    expected = {
        i: 1 + sum(other > sort_key for other in sort_keys)
        for i, sort_key in enumerate(sort_keys)
    }
    ranked_df = with_descending_rank(df, "score", "rank", ["id"])
    assert dict(collect_sorted(ranked_df, "id", "rank")) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_broadcast_and_salted_joins_match_plain_left_join(spark, broadcast_rows):
    df = spark.range(90).withColumn("key", F.col("id") % 3)
    counts_df = df.filter("key > 0").groupBy("key").count()
    joined_df = broadcast_or_salted_join(df, counts_df, "key", ["id"], broadcast_rows)
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(counts_df, "key", "left")
    )


def test_fan_out_join_splits_hot_key_across_partitions_and_matches_plain_join(spark):
    left_df = spark.range(120).select(
        (F.col("id") >= 100).alias("key"), F.col("id").alias("a")
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = fan_out_join(left_df, right_df, "key", slice_rows=10)
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    hot_key_partitions_df = (
        joined_df.select("key", F.spark_partition_id()).distinct().filter(~F.col("key"))
    )
    assert hot_key_partitions_df.count() > 1
