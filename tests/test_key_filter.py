"""Test that Bloom filter joins return exact results and shuffle only candidate rows."""

import pytest
from pyspark.sql import functions as F

from mixledger.operators import key_filter
from mixledger.operators.merge import upsert
from mixledger.runtime import materialized
from mixledger.session import settings
from tests.builders import collect_sorted
from tests.traffic import NO_BROADCAST, incompressible_text, traffic


@pytest.mark.parametrize("words", [1, key_filter.FILTER_WORDS])
def test_bloom_joins_match_plain_joins_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 300, 6) AS key", "id")
    keys_df = spark.range(200).selectExpr("int(nullif(id % 100 * 3, 6)) AS key")
    with settings(spark, NO_BROADCAST):
        assert collect_sorted(
            key_filter.bloom_semi_join(df, keys_df)
        ) == collect_sorted(df.join(keys_df, "key", "semi"))
        unmatched_rows = collect_sorted(key_filter.bloom_anti_join(df, keys_df))
        assert unmatched_rows == collect_sorted(df.join(keys_df, "key", "anti"))


def test_upsert_does_not_shuffle_untouched_rows(spark):
    target_df = materialized(
        spark.range(2_000).withColumn("text", incompressible_text(1))
    )
    batch_df = spark.range(1_990, 2_010).withColumn("text", F.lit("new"))
    with traffic(spark) as shuffle_metrics:
        merged_rows = upsert(target_df, batch_df, ["id"]).collect()
    assert (len(merged_rows), sum(row.text == "new" for row in merged_rows)) == (
        2_010,
        20,
    )
    assert shuffle_metrics["bytes"] < 200_000
