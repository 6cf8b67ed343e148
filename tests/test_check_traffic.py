"""Tests that key checks shuffle compact keys and scale parallelism with table size."""

from pyspark.sql import functions as F

from mixledger.plans import checks
from tests.builders import collect_sorted
from tests.traffic import traffic


def test_digests_are_shuffled_as_bytes_without_key_collisions(spark):
    digests_df = spark.range(20_000).select(
        F.md5(F.col("id").cast("string")).alias("table_id")
    )
    edge_case_keys = [
        "61" * 16,
        "61" * 16,
        "a" * 16,
        "AB" * 16,
        "ab" * 16,
        "é",
        "é",
        None,
    ]
    keys_df = digests_df.union(spark.range(1).select(F.explode(F.lit(edge_case_keys))))
    with traffic(spark) as shuffle_metrics:
        failures_df = checks.find_failing_key_values({"track_genres_joined": keys_df})
        failures = set(collect_sorted(failures_df, "key_value", "occurrences"))
    assert failures == {("61" * 16, 2), ("é", 2), (None, 1)}
    assert shuffle_metrics["bytes"] < 30 * 20_000


def test_partition_count_scales_with_table_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(checks, "SCANNED_BYTES_PER_TASK", 16_000)
    digests_df = spark.range(20_000).select(
        F.md5(F.col("id").cast("string")).alias("table_id")
    )
    model_df = warehouse.publish("intermediate", "track_genres_joined", digests_df)
    assert (
        checks.find_failing_key_values(
            {"track_genres_joined": model_df}
        ).rdd.getNumPartitions()
        >= 20
    )
