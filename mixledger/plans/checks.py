"""Data quality checks: stored tables must be non-empty, and model keys unique and not null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import (
    create_literal_df,
    estimate_scan_bytes,
    union_by_name,
)
from mixledger.operators.key_filter import find_duplicate_keys, split_by_bloom_filter
from mixledger.plans.models import MODELS
from mixledger.schemas import STORED_TABLES

_FAILURE_COUNTS_SCHEMA = (
    "table_name string, check_name string, column_name string, failures bigint"
)
CHECK_RESULTS_SCHEMA = f"{_FAILURE_COUNTS_SCHEMA}, passed boolean"
SCANNED_BYTES_PER_TASK = 8 * 2**20
FINGERPRINT_BITS = 40

# An artist id appears once per playlist of that artist, so prefiltering would remove few rows.
_HIGH_DUPLICATION_KEY = "artist_id"


def find_failing_key_values(
    models: Mapping[str, DataFrame], written: bool = False
) -> DataFrame:
    """Return the duplicate and null key values in ``models``, with the row count for each.

    ``written`` models are cheap to rescan, so a prefilter pass eliminates most of their keys first.
    """
    keys_by_hashed: dict[bool, list[DataFrame]] = {}
    keys_to_prefilter: list[DataFrame] = []
    for model_index, (name, df) in enumerate(models.items()):
        key = MODELS[name].key
        keys = df.select(
            F.lit(model_index).alias("number"), F.col(key).alias("key_value")
        )
        if written and key != _HIGH_DUPLICATION_KEY:
            keys_to_prefilter.append(keys)
        else:
            keys_by_hashed.setdefault(key == "table_id", []).append(keys)
    if keys_to_prefilter:
        keys_by_hashed.setdefault(False, []).append(
            _find_candidate_violations(union_by_name(keys_to_prefilter))
        )
    is_null = F.col("key_value").isNull()
    check_name = F.when(is_null, "not_null").otherwise("unique").alias("check_name")
    key_counts = union_by_name(
        _count_key_values(union_by_name(keys), is_hashed)
        for is_hashed, keys in keys_by_hashed.items()
    )
    violations = key_counts.filter(is_null | (F.col("occurrences") > 1))
    model_name = F.get(F.lit(list(models)), "number").alias("model")
    return violations.select(model_name, "key_value", check_name, "occurrences")


def _find_candidate_violations(keys: DataFrame) -> DataFrame:
    """Return all rows with a null or duplicate ``key_value``, plus a few false positives.

    Only fingerprints are shuffled. Equal keys have equal fingerprints, so a key whose fingerprint
    occurs once is unique.
    """
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, estimate_scan_bytes(keys) // SCANNED_BYTES_PER_TASK
    )
    is_null = F.col("key_value").isNull()
    fingerprint = F.xxhash64("number", "key_value").bitwiseAND(2**FINGERPRINT_BITS - 1)
    non_null_keys = keys.filter(~is_null).withColumn("fingerprint", fingerprint)
    duplicates = find_duplicate_keys(
        non_null_keys.select("fingerprint").repartition(num_partitions, "fingerprint")
    )
    return (
        split_by_bloom_filter(non_null_keys, duplicates)[1]
        .drop("fingerprint")
        .unionByName(keys.filter(is_null))
    )


def _count_key_values(keys: DataFrame, is_hashed: bool) -> DataFrame:
    """Count the occurrences of each ``key_value`` per model index (``number``).

    Hashed keys are almost all unique, so map-side aggregation would only waste memory. Their hex
    digests are shuffled as 16-byte binary values, with the partition count scaled to the input size.
    """
    occurrences = F.count("*").alias("occurrences")
    if not is_hashed:
        return keys.groupBy("key_value", "number").agg(occurrences)
    shuffle_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = F.when(F.col("is_digest"), F.unhex("key_value"))
    unpacked = F.when(F.col("is_digest"), F.lower(F.hex("packed")))
    return (
        keys.withColumn("is_digest", F.col("key_value").rlike(r"\A[0-9a-f]{32}\z"))
        .withColumn("packed", packed.otherwise(F.col("key_value").cast("binary")))
        .repartition(
            max(
                shuffle_partitions, estimate_scan_bytes(keys) // SCANNED_BYTES_PER_TASK
            ),
            "packed",
        )
        .groupBy("packed", "is_digest", "number")
        .agg(occurrences)
        .withColumn("key_value", unpacked.otherwise(F.col("packed").cast("string")))
        .drop("packed", "is_digest")
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    models: Mapping[str, DataFrame],
    written: bool = False,
) -> DataFrame:
    """Return the check results for ``models`` and for the stored tables in ``tables``.

    All key checks share one aggregation over the key columns. A duplicate value counts as one
    failure regardless of how often it occurs; each null row counts as one failure.
    """
    stored_names = [name for name in tables if name in STORED_TABLES]
    key_failures = find_failing_key_values(models, written).select(
        F.col("model").alias("table_name"),
        "check_name",
        F.when(F.col("key_value").isNull(), F.col("occurrences"))
        .otherwise(1)
        .alias("failures"),
    )
    # Each not_empty check starts at one failure, offset by -1 if the table has at least one row.
    non_empty_offsets = [
        tables[name]
        .select(
            F.lit(name).alias("table_name"),
            F.lit("not_empty").alias("check_name"),
            F.lit(-1).alias("failures"),
        )
        .limit(1)
        for name in stored_names
    ]
    checks = [(name, "not_empty", None, 1) for name in stored_names]
    checks += [
        (name, check, MODELS[name].key, 0)
        for name in models
        for check in ("unique", "not_null")
    ]
    initial_counts = create_literal_df(
        key_failures.sparkSession, checks, _FAILURE_COUNTS_SCHEMA
    ).coalesce(1)
    return (
        union_by_name([initial_counts, key_failures, *non_empty_offsets])
        .groupBy("table_name", "check_name")
        .agg(
            F.max("column_name").alias("column_name"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )
