"""Filter wide rows by key, using a Bloom filter to avoid shuffling rows that cannot match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import estimate_size_bytes

FILTER_WORDS = 2**19


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and possible matches, without shuffling either.

    ``keys_df`` is broadcast as a Bloom filter of at most ``FILTER_WORDS`` 64-bit words. More keys
    raise the false positive rate but never grow the filter past that limit.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = key_hash.bitwiseAND(FILTER_WORDS - 1)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter_df, may_match, "left_anti"), rows.join(
        bloom_filter_df, may_match, "left_semi"
    )


def find_duplicate_keys(keys_df: DataFrame) -> DataFrame:
    """Return keys that occur more than once. Nulls are equal, as in ``split_by_bloom_filter``."""
    return (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .filter(F.col("count") > 1)
        .select(*keys_df.columns)
    )


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys_df``, shuffling only the rows that may match."""
    candidates_df = (
        split_by_bloom_filter(rows, keys_df)[1]
        if _both_are_large(rows, keys_df)
        else rows
    )
    return candidates_df.join(keys_df, keys_df.columns, "left_semi").select(
        *rows.columns
    )


def bloom_anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join on all columns of ``keys_df``, shuffling only the rows that may match."""
    if not _both_are_large(rows, keys_df):
        return rows.join(keys_df, keys_df.columns, "left_anti").select(*rows.columns)
    unmatched_df, candidates_df = split_by_bloom_filter(rows, keys_df)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, keys_df.columns, "left_anti")
    )


def _both_are_large(rows: DataFrame, keys_df: DataFrame) -> bool:
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimate_size_bytes(rows) > broadcast_threshold
        and estimate_size_bytes(keys_df) > broadcast_threshold
    )
