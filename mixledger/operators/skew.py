"""Join helpers for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution (AQE) automatically splits hot keys in ordinary shuffle joins. These
helpers cover the cases it does not handle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.runtime import materialize_with_metrics

NUM_SALTS = 32
MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SLICE = 1_000
MAX_IN_LIST_VALUES = 256
_MAX_PARTITIONS = 2**31 - 1


def salted_join(
    df: DataFrame, totals: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join per-key ``totals`` to ``df`` on a low-cardinality key, salting to avoid skew.

    Each key's rows are spread over ``NUM_SALTS`` salts, and its total is replicated for each salt.
    The salt is a hash of ``salt_columns``, so it is deterministic across task retries.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_columns), F.lit(NUM_SALTS)))
    replicated = totals.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow, usually small ``summary`` to ``df``, avoiding a shuffle where possible.

    The summary is materialized and counted first. It is broadcast if it has at most
    ``max_broadcast_rows`` rows; otherwise this falls back to ``salted_join``.
    """
    summary, metrics = materialize_with_metrics(summary, rows=F.count("*"))
    if metrics["rows"] <= max_broadcast_rows:
        return df.join(F.broadcast(summary), key, "left")
    return salted_join(df, summary, key, salt_columns)


def filter_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` value appears in ``values_df``.

    Up to ``MAX_IN_LIST_VALUES`` values are pushed down as an IN filter, which lets a scan of sorted
    Parquet skip non-matching pages. Larger sets of values use a semi join.
    """
    distinct_values = values_df.select(column).distinct()
    in_list = [value for (value,) in distinct_values.take(MAX_IN_LIST_VALUES + 1)]
    if len(in_list) <= MAX_IN_LIST_VALUES:
        return df.filter(F.col(column).isin(in_list))
    return df.join(distinct_values, column, "left_semi")


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare the output of an aggregation or join for another join on the same skewed key.

    AQE splits a skewed join only if both sides read directly from a shuffle, but such output is
    already partitioned by the key. A no-op coalesce hides that partitioning from the planner, so
    this side is shuffled again and the join can be split.
    """
    return df.coalesce(_MAX_PARTITIONS)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, slice_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Inner-join on keys whose output is far larger than their input.

    AQE detects skew by input size and would leave such a key in a single task. Instead, each key's
    right rows are split into slices of about ``slice_rows``, and its left rows are replicated per
    slice so that the slices can be joined in parallel. Keys with one slice are not replicated.
    """
    slice_counts = right.groupBy(key).agg(
        F.ceil(F.count("*") / slice_rows).cast("int").alias("_slices")
    )
    hot_keys = prepare_for_skew_join(slice_counts.filter(F.col("_slices") > 1))
    num_slices = F.coalesce("_slices", F.lit(1))
    sliced_right = right.join(hot_keys, key, "left").select(
        *right.columns, F.pmod(F.hash(*right.columns), num_slices).alias("_slice")
    )
    replicated_left = left.join(hot_keys, key, "left").select(
        *left.columns, F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("_slice")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        replicated_left.repartition(num_partitions, key, "_slice")
        .join(sliced_right, [key, "_slice"])
        .drop("_slice")
    )
