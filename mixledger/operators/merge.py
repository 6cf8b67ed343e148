"""Deduplicate rows by key and merge batches into existing tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.operators.key_filter import bloom_semi_join, bloom_anti_join


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last full row per key by ``order``, plus any additional per-key ``aggregates``.

    Uses an aggregation rather than a window to get map-side partial aggregation, so even a heavily
    skewed key shuffles only one row per task. Nulls sort first.
    """
    return _one_per_key(F.max_by, rows, key, order, *aggregates)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, using the same approach as ``last_per_key``."""
    return _one_per_key(F.min_by, rows, key, order)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in key]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order)).alias("_chosen")
    aggregated_df = rows.groupBy(*key).agg(selected_row, *aggregates)
    columns = [name if name in key else f"_chosen.{name}" for name in rows.columns]
    return aggregated_df.select(*columns, *aggregated_df.columns[len(key) + 1 :])


def upsert(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and fully replace rows with matching keys. Nothing is deleted.

    ``batch_df`` must have one row per key. It always takes precedence, even with nulls or an older
    timestamp. Existing rows that cannot match the batch are not shuffled.
    """
    unchanged_df = bloom_anti_join(existing_df, batch_df.select(*key))
    return unchanged_df.select(*existing_df.columns).unionByName(
        batch_df.select(*existing_df.columns)
    )


def merge_latest_by_key(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    deduplicate: Callable[..., DataFrame] = last_per_key,
) -> DataFrame:
    """Return the latest row per key by ``order`` across both inputs. The batch wins ties.

    Unlike an upsert, the result does not depend on the order in which batches arrive. Existing rows
    are aggregated only if their key appears in the batch.
    """
    keys_df = batch_df.select(*key).distinct()
    unchanged_df = bloom_anti_join(existing_df, keys_df)
    matched_df = bloom_semi_join(existing_df, keys_df)
    incoming_df = batch_df.select(*existing_df.columns, F.lit(True).alias("_arriving"))
    combined_df = incoming_df.unionByName(matched_df, allowMissingColumns=True)
    latest_df = deduplicate(combined_df, key, [*order, "_arriving"]).drop("_arriving")
    return unchanged_df.select(*existing_df.columns).unionByName(latest_df)


def with_merge_action(
    merged_df: DataFrame,
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Add an ``action`` column to an upsert result: ``inserted``, ``updated`` or ``kept``."""
    key = list(key)
    existing_keys_df = existing_df.select(*key, F.lit("updated").alias("action"))
    batch_actions_df = (
        batch_df.select(*key)
        .join(existing_keys_df, key, "left")
        .fillna({"action": "inserted"})
    )
    labelled_df = merged_df.join(batch_actions_df, key, "left").fillna(
        {"action": "kept"}
    )
    return labelled_df.select(*merged_df.columns, "action")
