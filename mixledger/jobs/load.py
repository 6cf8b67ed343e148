"""Stage 3: merge a batch into the stored tables.

For each key, the last row in load order is upserted, replacing any stored row in full. Timestamps
are not compared and nothing is deleted, so loading a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import (
    create_literal_df,
    repartition_small_input,
    union_by_name,
)
from mixledger.operators.merge import last_per_key, with_merge_action
from mixledger.plans.flatten import flatten
from mixledger.plans.records import (
    Batch,
    build_batch_from_records,
    build_batch_from_rows,
    validate_records,
)
from mixledger.runtime import materialize_all, materialized, run_concurrently
from mixledger.schemas import EXTRACT_LINES, LOAD_ORDER, STORED_TABLES, Table
from mixledger.sources.quarantine import Quarantine
from mixledger.sources.warehouse import Warehouse


class RejectedRecordsError(ValueError):
    """Raised when a strict load encounters a rejected record."""


@dataclass(frozen=True)
class MergeResult:
    """A table's state before and after a merge, plus the upserted rows (``winners``)."""

    table: Table
    before: DataFrame
    winners: DataFrame
    after: DataFrame

    def with_actions(self) -> DataFrame:
        """Return the merged table with the merge action for each row."""
        return with_merge_action(self.after, self.before, self.winners, self.table.key)


def deduplicate_by_key(accepted_df: DataFrame, table: Table) -> DataFrame:
    """Keep the last row in load order for each key and select only the table's columns."""
    return last_per_key(accepted_df, table.key, LOAD_ORDER).select(*table.columns)


def build_deduplicated_batch(flattened: Mapping[str, DataFrame]) -> Batch:
    """Build a deduplicated batch from flattened rows, evaluating each table's input only once.

    A single aggregation keeps the last row per key while preserving each row with a null key.
    """

    def deduplicate(name: str, df: DataFrame) -> DataFrame:
        key = STORED_TABLES[name].key
        has_null_key = F.array_contains(F.array(*map(F.isnull, key)), True)
        tagged_df = df.withColumn("_apart", F.when(has_null_key, F.struct(*LOAD_ORDER)))
        return last_per_key(tagged_df, [*key, "_apart"], LOAD_ORDER).drop("_apart")

    tables = materialize_all(*(deduplicate(name, df) for name, df in flattened.items()))
    return replace(
        build_batch_from_rows(dict(zip(flattened, tables, strict=True))),
        is_reduced=True,
    )


def batch_of_snapshots(
    snapshots: DataFrame, tables: Iterable[str] = STORED_TABLES
) -> Batch:
    """Flatten all snapshots, including reruns, into a deduplicated batch for ``tables``."""
    return build_deduplicated_batch({name: flatten(snapshots, name) for name in tables})


def merge_table(batch: Batch, warehouse: Warehouse, name: str) -> MergeResult:
    """Upsert a batch into one stored table. Fact tables rewrite only the affected days."""
    target = warehouse.table(name)
    before = target.read()
    updates = batch.accepted[name]
    if not batch.is_reduced:
        updates = materialized(last_per_key(updates, target.table.key, LOAD_ORDER))
    target.upsert(updates)
    return MergeResult(
        target.table, before, updates.select(*target.table.columns), target.read()
    )


def set_aside(
    rejected: DataFrame, quarantine: Quarantine, strict: bool = False
) -> None:
    """Quarantine rejected records, then raise if there are any and ``strict`` is set."""
    quarantine.add(rejected)
    example = rejected.first() if strict else None
    if example:
        raise RejectedRecordsError(
            f"Record {example.line_no} of the {example.table_name} extract of playlist "
            f"{example.playlist_id} on {example.ds} was rejected: {example.reason}."
        )


def load_batch(
    batch: Batch, warehouse: Warehouse, strict: bool = False
) -> dict[str, MergeResult]:
    """Concurrently quarantine a batch's rejected records and merge the rest into their tables.

    With ``strict``, any rejected record fails the load before any table is modified.
    """
    tasks = {
        name: partial(merge_table, batch, warehouse, name) for name in batch.accepted
    }
    if strict:
        set_aside(batch.rejected, warehouse.quarantine, strict=True)
    else:
        tasks["rejected"] = partial(set_aside, batch.rejected, warehouse.quarantine)
    results = run_concurrently(warehouse.spark, tasks)
    return {name: results[name] for name in batch.accepted}


def validate_and_stage(
    lines: DataFrame,
    tables: Collection[str] = tuple(STORED_TABLES),
    keep_empty_text: bool = False,
) -> DataFrame:
    """Validate raw records into a staging table, sorted for data skipping by table and day."""
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    sorted_df = repartition_small_input(lines).sortWithinPartitions("table_name", "ds")
    validated_df = validate_records(sorted_df, tables, keep_empty_text)
    return materialized(validated_df.withColumn("line", rejected_line))


def load_records(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Load raw CSV records into all eight tables and return control totals for each table."""
    validated_df = validate_and_stage(lines)
    merges = load_batch(
        build_batch_from_records(validated_df), warehouse, strict=strict
    )
    return _compute_control_totals(validated_df, merges)


def _compute_control_totals(
    validated_df: DataFrame, merges: dict[str, MergeResult]
) -> DataFrame:
    """Count each table's input, upserted, pre-merge and post-merge rows in one aggregation."""

    def tag_rows(df: DataFrame, name: str, part: str, *columns: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"), F.lit(part).alias("part"), *columns
        )

    records = validated_df.filter(F.col("table_name").isin(*merges)).select(
        *EXTRACT_LINES.key, "reason"
    )
    parts = [
        create_literal_df(
            validated_df.sparkSession, [(name,) for name in merges], "table_name string"
        ),
        records.distinct().select(
            "table_name", F.lit("record").alias("part"), "reason"
        ),
    ]
    for name, merge in merges.items():
        parts.append(tag_rows(merge.before, name, "before"))
        parts.append(tag_rows(merge.winners, name, "winner"))
        parts.append(tag_rows(merge.after, name, "after", "last_updated_at"))

    read_count, before_count, upsert_count, after_count = (
        F.count_if(F.col("part") == part)
        for part in ("record", "before", "winner", "after")
    )
    return (
        union_by_name(parts)
        .groupBy("table_name")
        .agg(
            read_count.alias("records_read"),
            F.count("reason").alias("records_rejected"),
            (after_count - before_count).alias("keys_inserted"),
            (upsert_count - (after_count - before_count)).alias("keys_updated"),
            after_count.alias("rows_after"),
            F.max("last_updated_at").alias("latest_update"),
        )
    )
