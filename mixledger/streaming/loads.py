"""Streaming ingestion into the stored tables.

Batch loads are last-write-wins. A stream cannot control arrival order, so each row stores its load
order in hidden columns and is replaced only by a row that is later in that order. Rows that predate
the stream have no load order and are replaced by any incoming row with the same key.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from mixledger.jobs.load import batch_of_snapshots
from mixledger.plans.records import Batch, build_batch_from_records, validate_records
from mixledger.runtime import run_concurrently
from mixledger.schemas import EXTRACT_LINES, SNAPSHOTS, STORED_TABLES
from mixledger.sources.warehouse import Warehouse
from mixledger.streaming.job import StreamJob


def merge_batch_by_load_order(batch: Batch, warehouse: Warehouse) -> None:
    """Quarantine rejected records and merge the rest, keeping the latest per key by load order."""
    tasks = {
        name: partial(warehouse.table(name).append, df)
        for name, df in batch.accepted.items()
    }
    tasks["rejected"] = partial(warehouse.quarantine.add, batch.rejected)
    run_concurrently(warehouse.spark, tasks)


class SnapshotIngest(StreamJob):
    """Merges each incoming snapshot into all eight stored tables."""

    name = "snapshot_ingest"
    source = SNAPSHOTS

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_by_load_order(batch_of_snapshots(batch_df), self.warehouse)


class ExtractLoad(StreamJob):
    """Validates incoming CSV records and merges those that target one of ``tables``."""

    name = "extract_load"
    source = EXTRACT_LINES

    def __init__(
        self, warehouse: Warehouse, tables: Collection[str] = tuple(STORED_TABLES)
    ):
        super().__init__(warehouse)
        self._tables = tables

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return validate_records(stream_df, self._tables)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_by_load_order(
            build_batch_from_records(batch_df, self._tables), self.warehouse
        )
