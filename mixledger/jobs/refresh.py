"""Stage orchestration: the daily refresh, single-day replay and the end-to-end pipeline."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.jobs.fetch import land_responses
from mixledger.jobs.load import (
    MergeResult,
    batch_of_snapshots,
    validate_and_stage,
    load_batch,
    merge_table,
)
from mixledger.jobs.process import write_extracts
from mixledger.jobs.transform import Build, build_and_test
from mixledger.operators.frames import collect_distinct_dates, union_by_name
from mixledger.plans.records import build_batch_from_records
from mixledger.runtime import job_pool
from mixledger.schemas import STORED_TABLES
from mixledger.sources.csv_files import read_extract_records
from mixledger.sources.warehouse import Warehouse

STAGES = ("fetch", "process", "load", "transform")


def load_snapshots(
    snapshots: DataFrame, warehouse: Warehouse, strict: bool = False
) -> dict[str, MergeResult]:
    """Merge snapshots directly into the eight tables, without intermediate CSV extracts.

    Each table is merged as soon as it is flattened. A ``strict`` load flattens all tables first.
    """
    if strict:
        return load_batch(batch_of_snapshots(snapshots), warehouse, strict=True)

    def merge_when_ready(name: str) -> MergeResult:
        return merge_table(batch_futures[name].result(), warehouse, name)

    with job_pool(warehouse.spark, 2 * len(STORED_TABLES)) as submit:
        batch_futures = {
            name: submit(batch_of_snapshots, snapshots, [name])
            for name in STORED_TABLES
        }
        merge_futures = {name: submit(merge_when_ready, name) for name in STORED_TABLES}
        warehouse.quarantine.add(
            union_by_name(future.result().rejected for future in batch_futures.values())
        )
    return {name: future.result() for name, future in merge_futures.items()}


def load_extracts(
    warehouse: Warehouse, days: Collection[date], strict: bool = False
) -> dict[str, MergeResult]:
    """Validate the warehouse's CSV extracts for ``days`` and merge them into the stored tables."""
    extracts = [warehouse.extract(name) for name in STORED_TABLES]
    records = read_extract_records(warehouse.spark, extracts, days)
    batch = build_batch_from_records(validate_and_stage(records, keep_empty_text=True))
    return load_batch(batch, warehouse, strict=strict)


def refresh(snapshots: DataFrame, lookup: DataFrame, warehouse: Warehouse) -> Build:
    """Run the daily refresh: load pending snapshots, then rebuild and test models and reports."""
    load_snapshots(snapshots, warehouse)
    return build_and_test(lookup, warehouse)


def replay_day(
    snapshots: DataFrame, warehouse: Warehouse, day: date
) -> dict[str, MergeResult]:
    """Reload one day. Its dimension rows overwrite newer ones; other days' facts are unchanged."""
    return load_snapshots(snapshots.filter(F.col("ds") == day), warehouse)


def run_pipeline(
    responses: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    start_at: str = STAGES[0],
) -> Build:
    """Run the stages from ``start_at`` onward (all four by default) for the days in ``responses``.

    Each stage reads only the previous stage's output. A failure stops the downstream stages, and
    the pipeline can be resumed from the failed stage.
    """
    if start_at not in STAGES:
        raise ValueError(
            f"Unknown stage {start_at!r}; expected one of {', '.join(STAGES)}."
        )
    stages = STAGES[STAGES.index(start_at) :]
    days = collect_distinct_dates(responses)
    if "fetch" in stages:
        land_responses(responses, warehouse)
    if "process" in stages:
        write_extracts(warehouse, days)
    if "load" in stages:
        load_extracts(warehouse, days)
    return build_and_test(lookup, warehouse)
