"""Resumable backfill of daily extracts that is safe to interrupt at any point.

Each table loads one day at a time, then writes a progress marker with a digest of that day's
records. A restart runs only the steps with no matching marker, so it also reloads days that have
late-arriving records. Rows are appended with their load order, so steps are idempotent, a
late-arriving record never overrides a newer one, and no step rewrites a table.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.jobs.load import validate_and_stage
from mixledger.plans.records import build_batch_from_records
from mixledger.runtime import passing_steps, run_concurrently
from mixledger.schemas import EXTRACT_LINES, STORED_TABLES
from mixledger.sources.folders import Folder
from mixledger.sources.quarantine import UNKNOWN_TARGET, resolve_target_table
from mixledger.sources.warehouse import Warehouse

_EMPTY_DIGEST = "none"


def get_loaded_days(warehouse: Warehouse, table_name: str) -> set[date]:
    """Return the extract days that ``catch_up`` has loaded into a table."""
    markers = _get_progress_folder(warehouse).partition_values("loaded", table_name)
    return {date.fromisoformat(marker.partition("_")[0]) for marker in markers}


def catch_up(
    lines: DataFrame, warehouse: Warehouse, max_merges: int | None = None
) -> int:
    """Backfill each table's missing days, oldest first, and return the number of merges remaining.

    ``max_merges`` stops the job early, for instance to fit a maintenance window; a negative value
    defers that many merges.
    """
    progress = _get_progress_folder(warehouse)
    digests = _compute_digests(lines)
    days = sorted({day for day, _ in digests})
    markers = {
        name: set(progress.partition_values("loaded", name))
        for name in (*STORED_TABLES, UNKNOWN_TARGET)
    }

    def format_marker(day: date, name: str) -> str:
        return f"{day}_{digests.get((day, name), _EMPTY_DIGEST)}"

    pending = [
        (day, name)
        for day in days
        for name in markers
        if format_marker(day, name) not in markers[name]
    ]
    merges = [step for step in pending if step[1] != UNKNOWN_TARGET]
    deferred = set(merges) - set(merges[:max_merges])
    steps = [step for step in pending if step not in deferred]
    if not steps:
        return len(deferred)

    with passing_steps(warehouse.spark):
        tables = [name for name in STORED_TABLES if name in map(itemgetter(1), steps)]
        pending_lines = lines.filter(F.col("ds").isin({day for day, _ in steps}))
        batch = build_batch_from_records(
            validate_and_stage(pending_lines, tables), tables
        )
        # Quarantine rejected records first: once a day is marked as loaded, restarts skip it.
        warehouse.quarantine.add(batch.rejected)

        def load_day(day: date, name: str) -> None:
            if name in tables and (day, name) in digests:
                warehouse.table(name).append(
                    batch.accepted[name].filter(F.col("ds") == day)
                )
            progress.make(f"{name}/loaded={format_marker(day, name)}")

        for _, day_steps in groupby(steps, itemgetter(0)):
            run_concurrently(
                warehouse.spark, {step: partial(load_day, *step) for step in day_steps}
            )
    return len(deferred)


def _get_progress_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/progress")


def _compute_digests(lines: DataFrame) -> dict[tuple[date, str], str]:
    """Compute a digest of the records per day and table.

    The result is bounded by days times tables, so it is safe to collect to the driver.
    """
    checksum = F.sum(F.xxhash64(*EXTRACT_LINES.columns).cast("decimal(38,0)"))
    totals = lines.groupBy("ds", resolve_target_table(F.col("table_name"))).agg(
        F.count("*"), checksum
    )
    return {
        (day, name): f"{count}_{hash_sum}"
        for day, name, count, hash_sum in totals.collect()
    }
