"""Versioned file-based tables that support atomic overwrites and upserts.

Spark cannot overwrite a directory that it is reading, and a failed overwrite loses rows. Each
write therefore goes to a new ``version=N`` directory and is committed by creating a marker file::

    dim_tracks/version=000002/part-*.parquet
    dim_tracks/appended=000002/part-*.parquet
    fact_track_popularity/version=000002/date=2025-09-30/part-*.parquet

A date-partitioned table writes only the changed partitions and tracks the others in a manifest. A
table with ordering columns also supports merge-on-read appends, which write only the new rows:
readers deduplicate by key, and the next version compacts them. Assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.operators import merge
from mixledger.operators.frames import (
    create_literal_df,
    collect_distinct_dates,
    estimate_size_bytes,
    union_by_name,
)
from mixledger.operators.key_filter import (
    find_duplicate_keys,
    split_by_bloom_filter,
    bloom_semi_join,
    bloom_anti_join,
)
from mixledger.schemas import Table
from mixledger.sources.folders import Folder

_COMMIT_MARKER = "_COMPLETE"
_NOTE_FILE = "_note.txt"
_DAYS_FILE = "_days.txt"
_COMPACTION_FILE_THRESHOLD = 256


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def compressed(self, codec: str) -> FileFormat:
        """Return a copy that writes with ``codec``. Readers detect the codec from the files."""
        return replace(self, write_options={**self.write_options, "compression": codec})


PARQUET = FileFormat("parquet", {"compression": "zstd"})


class VersionedTable:
    """A versioned table at ``<root>/<table.name>``.

    Until the first write, reads return the seed data in ``opening``, or no rows without it.

    ``order`` gives the names and types of the ordering columns used to deduplicate by key. The last
    row is kept, or the first with ``first_wins``. Ordering columns that are not in the table's
    schema are stored but hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        file_format: FileFormat = PARQUET,
        opening: DataFrame | None = None,
        order: Mapping[str, str] | None = None,
        first_wins: bool = False,
    ):
        self.table = table
        self._spark = spark
        self._folder = Folder(spark, f"{root}/{table.name}")
        self._format = file_format
        self._opening = opening
        self._order = list(order or {})
        self._layout = table.extended(order or {})
        self._hidden = [name for name in self._order if name not in table.types]
        self._one_per_key = merge.first_per_key if first_wins else merge.last_per_key

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return a snapshot, optionally limited to ``days``, that later writes do not affect."""
        return self._current(days).select(*self.table.columns)

    def write(
        self,
        df: DataFrame,
        days: Collection[date] = (),
        note: str = "",
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table or, if date-partitioned, the partitions in ``df`` and ``days``.

        If ``df`` lacks the hidden ordering columns, rows inherit them from the stored row with the
        same key. ``note`` is committed with the data and carried forward until a write replaces it.
        ``rebalance`` writes few files per partition and splits large partitions across tasks;
        disable it for input that was read by date partition.
        """
        key_cols = list(self.table.key)
        date_col = self.table.day_column
        if not set(self._hidden) <= set(df.columns):
            ordering_df = self._current().filter(F.col(self._hidden[0]).isNotNull())
            df = df.join(ordering_df.select(*key_cols, *self._hidden), key_cols, "left")
        if date_col and (uncompacted_days := set(self._appended_days()) - set(days)):
            unchanged_df = self._current(
                uncompacted_days - set(collect_distinct_dates(df, date_col))
            )
            df = df.select(*unchanged_df.columns).unionByName(unchanged_df)

        existing_versions = self._folder.partition_values("version")
        version = f"version={max(map(int, existing_versions), default=0) + 1:06d}"
        self._save(df, version, rebalance)
        if date_col:
            for empty_day in set(days) - set(self._days_in(version)):
                self._folder.make(f"{version}/{date_col}={empty_day}")
            manifest = self._day_folders() | self._days_in(version)
            self._folder.write_text(
                f"{version}/{_DAYS_FILE}", "\n".join(manifest.values())
            )
        if note := note or self.note():
            self._folder.write_text(f"{version}/{_NOTE_FILE}", note)
        self._folder.write_text(f"{version}/{_COMMIT_MARKER}", "")

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch with one row per key, regardless of the ordering columns."""
        days = self._days_to_rewrite(batch_df)
        merged_df = merge.upsert(
            self._current(days), self._laid_out(batch_df), self.table.key
        )
        self.write(merged_df, days or self._appended_days())

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``, using all of its columns as the join key."""
        days = self._days_to_rewrite(bloom_semi_join(self._current(), keys_df))
        remaining_df = bloom_anti_join(self._current(days), keys_df)
        self.write(remaining_df, days or self._appended_days())

    def keep_latest(self, batch_df: DataFrame) -> None:
        """Merge a batch by key and ordering columns, rewriting the table or affected partitions.

        Only rows with duplicate keys are compared; other stored rows are not shuffled.
        """
        days = self._days_to_rewrite(batch_df)
        key_cols = list(self.table.key)
        incoming_df = self._laid_out(batch_df)
        stored_df = self._current(days)
        duplicate_keys = find_duplicate_keys(
            incoming_df.select(*key_cols).unionByName(stored_df.select(*key_cols))
        )
        (inserts_df, incoming_conflicts_df), (unchanged_df, stored_conflicts_df) = (
            split_by_bloom_filter(incoming_df, duplicate_keys),
            split_by_bloom_filter(stored_df, duplicate_keys),
        )
        conflicts_df = union_by_name(
            [
                incoming_conflicts_df.withColumn("_arriving", F.lit(True)),
                stored_conflicts_df,
            ]
        )
        deduped_df = self._one_per_key(
            conflicts_df, key_cols, [*self._order, "_arriving"]
        ).drop("_arriving")
        changed_df = inserts_df.unionByName(deduped_df)
        if self.table.day_column:
            changed_df = changed_df.hint("rebalance", self.table.day_column)
        self.write(
            unchanged_df.unionByName(changed_df),
            days or self._appended_days(),
            rebalance=False,
        )

    def append(self, batch_df: DataFrame) -> None:
        """Append the deduplicated batch as the merge-on-read equivalent of ``keep_latest``.

        Appends are idempotent, so a failed append can be retried. The table is compacted once the
        appended data reaches both the file count threshold and the size of the data to rewrite.
        """
        deduped_df = self._one_per_key(
            self._laid_out(batch_df), self.table.key, self._order
        )
        self._save(deduped_df, self._appended_folder())
        if (
            self._folder.count_files(self._appended_folder())
            >= _COMPACTION_FILE_THRESHOLD
        ):
            base_df = self._written(self._days_to_rewrite())
            if estimate_size_bytes(
                self._load(self._appended_paths())
            ) >= estimate_size_bytes(base_df):
                self.compact()

    def compact(self) -> None:
        """Compact any appended rows into a new version, so that reads need no merge."""
        if self._appended_paths():
            self.write(self._current(self._days_to_rewrite()), self._appended_days())

    def days(self) -> list[date]:
        """Return the dates of all written partitions in ascending order."""
        return sorted({*self._day_folders(), *self._appended_days()})

    def note(self) -> str:
        """Return the latest committed note, or an empty string if there is none."""
        latest_version = self._newest_version()
        path = f"{latest_version}/{_NOTE_FILE}"
        return (
            self._folder.read_text(path)
            if latest_version and self._folder.has(path)
            else ""
        )

    def current_paths(self, days: Collection[date] | None = None) -> list[str]:
        """Return the current data directories for external readers. Call ``compact`` first."""
        if self.table.day_column:
            return self._paths_of(self._day_folders(), days)
        latest_version = self._newest_version()
        return [f"{self._folder.path}/{latest_version}"] if latest_version else []

    def _current(self, days: Collection[date] | None = None) -> DataFrame:
        base_df = self._written(days)
        appended_paths = self._appended_paths(days)
        return (
            self._winners(self._load(appended_paths), base_df)
            if appended_paths
            else base_df
        )

    def _winners(self, incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return merge.merge_latest_by_key(
            stored_df, incoming_df, self.table.key, self._order, self._one_per_key
        )

    def _written(self, days: Collection[date] | None) -> DataFrame:
        if self._opening is None or self._newest_version():
            return self._load(self.current_paths(days))
        df = self._laid_out(self._opening.select(*self.table.columns))
        return df if days is None else df.filter(df[self.table.day_column].isin(*days))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        null_cols = {
            name: F.lit(None).cast(self._layout.types[name]) for name in self._hidden
        }
        input_cols = set(df.columns)
        return df.select(
            *[
                c if c in input_cols else null_cols[c].alias(c)
                for c in self._layout.columns
            ]
        )

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self._spark, [], self._layout.ddl)
        return (
            self._spark.read.format(self._format.name)
            .schema(self._layout.ddl)
            .options(basePath=self._folder.path, **self._format.read_options)
            .load(paths)
            .select(*self._layout.columns)
        )

    def _save(self, df: DataFrame, subdir: str, rebalance: bool = True) -> None:
        partition_cols = [self.table.day_column] if self.table.day_column else []
        df = df.select(*self._layout.columns)
        if partition_cols and rebalance:
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *self.table.key
            )
        writer = df.write.format(self._format.name).options(
            **self._format.write_options
        )
        writer.partitionBy(*partition_cols).save(
            f"{self._folder.path}/{subdir}", mode="append"
        )

    def _newest_version(self) -> str | None:
        return next(_list_committed_versions(self._folder), None)

    def _appended_folder(self) -> str:
        return (self._newest_version() or "version=000000").replace(
            "version", "appended"
        )

    def _appended_days(self) -> dict[date, str]:
        return self._days_in(self._appended_folder()) if self.table.day_column else {}

    def _appended_paths(self, days: Collection[date] | None = None) -> list[str]:
        if self.table.day_column:
            return self._paths_of(self._appended_days(), days)
        subdir = self._appended_folder()
        return [f"{self._folder.path}/{subdir}"] if self._folder.has(subdir) else []

    def _paths_of(
        self, partitions: Mapping[date, str], days: Collection[date] | None
    ) -> list[str]:
        subdirs = (
            subdir for day, subdir in partitions.items() if days is None or day in days
        )
        return [f"{self._folder.path}/{subdir}" for subdir in subdirs]

    def _days_in(self, subdir: str) -> dict[date, str]:
        date_col = self.table.day_column
        days = self._folder.partition_values(date_col, subdir)
        return {date.fromisoformat(day): f"{subdir}/{date_col}={day}" for day in days}

    def _day_folders(self) -> dict[date, str]:
        """Map dates to partition paths via the latest manifest, listing versions that lack one."""
        partitions: dict[date, str] = {}
        for version in _list_committed_versions(self._folder):
            if self._folder.has(f"{version}/{_DAYS_FILE}"):
                manifest = self._folder.read_text(f"{version}/{_DAYS_FILE}").split()
                return {
                    date.fromisoformat(path.rpartition("=")[2]): path
                    for path in manifest
                } | partitions
            partitions = self._days_in(version) | partitions
        return partitions

    def _days_to_rewrite(self, batch_df: DataFrame | None = None) -> set[date] | None:
        """Return the batch and appended partition dates, or ``None`` for a full rewrite."""
        if not (self.table.day_column and self._newest_version()):
            return None
        batch_days = (
            []
            if batch_df is None
            else collect_distinct_dates(batch_df, self.table.day_column)
        )
        return {*batch_days, *self._appended_days()}


def _list_committed_versions(folder: Folder) -> Iterator[str]:
    """Yield a table's committed version directories, newest first."""
    numbers = sorted(folder.partition_values("version"), key=int, reverse=True)
    return (
        f"version={number}"
        for number in numbers
        if folder.has(f"version={number}/{_COMMIT_MARKER}")
    )


def list_superseded_paths(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the superseded directories under ``root`` for a retention job to delete.

    Uncommitted versions are excluded, since a job may still be writing them.
    """
    folder = Folder(spark, root)
    partitions_by_version = {
        version: {name for name in folder.subfolders(version) if "=" in name}
        for version in _list_committed_versions(folder)
    }
    if not partitions_by_version:
        for name in folder.subfolders():
            if "=" not in name:
                yield from list_superseded_paths(spark, f"{root}/{name}")
    for number in folder.partition_values("appended"):
        if any(
            int(number) < int(version.partition("=")[2])
            for version in partitions_by_version
        ):
            yield f"{root}/appended={number}"
    rewritten: set[str] = set()
    for index, (version, partitions) in enumerate(partitions_by_version.items()):
        if index and partitions <= rewritten:
            yield f"{root}/{version}"
        else:
            yield from (
                f"{root}/{version}/{partition}"
                for partition in sorted(partitions & rewritten)
            )
        rewritten |= partitions
