"""Bucketed tables that can be joined and grouped on the bucket column without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mixledger.schemas import Table
from mixledger.sources.versioned import VersionedTable


class BucketedTable(VersionedTable):
    """A table that is fully overwritten on each write and bucketed by ``bucket_column``.

    Spark only tracks bucketing for catalog tables, so each write registers its directory as an
    external table and immediately drops it, leaving the files in place. Reads through this instance
    retain the bucketing metadata; all other readers see plain Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        bucket_column: str,
        buckets: int,
    ):
        super().__init__(spark, root, table)
        self._column = bucket_column
        self._buckets = buckets
        self._saved: dict[str, DataFrame] = {}

    def _save(self, df: DataFrame, folder: str, rebalance: bool = True) -> None:
        temp_table = f"spark_catalog.default.mixledger_{uuid.uuid4().hex}"
        writer = df.select(*self.table.columns).write.options(
            **self._format.write_options
        )
        writer = writer.bucketBy(self._buckets, self._column).sortBy(self._column)
        try:
            writer.saveAsTable(
                temp_table, self._format.name, path=self._folder.qualified(folder)
            )
            self._saved[f"{self._folder.path}/{folder}"] = self._spark.table(temp_table)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if len(paths) == 1 and paths[0] in self._saved:
            return self._saved[paths[0]]
        return super()._load(paths)
