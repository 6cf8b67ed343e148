"""Read-only access to a directory of input tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from mixledger.schemas import ALL_TABLES
from mixledger.sources.folders import Folder


class Dataset(Mapping[str, DataFrame]):
    """A lazy mapping of the existing ``<data_dir>/<name>.parquet`` tables, with explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = Folder(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: object) -> bool:
        return name in ALL_TABLES and self._folder.has(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"There is no table {name} in {self._folder.path}.")
            reader = self._spark.read.schema(ALL_TABLES[name].ddl)
            self._opened[name] = reader.parquet(f"{self._folder.path}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (name for name in ALL_TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)
