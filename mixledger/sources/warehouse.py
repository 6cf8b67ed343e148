"""The warehouse directory that holds all job output."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from mixledger.schemas import GENRE_CATEGORIES, LOAD_ORDER_FIELDS, STORED_TABLES, Table
from mixledger.sources.archive import DocumentArchive
from mixledger.sources.bucketed import BucketedTable
from mixledger.sources.csv_files import get_extract_table
from mixledger.sources.quarantine import Quarantine
from mixledger.sources.versioned import VersionedTable

_TABLES = {**STORED_TABLES, GENRE_CATEGORIES.name: GENRE_CATEGORIES}


class Warehouse(Mapping[str, DataFrame]):
    """Provides access by name to the stored tables, genre lookup and related data under ``root``.

    ``opening`` holds seed data that predates the warehouse. Reads return it unchanged until the
    first write to that table. Without ``opening``, all tables start empty. Instances are stateless,
    so a new instance on the same root resumes where another stopped.

    JSON documents and CSV extracts are written with ``text_compression``, such as ``gzip``. Both
    compressed and uncompressed files are readable, so the setting may change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        opening: Mapping[str, DataFrame] | None = None,
        text_compression: str = "none",
    ):
        self.spark = spark
        self.root = root
        self._opening = {} if opening is None else opening
        self._text_compression = text_compression

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def __iter__(self) -> Iterator[str]:
        return iter(_TABLES)

    def __len__(self) -> int:
        return len(_TABLES)

    def table(self, name: str) -> VersionedTable:
        """Return a writable table. Stored tables track load order in hidden columns."""
        return VersionedTable(
            self.spark,
            f"{self.root}/tables",
            _TABLES[name],
            opening=self._opening.get(name),
            order=LOAD_ORDER_FIELDS if name in STORED_TABLES else None,
        )

    def archived(self, name: str) -> VersionedTable:
        """Return the table of rows that the retention job archived from stored table ``name``."""
        return VersionedTable(self.spark, f"{self.root}/archive", STORED_TABLES[name])

    def extract(self, name: str) -> VersionedTable:
        """Return the table of daily CSV extracts that feed the stored table ``name``."""
        root = f"{self.root}/extracts"
        return get_extract_table(
            self.spark, root, STORED_TABLES[name], self._text_compression
        )

    @property
    def documents(self) -> DocumentArchive:
        return DocumentArchive(
            self.spark, f"{self.root}/documents", self._text_compression
        )

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, f"{self.root}/quarantine")

    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        day_column: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Atomically overwrite the derived table ``<layer>/<name>`` and return the written rows.

        ``day_column`` partitions the table by date to allow partition pruning. Disable
        ``rebalance`` if ``df`` is already partitioned by date.
        """
        table_def = Table(name, dict(df.dtypes), day_column=day_column)
        derived_table = self._derived(layer, table_def)
        days_to_overwrite = derived_table.days() if day_column else ()
        derived_table.write(
            df, days_to_overwrite, json.dumps(asdict(table_def)), rebalance
        )
        return derived_table.read()

    def publish_in_buckets(
        self, layer: str, name: str, df: DataFrame, bucket_col: str, num_buckets: int
    ) -> DataFrame:
        """Publish ``df`` as a bucketed table, preserving its partitioning in the result.

        ``df`` must already have ``num_buckets`` partitions by ``bucket_col``.
        """
        table_def = Table(name, dict(df.dtypes))
        derived_table = BucketedTable(
            self.spark, f"{self.root}/{layer}", table_def, bucket_col, num_buckets
        )
        derived_table.write(df, note=json.dumps(asdict(table_def)))
        return derived_table.read()

    def published_path(self, layer: str, name: str) -> str:
        """Return the current Parquet directory of an unpartitioned derived table."""
        (path,) = self._published(layer, name).current_paths()
        return path

    def published(self, layer: str, name: str) -> DataFrame:
        """Read the latest published version of a derived table."""
        return self._published(layer, name).read()

    def _published(self, layer: str, name: str) -> VersionedTable:
        table_def_json = self._derived(layer, Table(name, {})).note()
        if not table_def_json:
            raise KeyError(f"{layer}/{name} has not been published in {self.root}.")
        return self._derived(layer, Table(**json.loads(table_def_json)))

    def _derived(self, layer: str, table_def: Table) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{layer}", table_def)
