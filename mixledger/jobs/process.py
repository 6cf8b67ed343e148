"""Stage 2: flatten archived documents into the eight daily CSV extracts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import create_literal_df, union_by_name
from mixledger.plans.flatten import PLAYLIST_FLATTENERS, flatten
from mixledger.runtime import cached, run_concurrently
from mixledger.schemas import STORED_TABLES
from mixledger.sources.warehouse import Warehouse


def write_extracts(warehouse: Warehouse, days: Collection[date]) -> None:
    """Overwrite the extracts for ``days``. Each document is parsed once, with no shuffle."""
    archive = warehouse.documents

    def write_extract(name: str, documents: DataFrame) -> None:
        warehouse.extract(name).write(flatten(documents, name), days, rebalance=False)

    with (
        cached(archive.playlists.read(days)) as playlists,
        cached(archive.artists.read(days)) as artists,
    ):
        tasks = {
            name: partial(
                write_extract,
                name,
                playlists if name in PLAYLIST_FLATTENERS else artists,
            )
            for name in STORED_TABLES
        }
        run_concurrently(warehouse.spark, tasks)


def compute_extract_stats(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Count the rows, null-key rows and distinct keys per extract and day."""
    keys = union_by_name(
        warehouse.extract(name)
        .read(days)
        .select(
            F.lit(name).alias("table_name"),
            "ds",
            F.array(*[F.col(column).cast("string") for column in table.key]).alias(
                "key"
            ),
        )
        for name, table in STORED_TABLES.items()
    )
    zero_counts = create_literal_df(
        warehouse.spark,
        [(name, day, 0) for name in STORED_TABLES for day in days],
        "table_name string, ds date, count bigint",
    )
    has_null_key = F.exists("key", lambda part: part.isNull())
    return (
        union_by_name([keys.groupBy("table_name", "ds", "key").count(), zero_counts])
        .groupBy("table_name", "ds")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(has_null_key, F.col("count")).otherwise(0)).alias(
                "null_key_rows"
            ),
            F.count_if(~has_null_key).alias("distinct_keys"),
        )
    )
