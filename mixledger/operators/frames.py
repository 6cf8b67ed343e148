"""Helpers for creating, combining and inspecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    mid = len(dfs) // 2
    if not mid:
        return dfs[0]
    # Each union re-analyses its whole subplan, so a balanced tree is much cheaper than a chain.
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def repartition_small_input(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    A highly compressed file can represent far more work than its size suggests. Tables that are
    large or have many files already get enough partitions from the scan and are not shuffled.
    Partitioning is round-robin unless a unique key is given in ``partition_columns``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < num_cores:
        return df
    is_small = estimate_size_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(num_cores, *partition_columns) if is_small else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df``, counted per scan. Joins do not inflate it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    relation_nodes = (
        node for node in leaf_nodes if node.nodeName() == "LogicalRelation"
    )
    relations = (node.relation() for node in relation_nodes)
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if "HadoopFs" in relation.getClass().getName()
    )


def filter_non_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Filter out rows with a null in any ``key`` column, so the optimizer knows it is non-null.

    A join infers this filter for only some of its inputs. Two uses of the same DataFrame then have
    different plans, and each gets its own scan and shuffle.
    """
    for column in key:
        df = df.where(df[column].isNotNull())
    return df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_dates(df: DataFrame, column: str = "ds") -> list[date]:
    """Collect the distinct dates in a column, in ascending order.

    The result size is bounded by the date range rather than the row count.
    """
    return sorted(day for (day,) in df.select(column).distinct().collect())
