"""Scratch warehouse setup for queries that write data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mixledger.runtime import new_scratch_path
from mixledger.sources.dataset import Dataset
from mixledger.sources.warehouse import Warehouse


def open_workspace(spark: SparkSession, data_dir: str) -> tuple[Dataset, Warehouse]:
    """Return the dataset in ``data_dir`` and a new warehouse seeded with its stored tables."""
    data = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")
    return data, Warehouse(spark, root, opening=data, text_compression="gzip")
