"""Quarantine storage for records that cannot be loaded and need repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.operators.frames import create_literal_df
from mixledger.schemas import EXTRACT_LINES, STORED_TABLES
from mixledger.sources.folders import Folder

REJECTED_RECORDS = EXTRACT_LINES.extended(
    {"reason": "string", "column_name": "string", "file_name": "string"}
)
UNKNOWN_TARGET = "unknown"


def resolve_target_table(table_name: Column) -> Column:
    """Return the target stored table, or ``unknown``, as other names are unsafe in a path."""
    return F.when(table_name.isin(*STORED_TABLES), table_name).otherwise(UNKNOWN_TARGET)


class Quarantine:
    """Append-only store of rejected records and reasons, partitioned by target table and date."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def add(self, rejected_df: DataFrame) -> None:
        """Append rejected records. ``file_name`` is optional for records with no source file."""
        if "file_name" not in rejected_df.columns:
            rejected_df = rejected_df.withColumn(
                "file_name", F.lit(None).cast("string")
            )
        target = resolve_target_table(F.col("table_name")).alias("target")
        df = rejected_df.select(*REJECTED_RECORDS.columns, target).hint(
            "rebalance", "target", "ds"
        )
        df.write.partitionBy("target", "ds").mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        """Return all quarantined records, deduplicated across redeliveries and load retries."""
        if not Folder(self._spark, self._path).partition_values("target"):
            return create_literal_df(self._spark, [], REJECTED_RECORDS.ddl)
        df = self._spark.read.schema(REJECTED_RECORDS.ddl).parquet(self._path)
        return df.select(*REJECTED_RECORDS.columns).distinct()
