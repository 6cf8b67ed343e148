"""Shared streaming job infrastructure: file source, checkpointing and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixledger.runtime import materialized, passing_steps
from mixledger.schemas import Table
from mixledger.session import settings
from mixledger.sources.versioned import PARQUET, FileFormat, VersionedTable
from mixledger.sources.warehouse import Warehouse


class GroupedResultTable:
    """A streaming result table in which each micro-batch replaces all rows of the affected groups.

    Each group is appended as one row with an array of structs. Reads use the latest batch's row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        group: Sequence[str],
        file_format: FileFormat = PARQUET,
    ):
        self._columns = table.columns
        self._group = list(group)
        self._values = [name for name in table.columns if name not in group]
        fields_ddl = ", ".join(
            f"`{name}`: {table.types[name]}" for name in self._values
        )
        types = {name: table.types[name] for name in group} | {
            "rows": f"array<struct<{fields_ddl}>>"
        }
        table_def = Table(table.name, types, tuple(group), table.day_column)
        self._groups = VersionedTable(
            spark, root, table_def, file_format, order={"batch": "bigint"}
        )

    def replace(self, keys_df: DataFrame, df: DataFrame, batch_id: int) -> None:
        """Replace each group in ``keys_df`` with its rows in ``df``, or clear it if it has none."""
        rows_agg = F.collect_list(F.struct(*self._values)).alias("rows")
        grouped_df = df.groupBy(*self._group).agg(rows_agg)
        updates_df = (
            keys_df.select(*self._group)
            .distinct()
            .join(grouped_df, self._group, "left")
        )
        self._groups.append(
            updates_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        return (
            self._groups.read()
            .select(*self._group, F.inline("rows"))
            .select(*self._columns)
        )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in a warehouse's ``streams/<name>``."""

    name: str
    source: Table

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._root = f"{warehouse.root}/streams/{self.name}"

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the new or updated rows for each micro-batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Spark replays the batch after a failure."""

    def watch(self, path: str, file_format: FileFormat = PARQUET) -> DataFrame:
        """Read files arriving in ``path`` as a stream, using the schema of ``source``."""
        reader = self.warehouse.spark.readStream.schema(self.source.ddl)
        return reader.load(path, file_format.name, **file_format.read_options)

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        ``every`` is the trigger interval. Without it, the query processes available data and stops.
        ``state_partitions`` is fixed when the query first starts, and defaults to the session's
        number of shuffle partitions.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with passing_steps(batch_df.sparkSession):
                self.apply(materialized(batch_df), batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._root}/progress")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with settings(stream_df.sparkSession, conf):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()

    def _own_table(
        self,
        table: Table,
        order: Mapping[str, str] | None = None,
        first_wins: bool = False,
    ) -> VersionedTable:
        spark = self.warehouse.spark
        return VersionedTable(
            spark, self._root, table, order=order, first_wins=first_wins
        )

    def _own_groups(
        self, table: Table, group: Sequence[str], file_format: FileFormat = PARQUET
    ) -> GroupedResultTable:
        return GroupedResultTable(
            self.warehouse.spark, self._root, table, group, file_format
        )
