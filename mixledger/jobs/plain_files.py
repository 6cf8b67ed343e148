"""Load folders of dated CSV extracts or JSON documents produced by external systems."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixledger.jobs.load import (
    MergeResult,
    validate_and_stage,
    load_batch,
    build_deduplicated_batch,
)
from mixledger.operators.frames import union_by_name
from mixledger.plans.flatten import PLAYLIST_FLATTENERS, flatten
from mixledger.plans.records import build_batch_from_records
from mixledger.runtime import materialized
from mixledger.schemas import FACT_TABLES, STORED_TABLES, Table
from mixledger.sources.dated_files import (
    PLAYLIST_FILE_STEM,
    read_dated_csv,
    read_dated_json,
)
from mixledger.sources.warehouse import Warehouse


def load_csv_folder(
    folder: str,
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and merge extracts, oldest first, and return control totals per table and day.

    Invalid records are quarantined. Load order sorts by day first, so a single merge per table is
    equivalent to loading each day in sequence.
    """
    validated_df = validate_and_stage(read_dated_csv(warehouse.spark, folder, days))
    is_record = F.col("line_no") > 0
    batch = build_batch_from_records(validated_df.filter(is_record))
    merges = load_batch(batch, warehouse, strict)

    record_counts = validated_df.select(
        "table_name",
        "ds",
        is_record.cast("int").alias("records_read"),
        (is_record & F.col("reason").isNotNull()).cast("int").alias("records_rejected"),
    )
    metrics = union_by_name(
        [
            record_counts,
            *(
                _classify_daily_changes(batch.accepted[name], merges[name])
                for name in merges
            ),
        ]
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[2:])
    return metrics.groupBy("table_name", "ds").agg(*totals)


def _classify_daily_changes(accepted_df: DataFrame, merge: MergeResult) -> DataFrame:
    """Classify each key and day as an insert or update. A key's last day supplies its final row."""
    key = list(merge.table.key)
    int_columns = (name for name, dtype in merge.table.types.items() if dtype == "int")
    total = sum(F.zeroifnull(name).cast("bigint") for name in int_columns)
    key_window = Window.partitionBy(*key)
    is_insert = (F.col("ds") == F.min("ds").over(key_window)) & F.col("stored").isNull()
    is_latest = (F.col("ds") == F.max("ds").over(key_window)).cast("int")
    return (
        accepted_df.select(*key, "ds")
        .distinct()
        .join(merge.before.select(*key, F.lit(True).alias("stored")), key, "left")
        .join(merge.winners.select(*key, total.alias("total")), key)
        .select(
            F.lit(merge.table.name).alias("table_name"),
            "ds",
            is_insert.cast("int").alias("keys_inserted"),
            (~is_insert).cast("int").alias("keys_updated"),
            is_latest.alias("rows_surviving"),
            (is_latest * F.col("total")).alias("control_total"),
        )
    )


def load_json_folder(
    folder: str,
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    strict: bool = False,
) -> dict[str, MergeResult]:
    """Flatten raw documents and merge them into the eight tables, parsing each document once.

    Artist documents are joined to their playlists by folder, day and line number.
    Unreadable documents and rows with a null key are quarantined.
    """
    lines = read_dated_json(warehouse.spark, folder, days)
    join_keys = ["folder", "ds", "line_no"]
    documents = lines.filter(F.col("line").isNull()).select(
        "kind", *join_keys, "ts", "document.*"
    )
    is_playlist = F.col("kind") == PLAYLIST_FILE_STEM
    playlists = documents.filter(is_playlist).withColumnRenamed("id", "playlist_id")
    playlist_ids = playlists.select(*join_keys, "playlist_id")
    artist_documents = documents.filter(~is_playlist).select(
        *join_keys, "ts", "artists"
    )
    artists = materialized(artist_documents.join(playlist_ids, join_keys, "left"))
    unreadable_df = lines.filter(F.col("line").isNotNull()).select(
        F.col("kind").alias("table_name"),
        *("ds", "ts", "line_no", "line", "file_name"),
        F.lit("unreadable_document").alias("reason"),
    )
    flattened = {
        name: flatten(playlists if name in PLAYLIST_FLATTENERS else artists, name)
        for name in STORED_TABLES
    }
    return load_batch(
        build_deduplicated_batch(flattened).also_rejecting(unreadable_df),
        warehouse,
        strict,
    )


def union_facts_with_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three fact tables under a common schema, with names from their dimension tables."""

    def with_entity_name(table: Table) -> DataFrame:
        entity = table.key[0].removesuffix("_id")
        names_df = tables[f"dim_{entity}s"].select(f"{entity}_id", f"{entity}_name")
        joined_df = tables[table.name].join(names_df, f"{entity}_id", "left")
        renamed_df = joined_df.toDF(
            *(column.removeprefix(f"{entity}_") for column in joined_df.columns)
        )
        return renamed_df.withColumn("table_name", F.lit(table.name))

    return union_by_name(map(with_entity_name, FACT_TABLES.values())).select(
        "table_name",
        F.col("id").alias("entity_id"),
        "date",
        F.col("name").alias("entity_name"),
        *("popularity", "total_followers", "total_tracks", "last_updated_at"),
    )
