"""Pipeline runs: model rebuild, daily refresh, replay and the end-to-end pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.jobs.category_counts import COUNTED_COLUMNS, CategoryCounts
from mixledger.jobs.load import batch_of_snapshots, load_batch
from mixledger.jobs.refresh import load_snapshots, refresh, replay_day, run_pipeline
from mixledger.jobs.retention import (
    count_archived_rows,
    archive_stale,
    restore_reactivated,
)
from mixledger.jobs.transform import build_and_test
from mixledger.operators.frames import collect_distinct_dates
from mixledger.plans.models import GENRE_REPORT, TRACK_REPORT
from mixledger.queries.workspace import open_workspace
from mixledger.runtime import run_concurrently


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage and return row counts for its 17 tables and 3 views."""
    data, warehouse = open_workspace(spark, data_dir)
    return build_and_test(data["genre_categories"], warehouse).row_counts()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending snapshots, rebuild and test all models, and return the genre report."""
    data, warehouse = open_workspace(spark, data_dir)
    build = refresh(data["snapshots"], data["genre_categories"], warehouse)
    return build.reports[GENRE_REPORT.name]


def responses_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four pipeline stages on raw API responses and return the track report rows."""
    data, warehouse = open_workspace(spark, data_dir)
    build = run_pipeline(data["api_responses"], data["genre_categories"], warehouse)
    summary_df = build.models[TRACK_REPORT.model]
    return summary_df.select("track_id", *summary_df.drop("track_id").columns)


def replay_past_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots, replay the second-to-last day, and flag artists that were rolled back."""
    data, warehouse = open_workspace(spark, data_dir)
    load_snapshots(data["snapshots"], warehouse)
    before_df = warehouse["dim_artists"].select(
        "artist_id", F.col("last_updated_at").alias("before")
    )
    if last_two_days := collect_distinct_dates(data["snapshots"])[-2:]:
        replay_day(data["snapshots"], warehouse, last_two_days[0])
    return (
        warehouse["dim_artists"]
        .join(before_df, "artist_id")
        .withColumn(
            "rolled_back", ~F.col("last_updated_at").eqNullSafe(F.col("before"))
        )
        .drop("artist_genres", "before")
    )


def refresh_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-playlist category counts after a load and return the counts that changed."""
    data, warehouse = open_workspace(spark, data_dir)
    lookup_df = data["genre_categories"]
    counts = CategoryCounts(spark, warehouse.root)
    batch = batch_of_snapshots(data["snapshots"], COUNTED_COLUMNS)
    results = run_concurrently(
        spark,
        {
            "counts": lambda: counts.rebuild(data, lookup_df),
            "merges": lambda: load_batch(batch, warehouse),
        },
    )
    return counts.apply(results["merges"], lookup_df)


def archive_stale_catalog(
    spark: SparkSession, data_dir: str, days: int = 180
) -> DataFrame:
    """Archive entities not seen for ``days`` days and return the archived row count per ID."""
    _, warehouse = open_workspace(spark, data_dir)
    archive_stale(warehouse, days)
    return count_archived_rows(warehouse)


def restore_archived_rows(
    spark: SparkSession, data_dir: str, days: int = 180
) -> DataFrame:
    """Archive stale entities, load pending snapshots, and flag the archived IDs that get restored."""
    data, warehouse = open_workspace(spark, data_dir)
    archive_stale(warehouse, days)
    archived_df = count_archived_rows(warehouse)
    load_snapshots(data["snapshots"], warehouse)
    restore_reactivated(warehouse)
    remaining_df = count_archived_rows(warehouse).withColumnRenamed(
        "rows_archived", "rows_left"
    )
    return archived_df.join(remaining_df, ["table_name", "entity_id"], "left").select(
        *archived_df.columns, F.col("rows_left").isNull().alias("restored")
    )
