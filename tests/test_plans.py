"""Test that physical plans are suitable for large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from mixledger.analytics.audits import find_rereleases
from mixledger.plans.genres import track_genres_joined
from mixledger.queries import ingest, reports, taste, trends
from mixledger.session import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df):
    """Run the query and return its executed plan, omitting the initial plans of subqueries."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    lines, skip_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


@pytest.fixture
def catalog_with_a_hot_artist(spark):
    is_hot_key = F.col("id") % 3 == 0
    return spark.range(0, 30_000, 1, 8).select(
        F.md5(F.col("id").cast("string")).alias("track_id"),
        F.when(is_hot_key, "house")
        .otherwise(F.col("id").cast("string"))
        .alias("track_artist_id"),
        F.lit("Intro").alias("track_name"),
        F.lit(1).alias("track_popularity"),
        F.lit("mix").alias("playlist_id"),
        F.lit("Mix").alias("playlist_name"),
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.playlist_genre_report,
        reports.track_genre_sets,
        reports.genre_share_per_playlist,
        taste.owner_category_subtotals,
    ],
)
def test_reports_avoid_broadcasts_cross_joins_and_python_udfs(spark, sample_dir, query):
    with settings(spark, NO_BROADCAST):
        plan = get_final_plan(query(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_track_report_broadcasts_only_rank_lookup(spark, sample_dir):
    with settings(spark, NO_BROADCAST):
        plan = get_final_plan(reports.tracks_by_popularity(spark, sample_dir))
    assert re.findall(r"Broadcast\w*Join \[(\w+)", plan) == ["_level"]
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (reports.playlist_genre_report, 4),
        (ingest.assemble_playlist_pages, 1),
        (ingest.assemble_artist_batches, 1),
        (ingest.extract_daily_facts, 1),
        (taste.genre_share_by_day, 2),
    ],
)
def test_reused_tables_are_scanned_once(spark, sample_dir, query, tables):
    with settings(spark, NO_BROADCAST):
        assert get_final_plan(query(spark, sample_dir)).count("FileScan") == tables


def test_genre_join_splits_skewed_partition(spark, catalog_with_a_hot_artist):
    tracks_df = catalog_with_a_hot_artist
    genres_df = spark.range(100).select(
        F.col("id").cast("string").alias("artist_id"),
        F.lit("rock").alias("artist_genre"),
    )
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in get_final_plan(
            track_genres_joined(tracks_df, tracks_df, genres_df)
        )


def test_join_to_group_aggregate_splits_skewed_partition(
    spark, catalog_with_a_hot_artist
):
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in get_final_plan(find_rereleases(catalog_with_a_hot_artist))


@pytest.mark.parametrize(
    "query", [taste.top_tracks_per_category, trends.weekly_top_movers]
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, sample_dir))
    )


def test_snapshot_scans_prune_unused_nested_fields(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(trends.playlist_track_changes(spark, sample_dir))
    assert (
        "tracks:struct<total:int,items:array<struct<track:struct<id:string>>>>>" in plan
    )


def test_response_kind_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(kind,artists)" in get_final_plan(
        ingest.assemble_artist_batches(spark, sample_dir)
    )
