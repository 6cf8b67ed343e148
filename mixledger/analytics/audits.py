"""Data quality audits for tables that do not enforce foreign keys and never delete rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.functions.documents import parse_json_strictly
from mixledger.functions.lists import (
    distinct_non_null,
    prevent_inlining,
    length_or_zero,
    coalesce_to_empty,
    collect_sorted_set,
)
from mixledger.functions.numbers import argmax
from mixledger.operators.frames import union_by_name
from mixledger.operators.skew import salted_join, prepare_for_skew_join
from mixledger.plans.genres import NO_CATEGORY
from mixledger.plans.snapshots import (
    extract_album_artist_ids,
    get_latest_daily_runs,
    extract_track_ids,
)
from mixledger.schemas import FACT_TABLES, STORED_TABLES

# Maps each dimension table to the tables that reference it and their foreign key columns.
FOREIGN_KEYS_BY_DIMENSION = {
    "dim_playlists": {
        "dim_tracks": "playlist_id",
        "fact_playlist_popularity_and_size": "playlist_id",
        "genre_categories": "playlist_id",
    },
    "dim_tracks": {
        "dim_track_artists": "track_id",
        "fact_track_popularity": "track_id",
    },
    "dim_artists": {
        "dim_tracks": "track_artist_id",
        "dim_track_artists": "track_artist_id",
        "dim_artist_genres": "artist_id",
        "fact_artist_popularity": "artist_id",
    },
}

_LOOKUP_KEY = ["playlist_id", "track_genre"]


def find_orphan_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys with no matching dimension row, aggregating by id before the anti join."""
    foreign_keys = union_by_name(
        tables[table].select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
            F.lit(parent).alias("parent_table"),
        )
        for parent, columns in FOREIGN_KEYS_BY_DIMENSION.items()
        for table, column in columns.items()
    )
    primary_keys = union_by_name(
        tables[parent].select(
            F.lit(parent).alias("parent_table"),
            F.col(STORED_TABLES[parent].key[0]).alias("missing_id"),
        )
        for parent in FOREIGN_KEYS_BY_DIMENSION
    )
    return (
        foreign_keys.filter(F.col("missing_id").isNotNull())
        .groupBy(*foreign_keys.columns)
        .agg(F.count("*").alias("orphan_rows"))
        .join(primary_keys, ["parent_table", "missing_id"], "left_anti")
        .select(*foreign_keys.columns, "orphan_rows")
    )


def lookup_conflicts(track_genres: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find duplicate lookup keys and count the extra report rows that their join fan-out adds."""
    duplicate_keys = (
        lookup.dropna(subset=_LOOKUP_KEY)
        .fillna({"genre_category": NO_CATEGORY})
        .groupBy(*_LOOKUP_KEY)
        .agg(
            F.count("*").alias("copies"),
            collect_sorted_set("genre_category").alias("categories"),
        )
        .filter(F.col("copies") > 1)
    )
    match_counts = track_genres.groupBy(*_LOOKUP_KEY).agg(
        F.count("*").alias("matched_rows")
    )
    return (
        duplicate_keys.join(match_counts, _LOOKUP_KEY, "left")
        .fillna({"matched_rows": 0})
        .withColumn("extra_rows", F.col("matched_rows") * (F.col("copies") - 1))
    )


def find_uncategorized_genres(track_genres: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find each playlist's uncategorized genres and their most common category across playlists."""
    categorized = lookup.dropna()
    most_common_categories = (
        categorized.groupBy("track_genre", "genre_category")
        .agg(F.count_distinct("playlist_id").alias("votes"))
        .groupBy("track_genre")
        .agg(
            argmax("genre_category", "votes").alias("usual_category"),
            F.max("votes").alias("votes"),
        )
    )
    uncategorized = (
        track_genres.filter(F.col("playlist_id").isNotNull())
        .groupBy(*_LOOKUP_KEY)
        .agg(F.count_distinct("track_id").alias("tracks"))
        .join(categorized, _LOOKUP_KEY, "left_anti")
    )
    return (
        salted_join(
            uncategorized, most_common_categories, "track_genre", ["playlist_id"]
        )
        .fillna({"votes": 0})
        .select(*_LOOKUP_KEY, "tracks", "usual_category", "votes")
    )


def _diff_bridge_links(
    bridge_name: str, bridge: DataFrame, dimension: DataFrame, child_ids: Column
) -> DataFrame:
    """Diff a bridge table against the parent-child links derived from its dimension table."""
    parent_key, child_key = STORED_TABLES[bridge_name].key
    actual = bridge.select(parent_key, child_key, F.lit(True).alias("in_bridge"))
    expected = dimension.select(
        parent_key, F.explode(distinct_non_null(child_ids)).alias(child_key)
    )
    return (
        union_by_name([actual, expected])
        .groupBy(parent_key, child_key)
        .agg(F.count("*").alias("sides"), F.bool_or("in_bridge").alias("in_bridge"))
        .filter(F.col("sides") == 1)
        .join(dimension, parent_key, "left_semi")
        .select(
            F.lit(bridge_name).alias("bridge"),
            F.col(parent_key).alias("parent_id"),
            F.col(child_key).alias("child"),
            F.when(F.col("in_bridge"), "stale").otherwise("missing").alias("problem"),
        )
    )


def find_bridge_mismatches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find links only in a bridge table (``stale``) or only in a dimension's JSON (``missing``)."""
    additional_artists = parse_json_strictly(
        F.col("track_additional_artists"),
        "map<string, struct<track_artist_id: string>>",
    )
    additional_ids = coalesce_to_empty(
        F.map_values(additional_artists).getField("track_artist_id")
    )
    artist_ids = F.array_prepend(additional_ids, F.col("track_artist_id"))
    genres = F.map_values(
        parse_json_strictly(F.col("artist_genres"), "map<string, string>")
    )
    return union_by_name(
        _diff_bridge_links(bridge, tables[bridge], tables[dimension], child_ids)
        for bridge, dimension, child_ids in (
            ("dim_track_artists", "dim_tracks", artist_ids),
            ("dim_artist_genres", "dim_artists", genres),
        )
    )


def find_date_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find date ranges with no fact rows. The daily grain bounds each id's window partition."""
    fact_dates = union_by_name(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.col(fact.key[0]).alias("entity_id"),
            "date",
        )
        for name, fact in FACT_TABLES.items()
    )
    prev_date = F.lag("date").over(
        Window.partitionBy("table_name", "entity_id").orderBy("date")
    )
    return (
        fact_dates.withColumn("previous", prev_date)
        .select(
            "table_name",
            "entity_id",
            F.date_add("previous", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "previous") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def snapshot_completeness(snapshots: DataFrame) -> DataFrame:
    """Check whether each daily snapshot has all its items and artists. Only counts are shuffled."""
    credited_ids = distinct_non_null(extract_album_artist_ids())
    item_count = length_or_zero(extract_track_ids())
    valid_count = length_or_zero(F.array_compact(extract_track_ids()))
    missing_artist_ids = F.array_except(
        credited_ids, coalesce_to_empty(F.col("artists.id"))
    )
    counts = get_latest_daily_runs(
        snapshots,
        F.col("tracks.total").alias("reported_total"),
        item_count.alias("item_count"),
        (item_count - valid_count).alias("unusable_items"),
        (valid_count - F.array_size(distinct_non_null(extract_track_ids()))).alias(
            "repeated_items"
        ),
        F.array_size(credited_ids).alias("credited_artists"),
        F.array_size(missing_artist_ids).alias("unanswered_artists"),
    )
    has_all_items = F.col("item_count").eqNullSafe(F.col("reported_total"))
    return counts.drop("ts").withColumn(
        "complete", has_all_items & (F.col("unanswered_artists") == 0)
    )


def find_rereleases(tracks: DataFrame) -> DataFrame:
    """Find tracks with the same lead artist and title, after normalizing case and whitespace.

    The most popular track in each group is the canonical track.
    """
    normalized_title = F.trim(
        F.regexp_replace(F.lower("track_name"), r"[ \t\r\n]+", " ")
    )
    group_key = ["track_artist_id", "title_key"]
    keyed_tracks = (
        tracks.filter(F.col("track_artist_id").isNotNull())
        .withColumn("title_key", prevent_inlining(normalized_title))
        .filter(F.col("title_key") != "")
    )
    popularity = F.col("track_popularity").cast("bigint")
    sort_key = F.struct(popularity.isNull(), -popularity, "track_id")
    duplicate_groups = (
        keyed_tracks.groupBy(*group_key)
        .agg(
            F.min_by("track_id", sort_key).alias("canonical_track_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    return keyed_tracks.join(prepare_for_skew_join(duplicate_groups), group_key).select(
        "track_id", *group_key, "canonical_track_id", "group_size"
    )
