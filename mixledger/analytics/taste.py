"""Genre mix and listening preferences of playlists and their owners, derived from genre rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixledger.functions.dates import utc_date
from mixledger.functions.numbers import argmax
from mixledger.operators.ranking import top_n_per_group
from mixledger.plans.genres import (
    NO_GENRE,
    compute_category_shares,
    count_genres,
    with_genres,
)
from mixledger.plans.snapshots import get_latest_daily_runs, extract_track_credits


def compute_shares_from_credits(
    runs: DataFrame, artist_genres: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Compute category shares for runs whose ``credits`` has one entry per track and artist."""
    credits = runs.select("playlist_id", "ds", F.explode("credits").alias("artist_id"))
    return _compute_daily_shares(
        with_genres(credits, artist_genres, "artist_id"), lookup
    )


def compute_shares_from_snapshots(snapshots: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute category shares for each daily snapshot, using the artists' genres as of that day."""
    artists = F.arrays_zip(F.col("artists.id").alias("artist_id"), "artists.genres")
    runs = get_latest_daily_runs(
        snapshots, extract_track_credits().alias("credits"), artists.alias("artists")
    )
    join_key = ["playlist_id", "ds", "artist_id"]
    credits = runs.select("playlist_id", "ds", F.explode("credits").alias("artist_id"))
    genres = (
        runs.select("playlist_id", "ds", F.inline("artists"))
        .select(
            "playlist_id", "ds", "artist_id", F.explode("genres").alias("track_genre")
        )
        .dropna(subset="track_genre")
        .distinct()
    )
    credit_genres = credits.join(genres, join_key, "left").fillna(
        {"track_genre": NO_GENRE}
    )
    return _compute_daily_shares(credit_genres, lookup)


def _compute_daily_shares(credit_genres: DataFrame, lookup: DataFrame) -> DataFrame:
    return compute_category_shares(credit_genres, lookup, "ds").select(
        "playlist_id",
        "ds",
        "genre_category",
        "genre_category_count",
        "genre_category_pct",
    )


def compute_mix_by_year_added(genre_rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each playlist's category shares by year added. Each track's weights sum to 1."""
    added_at = F.col("track_added_to_playlist_at")
    # The API returns the Unix epoch when the timestamp is unknown.
    year_added = F.when(F.unix_micros(added_at) != 0, F.year(utc_date(added_at))).alias(
        "year_added"
    )
    track_window = Window.partitionBy("track_id")
    category_weights = (
        genre_rows.repartition("track_id")
        .groupBy("track_id", "genre_category")
        .agg(F.sum("copies").alias("count"))
        .withColumns(
            {
                "weight": F.col("count") / F.sum("count").over(track_window),
                "stands_for_track": F.col("genre_category")
                == F.min("genre_category").over(track_window),
            }
        )
        .join(tracks.select("track_id", "playlist_id", year_added), "track_id")
    )
    tracks_per_year = F.sum("own_tracks").over(
        Window.partitionBy("playlist_id", "year_added")
    )
    return (
        category_weights.groupBy("playlist_id", "year_added", "genre_category")
        .agg(
            F.count("*").alias("tracks"),
            F.sum("weight").alias("track_weight"),
            F.count_if("stands_for_track").alias("own_tracks"),
        )
        .withColumn("share", F.col("track_weight") / tracks_per_year)
        .drop("own_tracks")
    )


def get_top_tracks(
    genre_rows: DataFrame, tracks: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the ``top_n`` most popular tracks in each category across all playlists."""
    track_details = tracks.select(
        "track_id", "track_name", "track_artist_name", "track_popularity"
    )
    category_tracks = (
        genre_rows.groupBy("track_id")
        .agg(F.collect_set("genre_category").alias("categories"))
        .join(track_details.filter(F.col("track_popularity").isNotNull()), "track_id")
        .select(F.explode("categories").alias("genre_category"), *track_details.columns)
    )
    ranked = top_n_per_group(
        category_tracks,
        ["genre_category"],
        [F.desc("track_popularity"), "track_id"],
        top_n,
    )
    return ranked.select("genre_category", "chart_position", *track_details.columns)


def get_top_artists(
    tracks: DataFrame, track_artists: DataFrame, artists: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each playlist's ``top_n`` most credited artists and their share of its tracks."""
    playlist_tracks = tracks.select("track_id", "playlist_id").filter(
        F.col("playlist_id").isNotNull()
    )
    credit_counts = (
        playlist_tracks.join(track_artists, "track_id")
        .groupBy("playlist_id", F.col("track_artist_id").alias("artist_id"))
        .agg(
            F.count("*").alias("tracks"),
            F.count_if(F.col("track_artist_order") == 1).alias("lead_tracks"),
        )
    )
    return (
        top_n_per_group(
            credit_counts, ["playlist_id"], [F.desc("tracks"), "artist_id"], top_n
        )
        .join(playlist_tracks.groupBy("playlist_id").count(), "playlist_id")
        .join(artists, "artist_id", "left")
        .select(
            "playlist_id",
            "chart_position",
            "artist_id",
            "artist_name",
            "tracks",
            "lead_tracks",
            (F.col("tracks") / F.col("count")).alias("track_share"),
        )
    )


def build_playlist_profiles(
    tracks: DataFrame,
    track_artists: DataFrame,
    artist_genres: DataFrame,
    lookup: DataFrame,
) -> DataFrame:
    """Summarize each playlist's size, category diversity and median popularity.

    The median is exact. Spark computes it from a count per distinct score instead of buffering
    every value.
    """
    # Wrap the key in a struct for null-safe joins, so tracks without a playlist also form a group.
    playlist_key = F.struct("playlist_id").alias("playlist")
    credits = tracks.select("track_id", "playlist_id").join(
        track_artists, "track_id", "left"
    )
    track_stats = tracks.groupBy(playlist_key).agg(
        F.count("*").alias("tracks"),
        F.median("track_popularity").alias("median_popularity"),
    )
    artist_counts = credits.groupBy(playlist_key).agg(
        F.count_distinct("track_artist_id").alias("artists")
    )

    known_genre = F.nullif("track_genre", F.lit(NO_GENRE))
    category_shares = (
        count_genres(with_genres(credits, artist_genres, "track_artist_id"), lookup)
        .groupBy(playlist_key, "genre_category")
        .agg(
            F.sum("genre_count").alias("rows"),
            F.collect_set(known_genre).alias("genres"),
        )
        .withColumn(
            "p", F.col("rows") / F.sum("rows").over(Window.partitionBy("playlist"))
        )
    )
    diversity_stats = category_shares.groupBy("playlist").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("genres"))))
        .cast("long")
        .alias("genres"),
        F.sum(F.col("p") * F.log2(1 / F.col("p"))).alias("category_entropy"),
        argmax("genre_category", "rows").alias("top_category"),
    )
    return (
        track_stats.join(artist_counts, "playlist")
        .join(diversity_stats, "playlist")
        .select(
            "playlist.playlist_id",
            "tracks",
            "artists",
            "genres",
            "category_entropy",
            "top_category",
            "median_popularity",
        )
    )


def compute_owner_subtotals(genre_rows: DataFrame, playlists: DataFrame) -> DataFrame:
    """Count genre rows and distinct playlists, tracks and artists over an owner-category cube.

    Distinct counts are exact. Ids are pre-aggregated to one row per owner and category before the
    grouping sets expand them.
    """
    id_columns = {
        "playlists": "playlist_id",
        "tracks": "track_id",
        "artists": "track_artist_id",
    }
    dimensions = ["playlist_owner_id", "genre_category"]
    id_counts = (
        genre_rows.join(
            playlists.select("playlist_id", "playlist_owner_id"), "playlist_id", "left"
        )
        .unpivot([*dimensions, "copies"], list(id_columns.values()), "kind", "id")
        .groupBy("id", "kind", *dimensions)
        .agg(F.sum("copies").alias("count"))
    )
    level_names = F.array(*map(F.lit, ["owner_category", "owner", "category", "all"]))
    counts_by_level = id_counts.groupingSets(
        [
            [*keys, "kind", "id"]
            for keys in (dimensions, dimensions[:1], dimensions[1:], [])
        ],
        *dimensions,
        "kind",
        "id",
    ).agg(
        (2 * F.grouping(dimensions[0]) + F.grouping(dimensions[1])).alias("level"),
        F.sum("count").alias("rows"),
    )
    totals = counts_by_level.groupBy("level", *dimensions).agg(
        F.sum(F.when(F.col("kind") == "track_id", F.col("rows"))).alias("genre_rows"),
        *[
            F.count(F.when(F.col("kind") == column, F.col("id"))).alias(name)
            for name, column in id_columns.items()
        ],
    )
    return totals.select(
        level_names[F.col("level")].alias("total_level"), *totals.columns[1:]
    )
