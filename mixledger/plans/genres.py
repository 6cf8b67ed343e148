"""Genre models that build the three reports from tracks, track artists and artist genres.

A *genre row* is one (track, artist, genre) combination, assigned a category by the playlist's own
lookup. All counts in this module are counts of genre rows.

The joins have no broadcast hints, since every side grows with the catalog. Each reads two plain
shuffles, so adaptive query execution (AQE) can split a skewed artist or playlist. Genres are
shuffled as one array per artist credit, and a track's rows stay colocated through every shuffle.

Given ``buckets`` from ``estimate_playlist_buckets``, genre rows are repartitioned by playlist once,
into partitions of a fixed target size. The lookup join, the counts and the track and artist genre
sets then reuse that partitioning without shuffling the genre rows again.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixledger.functions.keys import surrogate_key
from mixledger.functions.lists import collect_sorted_set
from mixledger.functions.numbers import share
from mixledger.operators.frames import repartition_small_input
from mixledger.operators.skew import salted_join, prepare_for_skew_join

# Placeholders shown in reports for an artist without genres and a genre without a category.
NO_GENRE = "(blank)"
NO_CATEGORY = "(uncategorized)"

TRACKS_PER_BUCKET = 50_000
CROWDED_BUCKET_TRACKS = 250_000

_PLAYLIST_COLUMNS = ("playlist_id", "playlist_name")
_GENRE_ROW_COLUMNS = ("playlist_id", "track_id", "track_artist_id", "track_genre")
_UNCATEGORIZED_DEFAULTS = {"genre_category": NO_CATEGORY, "copies": 1}
_SET_COLUMNS = ("genre_categories", "genre_category_sub_genres")


def estimate_playlist_buckets(tracks: DataFrame) -> int | None:
    """Estimate how many playlist buckets are needed for each task to sort its genre rows in memory.

    Genre rows compress so well that tasks sized by shuffle bytes would spill. Returns ``None`` if
    any bucket would exceed ``CROWDED_BUCKET_TRACKS``, leaving AQE to split the skewed playlists.
    """
    spark = tracks.sparkSession
    track_count = tracks.count()
    target_buckets = max(
        spark.sparkContext.defaultParallelism, ceil(track_count / TRACKS_PER_BUCKET)
    )
    buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    if track_count <= CROWDED_BUCKET_TRACKS:
        return buckets
    bucket_sizes = tracks.groupBy(F.pmod(F.hash("playlist_id"), F.lit(buckets))).count()
    return (
        buckets
        if bucket_sizes.filter(F.col("count") > CROWDED_BUCKET_TRACKS).isEmpty()
        else None
    )


def with_genres(
    rows: DataFrame,
    artist_genres: DataFrame,
    artist: str,
    genre_column: str = "track_genre",
) -> DataFrame:
    """Left-join each row to the genres of its ``artist``, using ``(blank)`` if there are none."""
    genres = artist_genres.select(
        F.col("artist_id").alias(artist), F.col("artist_genre").alias(genre_column)
    )
    return rows.join(genres, artist, "left").fillna({genre_column: NO_GENRE})


def with_categories(
    rows: DataFrame, lookup: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Add each genre's category from its playlist's lookup. Duplicate lookup rows fan out."""
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return (
        _categorize_by_playlist_map(rows, lookup, buckets)
        .withColumn("copies", exploded_copies)
        .drop("copies")
    )


def with_counted_categories(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add each genre's category, counting duplicate lookup rows in ``copies`` without fan-out."""
    return rows.join(
        _count_lookup_rows(lookup), ["playlist_id", "track_genre"], "left"
    ).fillna(_UNCATEGORIZED_DEFAULTS)


def _count_lookup_rows(lookup: DataFrame) -> DataFrame:
    filled_lookup = lookup.fillna({"genre_category": NO_CATEGORY})
    return filled_lookup.groupBy(*lookup.columns).agg(F.count("*").alias("copies"))


def _categorize_by_playlist_map(
    rows: DataFrame, lookup: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Like ``with_counted_categories``, but join track rows to one lookup map per playlist.

    Including the genre in the join key would scatter a track's rows across partitions, defeating
    both compression in this shuffle and map-side aggregation before the next.
    """
    entries = lookup.dropna(subset=["playlist_id", "track_genre"])
    if buckets:
        entries = _count_lookup_rows(entries.repartition(buckets, "playlist_id"))
    else:
        entries = _count_lookup_rows(entries).repartition("playlist_id")
    lookup_maps = (
        entries.groupBy("playlist_id", "track_genre")
        .agg(F.collect_list(F.struct(*_UNCATEGORIZED_DEFAULTS)).alias("filed"))
        .groupBy("playlist_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("track_genre", "filed"))).alias(
                "_lookup"
            )
        )
    )
    category_columns = F.inline_outer(F.try_element_at("_lookup", "track_genre"))
    with_maps = _join_lists(
        rows,
        lookup_maps if buckets else prepare_for_skew_join(lookup_maps),
        "playlist_id",
    )
    return with_maps.select(*rows.columns, category_columns).fillna(
        _UNCATEGORIZED_DEFAULTS
    )


def _join_lists(rows: DataFrame, lists_df: DataFrame, key: str) -> DataFrame:
    # Force a sort-merge join. Genre data is so much smaller on disk than in memory that Spark would
    # otherwise broadcast far too many rows.
    return rows.join(lists_df.hint("merge"), key, "left")


def track_genres_joined(
    tracks: DataFrame,
    track_artists: DataFrame,
    artist_genres: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Build uncategorized genre rows. A track without artists keeps one row with a null artist."""
    genre_lists = artist_genres.groupBy(
        F.col("artist_id").alias("track_artist_id")
    ).agg(F.collect_list(F.coalesce("artist_genre", F.lit(NO_GENRE))).alias("genres"))
    track_artist_ids = track_artists.select("track_id", "track_artist_id")
    credits = repartition_small_input(
        tracks.select(*_PLAYLIST_COLUMNS, "track_id"), "track_id"
    ).join(
        _join_lists(
            track_artist_ids, prepare_for_skew_join(genre_lists), "track_artist_id"
        ),
        "track_id",
        "left",
    )
    if buckets:
        credits = credits.repartition(buckets, "playlist_id")
    exploded = credits.withColumn("track_genre", F.explode_outer("genres"))
    return exploded.fillna({"track_genre": NO_GENRE}).select(
        surrogate_key(*_GENRE_ROW_COLUMNS),
        *_PLAYLIST_COLUMNS,
        "track_id",
        "track_genre",
        "track_artist_id",
    )


def track_genres_categorized(
    track_genres: DataFrame, lookup: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Add categories to genre rows. Surrogate keys are recomputed to avoid shuffling them."""
    return with_categories(track_genres, lookup, buckets).select(
        surrogate_key(*_GENRE_ROW_COLUMNS),
        *_PLAYLIST_COLUMNS,
        "track_id",
        "track_artist_id",
        "track_genre",
        "genre_category",
    )


def build_track_genres(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``track_genres_joined`` from the stored tables."""
    return track_genres_joined(
        tables["dim_tracks"], tables["dim_track_artists"], tables["dim_artist_genres"]
    )


def genre_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build categorized genre rows from the stored tables, with their multiplicity in ``copies``."""
    return _categorize_by_playlist_map(
        build_track_genres(tables), tables["genre_categories"]
    )


def count_genres(
    rows: DataFrame, lookup: DataFrame, *extra_keys: str, buckets: int | None = None
) -> DataFrame:
    """Compute ``genre_count`` grouped by playlist, genre, category and ``extra_keys``.

    Rows are aggregated before the lookup join, so a playlist of any size contributes only one row
    per genre to that join.
    """
    group_keys = ["playlist_id", *extra_keys, "track_genre"]
    counts = rows.groupBy(*group_keys).count()
    if buckets:
        categorized = _categorize_by_playlist_map(counts, lookup, buckets)
    else:
        categorized = with_counted_categories(counts, lookup)
    genre_count = (F.col("count") * F.col("copies")).alias("genre_count")
    return categorized.select(*group_keys, "genre_category", genre_count)


def compute_category_shares(
    rows: DataFrame, lookup: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute each category's count, share and genres per playlist and ``extra_keys``."""
    group_keys = ["playlist_id", *extra_keys]
    category_count = F.col("genre_category_count")
    total_count = F.col("total_genres_count")
    return (
        count_genres(rows, lookup, *extra_keys)
        .groupBy(*group_keys, "genre_category")
        .agg(
            F.sum("genre_count").alias("genre_category_count"),
            collect_sorted_set("track_genre").alias("genre_category_sub_genres"),
        )
        .withColumn(
            "total_genres_count",
            F.sum(category_count).over(Window.partitionBy(*group_keys)),
        )
        .withColumn("genre_category_pct", share(category_count, total_count))
    )


def playlist_genre_counts(
    track_genres: DataFrame, lookup: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Count each playlist's genres and add the category and grand totals across all playlists.

    The totals are aggregated and joined back. Window functions would move a whole category, and
    then the whole table, into a single partition.
    """
    counts = count_genres(track_genres, lookup, "playlist_name", buckets=buckets)
    # Counts are always positive. This filter stops the column from being pruned in reports that do
    # not select it, so the rows and both totals reuse the same shuffle.
    counts = counts.filter(F.col("genre_count") > 0)
    category_totals = counts.groupBy("genre_category").agg(
        F.sum("genre_count").alias("genre_category_count")
    )
    grand_total = category_totals.agg(F.sum("genre_category_count")).scalar()
    return salted_join(
        counts, category_totals, "genre_category", _PLAYLIST_COLUMNS
    ).select(
        surrogate_key("playlist_id", "track_genre"),
        "playlist_name",
        "track_genre",
        "genre_category",
        "genre_count",
        "genre_category_count",
        grand_total.alias("total_genres_count"),
    )


def playlist_category_rollup(genre_counts: DataFrame) -> DataFrame:
    """Collect each category's genres per playlist name. Playlists that share a name are merged."""
    group_keys = [
        "playlist_name",
        "genre_category",
        "genre_category_count",
        "total_genres_count",
    ]
    sub_genres = collect_sorted_set("track_genre").alias("genre_category_sub_genres")
    rolled_up = genre_counts.groupBy(*group_keys).agg(sub_genres)
    return rolled_up.select(surrogate_key("playlist_name", "genre_category"), "*")


def playlist_genre_share(rollup: DataFrame) -> DataFrame:
    """Return the rollup with each category's share of all genre rows, as a fraction."""
    category_share = share(F.col("genre_category_count"), F.col("total_genres_count"))
    return rollup.select(
        "table_id",
        "playlist_name",
        "genre_category",
        "genre_category_count",
        category_share.alias("genre_category_pct"),
        "genre_category_sub_genres",
    )


def _aggregate_genre_sets(categorized: DataFrame, entity: str) -> DataFrame:
    # Collecting sets sorts by the group keys, which is much faster with the most selective first.
    genre_sets = categorized.groupBy(entity, *_PLAYLIST_COLUMNS).agg(
        collect_sorted_set("genre_category").alias("genre_categories"),
        collect_sorted_set("track_genre").alias("genre_category_sub_genres"),
    )
    return genre_sets.select(*_PLAYLIST_COLUMNS, entity, *_SET_COLUMNS)


def track_genre_sets(categorized: DataFrame) -> DataFrame:
    """Collect each track's distinct categories and genres. The two arrays are not index-aligned."""
    return _aggregate_genre_sets(categorized, "track_id")


def artist_genre_sets(categorized: DataFrame) -> DataFrame:
    """Collect the distinct categories and genres per playlist and artist.

    A playlist's tracks without artists form one group.
    """
    return _aggregate_genre_sets(
        categorized.withColumnRenamed("track_artist_id", "artist_id"), "artist_id"
    )


def track_summary(tracks: DataFrame, track_sets: DataFrame) -> DataFrame:
    """Return every track with its names, genre sets and popularity."""
    return tracks.join(
        track_sets.select("track_id", *_SET_COLUMNS), "track_id", "left"
    ).select(
        *_PLAYLIST_COLUMNS,
        "track_id",
        "track_name",
        "track_artist_name",
        "track_album_name",
        *_SET_COLUMNS,
        "track_popularity",
    )


def artist_summary(artist_sets: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each playlist artist's genre sets. Unknown artists have a null name and popularity."""
    profiles = artists.select("artist_id", "artist_name", "artist_popularity")
    return artist_sets.join(profiles, "artist_id", "left").select(
        *_PLAYLIST_COLUMNS,
        "artist_id",
        "artist_name",
        *_SET_COLUMNS,
        "artist_popularity",
    )
