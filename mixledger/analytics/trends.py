"""Time series analytics for popularity, followers and playlist size.

Fact tables have one row per id and day, so a window partitioned by id is bounded by the number of
days. A *measurement* is a fact row whose measure is not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.functions.dates import utc_date, week_start
from mixledger.functions.numbers import subtract_as_bigint
from mixledger.operators.ranking import top_n_per_group
from mixledger.plans.genres import with_genres


def _date_if_not_null(measure: str) -> Column:
    return F.when(F.col(measure).isNotNull(), F.col("date"))


def compute_popularity_trend(track_facts: DataFrame) -> DataFrame:
    """Compute each row's change since the last measurement, 7-day average and running maximum."""
    window = Window.partitionBy("track_id").orderBy("day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_popularity = F.last("track_popularity", ignorenulls=True).over(
        preceding_window
    )
    return track_facts.withColumn("day", F.unix_date("date")).select(
        "track_id",
        "date",
        "track_popularity",
        F.max(_date_if_not_null("track_popularity"))
        .over(preceding_window)
        .alias("previous_date"),
        subtract_as_bigint(F.col("track_popularity"), prev_popularity).alias(
            "popularity_change"
        ),
        F.avg("track_popularity").over(window.rangeBetween(-6, 0)).alias("average_7d"),
        F.max("track_popularity").over(window).alias("peak_to_date"),
    )


def find_weekly_movers(
    track_facts: DataFrame, tracks: DataFrame, top_n: int = 20
) -> DataFrame:
    """Find each week's ``top_n`` popularity gains and losses, from first to last measurement."""
    change = subtract_as_bigint(
        F.max_by("track_popularity", "date"), F.min_by("track_popularity", "date")
    )
    weekly_changes = (
        track_facts.filter(F.col("track_popularity").isNotNull())
        .groupBy("track_id", week_start(F.col("date")).alias("week_start"))
        .agg(change.alias("popularity_change"))
        .filter(F.col("popularity_change") != 0)
        .withColumn(
            "direction", F.when(F.col("popularity_change") > 0, "up").otherwise("down")
        )
    )
    order_by = [F.abs("popularity_change").desc(), "track_id"]
    ranked = top_n_per_group(
        weekly_changes, ["week_start", "direction"], order_by, top_n
    )
    return ranked.join(tracks, "track_id", "left").select(
        "week_start",
        "direction",
        "chart_position",
        "track_id",
        "track_name",
        "track_artist_name",
        "popularity_change",
    )


def compute_follower_growth(artist_facts: DataFrame) -> DataFrame:
    """Compute each artist's weekly followers, popularity and week-over-week follower growth."""
    latest_followers = F.max_by(
        "artist_total_followers", _date_if_not_null("artist_total_followers")
    )
    weekly_stats = artist_facts.groupBy(
        "artist_id", week_start(F.col("date")).alias("week_start")
    ).agg(
        latest_followers.alias("followers"),
        F.avg("artist_popularity").alias("average_popularity"),
    )
    window = Window.partitionBy("artist_id").orderBy(F.unix_date("week_start"))
    return (
        weekly_stats.withColumn(
            "before", F.max("followers").over(window.rangeBetween(-7, -7))
        )
        .withColumn(
            "follower_gain", subtract_as_bigint(F.col("followers"), F.col("before"))
        )
        .withColumn("growth_rate", F.try_divide("follower_gain", "before"))
        .drop("before")
    )


def build_daily_playlist_series(playlist_facts: DataFrame) -> DataFrame:
    """Build a daily series of each playlist's size and followers, forward-filling gaps."""
    window = Window.partitionBy("playlist_id").orderBy("date")
    intervals = playlist_facts.select(
        "playlist_id",
        F.col("date").alias("seen_on"),
        F.coalesce(F.date_sub(F.lead("date").over(window), 1), "date").alias(
            "holds_until"
        ),
        F.last("playlist_total_tracks", ignorenulls=True)
        .over(window)
        .alias("total_tracks"),
        F.last("playlist_total_followers", ignorenulls=True)
        .over(window)
        .alias("total_followers"),
    )

    def daily_change(measure: str) -> Column:
        return subtract_as_bigint(F.col(measure), F.lag(measure).over(window))

    return intervals.withColumn(
        "date", F.explode(F.sequence("seen_on", "holds_until"))
    ).select(
        "playlist_id",
        "date",
        (F.col("date") == F.col("seen_on")).alias("observed"),
        "total_tracks",
        "total_followers",
        daily_change("total_tracks").alias("track_change"),
        daily_change("total_followers").alias("follower_change"),
    )


def compute_genre_popularity(
    artist_facts: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Compute each genre's daily artist count, popularity and total followers."""
    popularity = F.col("artist_popularity")
    followers = F.col("artist_total_followers")
    weight = F.when(popularity.isNotNull() & (followers > 0), followers.cast("bigint"))
    weighted_sum = F.sum((weight * popularity).cast("decimal(20,0)")).cast("double")
    return (
        with_genres(artist_facts, artist_genres, "artist_id", "genre")
        .groupBy("genre", "date")
        .agg(
            F.count("*").alias("artists"),
            F.avg(popularity).alias("average_popularity"),
            F.sum(followers).alias("total_followers"),
            (weighted_sum / F.sum(weight)).alias("weighted_popularity"),
        )
    )


def popularity_since_added(
    tracks: DataFrame, track_facts: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compare each track's latest popularity with the measurement nearest the date it was added."""
    added_dates = tracks.select(
        "track_id",
        "playlist_id",
        utc_date(F.col("track_added_to_playlist_at")).alias("added_date"),
    )
    offset = F.datediff("date", "added_date")
    # Order by distance from the added date, breaking ties in favor of the earlier day.
    sort_key = F.when(
        F.abs(offset) <= within_days, 2 * F.abs(offset) + (offset > 0).cast("int")
    )
    change = subtract_as_bigint(F.col("latest_popularity"), F.col("entry_popularity"))
    return (
        track_facts.filter(F.col("track_popularity").isNotNull())
        .join(added_dates.filter(F.col("added_date").isNotNull()), "track_id")
        .groupBy(*added_dates.columns)
        .agg(
            F.min_by("date", sort_key).alias("entry_date"),
            F.min_by("track_popularity", sort_key).alias("entry_popularity"),
            F.max("date").alias("latest_date"),
            F.max_by("track_popularity", "date").alias("latest_popularity"),
        )
        .filter(F.col("entry_date").isNotNull())
        .withColumn("popularity_change", change)
    )
