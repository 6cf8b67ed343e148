"""Predict categories for genres and genres for artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.functions.numbers import argmax
from mixledger.learning.contexts import artist_contexts, context
from mixledger.operators.frames import union_by_name
from mixledger.operators.skew import salted_join
from mixledger.operators.voting import vote_through_contexts
from mixledger.runtime import materialize_all

# Number of hash buckets, out of 16, whose labeled rows are held out from training.
HELD_OUT_GENRE_BUCKETS = 4
HELD_OUT_ARTIST_BUCKETS = 3


def _is_held_out(col_name: str, held_out_buckets: int) -> Column:
    return (
        F.conv(F.substring(F.md5(col_name), 1, 1), 16, 10).cast("int")
        < held_out_buckets
    )


def suggest_categories(artist_genres: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest a category for each genre based on genres that share a word or an artist with it.

    A genre's artists have the same combined weight as one word of its name.
    """
    genre_artists = artist_genres.select(
        F.col("artist_genre").alias("entity"), "artist_id"
    )
    genres = genre_artists.groupBy("entity").agg(F.count("*").alias("artists"))
    known_categories = (
        lookup.dropna(subset="genre_category")
        .groupBy(F.col("track_genre").alias("entity"), "genre_category")
        .count()
        .groupBy("entity")
        .agg(argmax("genre_category", "count").alias("known_category"))
    )
    is_labeled = F.col("known_category").isNotNull()
    is_held_out = is_labeled & _is_held_out("entity", HELD_OUT_GENRE_BUCKETS)

    words = F.array_distinct(
        F.regexp_extract_all(F.lower("entity"), F.lit(r"[\pL\pM\pN]+"), 0)
    )
    by_word = genres.select("entity", F.explode(words).alias("word")).select(
        "entity", context("word", "word"), F.lit(1.0).alias("weight")
    )
    by_artist = salted_join(genre_artists, genres, "entity", ["artist_id"]).select(
        "entity", context("artist", "artist_id"), (1 / F.col("artists")).alias("weight")
    )
    contexts, targets = materialize_all(
        union_by_name([by_word, by_artist]),
        genres.join(known_categories, "entity", "left")
        .drop("artists")
        .withColumn("held_out", is_held_out),
    )
    train_df = targets.filter(is_labeled & ~F.col("held_out"))
    labels = train_df.select("entity", F.col("known_category").alias("label"))
    return vote_through_contexts(contexts, labels, targets).withColumnsRenamed(
        {"entity": "genre", "label": "suggested_category"}
    )


def predict_genres(
    artists: DataFrame,
    artist_genres: DataFrame,
    track_artists: DataFrame,
    tracks: DataFrame,
) -> DataFrame:
    """Predict a genre for each unlabeled or held-out artist from their albums and playlists."""
    labels = artist_genres.select("artist_id", "artist_genre").toDF("entity", "label")
    in_test_split = _is_held_out("entity", HELD_OUT_ARTIST_BUCKETS)
    labeled_artists = labels.select("entity", F.lit(True).alias("held_out")).distinct()
    contexts, targets = materialize_all(
        artist_contexts(track_artists, tracks)
        .distinct()
        .withColumn("weight", F.lit(1.0)),
        artists.select(F.col("artist_id").alias("entity"))
        .join(labeled_artists, "entity", "left")
        .fillna({"held_out": False})
        .filter(in_test_split | ~F.col("held_out")),
    )
    return vote_through_contexts(
        contexts, labels.filter(~in_test_split), targets
    ).withColumnsRenamed({"entity": "artist_id", "label": "predicted_genre"})
