"""Ranking and top-N operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.operators.skew import broadcast_or_salted_join

_INT_UPPER_BOUND = 2**31
_BAND_BITS = 20


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_column: str = "chart_position",
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by``, numbered from 1 in ``position_column``.

    Spark applies the limit in each task before the shuffle (for ``n`` up to 1,000 by default), so
    each task shuffles at most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(position_column, row_number).filter(
        F.col(position_column) <= n
    )


def with_descending_rank(
    df: DataFrame,
    score_column: str,
    rank_column: str,
    salt_columns: Sequence[str],
    population_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows with a higher integer ``score_column``.

    Nulls rank first. Ranks are derived from a score histogram, whose cumulative sum is computed
    within bands of adjacent scores and then across bands (at most 4,097 for 32-bit scores).
    ``population_df`` is an optional DataFrame with the same scores as ``df`` that is cheaper to
    compute.
    """
    score_key = F.coalesce(
        F.col(score_column).cast("bigint"), F.lit(_INT_UPPER_BOUND)
    ).alias("_level")
    histogram_df = (
        (df if population_df is None else population_df)
        .groupBy(score_key)
        .agg(F.count("*").alias("rows"))
        .withColumn("band", F.shiftright("_level", _BAND_BITS))
    )
    band_counts_df = histogram_df.groupBy("band").agg(F.sum("rows").alias("rows"))
    all_band_counts = band_counts_df.agg(
        F.collect_list(F.struct("band", "rows"))
    ).scalar()
    rows_in_higher_bands = F.aggregate(
        F.filter("bands", lambda x: x.band > F.col("band")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x.rows,
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("_level"))
    higher_rows_in_band = F.sum("rows").over(band_window) - F.col("rows")
    ranks_df = histogram_df.withColumn("bands", all_band_counts).select(
        "_level", (rows_in_higher_bands + higher_rows_in_band + 1).alias(rank_column)
    )
    return broadcast_or_salted_join(
        df.select("*", score_key), ranks_df, "_level", salt_columns
    ).drop("_level")
