"""Forecast track popularity from level, trend and weekly seasonality.

The weekly seasonal profile is estimated across all tracks. Each track then gets its own seasonal
scale, trend and level; with few observations, the fit shrinks towards the global seasonality and
zero trend. The per-track fit needs one shuffle. The constants were tuned by backtesting on the
last week of the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Prior weights that shrink a track's seasonal scale towards 1 and its trend towards 0.
SEASONALITY_PRIOR = 1.0
TREND_PRIOR_DAYS = 5.0
# Larger changes between observations are outliers, clipped to this value when fitting the trend.
MAX_STEP = 4.0
# Daily exponential decay factors for observation weights.
LEVEL_DECAY = 0.65
TREND_DECAY = 0.99
SCORE_RANGE = (0.0, 100.0)


def backtest(track_facts: DataFrame, days: int = 7) -> DataFrame:
    """Hold out the last ``days`` days, forecast them and return predictions alongside actuals."""
    (last_training_day,) = track_facts.agg(F.date_sub(F.max("date"), days)).first()
    cutoff = F.lit(last_training_day).cast("date")
    actuals = track_facts.filter(F.col("date") > cutoff).select(
        "track_id", "date", F.col("track_popularity").alias("actual_popularity")
    )
    return (
        forecast(track_facts, cutoff, days)
        .join(actuals, ["track_id", "date"], "left")
        .select(
            "track_id",
            "date",
            "last_known",
            "actual_popularity",
            "predicted_popularity",
        )
    )


def forecast(track_facts: DataFrame, cutoff: Column, days: int = 7) -> DataFrame:
    """Forecast each track's ``predicted_popularity`` for ``days`` days after ``cutoff``.

    Only observations on or before ``cutoff`` are used.
    """
    observations = _with_seasonal_deviations(
        track_facts.filter(F.col("date") <= cutoff)
    )
    weekday_effect = _mean_weekday_deviation(observations)
    fitted_df = _fit_level_and_trend(_deseasonalize(observations, weekday_effect))

    # Damp the trend at the same rate as its weights decay, so long-inactive series stay bounded.
    horizon = F.unix_date("date") - F.col("level_day")
    damped_trend = (
        F.col("trend") * (1 - F.pow(F.lit(TREND_DECAY), horizon)) / (1 - TREND_DECAY)
    )
    prediction = _clamp(
        F.col("level") + damped_trend + F.col("rhythm") * weekday_effect, *SCORE_RANGE
    )
    forecast_dates = F.explode(
        F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, days))
    )
    return fitted_df.withColumn("date", forecast_dates).select(
        "track_id",
        "date",
        "last_known",
        F.round(prediction, 6).alias("predicted_popularity"),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _with_seasonal_deviations(track_facts: DataFrame) -> DataFrame:
    """Add ``swing``, the deviation from the centered 7-day moving average (full windows only).

    It is scaled by 7 to keep it an integer, so that sums do not depend on row order.
    """
    score = F.col("track_popularity")
    week_window = Window.partitionBy("track_id").orderBy("day").rangeBetween(-3, 3)
    deviation = 7 * score.cast("bigint") - F.sum(score).over(week_window)
    return (
        track_facts.filter(score.isNotNull())
        .select("track_id", "date", score, F.unix_date("date").alias("day"))
        .withColumn("swing", F.when(F.count("*").over(week_window) == 7, deviation))
    )


def _mean_weekday_deviation(observations: DataFrame) -> Column:
    """Return the mean deviation across all tracks, in points, for the weekday of ``date``."""
    by_weekday = dict(
        observations.groupBy(F.weekday("date")).agg(F.avg("swing") / 7).collect()
    )
    return F.lit([by_weekday.get(weekday) or 0.0 for weekday in range(7)])[
        F.weekday("date")
    ]


def _deseasonalize(observations: DataFrame, weekday_effect: Column) -> DataFrame:
    """Add each track's seasonal scale (``rhythm``) and the deseasonalized score (``plain``)."""
    track_window = Window.partitionBy("track_id")
    has_deviation = F.col("swing").isNotNull()
    sum_xy = F.sum(
        F.when(has_deviation, weekday_effect * F.col("swing") / 7).otherwise(0.0)
    ).over(track_window)
    sum_xx = F.sum(
        F.when(has_deviation, weekday_effect * weekday_effect).otherwise(0.0)
    ).over(track_window)
    seasonal_scale = (sum_xy + SEASONALITY_PRIOR) / (sum_xx + SEASONALITY_PRIOR)
    deseasonalized = F.col("track_popularity") - F.col("rhythm") * weekday_effect
    return observations.withColumn("rhythm", seasonal_scale).withColumn(
        "plain", deseasonalized
    )


def _fit_level_and_trend(observations: DataFrame) -> DataFrame:
    """Estimate each track's daily ``trend`` and its ``level`` as of ``level_day``."""
    track_window = Window.partitionBy("track_id")
    ordered_window = track_window.orderBy("day")
    delta = F.col("plain") - F.lag("plain").over(ordered_window)
    deltas_df = observations.withColumns(
        {
            "step": _clamp(delta, -MAX_STEP, MAX_STEP),
            "gap": F.col("day") - F.lag("day").over(ordered_window),
            "age": F.max("day").over(track_window) - F.col("day"),
        }
    )
    trend_weight = F.pow(F.lit(TREND_DECAY), "age")
    level_weight = F.pow(F.lit(LEVEL_DECAY), "age")
    trend = F.sum(trend_weight * F.col("step")) / (
        F.sum(trend_weight * F.col("gap")) + TREND_PRIOR_DAYS
    )
    return deltas_df.groupBy("track_id").agg(
        F.max_by("track_popularity", "day").alias("last_known"),
        F.max("rhythm").alias("rhythm"),
        F.coalesce(trend, F.lit(0.0)).alias("trend"),
        (F.sum(level_weight * F.col("plain")) / F.sum(level_weight)).alias("level"),
        (F.sum(level_weight * F.col("day")) / F.sum(level_weight)).alias("level_day"),
    )
