"""Forecast each product's average rating for a future month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starledger.functions.stars import rating_aggs, clamp_to_star_scale
from starledger.functions.times import recency_weight
from starledger.scratch import materialize


def forecast_averages(
    history: DataFrame,
    month: dt.date,
    half_life_days: float = 540.0,
    prior_weight: float = 2.0,
) -> DataFrame:
    """Return ``forecast_avg`` for each product in ``history``, the ratings before ``month``.

    The forecast is an exponentially weighted mean shrunk towards the global weighted mean, as if
    the product had ``prior_weight`` additional undecayed ratings at that value.
    """
    weight = recency_weight("review_date_time", month, half_life_days)
    weighted_sums = history.groupBy("asin").agg(
        F.sum(weight * col("overall")).alias("stars"), F.sum(weight).alias("weight")
    )
    materialized = materialize(
        weighted_sums, "smoothed", mean=F.sum("stars") / F.sum("weight")
    )
    prior = prior_weight * lit(materialized.measures["mean"])
    forecast = (col("stars") + prior) / (col("weight") + prior_weight)
    return materialized.rows.select(
        "asin", clamp_to_star_scale(forecast).alias("forecast_avg")
    )


def with_actuals(estimates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``actual_count`` and ``actual_avg`` from ``ratings`` to per-product ``estimates``."""
    product_stats = ratings.groupBy("asin").agg(*rating_aggs())
    actuals = product_stats.toDF("asin", "actual_count", "actual_avg")
    return estimates.join(actuals, "asin", "left").fillna({"actual_count": 0})
