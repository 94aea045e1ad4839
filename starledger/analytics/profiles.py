"""Per-product and per-reviewer statistics computed from current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    first,
    floor,
    lit,
    percentile,
    size,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from starledger.functions.stars import rating_aggs
from starledger.functions.times import to_utc_date, review_month
from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize


def summarize_products(current_ratings: DataFrame) -> DataFrame:
    """Compute each product's rating count, mean, exact median, stddev, histogram and time range.

    Ratings are pre-aggregated into frequencies per product and star value, so hot products do not
    skew the median calculation.
    """
    frequencies = current_ratings.groupBy("asin", "overall").agg(
        F.count("*").alias("n"),
        F.min("review_date_time").alias("first_rated"),
        F.max("review_date_time").alias("last_rated"),
    )
    stars, n = col("overall"), col("n")
    product_window = Window.partitionBy("asin")
    mean = F.sum(n * stars).over(product_window) / F.sum(n).over(product_window)
    histogram = [
        F.sum(when(floor(stars) == bucket, n).otherwise(0)).alias(f"stars_{bucket}")
        for bucket in range(1, 6)
    ]
    return (
        frequencies.withColumn("mean", mean)
        .groupBy("asin")
        .agg(
            F.sum(n).alias("rating_count"),
            first("mean").alias("avg_rating"),
            percentile(stars, 0.5, n).alias("median_rating"),
            sqrt(F.sum(n * (stars - col("mean")) ** 2) / F.sum(n)).alias(
                "rating_stddev"
            ),
            *histogram,
            F.min("first_rated").alias("first_rated"),
            F.max("last_rated").alias("last_rated"),
        )
    )


def summarize_reviewers(current_ratings: DataFrame) -> DataFrame:
    """Compute each reviewer's activity, mean and ``peer_avg`` (others' mean on the same products).

    The leave-one-out mean subtracts the reviewer's own rating from the product total, avoiding a
    self-join. Each reviewer's ``collect_set`` is bounded by the number of calendar months.
    """
    materialized = materialize(
        current_ratings.drop("row_count"), "current-ratings"
    ).rows
    totals = materialized.groupBy("asin").agg(
        F.sum("overall").alias("total"), F.count("*").alias("n")
    )
    peer_mean = try_divide(col("total") - col("overall"), col("n") - 1)
    return (
        skew_aware_join(
            materialized, materialize(totals, "product-totals").rows, ["asin"], "inner"
        )
        .groupBy("reviewer_id")
        .agg(
            *rating_aggs(),
            size(collect_set(review_month())).cast("long").alias("active_months"),
            F.max("review_date_time").alias("last_rated"),
            avg(peer_mean).alias("peer_avg"),
        )
    )


def detect_daily_spikes(
    current_ratings: DataFrame,
    lookback_days: int = 28,
    min_ratings: int = 10,
    factor: int = 5,
) -> DataFrame:
    """Find product-days that reach ``min_ratings`` and exceed ``factor`` times the prior rate."""
    daily = current_ratings.groupBy(
        "asin", to_utc_date("review_date_time").alias("review_day")
    ).agg(*rating_aggs(), F.sum("overall").alias("star_sum"))
    lookback_window = (
        Window.partitionBy("asin")
        .orderBy(unix_date("review_day"))
        .rangeBetween(-lookback_days, -1)
    )
    count = col("rating_count")
    prior_count = F.sum("rating_count").over(lookback_window)
    with_baseline = daily.withColumns(
        {
            "prior_count": coalesce(prior_count, lit(0)),
            "prior_avg": F.sum("star_sum").over(lookback_window) / prior_count,
        }
    )
    is_spike = (count >= min_ratings) & (
        lookback_days * count > factor * col("prior_count")
    )
    return with_baseline.filter(is_spike).drop("star_sum")
