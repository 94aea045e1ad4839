"""Monthly rating queries and reports on products and reviewers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starledger.analytics import monthly, profiles
from starledger.functions.times import shift_month
from starledger.operators.ratings import current_ratings
from starledger.sources.tables import read_table

REPORT_MONTH = dt.date(2024, 1, 1)


def _compute_monthly_averages(
    spark: SparkSession, data_dir: str, month: dt.date | None = None
) -> DataFrame:
    return monthly.compute_current_averages(
        read_table(spark, data_dir, "ratings"), month
    )


def top_bottom_products_of_month(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH, length: int = 5
) -> DataFrame:
    """Return the top and bottom products by average rating for ``month``."""
    ranked = monthly.get_top_and_bottom_products(
        _compute_monthly_averages(spark, data_dir, month), length
    )
    enriched = monthly.with_titles(ranked, read_table(spark, data_dir, "product_meta"))
    return enriched.select(
        "side", "place", "asin", "title", "avg_rating", "rating_count"
    )


def biggest_risers_of_month(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH, length: int = 5
) -> DataFrame:
    """Return the products with the largest month-over-month increase in average rating."""
    ratings = read_table(spark, data_dir, "ratings")
    averages = monthly.compute_current_averages(ratings, shift_month(month, -1), month)
    ranked = monthly.get_biggest_risers(averages, month, length)
    enriched = monthly.with_titles(ranked, read_table(spark, data_dir, "product_meta"))
    increase = col("avg_change").alias("rise")
    return enriched.select(
        "place", "asin", "title", "previous_avg", "avg_rating", increase
    )


def monthly_product_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of current ratings per product and month."""
    return _compute_monthly_averages(spark, data_dir)


def month_over_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly average with the previous calendar month's."""
    return monthly.with_previous_month(_compute_monthly_averages(spark, data_dir))


def top_bottom_every_month(
    spark: SparkSession, data_dir: str, length: int = 5, min_ratings: int = 3
) -> DataFrame:
    """Return each month's top and bottom products with at least ``min_ratings`` ratings."""
    ranked = monthly.get_top_and_bottom_products(
        _compute_monthly_averages(spark, data_dir), length, min_ratings
    )
    return ranked.select(
        "review_month", "side", "place", "asin", "avg_rating", "rating_count"
    )


def biggest_movers_every_month(
    spark: SparkSession, data_dir: str, length: int = 5
) -> DataFrame:
    """Return the products whose average rating increased or decreased most in each month."""
    ranked = monthly.get_biggest_movers(
        _compute_monthly_averages(spark, data_dir), length
    )
    return ranked.select("review_month", "direction", "place", "asin", "avg_change")


def running_product_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cumulative average at month end, including months with no ratings."""
    return monthly.compute_running_averages(_compute_monthly_averages(spark, data_dir))


def weighted_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products per month by Bayesian average so that small samples do not dominate."""
    return monthly.rank_by_bayesian_average(_compute_monthly_averages(spark, data_dir))


def category_leaders_of_month(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH, length: int = 5
) -> DataFrame:
    """Return the top-rated products in each catalog category for ``month``."""
    metadata = read_table(spark, data_dir, "product_meta")
    ranked = monthly.get_top_products_by_category(
        _compute_monthly_averages(spark, data_dir, month), metadata, length
    )
    return ranked.select("category", "place", "asin", "avg_rating", "rating_count")


def title_ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the review table by month and exact title, combining products that share a title."""
    averages = monthly.compute_averages_by_title(
        read_table(spark, data_dir, "stored_reviews")
    )
    return averages.select(
        "title", "review_month", "rating_count", "avg_rating", "product_count"
    )


def ratings_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average ratings by price band."""
    metadata = read_table(spark, data_dir, "product_meta")
    return monthly.compute_averages_by_price_band(
        _compute_monthly_averages(spark, data_dir), metadata
    )


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings per product: count, mean, median, spread, star histogram and date range."""
    return profiles.summarize_products(
        current_ratings(read_table(spark, data_dir, "ratings"))
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's activity and bias relative to others on the same products."""
    return profiles.summarize_reviewers(
        current_ratings(read_table(spark, data_dir, "ratings"))
    )


def daily_rating_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a product's daily rating count relative to the previous four weeks."""
    return profiles.detect_daily_spikes(
        current_ratings(read_table(spark, data_dir, "ratings"))
    )
