"""Iterative scoring, graph metrics and predictions.

Predictive models are trained on ratings before a cutoff date, and their predictions are returned
alongside the actuals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starledger.analytics import links
from starledger.functions.times import start_of_day, is_reviewed_in_months, shift_month
from starledger.models.alternating import (
    fit_biases,
    compute_reputation_weighted_averages,
)
from starledger.models.campaigns import CampaignDetector, build_campaign_report
from starledger.models.cold_start import predict_unrated
from starledger.models.forecast import forecast_averages, with_actuals
from starledger.models.recommend import Recommender
from starledger.models.segments import segment_reviewers
from starledger.models.similarity import find_similar_products
from starledger.operators.graph import bipartite_core
from starledger.operators.ratings import current_ratings
from starledger.plans.monthly import REPORT_MONTH
from starledger.schemas import PAIR_KEY
from starledger.sources.tables import read_table

NEW_PRODUCTS_SINCE = dt.date(2023, 1, 1)


def _read_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings"))


def _split_by_date(ratings: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split current ratings into a training set before ``day`` and a test set from ``day`` on."""
    train = current_ratings(ratings).filter(col("review_date_time") < start_of_day(day))
    return train, current_ratings(ratings, since=day)


def debiased_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average rating, adjusted for reviewer bias."""
    return fit_biases(
        _read_current_ratings(spark, data_dir), with_reviewers=False
    ).adjusted_ratings()


def reputation_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product averages, down-weighting reviewers who often deviate from the consensus."""
    return compute_reputation_weighted_averages(_read_current_ratings(spark, data_dir))


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_ratings: int = 5
) -> DataFrame:
    """Return the k-core, where every reviewer and product has at least ``min_ratings`` ratings."""
    return bipartite_core(
        _read_current_ratings(spark, data_dir).select(*PAIR_KEY, "overall"),
        *PAIR_KEY,
        min_ratings,
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the bought-together graph and aggregate their ratings."""
    metadata = read_table(spark, data_dir, "product_meta")
    return links.find_product_clusters(
        metadata, read_table(spark, data_dir, "stored_reviews")
    )


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the also-bought graph."""
    return links.compute_pagerank(read_table(spark, data_dir, "product_meta"))


def similar_products(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Find each product's most similar products by shared reviewers, normalized for popularity."""
    return find_similar_products(_read_current_ratings(spark, data_dir), length)


def predict_ratings(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH
) -> DataFrame:
    """Return predicted and actual ratings from ``month`` onward, training on earlier ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    train, test = _split_by_date(ratings, month)
    model = fit_biases(train, iterations=None, damping=3.0, tolerance=0.005)
    return model.predict(test.select(*PAIR_KEY, "overall"), skewed_like=ratings)


def recommend_products(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH, length: int = 10
) -> DataFrame:
    """Recommend products that each active reviewer has not rated as of the start of ``month``."""
    train, _ = _split_by_date(read_table(spark, data_dir, "ratings"), month)
    return Recommender(length).recommend(
        train, read_table(spark, data_dir, "product_meta"), month
    )


def rate_new_products(
    spark: SparkSession, data_dir: str, month: dt.date = NEW_PRODUCTS_SINCE
) -> DataFrame:
    """Predict average ratings from metadata for products with no ratings before ``month``."""
    train, test = _split_by_date(read_table(spark, data_dir, "ratings"), month)
    return with_actuals(
        predict_unrated(train, read_table(spark, data_dir, "product_meta")), test
    )


def forecast_monthly_averages(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH
) -> DataFrame:
    """Return each product's forecast and actual average rating for ``month``."""
    month_start = shift_month(month, 0)
    train, test = _split_by_date(read_table(spark, data_dir, "ratings"), month_start)
    return with_actuals(
        forecast_averages(train, month_start), test.filter(is_reviewed_in_months(month))
    )


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reviewers into five segments by the count, mean and spread of their ratings."""
    return segment_reviewers(_read_current_ratings(spark, data_dir))


def detect_rating_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ratings from coordinated accounts and report their effect on monthly averages."""
    return build_campaign_report(
        _read_current_ratings(spark, data_dir), CampaignDetector()
    )
