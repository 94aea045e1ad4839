"""Monthly product averages, and the rankings and time series derived from them.

Most functions take ``averages``: one row per ``asin`` and ``review_month`` with ``rating_count``
and ``avg_rating``. A product has at most one row per calendar month, so per-product window
partitions stay small regardless of how many ratings it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
)

from starledger.functions.limits import is_finite
from starledger.functions.stars import rating_aggs, has_valid_stars
from starledger.functions.text import to_keyword
from starledger.functions.times import review_month, is_reviewed_in_months, shift_month
from starledger.operators.products import category_names, latest_records
from starledger.operators.ranking import round_score, number_rows, top_places
from starledger.operators.ratings import current_ratings
from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize
from starledger.session import fits_broadcast

# Price bands and their inclusive lower bounds, in descending order.
PRICE_BANDS = (("50_up", 50), ("25_to_50", 25), ("10_to_25", 10), ("under_10", 0))


def _star_sum() -> Column:
    return col("avg_rating") * col("rating_count")


def _weighted_rating_aggs() -> list[Column]:
    """Return aggregates across products, weighting the average by rating count."""
    return [
        F.sum("rating_count").alias("rating_count"),
        count("*").alias("product_count"),
        (F.sum(_star_sum()) / F.sum("rating_count")).alias("avg_rating"),
    ]


def _aggregate_by_product_month(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("asin", review_month()).agg(*rating_aggs())


def compute_review_averages(reviews: DataFrame) -> DataFrame:
    """Compute monthly averages from a review table, excluding ratings outside one to five stars."""
    return _aggregate_by_product_month(reviews.filter(has_valid_stars()))


def compute_current_averages(
    ratings: DataFrame,
    start_month: dt.date | None = None,
    end_month: dt.date | None = None,
) -> DataFrame:
    """Compute monthly averages of current ratings, optionally for an inclusive range of months."""
    if start_month is None:
        return _aggregate_by_product_month(current_ratings(ratings))
    recent = current_ratings(ratings, since=shift_month(start_month, 0))
    return _aggregate_by_product_month(
        recent.filter(is_reviewed_in_months(start_month, end_month))
    )


def with_previous_month(averages: DataFrame) -> DataFrame:
    """Add the previous calendar month's count and average, and month-over-month ``avg_change``."""
    window = Window.partitionBy("asin").orderBy("review_month")
    is_consecutive = lag("review_month").over(window) == add_months("review_month", -1)
    return averages.withColumns(
        {
            "previous_count": when(
                is_consecutive, lag("rating_count").over(window)
            ).otherwise(0),
            "previous_avg": when(is_consecutive, lag("avg_rating").over(window)),
        }
    ).withColumn("avg_change", col("avg_rating") - col("previous_avg"))


def get_top_and_bottom_products(
    averages: DataFrame, top_n: int = 5, min_ratings: int = 1
) -> DataFrame:
    """Return each month's top and bottom products by ``side`` and ``place``; sides may overlap."""
    sides = explode(array(lit("top"), lit("bottom")))
    candidates = averages.filter(col("rating_count") >= min_ratings).withColumn(
        "side", sides
    )
    sort_score = when(col("side") == "top", 1).otherwise(-1) * col("avg_rating")
    return top_places(candidates, ["review_month", "side"], sort_score, "asin", top_n)


def get_biggest_movers(averages: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's largest month-over-month changes, by ``direction`` and ``place``."""
    change = round_score(col("avg_change"))
    direction = when(change > 0, "up").when(change < 0, "down")
    changes = with_previous_month(averages).withColumn("direction", direction)
    group_cols = ["review_month", "direction"]
    return top_places(
        changes.dropna(subset="direction"),
        group_cols,
        F.abs("avg_change"),
        "asin",
        top_n,
    )


def get_biggest_risers(
    averages: DataFrame, month: dt.date, top_n: int = 5
) -> DataFrame:
    """Return the products whose average rose most between the previous month and ``month``."""
    is_riser_in_month = (col("review_month") == shift_month(month, 0)) & (
        col("direction") == "up"
    )
    return get_biggest_movers(averages, top_n).filter(is_riser_in_month)


def build_monthly_rankings(
    reviews: DataFrame, month: dt.date, top_n: int = 5
) -> DataFrame:
    """Build the ``top``, ``bottom`` and ``riser`` rankings for ``month`` from a review table."""
    previous_month = shift_month(month, -1)
    period_reviews = reviews.filter(is_reviewed_in_months(previous_month, month))
    if "review_month" in reviews.columns:
        # Implied by the timestamp filter, but required for partition pruning.
        period_reviews = period_reviews.filter(
            col("review_month").between(previous_month, month)
        )
    changes = with_previous_month(compute_review_averages(period_reviews))
    change = col("avg_change")
    scores = create_map(
        *(lit("top"), col("avg_rating")),
        *(lit("bottom"), col("avg_rating")),
        *(lit("riser"), when(round_score(change) > 0, change)),
    )
    candidates = (
        changes.filter(col("review_month") == shift_month(month, 0))
        .select("asin", "rating_count", explode(scores).alias("question", "score"))
        .dropna(subset="score")
    )
    sort_score = when(col("question") == "bottom", -1).otherwise(1) * col("score")
    ranked = top_places(candidates, ["question"], sort_score, "asin", top_n)
    return ranked.select("question", "place", "asin", "score", "rating_count")


def with_titles(products: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add each product's ``title``, or null if it has no metadata record."""
    records = metadata.select("asin", "record_no", "title")
    if not fits_broadcast(records):
        # Once materialized, the list is known to be small and filters the catalog before a shuffle.
        products = materialize(products, "list").rows
        records = skew_aware_join(records, products, ["asin"], "left_semi")
    return products.join(latest_records(records, ["title"]), "asin", "left")


def get_top_products_by_category(
    averages: DataFrame, metadata: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products per month and category, using each product's latest categories."""
    categories = latest_records(metadata, [category_names().alias("names")])
    candidates = averages.join(categories, "asin").select(
        *averages.columns, explode("names").alias("category")
    )
    return top_places(
        candidates, ["review_month", "category"], col("avg_rating"), "asin", top_n
    )


def compute_running_averages(averages: DataFrame) -> DataFrame:
    """Compute each product's cumulative count and average by month, forward-filling gaps."""
    window = Window.partitionBy("asin").orderBy("review_month")
    month_number = year("review_month") * 12 + F.month("review_month")
    gap_months = coalesce(lead(month_number).over(window) - month_number - 1, lit(0))
    running_count = F.sum("rating_count").over(window)
    totals = averages.withColumns(
        {
            "running_count": running_count,
            "running_avg": F.sum(_star_sum()).over(window) / running_count,
            "quiet_months": gap_months,
        }
    )
    return totals.withColumn("step", explode(sequence(lit(0), "quiet_months"))).select(
        "asin",
        add_months("review_month", "step").alias("review_month"),
        when(col("step") == 0, col("rating_count")).otherwise(0).alias("rating_count"),
        "running_count",
        "running_avg",
    )


def rank_by_bayesian_average(averages: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Rank each month's products with a prior of ``prior_weight`` ratings at the monthly mean."""
    materialized = materialize(averages, "monthly-averages").rows
    month_mean = F.sum(_star_sum()) / F.sum("rating_count")
    means = materialized.groupBy("review_month").agg(month_mean.alias("month_mean"))
    prior_sum = prior_weight * col("month_mean")
    score = (_star_sum() + prior_sum) / (col("rating_count") + prior_weight)
    scored = skew_aware_join(materialized, means, ["review_month"]).select(
        "review_month",
        "asin",
        "rating_count",
        score.alias("score"),
        (-round_score(score)).alias("best_first"),
    )
    return number_rows(scored, ["review_month"], ["best_first", "asin"]).drop(
        "best_first"
    )


def compute_averages_by_title(reviews: DataFrame) -> DataFrame:
    """Aggregate ratings by month and stored title, for titles within the index's keyword limit."""
    valid_reviews = reviews.filter(
        has_valid_stars() & to_keyword(col("title")).isNotNull()
    )
    per_product = valid_reviews.groupBy("title", review_month(), "asin").agg(
        *rating_aggs()
    )
    return per_product.groupBy("title", "review_month").agg(*_weighted_rating_aggs())


def price_band() -> Column:
    """Return the band for ``price``, or ``unknown`` if it is null, negative or not finite."""
    price = col("price")
    bands = [
        when(is_finite(price) & (price >= min_price), name)
        for name, min_price in PRICE_BANDS
    ]
    return coalesce(*bands, lit("unknown")).alias("price_band")


def compute_averages_by_price_band(
    averages: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Aggregate by month and price band. Prices are joined to monthly averages, not raw ratings."""
    with_prices = averages.join(latest_records(metadata, ["price"]), "asin", "left")
    return with_prices.groupBy("review_month", price_band()).agg(
        *_weighted_rating_aggs()
    )
