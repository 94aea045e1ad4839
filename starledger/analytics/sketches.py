"""Statistics from bounded-size sketches and partial aggregates, combined before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    unix_seconds,
)

from starledger.functions.times import HOUR, period_start, review_month
from starledger.operators.parsing import filter_valid_lines
from starledger.operators.ratings import filter_valid_ratings

# 2^14 registers: at most 16 KB per month, with a standard error below 1%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_DELAY_PERCENTILES = (10, 50, 90, 99)


def build_monthly_reviewer_sketches(ratings: DataFrame) -> DataFrame:
    """Return each month's valid ``row_count`` and a HyperLogLog ``sketch`` of its reviewers."""
    # The sketch ignores empty strings, so add a prefix to count an empty id as a reviewer.
    prefixed_id = concat(lit("#"), "reviewer_id")
    sketch = hll_sketch_agg(prefixed_id, _SKETCH_BITS).alias("sketch")
    by_month = filter_valid_ratings(ratings).groupBy(review_month())
    return by_month.agg(count("*").alias("row_count"), sketch)


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per month, per year and overall by merging monthly sketches."""
    date_str = col("review_month").cast("string")
    periods = array(substring(date_str, 1, 7), substring(date_str, 1, 4), lit("all"))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewer_estimate"),
        )
    )


def get_most_rated_products(ratings: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` products by row count; ``row_estimate`` is exact despite its name.

    Counts are combined map-side and summed across all reducers. Frequent-item sketches would
    shuffle less, but every task's sketch would have to pass through a single reducer.
    """
    counts = (
        ratings.dropna(subset="asin")
        .groupBy("asin")
        .agg(count("*").alias("row_estimate"))
    )
    return counts.orderBy(desc("row_estimate"), "asin").limit(top_n)


def compute_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles in seconds for valid ratings, per topic and hour."""
    delay = unix_seconds("arrived_at") - unix_seconds("review_date_time")
    probabilities = [percentile / 100 for percentile in _DELAY_PERCENTILES]
    by_topic_hour = filter_valid_lines(messages).groupBy(
        "topic", period_start("arrived_at", HOUR).alias("arrival_hour")
    )
    summaries = by_topic_hour.agg(
        count("*").alias("message_count"),
        percentile_approx(delay, probabilities, _QUANTILE_ACCURACY).alias("delays"),
    )
    quantiles = {
        f"delay_p{percentile}": get("delays", index)
        for index, percentile in enumerate(_DELAY_PERCENTILES)
    }
    return summaries.withColumns(quantiles).drop("delays")
