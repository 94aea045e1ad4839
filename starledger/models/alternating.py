"""Product scores fitted by alternating product and reviewer updates.

Ratings are partitioned into tiles once, so each iteration shuffles only arrays of product values
and sums. Each iteration is materialized to truncate lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    zeroifnull,
    zip_with,
)

from starledger.functions.stars import MIDDLE_STARS, rating_aggs, clamp_to_star_scale
from starledger.models.tiles import UpdateRule, tiled
from starledger.operators.skew import skew_aware_join
from starledger.schemas import PAIR_KEY
from starledger.scratch import Materialized, materialize
from starledger.session import small_tasks


def _materialize_ratings(ratings: DataFrame) -> Materialized:
    mean = coalesce(avg("overall"), lit(MIDDLE_STARS))
    with small_tasks(ratings):
        return materialize(ratings.select(*PAIR_KEY, "overall"), "ratings", mean=mean)


def _materialize_with_max_delta(
    values: DataFrame, previous: Materialized
) -> Materialized:
    """Materialize ``values``, recording the max absolute change from ``previous`` as ``moved``."""
    joined = values.join(
        previous.rows.select("block", col("values").alias("before")), "block"
    )
    deltas = zip_with("values", "before", lambda new, old: F.abs(new - old))
    with_delta = joined.select("block", "values", array_max(deltas).alias("moved"))
    return materialize(with_delta, "product-values", moved=zeroifnull(F.max("moved")))


def _run_alternating_updates(
    ratings: Materialized,
    start: float,
    product_rule: UpdateRule,
    reviewer_rule: UpdateRule,
    iterations: int | None,
    tolerance: float | None = None,
    with_reviewers: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Alternate product and reviewer updates, with reviewer values initialized to ``start``.

    Stops after ``iterations``, or once no product value changes by more than ``tolerance``.
    Returns the final product values (``asin``, ``value``) and the reviewer values derived from
    them (``reviewer_id``, ``value``). The latter is ``None`` unless ``with_reviewers`` is set.
    """
    if (tolerance or 0) <= 0 if iterations is None else iterations < 1:
        raise ValueError("at least one iteration, or a positive tolerance, is needed")

    with tiled(ratings, with_reviewers) as layout:
        products = materialize(layout.start(start, product_rule), "product-values")
        for _ in range(iterations - 1) if iterations else count():
            previous, values = products, layout.step(
                products.rows, reviewer_rule, product_rule
            )
            if tolerance:
                products = _materialize_with_max_delta(values, previous)
            else:
                products = materialize(values, "product-values")
            previous.discard()
            if tolerance and products.measures["moved"] <= tolerance:
                break
        values_by_asin = materialize(layout.named(products.rows), "product-values")
        reviewers = None
        if with_reviewers:
            reviewer_id = col("reviewer_id").cast(
                ratings.rows.schema["reviewer_id"].dataType
            )
            reviewer_values = layout.reviewers(products.rows, reviewer_rule).withColumn(
                "reviewer_id", reviewer_id
            )
            reviewers = materialize(reviewer_values, "reviewer-values").rows
    products.discard()
    return values_by_asin.rows, reviewers


@dataclass(frozen=True)
class BiasModel:
    """Baseline predictor: the global ``mean`` plus a product bias and a reviewer bias."""

    mean: float
    products: DataFrame
    reviewers: DataFrame | None

    def adjusted_ratings(self) -> DataFrame:
        """Return each product's raw average and its rating adjusted for reviewer bias."""
        adjusted = (self.mean + col("product_bias")).alias("adjusted_rating")
        return self.products.select("asin", "rating_count", "avg_rating", adjusted)

    def predict(
        self, pairs: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``predicted``, clamped to [1, 5]. Unseen reviewers and products have zero bias."""
        if self.reviewers is None:
            raise ValueError(
                "a prediction needs a model that was fitted with its reviewers"
            )
        skew_reference = pairs if skewed_like is None else skewed_like
        product_biases = self.products.select("asin", "product_bias")
        joined = skew_aware_join(
            pairs, product_biases, ["asin"], "left", skew_reference
        )
        joined = skew_aware_join(
            joined, self.reviewers, ["reviewer_id"], "left", skew_reference
        )
        estimate = self.mean + zeroifnull("product_bias") + zeroifnull("reviewer_bias")
        return joined.select(
            *pairs.columns, clamp_to_star_scale(estimate).alias("predicted")
        )


def fit_biases(
    ratings: DataFrame,
    iterations: int | None = 10,
    damping: float = 5.0,
    tolerance: float | None = None,
    with_reviewers: bool = True,
) -> BiasModel:
    """Fit product and reviewer biases by alternating least squares.

    ``damping`` regularizes each bias as if it had that many extra ratings with zero residual. If
    ``iterations`` is ``None``, fitting continues until no product bias changes by more than
    ``tolerance`` stars. Reviewer biases are always fitted, but are materialized only if
    ``with_reviewers`` is set.
    """
    materialized = _materialize_ratings(ratings)
    mean = materialized.measures["mean"]
    rule = UpdateRule(
        lambda stars, other_bias: (stars - mean - other_bias, np.ones(len(stars))),
        lambda residual_sum, num_ratings: residual_sum / (num_ratings + damping),
    )
    biases, reviewers = _run_alternating_updates(
        materialized, 0.0, rule, rule, iterations, tolerance, with_reviewers
    )
    product_stats = materialized.rows.groupBy("asin").agg(*rating_aggs())
    products = biases.toDF("asin", "product_bias").join(product_stats, "asin", "left")
    if with_reviewers:
        reviewers = reviewers.toDF("reviewer_id", "reviewer_bias")
    return BiasModel(mean, products, reviewers)


def compute_reputation_weighted_averages(
    ratings: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute product averages, iteratively down-weighting reviewers who deviate from them."""
    weighted_mean = UpdateRule(
        lambda stars, weight: (weight * stars, weight), np.divide
    )
    reputation = UpdateRule(
        lambda stars, score: ((stars - score) ** 2, np.ones(len(stars))),
        lambda squared_error_sum, num_ratings: 1
        / (0.5 + squared_error_sum / num_ratings),
    )
    materialized = _materialize_ratings(ratings)
    scores, _ = _run_alternating_updates(
        materialized, 1.0, weighted_mean, reputation, iterations
    )
    product_stats = materialized.rows.groupBy("asin").agg(
        F.count("*").alias("rating_count"),
        F.min("overall").alias("lowest"),
        F.max("overall").alias("highest"),
    )
    # Clamp so that floating-point error cannot push a mean outside the product's rating range.
    score = least(greatest("value", "lowest"), "highest").alias("weighted_rating")
    return product_stats.join(scores, "asin").select("asin", "rating_count", score)
