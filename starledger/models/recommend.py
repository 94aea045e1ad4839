"""Recommend products based on recent popularity and each reviewer's category affinity.

A product belongs to every category (the ``shelf`` column) on any of its category paths. The model
assumes that a reviewer chooses a category according to their history, or occasionally explores the
whole catalog, then chooses a product by its recent share of positive ratings. Each product gets its
maximum score across its categories:

    score = (reviewer's ratings in the category * category share + curiosity * catalog share)
            / (reviewer's total ratings + curiosity)

The ranking within a category is the same for all reviewers. A reviewer's best unrated products are
therefore among the top-ranked products of their categories and of the catalog, and the exact top-k
can be found from a candidate set whose size is linear in the number of ratings.

Most candidates are pruned before they are generated. Scores at a few sampled ranks per category
give a lower bound on a reviewer's top-k scores, and the rank at which each category falls below it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starledger.functions.times import recency_weight
from starledger.operators.products import latest_records
from starledger.operators.ranking import round_score, number_rows, top_places
from starledger.operators.skew import skew_aware_join
from starledger.schemas import PAIR_KEY
from starledger.scratch import materialize
from starledger.session import shuffle_partitions, side_by_side

# The whole catalog is treated as an extra category; real category names start with a slash.
_CATALOG_ROOT = "*"
_UNCATEGORIZED = "/"
_RANKS_PER_ROW = 1_000
_MIN_LIKED_STARS = 4


def _category_prefixes() -> Column:
    """Return the distinct prefixes of all paths in ``categories``, or null if there are none."""

    def expand_path(path: Column) -> Column:
        return transform(
            path, lambda _, i: concat_ws("/", lit(""), F.slice(path, 1, i + 1))
        )

    prefixes = array_distinct(
        flatten(transform(array_compact("categories"), expand_path))
    )
    return when(size(prefixes) > 0, prefixes)


def _rank_stride(rank: Column) -> Column:
    """Return the sampling stride at ``rank``, giving four samples per doubling of the rank."""
    return F.pow(2, greatest(F.length(F.bin(rank)) - 3, lit(0))).cast("long")


@dataclass(frozen=True)
class Recommender:
    """Top-k recommender based on category affinity and recent popularity.

    Attributes:
        length: number of recommendations per reviewer.
        min_ratings: minimum number of ratings for a reviewer to count as active.
        curiosity: weight of the catalog-wide prior, as a pseudo-count of ratings.
        half_life_days: half-life of a rating's contribution to popularity.
        lukewarm_weight: weight of a rating below four stars; other ratings have a weight of 1.
    """

    length: int = 10
    min_ratings: int = 5
    curiosity: float = 3.0
    half_life_days: float = 180.0
    lukewarm_weight: float = 0.2

    def recommend(
        self, ratings: DataFrame, metadata: DataFrame, as_of: dt.date
    ) -> DataFrame:
        """Return recommendations as ``reviewer_id``, ``place``, ``asin`` and ``score``.

        ``ratings`` must have one row per reviewer-product pair.
        """
        star_weight = when(col("overall") >= _MIN_LIKED_STARS, 1.0).otherwise(
            self.lukewarm_weight
        )
        weight = star_weight * recency_weight(
            "review_date_time", as_of, self.half_life_days
        )
        weighted_ratings = materialize(
            ratings.select(*PAIR_KEY, weight.alias("weight")), "ratings"
        ).rows
        rankings, history = side_by_side(
            weighted_ratings.sparkSession,
            lambda: materialize(
                self._charts(weighted_ratings, metadata), "charts"
            ).rows,
            lambda: materialize(
                self._of_active_reviewers(weighted_ratings), "own-ratings"
            ).rows,
        )

        # Salt only the most active reviewers; the rest stay in one task, which emits only their top-k.
        salt = pmod(xxhash64("asin"), ceil(col("total") / _RANKS_PER_ROW))
        unrated = (
            self._candidates(self._depths(history, rankings), rankings)
            .unionByName(history, allowMissingColumns=True)
            .withColumn("part", salt)
            .repartition("reviewer_id", "part")
            .groupBy(*PAIR_KEY, "part")
            .agg(
                F.max("score").alias("score"), bool_or(isnull("score")).alias("is_own")
            )
            .filter(~col("is_own"))
        )
        recommendations = top_places(
            unrated, ["reviewer_id"], col("score"), "asin", self.length
        )
        return recommendations.select("reviewer_id", "place", "asin", "score")

    def _score(self) -> Column:
        catalog_term = self.curiosity * col("catalog_share")
        category_term = when(col("shelf") != _CATALOG_ROOT, col("picks") * col("share"))
        numerator = zeroifnull(category_term) + catalog_term
        return round_score(numerator / (col("total") + self.curiosity))

    def _charts(self, weighted_ratings: DataFrame, metadata: DataFrame) -> DataFrame:
        """Compute each rated product's popularity rank and share, per category and overall."""
        popularity = (
            weighted_ratings.groupBy("asin")
            .agg(F.sum("weight").alias("weight"))
            .join(
                latest_records(metadata, [_category_prefixes().alias("shelves")]),
                "asin",
                "left",
            )
        )
        materialized = materialize(popularity, "popularity", weight=F.sum("weight"))
        categories = array_append(
            coalesce("shelves", lit([_UNCATEGORIZED])), _CATALOG_ROOT
        )
        exploded = materialized.rows.select(
            "asin", "weight", explode(categories).alias("shelf")
        )
        totals = exploded.groupBy("shelf").agg(F.sum("weight").alias("shelf_weight"))
        with_sort_key = exploded.withColumn("heaviest_first", -col("weight"))
        ranked = number_rows(with_sort_key, ["shelf"], ["heaviest_first", "asin"])
        return skew_aware_join(ranked, totals, ["shelf"], skewed_like=exploded).select(
            "shelf",
            "place",
            "asin",
            (col("weight") / col("shelf_weight")).alias("share"),
            (col("weight") / lit(materialized.measures["weight"])).alias(
                "catalog_share"
            ),
        )

    def _of_active_reviewers(self, ratings: DataFrame) -> DataFrame:
        """Return active reviewers' rated pairs, with each reviewer's rating count as ``total``."""
        active_reviewers = (
            ratings.groupBy("reviewer_id")
            .agg(count("*").alias("total"))
            .filter(col("total") >= self.min_ratings)
        )
        return skew_aware_join(
            ratings.select(*PAIR_KEY), active_reviewers, ["reviewer_id"], "inner"
        )

    def _depths(self, history: DataFrame, rankings: DataFrame) -> DataFrame:
        """Return the cutoff rank (``last``) of each category that can reach a reviewer's top-k."""
        affinity_cols = ["reviewer_id", "total", "shelf", "picks"]
        # This many ranks contain at least ``length`` products that the reviewer has not rated.
        max_rank = col("picks") + self.length
        category_counts = (
            skew_aware_join(
                history, rankings.select("asin", "shelf"), ["asin"], "inner"
            )
            .groupBy("reviewer_id", "total", "shelf")
            .agg(count("*").alias("picks"))
            .withColumn("place", max_rank + pmod(-max_rank, _rank_stride(max_rank)))
        )
        rank = col("place")
        stride = _rank_stride(col("place"))
        affinities = materialize(category_counts, "habits").rows
        sampled_ranks = materialize(
            rankings.filter(rank % stride == 0).drop("asin"), "marks"
        ).rows

        # A category that ends before the sampled rank has a null score and gives no lower bound.
        lower_bound = F.max(self._score()).over(Window.partitionBy("reviewer_id"))
        with_bounds = skew_aware_join(
            affinities, sampled_ranks, ["shelf", "place"]
        ).select(*affinity_cols, lower_bound.alias("floor"))
        return (
            skew_aware_join(
                with_bounds, sampled_ranks, ["shelf"], "inner", skewed_like=affinities
            )
            .filter(
                (rank <= max_rank) & (isnull("floor") | (self._score() >= col("floor")))
            )
            .groupBy(*affinity_cols)
            .agg(F.max(least(max_rank, rank + stride - 1)).alias("last"))
        )

    def _candidates(self, cutoffs: DataFrame, rankings: DataFrame) -> DataFrame:
        """Generate scored candidate pairs up to the cutoff rank of each reviewer and category."""
        # Very active reviewers need many ranks, so distribute the ranks across tasks in chunks.
        chunk_starts = sequence(lit(1), "last", lit(_RANKS_PER_ROW))
        chunks = cutoffs.withColumn("first", explode(chunk_starts))
        num_partitions = shuffle_partitions(cutoffs.sparkSession)
        repartitioned = materialize(
            chunks.repartition(num_partitions, "reviewer_id", "first"), "runs"
        ).rows
        chunk_end = least("last", col("first") + _RANKS_PER_ROW - 1)
        candidate_ranks = repartitioned.withColumn(
            "place", explode(sequence("first", chunk_end))
        )

        max_cutoffs = materialize(
            repartitioned.groupBy("shelf").agg(F.max("last").alias("deepest")), "depths"
        )
        pruned = skew_aware_join(rankings, max_cutoffs.rows, ["shelf"], "inner").filter(
            "place <= deepest"
        )
        top_products = materialize(pruned.drop("deepest"), "leaders").rows
        candidates = skew_aware_join(
            candidate_ranks, top_products, ["shelf", "place"], "inner"
        )
        return candidates.select(*PAIR_KEY, "total", self._score().alias("score"))
