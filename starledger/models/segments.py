"""Cluster reviewers by the count, mean and standard deviation of their ratings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, floor, lit, log, stddev_pop

from starledger.functions.stars import rating_aggs
from starledger.operators.ranking import round_score
from starledger.scratch import materialize

# Grid cell width in standard deviations. The model is fitted on cells weighted by reviewer count.
_CELL_WIDTH = 0.1


def segment_reviewers(
    ratings: DataFrame, num_segments: int = 5, min_ratings: int = 3, seed: int = 0
) -> DataFrame:
    """Return rating stats and a k-means ``segment`` for reviewers with at least ``min_ratings``.

    Reviewers are first binned into a fine grid over the standardized features. The grid does not
    grow with the data, so the cost of a k-means iteration is independent of the reviewer count.
    """
    features = {
        "activity": log("rating_count"),
        "kindness": round_score(col("avg_rating")),
        "unevenness": round_score(col("rating_stddev")),
    }
    reviewer_stats = (
        ratings.groupBy("reviewer_id")
        .agg(*rating_aggs(), stddev_pop("overall").alias("rating_stddev"))
        .filter(col("rating_count") >= min_ratings)
    )
    materialized = materialize(
        reviewer_stats,
        "reviewer-habits",
        **{f"{name}_mean": avg(value) for name, value in features.items()},
        **{f"{name}_spread": stddev_pop(value) for name, value in features.items()},
    )
    scaled = [
        (value - materialized.measures[f"{name}_mean"])
        / materialized.measures[f"{name}_spread"]
        for name, value in features.items()
        if materialized.measures[f"{name}_spread"]
    ]
    if not scaled:
        return materialized.rows.withColumn("segment", lit(0))

    cells = materialized.rows.groupBy(
        *[floor(value / _CELL_WIDTH) for value in scaled]
    ).agg(
        array_to_vector(array(*map(avg, scaled))).alias("features"),
        count("*").alias("reviewers"),
    )
    k_means = KMeans(
        k=num_segments,
        weightCol="reviewers",
        predictionCol="segment",
        seed=seed,
        tol=0.02,
    )
    model = k_means.fit(cells.select("features", "reviewers"))
    with_features = materialized.rows.withColumn(
        "features", array_to_vector(array(*scaled))
    )
    return model.transform(with_features).drop("features")
