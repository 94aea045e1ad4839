"""Cold-start prediction of average ratings for unrated products, using only their metadata."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    stddev_pop,
    transform,
)

from starledger.analytics.monthly import price_band
from starledger.functions.stars import MIDDLE_STARS, rating_aggs, clamp_to_star_scale
from starledger.operators.products import category_names, latest_records
from starledger.scratch import materialize

# Rating count at which a product's average is half noise, giving it a sample weight of 0.5.
_NOISY_RATINGS = 3.0

# The solver runs until the relative improvement in loss falls below this tolerance.
_TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1


def predict_unrated(
    ratings: DataFrame,
    metadata: DataFrame,
    num_features: int = 2**17,
    l2_penalty: float = 15.0,
) -> DataFrame:
    """Return ``asin`` and ``predicted_avg`` for catalog products that are not in ``ratings``.

    Fits a ridge regression with L-BFGS on the averages of rated products. Categories, brand, price
    band and text tokens are hashed into a sparse vector of size ``num_features``. ``l2_penalty`` is
    the number of products at which a feature's coefficient is shrunk by half.
    """
    records = latest_records(
        metadata, ["title", "description", "categories", "brand", "price"]
    )
    products = records.select("asin", _product_features().alias("traits"))
    count = col("rating_count")
    average = col("avg_rating")
    weight = col("weight")
    labelled = products.join(
        ratings.groupBy("asin").agg(*rating_aggs()), "asin", "left"
    )
    materialized = materialize(
        labelled.withColumn("weight", count / (count + _NOISY_RATINGS)),
        "product-traits",
        weight=F.sum(weight),
        mean=coalesce(F.sum(weight * average) / F.sum(weight), lit(MIDDLE_STARS)),
        spread=stddev_pop(average),
    )
    mean = materialized.measures["mean"]
    stddev = materialized.measures["spread"]
    rated = materialized.rows.filter(count.isNotNull())
    unrated = materialized.rows.filter(count.isNull())
    if not stddev:
        return unrated.select(
            "asin", clamp_to_star_scale(lit(mean)).alias("predicted_avg")
        )

    encoder = HashingTF(
        numFeatures=num_features, binary=True, inputCol="traits", outputCol="features"
    )
    # Compensate for MLlib dividing the loss by the total weight and the penalty by the label stddev.
    reg_param = l2_penalty * stddev / materialized.measures["weight"]
    model = LinearRegression(
        labelCol="avg_rating",
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
        tol=_TOLERANCE,
        maxIter=_UNLIMITED_ITERATIONS,
    ).fit(encoder.transform(rated))
    predictions = model.transform(encoder.transform(unrated))
    return predictions.select(
        "asin", clamp_to_star_scale(col("prediction")).alias("predicted_avg")
    )


def _product_features() -> Column:
    def add_prefix(prefix: str, values: Column) -> Column:
        non_null = array_compact(coalesce(values, array()))
        return transform(non_null, lambda value: concat(lit(f"{prefix}:"), value))

    text = lower(concat_ws(" ", "title", "description"))
    tokens = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
    return concat(
        add_prefix("category", category_names()),
        add_prefix("brand", array("brand")),
        add_prefix("price", array(price_band())),
        add_prefix("word", tokens),
    )
