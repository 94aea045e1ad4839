"""Deduplicate product metadata and join it to ratings and reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    flatten,
    isnotnull,
    max_by,
    struct,
)

from starledger.operators.skew import skew_aware_join
from starledger.schemas import REVIEW_SCHEMA, REVIEW_PRODUCT_FIELDS

FLAT_FIELDS = ("title", "description", "im_url", "price", "brand")


def latest_records(
    metadata: DataFrame, fields: Sequence[str | Column] = REVIEW_PRODUCT_FIELDS
) -> DataFrame:
    """Return the ``fields`` of the latest record per ``asin``, dropping records with a null key."""
    return (
        metadata.filter(isnotnull("asin"))
        .groupBy("asin")
        .agg(max_by(struct(*fields), "record_no").alias("latest"))
        .select("asin", "latest.*")
    )


def deduplicate_products(metadata: DataFrame) -> DataFrame:
    """Return each product's latest flat fields, its record count, and whether records conflict."""
    flat_record = struct(*FLAT_FIELDS)
    return (
        metadata.filter(isnotnull("asin"))
        .groupBy("asin")
        .agg(
            max_by(flat_record, "record_no").alias("latest"),
            count("*").alias("record_count"),
            (F.min(flat_record) != F.max(flat_record)).alias("conflicting"),
        )
        .select("asin", "latest.*", "record_count", "conflicting")
    )


def category_names() -> Column:
    """Return the distinct category names across a record's ``categories`` paths."""
    return array_distinct(array_compact(flatten(array_compact("categories"))))


def enrich(
    df: DataFrame, products: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Left join ``products``, which has one row per ``asin``; unmatched rows get nulls."""
    product_cols = [name for name in products.columns if name != "asin"]
    joined = skew_aware_join(
        df, products, ["asin"], skewed_like=skewed_like, clustered=True
    )
    return joined.select(*df.columns, *product_cols)


def refresh_product_fields(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Update the product fields of reviews with a matching product, and flag changed rows."""
    product_struct = struct(*REVIEW_PRODUCT_FIELDS)
    review_cols = [
        name for name in REVIEW_SCHEMA.names if name not in REVIEW_PRODUCT_FIELDS
    ]
    return (
        enrich(reviews, products.select("asin", product_struct.alias("product")))
        .withColumn("product", coalesce("product", product_struct))
        .select(
            *review_cols,
            "product.*",
            (col("product") != product_struct).alias("refreshed"),
        )
    )
