"""Readers for plain or compressed product metadata files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from starledger.operators.product_json import (
    ARRAY_LAYOUT,
    LINES_LAYOUT,
    keyed_products,
    parse_files,
)

PARQUET_LAYOUT = "parquet"
LAYOUTS = (PARQUET_LAYOUT, LINES_LAYOUT, ARRAY_LAYOUT)


def read_json_files(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read raw JSON text into ``file_id``, ``block_start``, ``layout`` and ``body`` columns.

    JSON Lines files are read line by line and can be split across tasks. A JSON array must be
    parsed whole, so supply large catalogs as JSON Lines or as many files.
    """
    if layout not in (LINES_LAYOUT, ARRAY_LAYOUT):
        raise ValueError(
            f"the layout must be {LINES_LAYOUT!r} or {ARRAY_LAYOUT!r}, got {layout!r}"
        )
    return spark.read.text(path, wholetext=layout == ARRAY_LAYOUT).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        lit(layout).alias("layout"),
        col("value").alias("body"),
    )


def with_ordered_file_id(files: DataFrame) -> DataFrame:
    """Replace ``file_id`` from :func:`read_json_files` with a key that sorts by file, then line."""
    sort_key = struct(
        "file_id", "block_start", monotonically_increasing_id().alias("row")
    )
    return files.withColumn("file_id", sort_key)


def read_metadata(
    spark: SparkSession, path: str, layout: str = PARQUET_LAYOUT
) -> DataFrame:
    """Read product records from Parquet or JSON, with ``record_no`` as their sort key.

    JSON records are ordered by file name and then by their position in the file. Malformed files
    and lines are skipped; ``jobs.imports.load_products`` reports them.
    """
    if layout == PARQUET_LAYOUT:
        return spark.read.parquet(path)
    block_id = struct("file_id", "block_start")
    blocks = read_json_files(spark, path, layout).withColumn("file_id", block_id)
    sort_key = struct("file_id", monotonically_increasing_id().alias("row"))
    return (
        keyed_products(parse_files(blocks))
        .withColumn("record_no", sort_key)
        .drop("file_id")
    )
