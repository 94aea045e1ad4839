"""Readers for historical ratings, stored as raw text files or as a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.parsing import parse_lines
from starledger.schemas import RATING_SCHEMA

FORMATS = ("parquet", "lines")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 text files at ``path`` into a ``raw_line`` column, including empty lines."""
    return spark.read.text(path).select("value").toDF("raw_line")


def read_ratings(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the four rating fields from Parquet or text files.

    Text input keeps its ``raw_line``. A malformed line becomes a placeholder record that always
    fails validation, so it is quarantined with its original text.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, got {file_format!r}")
    if file_format == "parquet":
        return spark.read.parquet(path)
    return parse_lines(read_lines(spark, path)).select(*RATING_SCHEMA.names, "raw_line")
