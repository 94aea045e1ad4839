"""Reader for delimited text files with a given schema, separator and quote character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, left, length, trim, when
from pyspark.sql.types import FractionalType, StructField, StructType

from starledger.functions.text import (
    DECIMAL_LITERAL,
    with_optimizer_barrier,
    matches_fully,
)


def read_delimited(
    spark: SparkSession, path: str, separator: str, quote: str, schema: StructType
) -> DataFrame:
    """Read headerless delimited files, returning one row per non-blank line.

    Inside quotes a backslash escapes the quote, and an unclosed quote runs to the end of the line.
    Text is not trimmed and extra fields are ignored. Fields that are empty, missing or cannot be
    cast become null; the rest of the row is kept.
    """
    line = col("value")
    # The CSV parser treats a lone opening quote in the last field as literal text. Stripping it is
    # safe even if it is actually a closing quote, because the end of the line also closes a field.
    has_dangling_quote = line.endswith(separator + quote) | (line == quote)
    cleaned_line = when(has_dangling_quote, left(line, length(line) - 1)).otherwise(
        line
    )
    string_schema = ", ".join(f"_{index} string" for index in range(len(schema)))
    parsed = from_csv(
        cleaned_line, string_schema, {"sep": separator, "quote": quote, "escape": "\\"}
    )
    return (
        spark.read.text(path)
        .filter(line.rlike(r"\S"))
        .select(with_optimizer_barrier(parsed).alias("fields"))
        .select(
            *[
                _cast_field(col(f"fields._{index}"), field)
                for index, field in enumerate(schema)
            ]
        )
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, FractionalType):
        # A plain cast would also accept "NaN", or "3D" from a misaligned title column.
        value = when(matches_fully(trim(raw_value), f"[+-]?{DECIMAL_LITERAL}"), value)
    return value.alias(field.name)
