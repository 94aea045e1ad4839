"""Parse raw rating lines into typed ratings, flagging invalid lines instead of dropping them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, isnull, struct, when

from starledger.functions.lines import PLACEHOLDER_RATING, line_error_reason, split_line
from starledger.functions.stars import has_valid_stars
from starledger.functions.text import with_optimizer_barrier
from starledger.functions.times import from_epoch_seconds
from starledger.schemas import ARRIVAL_SCHEMA, RATING_SCHEMA

BAD_TIME = "bad_time"


def arrival_order() -> Column:
    """Return the sort key for message arrival order: ``msg_id``, with ties broken by position."""
    return struct(*ARRIVAL_SCHEMA.names)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` in a batch or streaming DataFrame, preserving all rows and columns.

    Adds the four rating fields (placeholder values where ``malformed`` is true),
    ``review_date_time``, and a ``reason`` for invalid lines. A line with an invalid timestamp is
    not malformed, but gets the ``bad_time`` reason and a null ``review_date_time``.
    """
    fields = col("_fields")
    is_malformed = isnotnull("_fault")
    rating_cols = {
        field.name: when(is_malformed, PLACEHOLDER_RATING[field.name]).otherwise(
            get(fields, position).try_cast(field.dataType)
        )
        for position, field in enumerate(RATING_SCHEMA)
    }
    return (
        lines.withColumn("_fields", with_optimizer_barrier(split_line(col("raw_line"))))
        .withColumn("_fault", with_optimizer_barrier(line_error_reason(fields)))
        .withColumns({**rating_cols, "malformed": is_malformed})
        .withColumn("review_date_time", from_epoch_seconds(col("unix_review_time")))
        .withColumn(
            "reason", coalesce("_fault", when(isnull("review_date_time"), BAD_TIME))
        )
        .drop("_fields", "_fault")
    )


def filter_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep the well-formed ones, even if their stars or timestamp are invalid."""
    return parse_lines(lines).filter(~col("malformed"))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep those usable in averages: one to five stars and a valid timestamp."""
    return filter_well_formed_lines(lines).filter(
        has_valid_stars() & isnotnull("review_date_time")
    )
