"""Column expressions for the 1-5 star rating scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, greatest, least, lit

# Fallback estimate when no ratings are available.
MIDDLE_STARS = 3.0


def has_valid_stars() -> Column:
    """Return whether ``overall`` is in [1, 5], which excludes NaN and the placeholder value 0."""
    return col("overall").between(1, 5)


def clamp_to_star_scale(estimate: Column) -> Column:
    """Clamp ``estimate`` to the range [1, 5]."""
    return least(greatest(estimate, lit(1.0)), lit(5.0))


def rating_aggs() -> list[Column]:
    """Return the ``rating_count`` and ``avg_rating`` aggregate expressions."""
    return [count("*").alias("rating_count"), avg("overall").alias("avg_rating")]
