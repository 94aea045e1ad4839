"""Key generation, validation and deduplication for DataFrames with the four rating columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    timestamp_seconds,
    unix_seconds,
    when,
)

from starledger.functions.stars import has_valid_stars
from starledger.functions.text import review_id
from starledger.functions.times import (
    from_epoch_seconds,
    is_epoch_seconds,
    start_of_day,
    format_utc_timestamp,
)
from starledger.schemas import EVENT_KEY, PAIR_KEY


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid rating must satisfy, keyed by rejection reason."""
    return {
        "no_reviewer": isnotnull("reviewer_id"),
        "no_product": isnotnull("asin"),
        "bad_rating": has_valid_stars(),
        "bad_time": is_epoch_seconds(col("unix_review_time")),
    }


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with both keys, 1-5 stars and a valid time, parsed as ``review_date_time``."""
    for condition in _validation_rules().values():
        ratings = ratings.filter(condition)
    timestamp = timestamp_seconds(col("unix_review_time").try_cast("long"))
    return ratings.select(*PAIR_KEY, "overall", timestamp.alias("review_date_time"))


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the raw rows :func:`filter_valid_ratings` rejects, with the first ``reason``."""
    reasons = [
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in _validation_rules().items()
    ]
    return ratings.withColumn("reason", coalesce(*reasons)).filter(isnotnull("reason"))


def with_key_and_date(ratings: DataFrame) -> DataFrame:
    """Add the upsert key ``id`` and the review time as a timestamp and string, null if invalid."""
    timestamp = from_epoch_seconds(col("unix_review_time"))
    keyed = ratings.withColumns({"id": review_id(), "review_date_time": timestamp})
    return keyed.withColumn(
        "review_date_text", format_utc_timestamp("review_date_time")
    )


def deduplicate_events(ratings: DataFrame) -> DataFrame:
    """Deduplicate by reviewer, product and raw time; keep the max rating and count ``copies``."""
    return ratings.groupBy(*EVENT_KEY).agg(
        F.max("overall").alias("overall"), count("*").alias("copies")
    )


def current_ratings(ratings: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Return the latest valid rating per reviewer and product, breaking ties by highest rating.

    ``since`` limits the result to ratings on or after that date. Older rows can never supersede
    those, so they are filtered out before the shuffle. ``row_count`` is the number of candidate
    rows for the pair after filtering.
    """
    valid = filter_valid_ratings(ratings)
    if since is not None:
        valid = valid.filter(col("review_date_time") >= start_of_day(since))
    return valid.groupBy(*PAIR_KEY).agg(
        *_latest_rating_aggregates(), count("*").alias("row_count")
    )


def _latest_rating_aggregates() -> list[Column]:
    """Build aggregates for the ``overall`` and ``review_date_time`` of the latest valid rating.

    Both are packed into one sort key, ``epoch_seconds * 10 + stars``. Spark computes a numeric max
    with a hash aggregate, whereas a struct max requires two sorts. The key is a long for integer
    ratings; only fractional ratings also need a decimal key.
    """
    scaled_seconds = unix_seconds("review_date_time") * 10
    stars = col("overall")
    whole_stars = floor(stars)
    max_long = F.max(scaled_seconds + whole_stars)
    max_decimal = F.max(
        when(stars != whole_stars, scaled_seconds + stars.cast("decimal(17, 16)"))
    )
    overall = when(max_decimal > max_long, (max_decimal % 10).cast("double")).otherwise(
        max_long % 10
    )
    timestamp = timestamp_seconds(floor(max_long / 10))
    return [overall.alias("overall"), timestamp.alias("review_date_time")]
