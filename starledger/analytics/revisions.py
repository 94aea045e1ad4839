"""Rebuild the rating versions that upserts overwrite, with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from starledger.functions.times import DAY, period_number
from starledger.operators.ratings import filter_valid_ratings
from starledger.operators.skew import HotKeys
from starledger.schemas import PAIR_KEY

_EVENT_TIME_COL = "review_date_time"


def build_rating_history(ratings: DataFrame) -> DataFrame:
    """Return each reviewer-product pair's rating versions, with ``valid_from`` and ``valid_to``.

    Consecutive equal ratings form one version. Valid rows with the same timestamp are
    deduplicated, keeping the highest rating.
    """
    hot_keys = HotKeys.find(ratings, PAIR_KEY)
    events = (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEY, _EVENT_TIME_COL)
        .agg(F.max("overall").alias("overall"))
    )
    versions = _build_versions_by_group(
        events.filter(~hot_keys.is_hot()), list(PAIR_KEY)
    )
    if hot_keys:
        versions = versions.unionByName(
            _build_versions_by_day(events.filter(hot_keys.is_hot()))
        )
    return versions


def _build_versions_by_group(events: DataFrame, group_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(_EVENT_TIME_COL)
    is_unchanged = lag("overall").over(window).eqNullSafe(col("overall"))
    version_starts = events.withColumn("unchanged", is_unchanged).filter(
        ~col("unchanged")
    )
    return version_starts.select(
        *group_cols,
        row_number().over(window).alias("version_no"),
        "overall",
        col(_EVENT_TIME_COL).alias("valid_from"),
        lead(_EVENT_TIME_COL).over(window).alias("valid_to"),
    )


def _build_versions_by_day(events: DataFrame) -> DataFrame:
    """Build rating versions for hot keys whose history is too large for one task.

    A key has at most 86,400 events per day, so each day is versioned independently. One summary
    row per day then determines whether its first version continues from the preceding day, how
    many versions came before, and when the next one starts.
    """
    day_key = [*PAIR_KEY, "day"]
    daily_versions = _build_versions_by_group(
        events.withColumn("day", period_number(_EVENT_TIME_COL, DAY)), day_key
    )
    version_no = col("version_no")
    summaries = daily_versions.groupBy(*day_key).agg(
        count("*").alias("versions"),
        min_by("overall", version_no).alias("opening"),
        max_by("overall", version_no).alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min(when(version_no == 2, col("valid_from"))).alias("second_start"),
    )

    asc_window = Window.partitionBy(*PAIR_KEY).orderBy("day")
    desc_window = Window.partitionBy(*PAIR_KEY).orderBy(desc("day"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = lag("closing").over(asc_window).eqNullSafe(col("opening"))
    carryover = col("carried")
    first_change_time = when(carryover == 0, col("first_start")).otherwise(
        col("second_start")
    )
    version_offset = coalesce(
        F.sum(col("versions") - carryover).over(preceding_window), lit(0)
    )
    day_boundaries = summaries.withColumn(
        "carried", is_continuation.cast("int")
    ).select(
        *day_key,
        carryover,
        version_offset.alias("versions_before"),
        F.min(first_change_time).over(following_window).alias("next_start"),
    )
    return (
        daily_versions.join(day_boundaries, day_key)
        .filter(version_no > carryover)
        .select(
            *PAIR_KEY,
            (col("versions_before") + version_no - carryover)
            .cast("int")
            .alias("version_no"),
            "overall",
            "valid_from",
            coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )
