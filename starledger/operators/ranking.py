"""Ranking within groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    rint,
    row_number,
    spark_partition_id,
)

from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize

SCORE_DECIMALS = 9


def round_score(score: Column) -> Column:
    """Round ``score`` so that floating-point summation order cannot break a tie."""
    # Avoid Spark's round(), which converts every value through a decimal string.
    return rint(score * 10**SCORE_DECIMALS) / 10**SCORE_DECIMALS


def number_rows(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group in ascending ``order_by`` order.

    Rows are range-partitioned about evenly, so a large group spans many tasks. Each partition
    numbers its rows locally, then offsets them by the group's row count in earlier partitions.
    """
    partitioned = (
        rows.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    numbered = materialize(partitioned, "ranges").rows
    running_size = F.sum("_size").over(Window.partitionBy(*group).orderBy("_range"))
    offset = running_size - col("_size") - col("_first_row") + 1
    offsets = (
        numbered.groupBy(*group, "_range")
        .agg(count("*").alias("_size"), F.min("_row").alias("_first_row"))
        .select(*group, "_range", offset.alias("_shift"))
    )
    joined = skew_aware_join(numbered, offsets, [*group, "_range"], "inner")
    return joined.select(*rows.columns, (col("_row") + col("_shift")).alias("place"))


def top_places(
    rows: DataFrame, group: Sequence[str], score: Column, tie_break: str, length: int
) -> DataFrame:
    """Return the top ``length`` rows per group by ``score``, with their rank as ``place``.

    Ties are broken by ascending ``tie_break``. Spark applies the window group limit before the
    shuffle, so a group's task reads at most ``length`` rows from each input partition. Limits above
    the threshold for that optimization fall back to range-partitioned ranking.
    """
    if length < 1:
        raise ValueError(f"a list needs at least one place, got {length}")
    scored = rows.withColumn("_order", -round_score(score))
    limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if length <= limit_threshold:
        rank_window = Window.partitionBy(*group).orderBy("_order", tie_break)
        ranked = scored.withColumn("place", row_number().over(rank_window))
    else:
        ranked = number_rows(scored, group, ["_order", tie_break])
    return ranked.filter(col("place") <= length).select(
        *rows.columns, col("place").cast("int")
    )
