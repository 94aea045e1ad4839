"""Tiled self-join of each account's entries, which spreads large accounts across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize
from starledger.session import shuffle_partitions


def tiled_self_join(
    entries: DataFrame,
    account_col: str,
    item_col: str,
    right_filter: Column,
    block_size: int = 256,
) -> DataFrame:
    """Pair each entry with every entry of the same account that matches ``right_filter``.

    The two sides are returned as structs ``a`` and ``b``. Each side is hashed on ``item_col`` into
    blocks of about ``block_size`` rows, and each pair of blocks is joined as a separate tile.
    ``entries`` is read twice, so it should be materialized.
    """
    block_counts = entries.groupBy(account_col).agg(
        ceil(count("*") / block_size).alias("a_blocks"),
        ceil(count_if(right_filter) / block_size).alias("b_blocks"),
    )
    with_counts = skew_aware_join(
        entries, block_counts.filter(col("b_blocks") > 0), [account_col], "inner"
    )
    materialized = materialize(with_counts, "entries").rows
    join_keys = [account_col, "a_block", "b_block"]

    def build_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = df.select(
            account_col,
            pmod(xxhash64(item_col), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            struct(*entries.drop(account_col).columns).alias(side),
        )
        # A tile outputs far more rows than it reads, so partitions must not be coalesced by size.
        return replicated.repartition(
            shuffle_partitions(entries.sparkSession), *join_keys
        )

    return build_side(materialized, "a", "b").join(
        build_side(materialized.filter(right_filter), "b", "a").hint("merge"), join_keys
    )
