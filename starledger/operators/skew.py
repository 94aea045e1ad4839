"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a shuffle.
Here the right side is usually an aggregate, so this module detects and salts hot keys explicitly.
Broadcast joins and shuffle hash joins (to avoid a sort) are used only within the session's size limit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, TimestampType

from starledger.session import (
    default_settings,
    estimated_bytes,
    fits_broadcast,
    fits_hash_join,
    shuffle_partitions,
)

TASK_ROWS_SETTING = "spark.starledger.rowsPerTask"
SALT_COLUMN = "_salt"

_DEFAULT_TASK_ROWS = 250_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_MIN_ROW_BYTES = 8
_MIN_PARTITION_ROWS = 25_000
_EXACT_TYPES = (StringType, IntegralType, TimestampType)

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8

# Any key beyond this limit accounts for less than 1/10,000 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit above which a key is considered hot."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def repartition_if_small(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Repartition ``rows`` evenly if it needs fewer partitions than the shuffle partition count.

    Small tables in iterative jobs are then written as a few files, not one per shuffle partition.
    """
    num_tasks = max(1, math.ceil(expected_rows / rows_per_task(rows.sparkSession)))
    return (
        rows.repartition(num_tasks)
        if num_tasks < shuffle_partitions(rows.sparkSession)
        else rows
    )


def disable_codegen_if_small(
    spark: SparkSession, expected_rows: int
) -> AbstractContextManager[None]:
    """Temporarily disable whole-stage codegen if the rows fit in one task per core.

    The driver JVM also compiles each stage, so a long series of small queries consumes non-heap
    memory for no benefit. An explicit session setting is not overridden.
    """
    is_small = (
        expected_rows <= rows_per_task(spark) * spark.sparkContext.defaultParallelism
    )
    return default_settings(
        spark, {"spark.sql.codegen.wholeStage": "false"} if is_small else {}
    )


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for a single task. Falsy when empty.

    ``tiers`` maps each salt count, a power of two proportional to a key's row count, to a list of
    key hashes. Salting only affects partitioning, so a missed or misidentified hot key never
    changes the result.
    """

    keys: tuple[str, ...]
    tiers: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample of ``rows``, skipping inputs too small to have any."""
        row_limit = rows_per_task(rows.sparkSession)
        num_partitions = shuffle_partitions(rows.sparkSession)
        if estimated_bytes(rows) < row_limit * _MIN_ROW_BYTES:
            return cls(tuple(keys), {})
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_limit)
        top_keys = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*keys))
            .agg(ceil(count("*") / (row_limit * fraction)).alias("tasks"))
            .filter(col("tasks") > 1)
            .orderBy(desc("tasks"))
            .take(_MAX_HOT_KEYS)
        )
        tiers = defaultdict(list)
        for key_hash, num_tasks in top_keys:
            num_salts = _SALTS_PER_TASK * 2 ** math.ceil(
                math.log2(min(num_tasks, num_partitions))
            )
            tiers[num_salts].append(key_hash)
        return cls(tuple(keys), tiers)

    def __len__(self) -> int:
        return sum(map(len, self.tiers.values()))

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT_COLUMN] if self else list(self.keys)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._salt_count > 1

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is a hash of the row and its input partition ID, so it can separate exact
        duplicates and, unlike a random salt, is deterministic across task retries. Floating-point
        columns are excluded because their low-order bits may depend on summation order.
        """
        if not self:
            return rows
        hash_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        ]
        row_hash = F.hash(spark_partition_id(), *hash_cols)
        return rows.withColumn(SALT_COLUMN, pmod(row_hash, self._salt_count))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self:
            return rows
        return rows.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salt_count - 1))
        )

    @cached_property
    def _salt_count(self) -> Column:
        key_hash = xxhash64(*self.keys)
        counts = [
            when(key_hash.isin(*hashes), num_salts)
            for num_salts, hashes in self.tiers.items()
        ]
        return coalesce(*counts, lit(1))


def align_key_types(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast key columns to their types in ``reference`` so that equal keys have equal hashes."""
    types = {key: reference.schema[key].dataType.simpleString() for key in keys}
    mismatched_keys = [
        key for key in keys if rows.schema[key].dataType.simpleString() != types[key]
    ]
    return rows.withColumns(
        {key: col(key).try_cast(types[key]) for key in mismatched_keys}
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``facts`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``skewed_like`` to sample instead.
    ``clustered`` keeps the sort-merge join when shuffling, so that repeated long strings are
    adjacent and compress well downstream.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, list(keys), how)
    sample_source = (
        facts if skewed_like is None else align_key_types(skewed_like, facts, keys)
    )
    hot_keys = HotKeys.find(sample_source, keys)
    replicated = hot_keys.replicate(align_key_types(dimension, facts, keys))
    if fits_hash_join(dimension) and not clustered:
        replicated = replicated.hint("shuffle_hash")
    return (
        hot_keys.spread(facts)
        .join(replicated, hot_keys.salted_keys, how)
        .drop(SALT_COLUMN)
    )


class PrepartitionedJoinSide:
    """A join side that is salted, partitioned and sorted once for repeated joins on the same key.

    Each iteration then shuffles only the other side. Use as a context manager: the DataFrame is
    persisted on entry and unpersisted on exit.
    """

    def __init__(self, rows: DataFrame, key: str, row_count: int):
        self._hot = HotKeys.find(rows, [key])
        keys = self._hot.salted_keys
        target_partitions = max(1, math.ceil(row_count / _MIN_PARTITION_ROWS))
        num_partitions = min(target_partitions, shuffle_partitions(rows.sparkSession))
        self.rows = (
            self._hot.spread(rows)
            .repartition(num_partitions, *keys)
            .sortWithinPartitions(keys)
        )

    def __enter__(self) -> PrepartitionedJoinSide:
        self.rows.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.rows.unpersist()

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with ``other``, which must have one row per key."""
        aligned = align_key_types(other, self.rows, self._hot.keys)
        replicated = self._hot.replicate(aligned).hint("merge")
        return self.rows.join(replicated, self._hot.salted_keys).drop(SALT_COLUMN)
