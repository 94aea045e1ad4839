"""Dimension tables for stream-static joins, reused across micro-batches without reshuffling."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from starledger.operators.skew import HotKeys, skew_aware_join
from starledger.schemas import require_fields
from starledger.scratch import materialize
from starledger.session import cached, fits_broadcast, shuffle_partitions

_HOT_ROWS_BYTES = 16 << 20


@dataclass(frozen=True)
class Dimension:
    """A table with one row per ``key``, either broadcastable or partitioned and sorted by key.

    ``widest_row`` is an upper bound on the size of a row in bytes.
    """

    rows: DataFrame
    key: str
    row_count: int
    is_small: bool
    widest_row: int = 0

    def enrich(
        self, facts: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Left join the dimension's columns onto ``facts``; unmatched rows get nulls.

        Only ``facts`` is shuffled. Dimension rows for its hot keys are broadcast if they fit in
        16 MB, and salted otherwise. ``skewed_like`` is a cheaper DataFrame for detecting hot keys.
        """
        # Casting the join key would invalidate the partitioning and change the hashes of hot keys.
        require_fields(
            facts.schema, self.rows.select(self.key).schema, "the frame to enrich"
        )
        if self.is_small:
            return facts.join(broadcast(self.rows), self.key, "left")
        hot_keys = HotKeys.find(
            facts if skewed_like is None else skewed_like, [self.key]
        )
        joined = facts.filter(~hot_keys.is_hot()).join(
            self.rows.hint("merge"), self.key, "left"
        )
        if not hot_keys:
            return joined
        hot_facts = facts.filter(hot_keys.is_hot())
        hot_rows = self.rows.filter(hot_keys.is_hot())
        if len(hot_keys) * self.widest_row > _HOT_ROWS_BYTES:
            return joined.unionByName(
                skew_aware_join(hot_facts, hot_rows, [self.key], "left", skewed_like)
            )
        return joined.unionByName(hot_facts.join(broadcast(hot_rows), self.key, "left"))


@contextmanager
def held_dimension(rows: DataFrame, key: str) -> Iterator[Dimension]:
    """Yield a materialized snapshot of ``rows`` that is unaffected by changes to the source.

    A large dimension's cache is backed by the materialized copy, so partitions lost with an
    executor are restored with the same data.
    """
    materialized = materialize(rows, "dimension")
    snapshot = materialized.rows
    is_small = fits_broadcast(materialized.rows)
    max_row_bytes = 0
    with ExitStack() as stack:
        stack.callback(materialized.discard)
        if not is_small:
            partitioned = snapshot.repartition(
                shuffle_partitions(rows.sparkSession), key
            )
            snapshot = stack.enter_context(
                cached(partitioned.sortWithinPartitions(key))
            )
            # This also populates the cache; only then does Spark use its partitioning and order.
            max_row_bytes = (
                snapshot.agg(F.max(octet_length(to_json(struct("*"))))).first()[0] or 0
            )
        yield Dimension(snapshot, key, materialized.row_count, is_small, max_row_bytes)


@dataclass(frozen=True)
class ReloadPolicy:
    """A ``read`` function that reloads a dimension's rows, and the reload interval in seconds."""

    read: Callable[[], DataFrame]
    every_seconds: float


@contextmanager
def current_dimension(
    rows: DataFrame, key: str, reload: ReloadPolicy | None
) -> Iterator[Callable[[], Dimension]]:
    """Yield a function that returns the dimension, reloading it first if a reload is due."""
    with ExitStack() as stack:
        dimension, loaded_at = (
            stack.enter_context(held_dimension(rows, key)),
            time.monotonic(),
        )

        def get_dimension() -> Dimension:
            nonlocal dimension, loaded_at
            if reload and time.monotonic() - loaded_at >= reload.every_seconds:
                stack.close()
                dimension = stack.enter_context(held_dimension(reload.read(), key))
                loaded_at = time.monotonic()
            return dimension

        yield get_dimension
