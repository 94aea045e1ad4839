"""Ingestion state that makes results depend on message arrival order rather than batch order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from starledger.folders import ManagedFolder
from starledger.operators.merge import MergeRule
from starledger.schemas import (
    ARRIVAL_SCHEMA,
    DOUBLE,
    INSTANT,
    TEXT,
    conform_to_schema,
    build_schema,
)
from starledger.scratch import Materialized
from starledger.sinks.lake import KeyedTable

PAIR_HISTORY = build_schema(
    id=TEXT,
    asin=TEXT,
    reviewer_id=TEXT,
    first_arrival=ARRIVAL_SCHEMA,
    last_arrival=ARRIVAL_SCHEMA,
    review_date_time=INSTANT,
    overall=DOUBLE,
)

_PAIR_HISTORY_MERGE_RULE = MergeRule(
    key=("id", "asin", "reviewer_id"),
    lowest=("first_arrival",),
    last=("last_arrival", "review_date_time", "overall"),
    newest_by=("last_arrival",),
)


class Ledger(KeyedTable):
    """Tracks the first arrival and the latest rating for each reviewer-product pair.

    Partitions advance independently, so a batch may contain messages older than ones already
    applied. The ledger resolves these out-of-order updates. It stores no product text and requires
    no extra column in the review store.

    ``upsert`` also accepts :class:`Materialized` histories, which the caller must not read again.
    Their files are moved into the ledger, or rewritten if the file system cannot move them.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PAIR_HISTORY, _PAIR_HISTORY_MERGE_RULE)

    def start_from(self, read_reviews: Callable[[], DataFrame]) -> None:
        """Seed a new ledger with the pairs of existing reviews, ordered before any message."""
        if not self.folders():
            null_columns = dict.fromkeys(_PAIR_HISTORY_MERGE_RULE.last, lit(None))
            min_arrival = struct(*[lit(None) for _ in ARRIVAL_SCHEMA])
            self.replace(
                read_reviews().withColumns(
                    {**null_columns, "first_arrival": min_arrival}
                )
            )

    def with_earlier(
        self, histories: DataFrame, min_msg_id: int | None = None
    ) -> DataFrame:
        """Union new pair ``histories`` with the ledger entries for their ids; overlap is safe.

        Entries whose last ``msg_id`` is below ``min_msg_id`` are filtered out, and Parquet skips
        files with only such entries. Entries from batches after the snapshot are marked ``pending``.
        """
        snapshot_df, pending_df = self.versions_of(histories.select("id"))
        flagged_df = conform_to_schema(pending_df, PAIR_HISTORY).withColumn(
            "pending", lit(True)
        )
        existing_df = conform_to_schema(snapshot_df, PAIR_HISTORY).unionByName(
            flagged_df, allowMissingColumns=True
        )
        if min_msg_id is not None:
            existing_df = existing_df.filter(col("last_arrival.msg_id") >= min_msg_id)
        return histories.unionByName(existing_df, allowMissingColumns=True)

    def _fill(
        self, rows: DataFrame | Materialized, commit_number: int, by_month: bool
    ) -> ManagedFolder:
        if isinstance(rows, Materialized):
            folder = ManagedFolder(self.spark, self._data, f"commit={commit_number}")
            if rows.folder.try_move_to(folder):
                return folder
            rows = rows.rows
        return super()._fill(rows, commit_number, by_month)
