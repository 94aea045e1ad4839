"""Sinks for upserting enriched reviews."""

from __future__ import annotations

import logging
from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from starledger.operators.merge import MergeRule
from starledger.operators.reviews import (
    IDENTITY_FIELDS,
    INDEX_RULE,
    OPEN_INDEX_RULE,
    REASSIGNED,
)
from starledger.schemas import (
    INDEXED_REVIEW_SCHEMA,
    OPEN_INDEXED_REVIEW_SCHEMA,
    IDENTITY_MAPPING,
    REVIEW_SCHEMA,
    ColumnMapping,
    conform_to_schema,
)
from starledger.sinks.lake import KeyedTable, LakeTable

log = logging.getLogger(__name__)


class ReviewSink(Protocol):
    """A review store keyed by ``id``."""

    def ensure(self, create: bool = True) -> None:
        """Validate the store's schema, or create a missing store if ``create`` is set."""

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Upsert ``rows``, which must be unique by ``id``. Repeating the last upsert has no effect."""

    def read(self) -> DataFrame:
        """Return one row per ``id`` with at least the nine review columns, using the store's names."""


class ReviewTable(KeyedTable):
    """The keyed review table, loaded through a staging table with the same nine columns.

    Each batch commits its updates and inserts together as fully resolved rows. Readers only need to
    exclude superseded rows, so filters on non-key columns are pushed down to the file scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: ColumnMapping = IDENTITY_MAPPING
    ):
        key_col, *value_cols = names.schema(REVIEW_SCHEMA).names
        rule = MergeRule(key=(key_col,), last=tuple(value_cols))
        can_partition_by_month = {"asin", "review_date_time"} <= set(value_cols)
        super().__init__(
            spark,
            path,
            names.schema(REVIEW_SCHEMA),
            rule,
            by_month=can_partition_by_month,
        )
        self.names = names
        self.stage = LakeTable(spark, f"{self.path}/stage", self.schema)

    def ensure(self, create: bool = True) -> None:
        """Validate the staging and target tables, creating missing ones if ``create`` is set."""
        super().ensure(create)
        self.stage.ensure(create)

    def stored_pairs(
        self, ids_df: DataFrame, excluded_batches: Collection[str] = ()
    ) -> DataFrame:
        """Return ``id`` and a ``stored`` struct of commit, reviewer and product for matching ids.

        An id can have several versions; the one with the highest commit is current. The snapshot
        counts as commit 0. Pending batches named in ``excluded_batches`` are not read.
        """
        snapshot_df, pending_df = self.versions_of(self.names.to_store(ids_df))
        if excluded_batches:
            excluded_commits = [
                number
                for name, number in self.pending_batches().items()
                if name in excluded_batches
            ]
            pending_df = pending_df.filter(~col("commit").isin(excluded_commits))
        versions_df = snapshot_df.withColumn("commit", lit(0)).unionByName(pending_df)
        stored_col = struct("commit", *IDENTITY_FIELDS).alias("stored")
        return self.names.from_store(versions_df).select("id", stored_col)

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Overwrite the staging table, then update existing ids and insert new ones.

        An existing id keeps its reviewer and product unless its row is flagged as ``reassigned``.
        Including the ``stored`` column from :meth:`stored_pairs` in ``rows`` avoids passing large
        text columns through a join.
        """
        if self.has_batch(batch):
            log.info("batch %s is already in %s and is skipped", batch, self.path)
            return
        if "stored" not in rows.columns:
            versions_df = self.stored_pairs(rows.select("id"))
            rows = rows.join(
                versions_df.groupBy("id").agg(F.max("stored").alias("stored")),
                "id",
                "left",
            )
        is_new = isnull("stored")
        observation = Observation()
        use_incoming = (
            is_new | col(REASSIGNED) if REASSIGNED in rows.columns else is_new
        )
        resolved_df = rows.observe(
            observation, count_if(~is_new), count_if(is_new)
        ).withColumns(
            {
                name: when(use_incoming, col(name)).otherwise(col("stored")[name])
                for name in IDENTITY_FIELDS
            }
        )
        self.stage.replace(
            self.names.to_store(conform_to_schema(resolved_df, REVIEW_SCHEMA))
        )
        self.append(self.stage.read(), batch)
        num_updated, num_inserted = observation.get.values()
        log.info(
            "batch %s: %d updated and %d inserted in %s",
            batch,
            num_updated,
            num_inserted,
            self.path,
        )


class ReviewIndex(KeyedTable):
    """A document store with partial updates: null values do not overwrite stored fields.

    ``request_count`` is the number of requests applied to each document. If ``is_open`` is set, the
    index also stores ``further_fields``, a map of metadata fields not declared in the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: ColumnMapping = IDENTITY_MAPPING,
        is_open: bool = False,
    ):
        schema = OPEN_INDEXED_REVIEW_SCHEMA if is_open else INDEXED_REVIEW_SCHEMA
        rule = OPEN_INDEX_RULE if is_open else INDEX_RULE
        super().__init__(spark, path, names.schema(schema), rule.renamed(names.of))
        self.names = names

    def upsert(self, rows: DataFrame, batch: str, arrival: str | None = None) -> None:
        """Upsert partial documents; see :meth:`KeyedTable.upsert`."""
        super().upsert(self.names.to_store(rows), batch, arrival)


def read_reviews(
    store: ReviewSink | LakeTable, names: ColumnMapping = IDENTITY_MAPPING
) -> DataFrame:
    """Read reviews with the library's column names, allowing month partition pruning if possible."""
    if isinstance(store, KeyedTable) and names == IDENTITY_MAPPING:
        return store.read_with_month()
    return names.from_store(store.read())
