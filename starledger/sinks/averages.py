"""Incrementally maintained monthly average ratings per product."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lit,
    stack,
    struct,
    try_divide,
)
from pyspark.sql.types import DataType, DecimalType

from starledger.functions.stars import has_valid_stars
from starledger.functions.times import review_month
from starledger.operators.merge import MergeRule, merge_by_key
from starledger.schemas import DATE, DOUBLE, INSTANT, LONG, TEXT, build_schema
from starledger.scratch import Materialized, materialize
from starledger.sinks.lake import KeyedTable, open_table

log = logging.getLogger(__name__)

# Sum stars as decimals so that retracting a rating leaves no rounding error.
_STARS_DECIMAL_TYPE = DecimalType(28, 16)
_TOTALS_SCHEMA = build_schema(
    asin=TEXT, review_month=DATE, rating_count=LONG, star_sum=DecimalType(38, 16)
)
_TOTALS_MERGE_RULE = MergeRule(
    key=("asin", "review_month"), summed=("rating_count", "star_sum")
)
_REPLACED_COLUMNS = ("review_date_time", "overall")


class IncrementalAverages:
    """Maintains two tables under ``path``: the latest rating per ``key`` and monthly product totals.

    Each batch retracts its keys' old ratings from the totals and adds the new ones. An existing key
    keeps its ``asin``. Only ratings from 1 to 5 are aggregated, but an invalid rating still
    replaces the previous one.

    If ``arrival_type`` is set, each rating is stored with its ``arrival`` value, which determines
    the latest rating regardless of batch order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        arrival_type: DataType | None = None,
    ):
        self.path = path
        self._key = list(key)
        self._kept = () if "asin" in key else ("asin",)
        id_fields = dict.fromkeys((*key, *self._kept), TEXT)
        order_fields = {"arrival": arrival_type} if arrival_type else {}
        self._order = tuple(order_fields)
        self._replaced = (*self._order, *_REPLACED_COLUMNS)
        schema = build_schema(
            **id_fields, **order_fields, review_date_time=INSTANT, overall=DOUBLE
        )
        rule = MergeRule(tuple(key), self._kept, self._replaced, newest_by=self._order)
        self.ratings = KeyedTable(spark, f"{path}/ratings", schema, rule)
        self.totals = KeyedTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, _TOTALS_MERGE_RULE
        )

    def ensure(self) -> None:
        """Create empty ratings and totals tables if they do not exist."""
        self.ratings.ensure()
        self.totals.ensure()

    def start_from(self, reviews_df: DataFrame) -> None:
        """Bootstrap both tables from ``reviews_df`` (one row per key), unless already bootstrapped."""
        self.ratings.replace(reviews_df, batch="start")
        totals_df = _aggregate_deltas(self.ratings.read().withColumn("sign", lit(1)))
        self.totals.replace(totals_df, batch="start")

    def upsert(self, rows: DataFrame, batch: str, arrival: str) -> None:
        """Upsert the latest row per key, ordered by ``arrival``. Idempotent per ``batch`` name."""
        if self.ratings.has_batch(batch):
            log.info("batch %s is already in %s and is skipped", batch, self.path)
            return
        incoming = self._last_rows(rows, arrival)
        changes_df = self._beside_stored(incoming.rows)
        if self._order:
            changes_df = changes_df.filter("old IS NULL OR new.arrival > old.arrival")
        # Write totals first: they depend on the old ratings, and a retry skips them once committed.
        self.totals.upsert(_aggregate_deltas(_to_signed_deltas(changes_df)), batch)
        self.ratings.upsert(incoming.rows, batch)
        incoming.discard()

    def catch_up(
        self, rows: DataFrame, batches: Mapping[int, str], arrival: str
    ) -> None:
        """Apply multiple batches in ``batch_no`` order, like repeated calls to :meth:`upsert`.

        ``batches`` maps each ``batch_no`` to its name. Deltas for all batches are computed together,
        so the stored ratings are read only once. Batches applied by an earlier run are skipped.
        """
        pending = self._pending(batches)
        if skipped := sorted(batches.keys() - set(pending)):
            log.warning(
                "batches %s were applied to %s before and are skipped",
                skipped,
                self.path,
            )
        if not pending:
            return
        pending_df = rows.filter(col("batch_no").isin(pending))
        incoming = self._last_rows(pending_df, arrival, "batch_no")
        key_window = Window.partitionBy(*self._key).orderBy("batch_no")
        changes_df = self._beside_stored(incoming.rows).withColumns(
            {
                "asin": first("asin").over(key_window),
                "old": coalesce(lag("new").over(key_window), "old"),
            }
        )
        deltas = materialize(
            _aggregate_deltas(_to_signed_deltas(changes_df), "batch_no"),
            "changed-totals",
        )
        for batch_no in pending:
            self.totals.upsert(
                deltas.rows.filter(col("batch_no") == batch_no), batches[batch_no]
            )
        self.ratings.upsert(incoming.rows, batches[pending[-1]], arrival="batch_no")
        incoming.discard()
        deltas.discard()

    def read(self) -> DataFrame:
        """Return the current averages; see :func:`read_averages`."""
        return read_averages(self.totals.spark, self.path)

    def _pending(self, batches: Mapping[int, str]) -> list[int]:
        """Return the batch numbers not yet applied by a completed run, in ascending order.

        A run completes by committing the ratings under the name of its last batch. Totals committed
        after that belong to an interrupted run, which must be retried before any other.
        """
        totals_batches = self.totals.batch_names()
        ratings_batches = set(self.ratings.batch_names())
        num_applied = max(
            (n for n, name in enumerate(totals_batches, 1) if name in ratings_batches),
            default=0,
        )
        applied = set(totals_batches[:num_applied])
        interrupted = totals_batches[num_applied:]
        pending = sorted(
            batch_no for batch_no, name in batches.items() if name not in applied
        )
        if [
            batches[batch_no] for batch_no in pending[: len(interrupted)]
        ] != interrupted:
            raise ValueError(
                f"the interrupted batches {interrupted} must be applied first"
            )
        return pending

    def _last_rows(
        self, rows: DataFrame, arrival: str, *extra_keys: str
    ) -> Materialized:
        """Keep the latest row per key, materialized so Spark can tell whether to broadcast it."""
        rule = MergeRule(
            key=(*self._key, *extra_keys), last=(*self._kept, *self._replaced)
        )
        return materialize(merge_by_key(rows, rule, arrival), "incoming-ratings")

    def _beside_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Left join stored ratings to add ``old`` and ``new``; existing keys keep their ``asin``."""
        rating = struct(*self._replaced)
        stored_df = self.ratings.read_keys(incoming_df).select(
            *self._key, col("asin").alias("known_asin"), rating.alias("old")
        )
        return incoming_df.join(stored_df, self._key, "left").withColumns(
            {"asin": coalesce("known_asin", "asin"), "new": rating}
        )


def read_averages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``asin``, ``review_month``, ``rating_count`` and ``avg_rating`` for non-empty months."""
    avg_rating = try_divide(col("star_sum").cast("double"), "rating_count")
    totals_df = (
        open_table(spark, f"{path}/totals").read().filter(col("rating_count") > 0)
    )
    return totals_df.select(
        "asin", "review_month", "rating_count", avg_rating.alias("avg_rating")
    )


def _to_signed_deltas(changes_df: DataFrame) -> DataFrame:
    """Unpivot each change into two rows: ``old`` with ``sign`` -1 and ``new`` with ``sign`` 1."""
    signed_rating = stack(lit(2), lit(-1), "old", lit(1), "new").alias("sign", "rating")
    rating_cols = {name: col(f"rating.{name}") for name in _REPLACED_COLUMNS}
    return changes_df.select("*", signed_rating).withColumns(rating_cols)


def _aggregate_deltas(deltas_df: DataFrame, *extra_keys: str) -> DataFrame:
    signed_stars = (col("sign") * col("overall")).cast(_STARS_DECIMAL_TYPE)
    return (
        deltas_df.filter(has_valid_stars())
        .groupBy("asin", review_month(), *extra_keys)
        .agg(F.sum("sign").alias("rating_count"), F.sum(signed_stars).alias("star_sum"))
    )
