"""Apply streaming product catalog updates to a keyed table and use them to enrich ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from starledger.operators.as_of import as_of_join
from starledger.operators.dimension import Dimension, held_dimension
from starledger.operators.merge import MergeRule
from starledger.operators.parsing import filter_well_formed_lines
from starledger.operators.product_json import parse_updates
from starledger.operators.products import latest_records
from starledger.schemas import (
    ARRIVAL_SCHEMA,
    DOUBLE,
    INSTANT,
    LONG,
    PRODUCT_SCHEMA,
    PRODUCT_UPDATE_SCHEMA,
    REVIEW_PRODUCT_FIELDS,
    TEXT,
    build_schema,
)
from starledger.scratch import materialize
from starledger.session import cached, side_by_side
from starledger.sinks.lake import KeyedTable, LakeTable
from starledger.streaming.runner import StreamRun

VERSIONED_PRODUCT_SCHEMA = build_schema(
    PRODUCT_SCHEMA, changed_at=INSTANT, update_no=LONG
)
REJECTED_UPDATE_SCHEMA = build_schema(PRODUCT_UPDATE_SCHEMA, reason=TEXT)
PRODUCT_VERSION_SCHEMA = build_schema(
    asin=TEXT, title=TEXT, price=DOUBLE, changed_at=INSTANT, update_no=LONG
)
ENRICHED_MESSAGE_SCHEMA = build_schema(
    ARRIVAL_SCHEMA,
    arrived_at=INSTANT,
    asin=TEXT,
    overall=DOUBLE,
    title=TEXT,
    price=DOUBLE,
    changed_at=INSTANT,
    update_no=LONG,
)

_ENRICHMENT_COLUMNS = ("title", "price")
_VERSION_COLUMNS = ("changed_at", "update_no")
_PRODUCT_MERGE_RULE = MergeRule(
    key=("asin",),
    last=(*REVIEW_PRODUCT_FIELDS, *_VERSION_COLUMNS),
    newest_by=_VERSION_COLUMNS,
)
_PRODUCT_UPDATE_MERGE_RULE = MergeRule(
    key=("asin", "update_no"), last=(*_ENRICHMENT_COLUMNS, "changed_at")
)

# The key includes product and time so that rows affected by an update can be found before merging.
_ENRICHED_RATING_MERGE_RULE = MergeRule(
    key=("asin", "arrived_at", *ARRIVAL_SCHEMA.names),
    last=("overall", *_ENRICHMENT_COLUMNS, *_VERSION_COLUMNS),
    newest_by=_VERSION_COLUMNS,
)


def init_product_table(metadata: DataFrame, path: str) -> KeyedTable:
    """Initialize the product table, which keeps the latest version regardless of arrival order.

    A table with no prior writes is seeded with each product's latest record from ``metadata``.
    Any update overrides a seeded record.
    """
    table = KeyedTable(
        metadata.sparkSession, path, VERSIONED_PRODUCT_SCHEMA, _PRODUCT_MERGE_RULE
    )
    table.ensure()
    if not table.folders():
        table.replace(
            latest_records(metadata).withColumns(
                dict.fromkeys(_VERSION_COLUMNS, lit(None))
            )
        )
    return table


def upsert_product_updates(
    updates: DataFrame, table: KeyedTable, quarantine_path: str, run: StreamRun
) -> None:
    """Upsert a stream of complete JSON records into ``table`` and quarantine invalid lines."""
    quarantine = LakeTable(
        updates.sparkSession, quarantine_path, REJECTED_UPDATE_SCHEMA
    )
    quarantine.ensure()
    table.ensure()

    def process_batch(parsed: DataFrame, batch_id: str) -> None:
        with cached(parsed):
            side_by_side(
                table.spark,
                lambda: table.upsert(
                    parsed.filter(isnull("reason")), batch_id, arrival="update_no"
                ),
                lambda: quarantine.append(parsed.filter(isnotnull("reason")), batch_id),
            )

    run.consume(parse_updates(updates), process_batch, table)


def enrich_as_of_arrival(
    messages: DataFrame,
    updates: DataFrame,
    metadata: DataFrame,
    output: str,
    run: StreamRun,
) -> KeyedTable:
    """Enrich each well-formed message with the product title and price as of its arrival time.

    ``messages`` and ``updates`` are both streams. Late-arriving updates correct the affected output
    rows, with no limit on lateness. Before a product's first update, its values come from
    ``metadata``.
    """
    spark = messages.sparkSession
    table = KeyedTable(
        spark, output, ENRICHED_MESSAGE_SCHEMA, _ENRICHED_RATING_MERGE_RULE
    )
    versions = KeyedTable(
        spark,
        f"{table.path}/versions",
        PRODUCT_VERSION_SCHEMA,
        _PRODUCT_UPDATE_MERGE_RULE,
    )
    table.ensure()
    versions.ensure()
    ratings = filter_well_formed_lines(messages).select(
        *_ENRICHED_RATING_MERGE_RULE.key, "overall"
    )
    valid_updates = (
        parse_updates(updates)
        .filter(isnull("reason"))
        .select(*PRODUCT_VERSION_SCHEMA.names)
    )
    with held_dimension(
        latest_records(metadata, _ENRICHMENT_COLUMNS), "asin"
    ) as products:
        combined = ratings.unionByName(valid_updates, allowMissingColumns=True)
        run.consume(
            combined, _BatchEnricher(table, versions, products).apply, table, versions
        )
    return table


@dataclass(frozen=True)
class _BatchEnricher:
    """Micro-batch handler for the combined stream of ratings and product updates."""

    table: KeyedTable
    versions: KeyedTable
    products: Dimension

    def apply(self, df: DataFrame, batch_id: str) -> None:
        """Store the updates, then upsert the enriched ratings and corrections to earlier rows."""
        materialized = materialize(
            df, "ratings-and-updates", updates=count("update_no")
        )
        updates = materialized.rows.filter(isnotnull("update_no")).select(
            *PRODUCT_VERSION_SCHEMA.names
        )
        ratings = materialized.rows.filter(isnotnull("msg_id")).drop(
            *_ENRICHMENT_COLUMNS, *_VERSION_COLUMNS
        )
        if materialized.measures["updates"]:
            self.versions.upsert(updates, batch_id)
            self.table.upsert(
                self._enriched(ratings).unionByName(self._corrected(updates)), batch_id
            )
        else:
            self.table.upsert(self._enriched(ratings), batch_id)
        materialized.discard()

    def _enriched(self, ratings: DataFrame) -> DataFrame:
        product_versions = self.versions.read_keys(
            ratings.select("asin").distinct(), ["asin"]
        )
        joined = as_of_join(
            ratings, product_versions, "asin", "arrived_at", *_VERSION_COLUMNS
        )
        version = col("version")
        as_of_columns = {
            n: when(version.isNull(), col(n)).otherwise(version[n])
            for n in _ENRICHMENT_COLUMNS
        }
        enriched = self.products.enrich(joined, skewed_like=ratings).withColumns(
            as_of_columns
        )
        return enriched.withColumns(
            {name: version[name] for name in _VERSION_COLUMNS}
        ).drop("version")

    def _corrected(self, updates: DataFrame) -> DataFrame:
        """Re-enrich existing rows for which ``updates`` has a newer version as of their arrival."""
        (min_changed_at,) = updates.agg(unix_micros(F.min("changed_at"))).first()
        existing = self.table.read_keys(updates.select("asin").distinct(), ["asin"])
        candidates = existing.filter(
            col("arrived_at") >= timestamp_micros(lit(min_changed_at))
        )
        joined = as_of_join(
            candidates, updates, "asin", "arrived_at", *_VERSION_COLUMNS
        )
        as_of_columns = {
            name: col("version")[name].alias(name)
            for name in (*_ENRICHMENT_COLUMNS, *_VERSION_COLUMNS)
        }
        is_newer = struct(*[as_of_columns[name] for name in _VERSION_COLUMNS]) > struct(
            *_VERSION_COLUMNS
        )
        return joined.filter(is_newer).withColumns(as_of_columns).drop("version")
