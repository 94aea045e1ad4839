"""File ingestion jobs. Invalid records never fail a job and are never silently dropped."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from starledger.functions.json_records import STRING_MAP_SCHEMA
from starledger.functions.text import review_id
from starledger.functions.times import review_month
from starledger.operators.parsing import parse_lines
from starledger.operators.product_json import (
    keyed_products,
    open_records,
    parse_files,
    get_rejected_fragments,
)
from starledger.operators.products import enrich, latest_records
from starledger.operators.ratings import current_ratings, filter_invalid_ratings
from starledger.schemas import (
    DATE,
    RATING_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
    build_schema,
    require_fields,
)
from starledger.session import cached, side_by_side
from starledger.sinks.lake import LakeTable, MonthlyTable
from starledger.sinks.quarantine import write_quarantine
from starledger.sources.ratings import read_lines
from starledger.sources.topics import open_topic

log = logging.getLogger(__name__)

MONTHLY_REVIEW_SCHEMA = build_schema(REVIEW_SCHEMA, review_month=DATE)


def publish_file(spark: SparkSession, file: str, destination: str) -> None:
    """Publish each line of a UTF-8 text ``file`` unchanged as a message with no key.

    ``destination`` is a Kafka address or a folder. Rate limiting is left to the consumer's batch limit.
    """
    open_topic(destination).publish(read_lines(spark, file))
    log.info("published %s to %s", file, destination)


def import_history(
    ratings: DataFrame, metadata: DataFrame, output: str, quarantine: str
) -> MonthlyTable:
    """Enrich the current ratings with product metadata and write a table partitioned by month.

    Invalid rows are written to ``quarantine``. A rerun overwrites both tables.
    """
    require_fields(ratings.schema, RATING_SCHEMA, "the ratings input")
    reviews_df = enrich(
        current_ratings(ratings), latest_records(metadata), skewed_like=ratings
    )
    table = MonthlyTable(ratings.sparkSession, output, MONTHLY_REVIEW_SCHEMA)
    side_by_side(
        table.spark,
        lambda: table.replace_all(
            reviews_df.select("*", review_id().alias("id"), review_month())
        ),
        lambda: write_quarantine(filter_invalid_ratings(ratings), quarantine),
    )
    return table


def load_products(files: DataFrame, output: str, quarantine: str) -> LakeTable:
    """Load keyed product records from JSON ``files`` into a flat table; quarantine malformed input."""
    return _load_parsed_records(parse_files(files), keyed_products, output, quarantine)


def load_products_with_extra_fields(
    files: DataFrame, output: str, quarantine: str
) -> LakeTable:
    """Like :func:`load_products`, but number the records and preserve undeclared fields."""
    return _load_parsed_records(
        parse_files(files, STRING_MAP_SCHEMA), open_records, output, quarantine
    )


def _load_parsed_records(
    parsed_df: DataFrame,
    extract_records: Callable[[DataFrame], DataFrame],
    output: str,
    quarantine: str,
) -> LakeTable:
    malformed_text = when(isnull("products"), col("text"))
    with cached(parsed_df.withColumn("text", malformed_text)) as fragments_df:
        # count() materializes the cache; otherwise each concurrent action would parse the files.
        log.info("parsed %d files and lines for %s", fragments_df.count(), output)
        products_df = extract_records(fragments_df)
        table = LakeTable(parsed_df.sparkSession, output, products_df.schema)
        side_by_side(
            table.spark,
            lambda: table.replace(products_df),
            lambda: write_quarantine(get_rejected_fragments(fragments_df), quarantine),
        )
    return table


def quarantine_lines(messages_df: DataFrame, quarantine: str) -> LakeTable:
    """Quarantine each invalid rating message with its rejection reason and source position."""
    rejected_df = parse_lines(messages_df).filter(isnotnull("reason"))
    return write_quarantine(
        rejected_df.select(*REJECTED_MESSAGE_SCHEMA.names), quarantine
    )
