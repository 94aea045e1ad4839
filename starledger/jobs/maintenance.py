"""Maintenance jobs for the review tables and the monthly summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType

from starledger.analytics.monthly import (
    compute_current_averages,
    compute_review_averages,
)
from starledger.jobs.loading import staged_batches
from starledger.operators.merge import merge_by_key, upsert
from starledger.operators.products import latest_records, refresh_product_fields
from starledger.operators.reviews import NEWEST_REVIEW_RULE, dated_stage
from starledger.schemas import MONTHLY_SUMMARY_SCHEMA, REVIEW_SCHEMA, build_schema
from starledger.sinks.averages import IncrementalAverages
from starledger.sinks.lake import KeyedTable, LakeTable, MonthlyTable

REFRESHED_REVIEW_SCHEMA = build_schema(REVIEW_SCHEMA, refreshed=BooleanType())


def compact_log(table: KeyedTable, staged_df: DataFrame) -> None:
    """Compact a log of staged reviews into a new version of ``table``, partitioned by month.

    The latest review per id is kept, so replaying an old log never overwrites a newer review.
    Readers see the old version until the new one is complete. Ingestion can run concurrently.
    """
    latest_df = merge_by_key(
        dated_stage(staged_df), NEWEST_REVIEW_RULE, "stage_no"
    ).withColumn("batch", lit(1))
    table.rewrite(
        lambda df: upsert(df, latest_df, NEWEST_REVIEW_RULE, "batch"), by_month=True
    )


def refresh_metadata(
    reviews: DataFrame, metadata: DataFrame, output_path: str
) -> LakeTable:
    """Write ``reviews`` with up-to-date product fields and a flag on the rows that changed."""
    table = LakeTable(reviews.sparkSession, output_path, REFRESHED_REVIEW_SCHEMA)
    table.replace(refresh_product_fields(reviews, latest_records(metadata)))
    return table


def refresh_in_place(table: KeyedTable, metadata: DataFrame) -> None:
    """Publish a version of ``table`` with up-to-date product fields. Safe during ingestion."""
    products = latest_records(metadata)
    table.rewrite(
        lambda reviews: refresh_product_fields(reviews, products), by_month=True
    )


def maintain_averages(averages: IncrementalAverages, staged_df: DataFrame) -> None:
    """Apply the staged batches in order, skipping those already applied."""
    averages.catch_up(
        dated_stage(staged_df), staged_batches(staged_df), arrival="stage_no"
    )


def open_summary_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Open the table of monthly product averages at ``path``."""
    return MonthlyTable(spark, path, MONTHLY_SUMMARY_SCHEMA)


def summarize_reviews(reviews: DataFrame, output_path: str) -> MonthlyTable:
    """Write the monthly product averages of a review table, partitioned by month."""
    summary = open_summary_table(reviews.sparkSession, output_path)
    summary.replace_all(compute_review_averages(reviews))
    return summary


def backfill_month(summary: MonthlyTable, ratings: DataFrame, month: dt.date) -> None:
    """Recompute ``month`` of an existing summary from the ratings, and replace only that month."""
    summary.ensure(create=False)
    summary.replace_month(month, compute_current_averages(ratings, month, month))
