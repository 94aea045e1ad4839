"""Audits of the ratings, the two review stores and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.analytics import audits, offsets, sketches, upserts
from starledger.analytics.revisions import build_rating_history
from starledger.operators.merge import merge_by_key
from starledger.operators.ratings import current_ratings
from starledger.operators.reviews import INDEX_RULE, split_requests
from starledger.scratch import create_scratch_folder
from starledger.sinks.lake import LakeTable
from starledger.sources.tables import read_table


def review_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct reviewer-product pairs that share an ID and would overwrite each other."""
    return audits.find_id_collisions(read_table(spark, data_dir, "ratings"))


def duplicate_ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication in each month."""
    return audits.count_duplicates_by_month(read_table(spark, data_dir, "ratings"))


def metadata_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated products missing a metadata record, title or price, and likely key typos."""
    ratings = read_table(spark, data_dir, "ratings")
    return audits.find_missing_metadata(
        ratings, read_table(spark, data_dir, "product_meta")
    )


def rating_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each rating with its validity period."""
    return build_rating_history(read_table(spark, data_dir, "ratings"))


def split_stage_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged IDs would be inserts, updates or stale overwrites."""
    staged = read_table(spark, data_dir, "staged_reviews")
    return audits.preview_merge(staged, read_table(spark, data_dir, "stored_reviews"))


def reconcile_table_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that differ between the table and the index."""
    valid_requests, _ = split_requests(read_table(spark, data_dir, "review_documents"))
    index = merge_by_key(valid_requests, INDEX_RULE, "request_no")
    return audits.reconcile_review_stores(
        read_table(spark, data_dir, "stored_reviews"), index
    )


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with multiple events in a 60-second batch, which keyed staging must merge."""
    return upserts.find_key_conflicts(read_table(spark, data_dir, "rating_messages"))


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that ingestion overwrites with older, late-arriving versions."""
    messages = read_table(spark, data_dir, "rating_messages")
    return upserts.find_stale_overwrites(
        messages, read_table(spark, data_dir, "stored_reviews")
    )


def time_zone_shift_audit(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Count current ratings that would fall on a different day or month in local time."""
    return audits.count_timezone_shifts(
        current_ratings(read_table(spark, data_dir, "ratings")), zone
    )


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range and log timestamp for each 60-second batch and partition."""
    return offsets.compute_offset_ranges(read_table(spark, data_dir, "rating_messages"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    messages = read_table(spark, data_dir, "rating_messages")
    return offsets.compute_consumer_lag(
        messages, read_table(spark, data_dir, "offset_commits")
    )


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that a five-minute watermark on review time would drop."""
    return offsets.count_watermark_drops(read_table(spark, data_dir, "rating_messages"))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per month, per year and overall from stored sketches."""
    monthly = sketches.build_monthly_reviewer_sketches(
        read_table(spark, data_dir, "ratings")
    )
    table = LakeTable(
        spark, create_scratch_folder(spark, "reviewer-sketches"), monthly.schema
    )
    table.replace(monthly)
    return sketches.estimate_distinct_reviewers(table.read())


def approx_most_rated_products(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Return the most-rated products, which are the hot keys in joins."""
    return sketches.get_most_rated_products(
        read_table(spark, data_dir, "ratings"), length
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per topic and hour to help choose a watermark."""
    return sketches.compute_delay_quantiles(
        read_table(spark, data_dir, "rating_messages")
    )
