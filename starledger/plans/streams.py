"""Queries that run the streaming jobs over a message archive until it is fully consumed.

Most jobs do not depend on batch order and stream the archive as is. For jobs that commit offsets or
depend on time, the archive is replayed as a topic, in the order a broker would deliver the
messages.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit

from starledger.analytics.monthly import build_monthly_rankings
from starledger.jobs.imports import load_products_with_extra_fields
from starledger.plans.monthly import REPORT_MONTH
from starledger.schemas import (
    OFFSET_COMMIT_SCHEMA,
    TOPIC_PARTITION_KEY,
    PRODUCT_UPDATE_SCHEMA,
    ColumnMapping,
)
from starledger.scratch import passing_folder, create_scratch_folder
from starledger.sinks.lake import LakeTable
from starledger.sinks.reviews import ReviewIndex, ReviewSink, ReviewTable, read_reviews
from starledger.sources.tables import read_table, table_path
from starledger.sources.topics import (
    FolderTopic,
    ensure_min_batches,
    replay,
    replay_in_batches,
    stream_parquet,
)
from starledger.streaming import catalog, consumers, dedupe, monitoring
from starledger.streaming.averages import maintain_monthly_averages
from starledger.streaming.groups import LoggedGroup
from starledger.streaming.ingest import IngestSettings, ingest_ratings
from starledger.streaming.runner import StreamRun

CAMEL_CASE = ColumnMapping(
    {
        "reviewer_id": "reviewerID",
        "review_date_time": "reviewDateTime",
        "im_url": "imUrl",
    }
)

_NUM_BATCHES = 3
_TIME_ORDER = ("arrived_at", "msg_id")
_OFFSET_ORDER = (*TOPIC_PARTITION_KEY, "msg_offset")


def _stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_path(data_dir, "rating_messages")).stream(spark)


@contextmanager
def _batched_topic(spark: SparkSession, data_dir: str) -> Iterator[FolderTopic]:
    with passing_folder(spark, "batches") as temp_dir:
        yield ensure_min_batches(
            spark, table_path(data_dir, "rating_messages"), temp_dir, _NUM_BATCHES
        )


@contextmanager
def _replayed_topic(
    spark: SparkSession, data_dir: str, order: Sequence[str]
) -> Iterator[FolderTopic]:
    messages = read_table(spark, data_dir, "rating_messages")
    with passing_folder(spark, "replay") as temp_dir:
        yield replay_in_batches(messages, temp_dir, _NUM_BATCHES, order)


def _prepare_job(spark: SparkSession, name: str) -> tuple[str, StreamRun]:
    """Create a scratch directory for a job's tables and a run that stops at the end of input."""
    work_dir = create_scratch_folder(spark, name)
    return work_dir, StreamRun(f"{work_dir}/checkpoint")


def _load_consumer_group(spark: SparkSession, data_dir: str, name: str) -> LoggedGroup:
    commit_log = LakeTable(
        spark, create_scratch_folder(spark, "offsets"), OFFSET_COMMIT_SCHEMA
    )
    commit_log.replace(read_table(spark, data_dir, "offset_commits"))
    return LoggedGroup(commit_log, name)


def _ingest(
    metadata: DataFrame, source: FolderTopic, target: str, **choices: Any
) -> ReviewSink:
    work_dir, run = _prepare_job(metadata.sparkSession, "ingest")
    settings = IngestSettings(
        source,
        target,
        run.checkpoint,
        f"{work_dir}/rejected",
        interval_seconds=None,
        **choices,
    )
    return ingest_ratings(metadata, settings)


def _build_review_table(spark: SparkSession, data_dir: str) -> ReviewSink:
    table = ReviewTable(spark, create_scratch_folder(spark, "reviews"))
    table.replace(read_table(spark, data_dir, "stored_reviews"))
    with _batched_topic(spark, data_dir) as source:
        return _ingest(read_table(spark, data_dir, "product_meta"), source, table.path)


def ingest_ratings_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, enrich and upsert all messages, then return the review table."""
    return _build_review_table(spark, data_dir).read()


def ingest_ratings_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages into the review index, where nulls do not overwrite stored values."""
    index = ReviewIndex(spark, create_scratch_folder(spark, "index"))
    stored = read_table(spark, data_dir, "stored_reviews")
    index.replace(stored.withColumn("request_count", lit(0)))
    with _batched_topic(spark, data_dir) as source:
        _ingest(
            read_table(spark, data_dir, "product_meta"),
            source,
            index.path,
            push_to_index="Y",
        )
    return index.read().drop("request_count")


def index_all_metadata_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's undeclared metadata fields, such as brand, in an open-schema index."""
    work_dir = create_scratch_folder(spark, "open-index")
    index = ReviewIndex(spark, f"{work_dir}/index", is_open=True)
    index.ensure()
    files = read_table(spark, data_dir, "metadata_files")
    metadata = load_products_with_extra_fields(
        files, f"{work_dir}/products", f"{work_dir}/unreadable"
    ).read()
    with _batched_topic(spark, data_dir) as source:
        _ingest(metadata, source, index.path, push_to_index="Y", further_fields=True)
    fields = explode_outer("further_fields").alias("field_name", "field_value")
    return index.read().select("id", "asin", "overall", "title", fields)


def take_over_ingestion(
    spark: SparkSession, data_dir: str, group: str = "table-loader"
) -> DataFrame:
    """Resume ingestion into another deployment's review table from its committed offsets."""
    table = ReviewTable(spark, create_scratch_folder(spark, "reviews"), CAMEL_CASE)
    table.replace(CAMEL_CASE.to_store(read_table(spark, data_dir, "stored_reviews")))
    metadata = read_table(spark, data_dir, "product_meta")
    consumer_group = _load_consumer_group(spark, data_dir, group)
    with _replayed_topic(spark, data_dir, _OFFSET_ORDER) as source:
        options = {
            "group": consumer_group,
            "column_names": CAMEL_CASE,
            "create_tables": False,
        }
        return _ingest(metadata, source, table.path, **options).read()


def monthly_answers_end_to_end(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH, length: int = 5
) -> DataFrame:
    """Ingest all messages, then return the top, bottom and most improved products for ``month``."""
    return build_monthly_rankings(
        read_reviews(_build_review_table(spark, data_dir)), month, length
    )


def resume_from_committed_offsets(
    spark: SparkSession, data_dir: str, group: str = "table-loader"
) -> DataFrame:
    """Resume a consumer group from its committed offsets and return the parsed messages."""
    work_dir, run = _prepare_job(spark, "resume")
    consumer_group = _load_consumer_group(spark, data_dir, group)
    with _replayed_topic(spark, data_dir, _OFFSET_ORDER) as source:
        delivered = consumers.resume_group(
            spark, source, consumer_group, f"{work_dir}/delivered", run
        )
    return delivered.read().drop("msg_id")


def stream_rate_limited_catchup(
    spark: SparkSession, data_dir: str, batch_share: float = 0.25
) -> DataFrame:
    """Return each message with its batch, capping batch size at ``batch_share`` of the backlog."""
    work_dir, run = _prepare_job(spark, "catch-up")
    backlog = read_table(spark, data_dir, "rating_messages")
    max_batch_size = max(1, math.ceil(backlog.count() * batch_share))
    with passing_folder(spark, "replay") as temp_dir:
        source = replay(backlog, temp_dir, max_batch_size, _OFFSET_ORDER)
        return consumers.drain_backlog(
            spark, source, f"{work_dir}/delivered", run.checkpoint
        ).read()


def stream_metadata_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of JSON updates, then return the product table."""
    work_dir, run = _prepare_job(spark, "catalog")
    metadata = read_table(spark, data_dir, "product_meta")
    table = catalog.init_product_table(metadata, f"{work_dir}/products")
    updates = stream_parquet(
        spark, table_path(data_dir, "metadata_updates"), PRODUCT_UPDATE_SCHEMA
    )
    catalog.upsert_product_updates(updates, table, f"{work_dir}/rejected", run)
    return table.read().drop("update_no")


def stream_enrich_changing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each accepted message with the product title and price as of its arrival time."""
    work_dir, run = _prepare_job(spark, "enrich")
    updates = stream_parquet(
        spark, table_path(data_dir, "metadata_updates"), PRODUCT_UPDATE_SCHEMA
    )
    messages = _stream_archive(spark, data_dir)
    metadata = read_table(spark, data_dir, "product_meta")
    table = catalog.enrich_as_of_arrival(
        messages, updates, metadata, f"{work_dir}/enriched", run
    )
    return table.read().select(
        "msg_id", "asin", "overall", "title", "price", "update_no"
    )


def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed rating events, regardless of how far apart duplicates arrive."""
    work_dir, run = _prepare_job(spark, "dedupe")
    # The job does not require ordered input; replay only ensures each event's first message is kept.
    with _replayed_topic(spark, data_dir, ["msg_id"]) as source:
        return dedupe.dedupe_events(
            source.stream(spark), f"{work_dir}/events", run
        ).read()


def stream_dedupe_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages that duplicate an event from the preceding five minutes."""
    work_dir, run = _prepare_job(spark, "resends")
    with _replayed_topic(spark, data_dir, _TIME_ORDER) as source:
        messages = source.stream(spark)
        return dedupe.suppress_resends(
            messages, f"{work_dir}/passed", f"{work_dir}/recent", run
        ).read()


def stream_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly product averages incrementally, with revised ratings replacing old ones."""
    work_dir, run = _prepare_job(spark, "live-averages")
    with _batched_topic(spark, data_dir) as source:
        return maintain_monthly_averages(
            source.stream(spark), f"{work_dir}/averages", run
        ).read()


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, malformed lines, invalid times, duplicates and metadata misses per minute."""
    work_dir, run = _prepare_job(spark, "metrics")
    messages = _stream_archive(spark, data_dir)
    metadata = read_table(spark, data_dir, "product_meta")
    return monitoring.track_ingestion_metrics(
        messages, metadata, f"{work_dir}/metrics", run
    ).read()


def stream_union_topics(
    spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate product traffic over one subscription per topic (default: all archived topics)."""
    work_dir, run = _prepare_job(spark, "union")
    if topics is None:
        topic_names = (
            read_table(spark, data_dir, "rating_messages").select("topic").distinct()
        )
        topics = sorted(row.topic for row in topic_names.collect())
    subscriptions = [
        _stream_archive(spark, data_dir).filter(col("topic") == name) for name in topics
    ]
    if not subscriptions:
        return spark.createDataFrame([], monitoring.PRODUCT_TRAFFIC)
    return monitoring.track_product_traffic(
        subscriptions, f"{work_dir}/traffic", run
    ).read()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at least ten valid messages in a five-minute sliding window."""
    work_dir, run = _prepare_job(spark, "trending")
    activity = monitoring.record_activity(
        _stream_archive(spark, data_dir), f"{work_dir}/activity", run
    )
    return monitoring.get_trending_products(activity.read())
