"""Upsert diagnostics: duplicate keys within a batch and stale overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by

from starledger.functions.text import review_id
from starledger.functions.times import MINUTE, period_start
from starledger.operators.parsing import parse_lines
from starledger.schemas import EVENT_KEY


def _parse_valid_ratings(messages: DataFrame) -> DataFrame:
    return parse_lines(messages).filter(isnull("reason")).withColumn("id", review_id())


def find_key_conflicts(messages: DataFrame, batch_seconds: int = MINUTE) -> DataFrame:
    """Find ids that still occur more than once in a batch after events are deduplicated.

    The event key is reviewer, product and timestamp, but the id omits the timestamp. A loader that
    only deduplicates events would violate the staging table's primary key for each of these ids.
    """
    batch_start = period_start("arrived_at", batch_seconds).alias("batch_start")
    events = _parse_valid_ratings(messages).select(batch_start, *EVENT_KEY).distinct()
    by_batch_and_id = events.groupBy("batch_start", review_id().alias("id"))
    return by_batch_and_id.agg(count("*").alias("event_count")).filter(
        col("event_count") > 1
    )


def find_stale_overwrites(messages: DataFrame, target: DataFrame) -> DataFrame:
    """Find ids where last-write-wins leaves an older review in place of a newer one.

    ``kept_time`` and ``kept_overall`` are the values written by the last message, and
    ``newest_time`` is the latest review timestamp across the stored row and all messages.
    """
    incoming = _parse_valid_ratings(messages).select(
        "id", "review_date_time", "msg_id", "overall"
    )
    return (
        incoming.unionByName(
            target.select("id", "review_date_time"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.max("msg_id").alias("last_msg_id"),
            max_by("overall", "msg_id").alias("kept_overall"),
            max_by("review_date_time", "msg_id").alias("kept_time"),
            F.max("review_date_time").alias("newest_time"),
        )
        .filter(col("kept_time") < col("newest_time"))
    )
