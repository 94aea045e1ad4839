"""Reports on the message log: batch offset ranges, consumer lag and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    max_by,
    timestamp_seconds,
    unix_seconds,
)

from starledger.functions.times import MINUTE, format_log_timestamp, period_start
from starledger.operators.parsing import filter_valid_lines
from starledger.operators.skew import skew_aware_join
from starledger.schemas import TOPIC_PARTITION_KEY
from starledger.scratch import materialize


def offset_range_aggs() -> list[Column]:
    """Return aggregates for a batch's offset range and message count in one partition."""
    return [
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("message_count"),
    ]


def compute_offset_ranges(
    messages: DataFrame, batch_seconds: int = MINUTE
) -> DataFrame:
    """Compute the offset range that each batch of ``batch_seconds`` consumed per partition."""
    batch_start = period_start("arrived_at", batch_seconds).alias("batch_start")
    log_timestamp = format_log_timestamp(F.max("arrived_at")).alias("log_stamp")
    return messages.groupBy(batch_start, *TOPIC_PARTITION_KEY).agg(
        *offset_range_aggs(), log_timestamp
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's last committed ``next_offset`` per partition, even if it is a rewind."""
    latest_offset = max_by("next_offset", "commit_id").alias("next_offset")
    return commits.groupBy("consumer_group", *TOPIC_PARTITION_KEY).agg(latest_offset)


def is_pending() -> Column:
    """Return whether a message is at or after ``next_offset``; true if no offset is committed."""
    return isnull("next_offset") | (col("msg_offset") >= col("next_offset"))


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the pending count and oldest pending arrival time per consumer group and partition.

    Offsets have gaps, so lag is computed by counting messages instead of subtracting offsets.
    """
    # Safe to collect: groups are bounded by configuration, and the result already has one row per
    # group and partition.
    groups = commits.agg(collect_set("consumer_group")).scalar()
    end_offsets = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    key = ["consumer_group", *TOPIC_PARTITION_KEY]
    group_partitions = end_offsets.withColumn("groups", groups).select(
        *end_offsets.columns, explode("groups").alias("consumer_group")
    )
    positions = materialize(
        group_partitions.join(get_committed_offsets(commits), key, "left"), "lag"
    ).rows
    arrivals = messages.select(*TOPIC_PARTITION_KEY, "msg_offset", "arrived_at")
    pending = (
        skew_aware_join(arrivals, positions, TOPIC_PARTITION_KEY, "inner")
        .filter(is_pending())
        .groupBy(*key)
        .agg(
            count("*").alias("pending_count"),
            F.min("arrived_at").alias("oldest_pending_at"),
        )
    )
    lag = positions.join(pending, key, "left").fillna({"pending_count": 0})
    return lag.select(
        *key, "next_offset", "end_offset", "pending_count", "oldest_pending_at"
    )


def count_watermark_drops(
    messages: DataFrame, lateness_seconds: int = 300
) -> DataFrame:
    """Count, per arrival minute, the valid messages that a watermark on review time would drop."""
    batch_start = period_start("arrived_at", MINUTE).alias("batch_start")
    valid_messages = filter_valid_lines(messages).select(
        batch_start, "review_date_time"
    )
    max_event_times = valid_messages.groupBy("batch_start").agg(
        F.max(unix_seconds("review_date_time")).alias("at")
    )
    # This unpartitioned window holds only one row per minute, regardless of message volume.
    preceding_window = Window.orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = timestamp_seconds(F.max("at").over(preceding_window) - lateness_seconds)
    watermarks = materialize(
        max_event_times.select("batch_start", watermark.alias("cutoff")), "cutoffs"
    ).rows
    return (
        skew_aware_join(
            valid_messages,
            watermarks,
            ["batch_start"],
            skewed_like=messages.select(batch_start),
        )
        .groupBy("batch_start")
        .agg(
            count("*").alias("message_count"),
            F.max("cutoff").alias("cutoff"),
            count_if(col("review_date_time") < col("cutoff")).alias("late_count"),
        )
    )
