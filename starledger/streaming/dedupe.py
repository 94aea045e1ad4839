"""Deduplicate rating events, either across the whole stream or within a time gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    current_timestamp,
    isnotnull,
    lag,
    min_by,
    struct,
    unix_micros,
)

from starledger.functions.times import period_number
from starledger.operators.parsing import filter_well_formed_lines
from starledger.schemas import (
    DOUBLE,
    EVENT_KEY,
    INSTANT,
    LONG,
    RATING_SCHEMA,
    TEXT,
    build_schema,
)
from starledger.session import cached
from starledger.sinks.lake import LakeTable
from starledger.streaming.runner import StreamRun

_EVENT_KEY = build_schema(**dict.fromkeys(EVENT_KEY, TEXT))

DISTINCT_EVENT = build_schema(_EVENT_KEY, overall=DOUBLE, msg_id=LONG)
PASSED_MESSAGE = build_schema(
    build_schema(msg_id=LONG, arrived_at=INSTANT), RATING_SCHEMA
)
RECENT_EVENT = build_schema(_EVENT_KEY, last_seen=LONG)

_MICROS_PER_SECOND = 1_000_000


def dedupe_by_key(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, using a streaming aggregation.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, so
    a key is new exactly when its minimum and maximum timestamps are equal.
    """
    batch_time = col("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_new"), *aggregates)
        .filter("_new")
        .drop("_new")
    )


def dedupe_events(messages: DataFrame, output: str, run: StreamRun) -> LakeTable:
    """Append each event once, no matter how far apart its duplicates arrive.

    Seen events are kept in the checkpoint's state store. There is no watermark, because history is
    replayed out of order and a watermark would drop most of it as late.
    """
    table = LakeTable(messages.sparkSession, output, DISTINCT_EVENT)
    table.ensure()
    first_message_aggs = [
        F.min("msg_id").alias("msg_id"),
        min_by("overall", "msg_id").alias("overall"),
    ]
    events = dedupe_by_key(
        filter_well_formed_lines(messages), EVENT_KEY, *first_message_aggs
    )
    run.consume_aggregate(events, table.append, table.has_batch)
    return table


def suppress_resends(
    messages: DataFrame,
    output: str,
    state_path: str,
    run: StreamRun,
    gap_seconds: int = 300,
) -> LakeTable:
    """Append messages whose event was not seen in the preceding ``gap_seconds``.

    The stream must be in arrival order. Messages are emitted in the batch they arrive in. The state
    table at ``state_path`` holds only events recent enough to suppress a duplicate, so it does not
    grow over the lifetime of the stream.
    """
    spark = messages.sparkSession
    output_table = LakeTable(spark, output, PASSED_MESSAGE)
    state_table = LakeTable(spark, state_path, RECENT_EVENT)
    output_table.ensure()
    state_table.ensure()

    def process_batch(ratings: DataFrame, batch_id: str) -> None:
        # Update the state last, so a retried batch sees the same state as its first attempt.
        state = state_table.read()
        with cached(ratings):
            output_table.append(filter_resends(ratings, state, gap_seconds), batch_id)
            state_table.replace(
                get_recent_events(ratings, state, gap_seconds), batch=batch_id
            )

    run.consume(
        filter_well_formed_lines(messages).select(*PASSED_MESSAGE.names), process_batch
    )
    return output_table


def filter_resends(ratings: DataFrame, state: DataFrame, gap_seconds: int) -> DataFrame:
    """Drop ratings that arrive within ``gap_seconds`` of the same event's previous occurrence.

    Within a time bucket of that length, only an event's first message can be kept. Each bucket is
    therefore pre-aggregated to its first and last arrival, so bursts of duplicates never reach the
    window function.
    """
    buckets = ratings.groupBy(
        *EVENT_KEY, period_number("arrived_at", gap_seconds).alias("period")
    )
    bounds = buckets.agg(
        F.min(struct("arrived_at", "msg_id", "overall")).alias("first"),
        F.max(unix_micros("arrived_at")).alias("last_seen"),
    )
    event_window = Window.partitionBy(*EVENT_KEY).orderBy(asc_nulls_first("period"))
    elapsed_micros = unix_micros("first.arrived_at") - lag("last_seen").over(
        event_window
    )
    return (
        bounds.unionByName(state, allowMissingColumns=True)
        .withColumn("resent", elapsed_micros <= gap_seconds * _MICROS_PER_SECOND)
        .filter(isnotnull("first") & ~col("resent").eqNullSafe(True))
        .select(*EVENT_KEY, "first.*")
    )


def get_recent_events(
    ratings: DataFrame, state: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the events seen within ``gap_seconds`` of the latest arrival, with ``last_seen``."""
    arrivals = ratings.select(*EVENT_KEY, unix_micros("arrived_at").alias("last_seen"))
    all_arrivals = arrivals.unionByName(state)
    cutoff = all_arrivals.agg(
        F.max("last_seen") - gap_seconds * _MICROS_PER_SECOND
    ).scalar()
    recent = all_arrivals.filter(col("last_seen") >= cutoff)
    return recent.groupBy(*EVENT_KEY).agg(F.max("last_seen").alias("last_seen"))
