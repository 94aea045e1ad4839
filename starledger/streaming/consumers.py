"""Consumers that resume a consumer group or drain a backlog without skipping any offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starledger.operators.merge import MergeRule
from starledger.operators.parsing import parse_lines
from starledger.schemas import (
    LONG,
    TOPIC_PARTITION_KEY,
    POSITION_SCHEMA,
    RATING_SCHEMA,
    TEXT,
    build_schema,
)
from starledger.session import cached
from starledger.sinks.lake import KeyedTable, LakeTable
from starledger.sources.topics import Topic
from starledger.streaming.groups import ConsumerGroup
from starledger.streaming.runner import StreamRun, parse_batch_number

DELIVERED_RATING = build_schema(POSITION_SCHEMA, RATING_SCHEMA, msg_id=LONG)
NUMBERED_MESSAGE = build_schema(POSITION_SCHEMA, raw_line=TEXT, batch_no=LONG)

_MESSAGE_MERGE_RULE = MergeRule(
    key=(*POSITION_SCHEMA.names, "msg_id"), first=tuple(RATING_SCHEMA.names)
)


def resume_group(
    spark: SparkSession,
    source: Topic,
    group: ConsumerGroup,
    output: str,
    run: StreamRun,
) -> KeyedTable:
    """Consume the messages ``group`` has not processed yet and commit its new offsets.

    Each partition starts at the group's latest commit, or at the earliest offset if there is none.
    Offsets are committed only after their messages are written. The output is keyed by message, so
    a failure between write and commit creates no duplicates, even if the checkpoint is also lost.
    """
    table = KeyedTable(spark, output, DELIVERED_RATING, _MESSAGE_MERGE_RULE)
    table.ensure()

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        with cached(messages):
            table.upsert(parse_lines(messages), batch_id)
            next_offsets = (
                messages.groupBy(*TOPIC_PARTITION_KEY)
                .agg(F.max("msg_offset") + 1)
                .collect()
            )
        group.commit(
            {(topic, partition): offset for topic, partition, offset in next_offsets},
            batch_id,
        )

    run.consume(source.stream(spark, group.positions()), process_batch, table)
    return table


def drain_backlog(
    spark: SparkSession, source: Topic, output: str, checkpoint: str
) -> LakeTable:
    """Write all available messages, each tagged with its ``batch_no``, then stop.

    The batch size limit is configured on ``source``.
    """
    table = LakeTable(spark, output, NUMBERED_MESSAGE)
    table.ensure()

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        table.append(
            messages.withColumn("batch_no", lit(parse_batch_number(batch_id))), batch_id
        )

    StreamRun(checkpoint).consume(source.stream(spark), process_batch)
    return table
