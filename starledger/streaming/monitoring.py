"""Live metrics for the rating stream. None of these jobs drops late messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    size,
    when,
)

from starledger.functions.times import MINUTE, period_start
from starledger.operators.dimension import held_dimension
from starledger.operators.merge import MergeRule
from starledger.operators.parsing import (
    BAD_TIME,
    filter_well_formed_lines,
    arrival_order,
    filter_valid_lines,
    parse_lines,
)
from starledger.schemas import DOUBLE, EVENT_KEY, INSTANT, LONG, TEXT, build_schema
from starledger.sinks.lake import KeyedTable
from starledger.streaming.dedupe import dedupe_by_key
from starledger.streaming.runner import StreamRun

_COUNT_COLUMNS = (
    "message_count",
    "malformed_count",
    "bad_time_count",
    "duplicate_count",
    "unmatched_count",
)
MINUTE_METRICS = build_schema(
    batch_start=INSTANT, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)
PRODUCT_MINUTE = build_schema(
    minute=INSTANT, asin=TEXT, message_count=LONG, star_sum=DOUBLE
)
PRODUCT_TRAFFIC = build_schema(
    asin=TEXT,
    message_count=LONG,
    topic_count=LONG,
    last_msg_id=LONG,
    last_overall=DOUBLE,
)

_METRICS_MERGE_RULE = MergeRule(key=("batch_start",), summed=_COUNT_COLUMNS)
_ACTIVITY_MERGE_RULE = MergeRule(
    key=("minute", "asin"), summed=("message_count", "star_sum")
)
_TRAFFIC_MERGE_RULE = MergeRule(key=("asin",), last=tuple(PRODUCT_TRAFFIC.names[1:]))


def track_ingestion_metrics(
    messages: DataFrame, metadata: DataFrame, output_path: str, run: StreamRun
) -> KeyedTable:
    """Maintain a table of ingestion counts per arrival minute, incremented by each batch.

    A minute can span several batches, so every accepted line increments the duplicate count, and
    the first occurrence of each event in that minute, tracked in the state store, decrements it.
    """
    table = KeyedTable(
        messages.sparkSession, output_path, MINUTE_METRICS, _METRICS_MERGE_RULE
    )
    table.ensure()
    lines = parse_lines(messages).withColumn(
        "batch_start", period_start("arrived_at", MINUTE)
    )
    unique_events = dedupe_by_key(
        lines.filter(~col("malformed")), ["batch_start", *EVENT_KEY]
    )
    flags_df = lines.select("batch_start", "asin", "malformed", "reason").unionByName(
        unique_events.select("batch_start", "asin", lit(True).alias("new_event")),
        allowMissingColumns=True,
    )
    asins = metadata.select("asin", lit(True).alias("known")).distinct()
    with held_dimension(asins, "asin") as catalog:

        def upsert_metrics(batch_df: DataFrame, batch: str) -> None:
            table.upsert(_aggregate_minute_metrics(batch_df, catalog.rows), batch)

        run.consume_aggregate(flags_df, upsert_metrics, table.has_batch, table)
    return table


def _aggregate_minute_metrics(flags_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute a batch's per-minute counts, aggregating by product before the join to avoid skew."""
    accepted_count = count_if(~col("malformed"))
    product_counts = flags_df.groupBy("batch_start", "asin").agg(
        count("malformed").alias("message_count"),
        count_if("malformed").alias("malformed_count"),
        count_if(col("reason") == BAD_TIME).alias("bad_time_count"),
        (accepted_count - count("new_event")).alias("duplicate_count"),
        accepted_count.alias("accepted_count"),
    )
    return (
        product_counts.join(catalog, "asin", "left")
        .withColumn(
            "unmatched_count", when(col("known"), 0).otherwise(col("accepted_count"))
        )
        .groupBy("batch_start")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )


def track_product_traffic(
    streams: Sequence[DataFrame], output_path: str, run: StreamRun
) -> KeyedTable:
    """Union several message streams and maintain per-product traffic metrics across them."""
    messages = reduce(DataFrame.unionByName, streams)
    table = KeyedTable(
        messages.sparkSession, output_path, PRODUCT_TRAFFIC, _TRAFFIC_MERGE_RULE
    )
    table.ensure()
    traffic = (
        filter_well_formed_lines(messages)
        .groupBy("asin")
        .agg(
            count("*").alias("message_count"),
            size(collect_set("topic")).alias("topic_count"),
            F.max("msg_id").alias("last_msg_id"),
            max_by("overall", arrival_order()).alias("last_overall"),
        )
    )
    run.consume_aggregate(traffic, table.upsert, table.has_batch, table)
    return table


def record_activity(
    messages: DataFrame, output_path: str, run: StreamRun
) -> KeyedTable:
    """Maintain the count and rating sum of valid messages per product and arrival minute.

    Per-minute sums roll up to any window, so the stream needs neither state nor a watermark.
    """
    table = KeyedTable(
        messages.sparkSession, output_path, PRODUCT_MINUTE, _ACTIVITY_MERGE_RULE
    )
    table.ensure()

    def upsert_activity(ratings: DataFrame, batch: str) -> None:
        grouped = ratings.groupBy(
            period_start("arrived_at", MINUTE).alias("minute"), "asin"
        )
        aggs = [count("*").alias("message_count"), F.sum("overall").alias("star_sum")]
        table.upsert(grouped.agg(*aggs), batch)

    run.consume(
        filter_valid_lines(messages).select("arrived_at", "asin", "overall"),
        upsert_activity,
        table,
    )
    return table


def get_trending_products(
    activity: DataFrame, window_minutes: int = 5, min_messages: int = 10
) -> DataFrame:
    """Return products reaching ``min_messages`` in a sliding window over :func:`record_activity` output."""
    window = F.window("minute", f"{window_minutes} minutes", "1 minute")
    return (
        activity.groupBy(window, "asin")
        .agg(
            F.sum("message_count").alias("message_count"),
            (F.sum("star_sum") / F.sum("message_count")).alias("avg_rating"),
        )
        .filter(col("message_count") >= min_messages)
        .select(
            col("window.start").alias("window_start"),
            "asin",
            "message_count",
            "avg_rating",
        )
    )
