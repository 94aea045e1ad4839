"""Repair quarantined rating lines and merge them into the review table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from starledger.functions.lines import repair_line
from starledger.functions.text import with_optimizer_barrier, review_id
from starledger.operators.merge import MergeRule, merge_by_key
from starledger.operators.parsing import arrival_order, parse_lines
from starledger.operators.products import enrich, latest_records
from starledger.operators.reviews import IDENTITY_FIELDS
from starledger.schemas import INSTANT, LONG, TEXT, build_schema
from starledger.scratch import materialize
from starledger.sinks.lake import KeyedTable, LakeTable
from starledger.sinks.reviews import ReviewTable

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = build_schema(id=TEXT, review_date_time=INSTANT, msg_id=LONG)

_RECEIPT_MERGE_RULE = MergeRule(key=("id",), last=("review_date_time", "msg_id"))
_LATEST_LINE_MERGE_RULE = MergeRule(
    key=("id",),
    last=(*IDENTITY_FIELDS, "review_date_time", "overall", "msg_id"),
    newest_by=("review_date_time",),
)


def _repair_and_parse(rejected_df: DataFrame) -> DataFrame:
    """Repair and parse each line, preserving its quarantine row in the ``original`` column."""
    with_original_df = rejected_df.withColumn("original", struct("*"))
    return parse_lines(
        with_original_df.withColumn(
            "raw_line", with_optimizer_barrier(repair_line(col("raw_line")))
        )
    )


def replay_quarantine(
    quarantine: LakeTable, table: ReviewTable, metadata: DataFrame, receipts_path: str
) -> KeyedTable:
    """Move the lines that parse after repair from ``quarantine`` into ``table``.

    A recovered rating only replaces an older review, so a replay is idempotent and never reverts
    newer data. Lines that still fail to parse keep their text and position. Returns the receipts
    table, which records the source message of each review written by a replay.
    """
    table.ensure(create=False)
    receipts = KeyedTable(
        table.spark, receipts_path, RECEIPT_SCHEMA, _RECEIPT_MERGE_RULE
    )
    receipts.ensure()

    def recover_lines(rejected_df: DataFrame) -> DataFrame:
        parsed_df = _repair_and_parse(rejected_df)
        ratings = parsed_df.filter(isnull("reason")).withColumns(
            {"id": review_id(), "at": arrival_order()}
        )
        latest = materialize(
            merge_by_key(ratings, _LATEST_LINE_MERGE_RULE, "at"), "recovered"
        )
        existing_df = table.read_keys(latest.rows).select(
            "id", col("review_date_time").alias("stored")
        )
        is_newer = isnull("stored") | (col("review_date_time") > col("stored"))
        upserts = materialize(
            latest.rows.join(existing_df, "id", "left").filter(is_newer), "winners"
        )
        if upserts.row_count:
            # Write receipts first: a retry can rewrite them, but skips reviews already written.
            batch_id = f"replay-{uuid.uuid4().hex}"
            receipts.upsert(upserts.rows, batch_id)
            table.append(enrich(upserts.rows, latest_records(metadata)), batch_id)
        log.info(
            "recovered %d reviews, of which %d are new",
            latest.row_count,
            upserts.row_count,
        )
        return parsed_df.filter(isnotnull("reason")).select("original.*")

    quarantine.rewrite(recover_lines)
    return receipts
