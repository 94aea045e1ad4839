"""Tests that streaming jobs produce the same results after a crash at a commit boundary.

All messages, including malformed ones, are synthetic.
"""

import datetime as dt
import json
import math
import os
import threading
import time

import pytest

from starledger.analytics.offsets import get_committed_offsets
from starledger.plans.statements import get_sql_statement
from starledger.plans.streams import stream_rate_limited_catchup
from starledger.schemas import OFFSET_COMMIT_SCHEMA, PRODUCT_UPDATE_SCHEMA
from starledger.sinks.lake import LakeTable, open_table
from starledger.sources.tables import read_table, table_path
from starledger.sources.topics import FolderTopic, replay, stream_parquet
from starledger.streaming import catalog, consumers, dedupe, monitoring
from starledger.streaming.averages import maintain_monthly_averages
from starledger.streaming.folder_import import import_new_files
from starledger.streaming.groups import LoggedGroup
from starledger.streaming.runner import StreamRun
from tests import builders
from tests.builders import (
    START_TIME,
    make_batched_topic,
    make_df,
    make_messages,
    stopped_at_commit,
    utc_from_epoch,
)
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def disordered(spark, odd_dir):
    """Stream the edge-case messages out of order, in three batches that each span the full time range."""
    return FolderTopic(
        table_path(odd_dir, "rating_messages"), files_per_batch=1
    ).stream(spark)


def crash_and_restart(job, table_name="output", published=True):
    """Inject a failure at the second write to ``table_name``, then rerun ``job`` to completion."""
    with stopped_at_commit(table_name, 2, published):
        job()
    return job()


@pytest.mark.parametrize("published", [False, True])
def test_deduplication_state_survives_restart(spark, tmp_path, output, run, published):
    lines = ["a,P,1,1", "a,P,2,1", "b,P,3,x", "a,P,4,1", "b,P,5,x", "a,P,5,01"]
    stream = replay(make_messages(spark, lines), f"{tmp_path}/topic", 2).stream(spark)
    table = crash_and_restart(
        lambda: dedupe.dedupe_events(stream, output, run), published=published
    )
    assert_rows(
        table.read().select("msg_id", "overall"), [(0, 1.0), (2, 3.0), (5, 5.0)]
    )


@pytest.mark.parametrize("dies_at", ["output", "memory"])
def test_resends_are_suppressed_until_state_expires(
    spark, tmp_path, output, run, dies_at
):
    lines = ["a,P,1,1", "b,P,1,1", "a,P,2,1", "b,P,2,1", "a,P,3,1", "a,P,4,1"]
    messages = make_messages(spark, lines, seconds=[0, 0, 300, 300.001, 600, 900.5])
    stream = replay(messages, f"{tmp_path}/topic", 2).stream(spark)
    state_path = f"{tmp_path}/memory"
    table = crash_and_restart(
        lambda: dedupe.suppress_resends(stream, output, state_path, run), dies_at
    )
    assert_rows(table.read().select("msg_id"), [[0], [1], [3], [5]])
    assert_rows(open_table(spark, state_path).read().select("reviewer_id"), ["a"])


@pytest.mark.parametrize("dies_at", ["totals", "ratings"])
def test_streaming_averages_do_not_double_count_after_restart(
    spark, tmp_path, output, run, dies_at
):
    lines = ["a,P,1,2700000", "b,P,4.3,1", "a,P,2,1", "b,P,9,1", "c,Q,5,1", "c,Q,3,1"]
    stream = replay(make_messages(spark, lines), f"{tmp_path}/topic", 2).stream(spark)
    averages = crash_and_restart(
        lambda: maintain_monthly_averages(stream, output, run), dies_at
    )
    january = dt.date(1970, 1, 1)
    assert_rows(averages.read(), [("P", january, 2, 3.15), ("Q", january, 1, 3.0)])


@pytest.mark.parametrize("next_checkpoint", ["checkpoint", "lost-and-new"])
def test_recovers_from_crash_between_write_and_offset_commit(
    spark, tmp_path, output, run, next_checkpoint
):
    topic = replay(make_messages(spark, ["a,P,1,1"] * 6), f"{tmp_path}/topic", 2)
    commit_log = LakeTable(spark, f"{tmp_path}/offsets", OFFSET_COMMIT_SCHEMA)
    commits = [
        (1, "g", "ratings", 0, 4),
        (2, "g", "ratings", 0, 1),
        (3, "G", "ratings", 0, 5),
    ]
    commit_log.replace(
        make_df(
            spark, OFFSET_COMMIT_SCHEMA, [(*commit, START_TIME) for commit in commits]
        )
    )
    with stopped_at_commit("offsets", 2, published=False):
        consumers.resume_group(spark, topic, LoggedGroup(commit_log, "g"), output, run)
    offsets = get_committed_offsets(commit_log.read()).select(
        "consumer_group", "next_offset"
    )
    assert_rows(offsets, [("g", 2), ("G", 5)])

    restart = StreamRun(f"{tmp_path}/{next_checkpoint}")
    delivered = consumers.resume_group(
        spark, topic, LoggedGroup(commit_log, "g"), output, restart
    )
    assert_rows(delivered.read().select("msg_offset"), [[1], [2], [3], [4], [5]])
    offsets = get_committed_offsets(commit_log.read()).select(
        "consumer_group", "next_offset"
    )
    assert_rows(offsets, [("g", 6), ("G", 5)])


def test_catchup_is_complete_rate_limited_and_ordered(spark, odd_dir):
    delivered = stream_rate_limited_catchup(spark, odd_dir)
    expected_sql = (
        "SELECT topic, partition_id, msg_offset, raw_line FROM rating_messages"
    )
    assert_matches_sql(delivered.drop("batch_no"), expected_sql, odd_dir)
    rows = delivered.toPandas().sort_values("msg_offset")
    assert rows.batch_no.notna().all()
    assert rows.batch_no.value_counts().max() <= math.ceil(len(rows) / 4)
    assert rows.groupby(
        ["topic", "partition_id"]
    ).batch_no.is_monotonic_increasing.all()


def test_metrics_are_independent_of_batching(spark, odd_dir, disordered, output, run):
    metadata = read_table(spark, odd_dir, "product_meta")
    table = crash_and_restart(
        lambda: monitoring.track_ingestion_metrics(disordered, metadata, output, run)
    )
    assert_matches_sql(table.read(), get_sql_statement("stream_batch_metrics"), odd_dir)


def test_topic_union_is_independent_of_batching(odd_dir, disordered, output, run):
    subscriptions = [disordered.where(f"topic = '{name}'") for name in "xy"]
    table = crash_and_restart(
        lambda: monitoring.track_product_traffic(subscriptions, output, run)
    )
    assert_matches_sql(table.read(), get_sql_statement("stream_union_topics"), odd_dir)


def test_trending_products_include_late_messages(odd_dir, disordered, output, run):
    table = crash_and_restart(
        lambda: monitoring.record_activity(disordered, output, run)
    )
    trending = monitoring.get_trending_products(table.read())
    assert_matches_sql(trending, get_sql_statement("stream_trending_products"), odd_dir)


def test_enrichment_is_independent_of_batching(spark, odd_dir, disordered, output, run):
    updates = stream_parquet(
        spark, table_path(odd_dir, "metadata_updates"), PRODUCT_UPDATE_SCHEMA, 1
    )
    inputs = [disordered, updates, read_table(spark, odd_dir, "product_meta")]
    table = crash_and_restart(
        lambda: catalog.enrich_as_of_arrival(*inputs, output, run)
    )
    enriched = table.read().select(
        "msg_id", "asin", "overall", "title", "price", "update_no"
    )
    assert_matches_sql(
        enriched, get_sql_statement("stream_enrich_changing_metadata"), odd_dir
    )


def test_running_enrichment_applies_updates_and_corrects_existing_rows(
    spark, tmp_path, output
):
    def append_batch(folder, df):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{folder}")

    def wait_for_titles(*titles):
        deadline = time.monotonic() + 90
        while not os.path.exists(f"{output}/commits") or list(titles) != [
            row.title
            for row in open_table(spark, output).read().orderBy("msg_id").collect()
        ]:
            assert time.monotonic() < deadline
            time.sleep(0.3)

    messages = make_messages(spark, ["a,P,1,1"] * 3, seconds=[0, 60, 120])
    update = (
        1,
        START_TIME + dt.timedelta(seconds=30),
        json.dumps({"asin": "P", "title": "New"}),
    )
    append_batch("updates", make_df(spark, PRODUCT_UPDATE_SCHEMA, []))
    append_batch("topic", messages.where("msg_id < 2"))
    streams = [
        FolderTopic(f"{tmp_path}/topic").stream(spark),
        stream_parquet(spark, f"{tmp_path}/updates", PRODUCT_UPDATE_SCHEMA),
    ]
    other_args = [
        builders.make_catalog(spark, ("P", "Old")),
        output,
        StreamRun(f"{tmp_path}/checkpoint", 1),
    ]
    job_thread = threading.Thread(
        target=catalog.enrich_as_of_arrival, args=streams + other_args
    )
    job_thread.start()
    try:
        wait_for_titles("Old", "Old")
        append_batch("updates", make_df(spark, PRODUCT_UPDATE_SCHEMA, [update]))
        wait_for_titles("Old", "New")
        append_batch("topic", messages.where("msg_id = 2"))
        wait_for_titles("Old", "New", "New")
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join(60)


def test_streaming_averages_respect_message_order_across_batches(
    spark, tmp_path, output, run
):
    messages = make_messages(spark, ["a,P,1,2700000", "b,P,4,1", "a,P,2,1", "b,P,5,1"])
    topic = make_batched_topic(messages, f"{tmp_path}/topic", [1, 2], [0], [3])
    averages = crash_and_restart(
        lambda: maintain_monthly_averages(topic.stream(spark), output, run), "totals"
    )
    assert_rows(averages.read(), [("P", dt.date(1970, 1, 1), 2, 3.5)])


def test_late_product_updates_do_not_overwrite_newer_ones(
    spark, odd_dir, tmp_path, output, run
):
    table = catalog.init_product_table(
        read_table(spark, odd_dir, "product_meta"), output
    )
    updates = stream_parquet(
        spark, table_path(odd_dir, "metadata_updates"), PRODUCT_UPDATE_SCHEMA, 1
    )
    crash_and_restart(
        lambda: catalog.upsert_product_updates(
            updates, table, f"{tmp_path}/rejected", run
        )
    )
    products = table.read().drop("update_no")
    assert_matches_sql(products, get_sql_statement("stream_metadata_updates"), odd_dir)
    reasons = (
        open_table(spark, f"{tmp_path}/rejected").read().select("reason").distinct()
    )
    assert_rows(reasons, [["no_asin"], ["not_an_object"]])


def test_product_table_is_initialized_once_even_after_crash(spark, output):
    def init_table(title):
        return catalog.init_product_table(
            builders.make_catalog(spark, ("P", title)), output
        )

    with stopped_at_commit("output", 1, published=False):
        init_table("Lost")
    init_table("First")
    assert_rows(init_table("Second").read().select("asin", "title"), [("P", "First")])


def test_each_run_imports_only_new_files(spark, tmp_path, output, run):
    def run_import():
        return import_new_files(
            spark, str(input_dir), output, f"{tmp_path}/rejected", run
        ).read()

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert_rows(run_import(), [])
    (input_dir / "monday.csv").write_text("a,P,5,1\nbroken\n")
    for _ in range(2):
        assert_rows(run_import(), [("a", "P", 5.0, utc_from_epoch(1))])
    (input_dir / "restored.csv").write_text("a,P,5,1\na,P,5,soon\n")
    os.utime(input_dir / "restored.csv", (10**9, 10**9))
    assert_rows(run_import(), [("a", "P", 5.0, utc_from_epoch(1))] * 2)
    rejected = open_table(spark, f"{tmp_path}/rejected").read().drop("file_path")
    assert_rows(rejected, [("broken", "no_comma"), ("a,P,5,soon", "bad_time")])


def test_distinct_messages_with_same_offset_are_both_delivered(
    spark, tmp_path, output, run
):
    # A topic that is deleted and recreated reuses its offsets.
    messages = make_messages(spark, ["a,P,1,1", "b,P,2,1"]).replace(1, 0, "msg_offset")
    commit_log = LakeTable(spark, f"{tmp_path}/offsets", OFFSET_COMMIT_SCHEMA)
    commit_log.ensure()
    topic = replay(messages, f"{tmp_path}/topic", 1)
    delivered = consumers.resume_group(
        spark, topic, LoggedGroup(commit_log, "g"), output, run
    )
    assert_rows(delivered.read().select("reviewer_id"), ["a", "b"])
