"""Tests for the ingestion job: sink routing, quarantine, logging, trigger intervals and restarts."""

import logging
import threading
import time
from dataclasses import replace

import pytest

from starledger.operators.dimension import ReloadPolicy
from starledger.schemas import OFFSET_COMMIT_SCHEMA, REVIEW_SCHEMA, ColumnMapping
from starledger.sinks.lake import LakeTable, MissingTableError, open_table
from starledger.sinks.reviews import ReviewIndex, ReviewTable
from starledger.sources.topics import FolderTopic, replay
from starledger.streaming.groups import LoggedGroup
from starledger.streaming.ingest import IngestSettings, ingest_ratings
from tests.builders import (
    make_catalog,
    make_df,
    make_messages,
    stopped_at_commit,
    texts,
    utc_from_epoch,
)
from tests.compare import assert_rows

# Synthetic data. Two (reviewer, product) pairs collide on id "abc"; only the first has metadata.
LINES = ["ab,c,5,200", "R,c,1,soon", "ab,c,5,200", "broken", "a,bc,2,100", "S,c,NaN,7"]
PRODUCT = (9.5, "About", "url", "Title")
NO_PRODUCT = (None, None, None, None)
PLACEHOLDER_ROW = ("NANA", "NA", "NA", utc_from_epoch(0), 0.0, *NO_PRODUCT)
NAN_ROW = ("Sc", "c", "S", utc_from_epoch(7), float("nan"), *PRODUCT)
EXPECTED_TABLE_ROW = ("abc", "c", "ab", utc_from_epoch(100), 2.0, *NO_PRODUCT)
EXPECTED_INDEX_ROW = ("abc", "bc", "a", utc_from_epoch(100), 2.0, *PRODUCT)


@pytest.fixture
def metadata(spark):
    return make_catalog(
        spark, ("c", "Outdated"), ("c", "Title", "About", "url", 9.5), (None, "Keyless")
    )


def make_settings(spark, tmp_path, messages_per_batch=3) -> IngestSettings:
    return IngestSettings(
        source=replay(
            make_messages(spark, LINES), f"{tmp_path}/topic", messages_per_batch
        ),
        target=f"{tmp_path}/reviews",
        checkpoint=f"{tmp_path}/checkpoint",
        quarantine=f"{tmp_path}/rejected",
        interval_seconds=None,
    )


def set_aside(spark, settings):
    return open_table(spark, settings.quarantine).read().select("msg_offset", "reason")


@pytest.mark.parametrize("messages_per_batch", [1, 6])
def test_table_does_not_depend_on_batch_boundaries(
    spark, tmp_path, metadata, messages_per_batch
):
    settings = make_settings(spark, tmp_path, messages_per_batch)
    assert_rows(
        ingest_ratings(metadata, settings).read(),
        [EXPECTED_TABLE_ROW, PLACEHOLDER_ROW, NAN_ROW],
    )
    assert_rows(set_aside(spark, settings), [(1, "bad_time")])


@pytest.mark.parametrize(("flag", "batch_size"), [("Y", 3), ("y", 6)])
def test_index_must_exist_and_nulls_do_not_overwrite_values(
    spark, tmp_path, metadata, flag, batch_size
):
    settings = replace(make_settings(spark, tmp_path, batch_size), push_to_index=flag)
    with pytest.raises(MissingTableError):
        ingest_ratings(metadata, settings)
    ReviewIndex(spark, settings.target).ensure()
    with_request_counts = [
        (*EXPECTED_INDEX_ROW, 3),
        (*PLACEHOLDER_ROW, 1),
        (*NAN_ROW, 1),
    ]
    assert_rows(ingest_ratings(metadata, settings).read(), with_request_counts)


def test_missing_table_raises_when_create_tables_is_disabled(spark, tmp_path, metadata):
    with pytest.raises(MissingTableError):
        ingest_ratings(
            metadata, replace(make_settings(spark, tmp_path), create_tables=False)
        )


def test_empty_catalog_logs_warning(spark, tmp_path, caplog):
    caplog.set_level(logging.WARNING, "starledger")
    ingest_ratings(
        make_catalog(spark), make_settings(spark, tmp_path, messages_per_batch=6)
    )
    assert "metadata of 0 products" in caplog.text


def test_rejects_target_incompatible_with_sink(spark, tmp_path, metadata):
    with pytest.raises(ValueError, match="does not suit"):
        ingest_ratings(
            metadata, replace(make_settings(spark, tmp_path), target="es:reviews")
        )


@pytest.mark.parametrize("published", [False, True])
def test_restart_resumes_from_failed_batch(
    spark, tmp_path, metadata, caplog, published
):
    settings = make_settings(spark, tmp_path)
    caplog.set_level(logging.INFO, "starledger")
    with stopped_at_commit("reviews", 2, published):
        ingest_ratings(metadata, settings)
    assert (
        "'from_offset': 0, 'until_offset': 3" in caplog.text and "failed" in caplog.text
    )
    caplog.clear()
    assert_rows(
        ingest_ratings(metadata, settings).read(),
        [EXPECTED_TABLE_ROW, PLACEHOLDER_ROW, NAN_ROW],
    )
    assert "'from_offset': 3" in caplog.text and "'from_offset': 0" not in caplog.text
    assert_rows(set_aside(spark, settings), [(1, "bad_time")])


def test_running_job_consumes_new_messages(spark, tmp_path, metadata):
    assert IngestSettings.interval_seconds == 60
    topic = FolderTopic(f"{tmp_path}/live")
    settings = replace(make_settings(spark, tmp_path), source=topic, interval_seconds=1)
    table = ReviewTable(spark, settings.target)
    table.ensure()
    topic.publish(texts(spark, "raw_line", []))
    job = threading.Thread(target=ingest_ratings, args=(metadata, settings))
    job.start()
    try:
        for expected_count, line in enumerate(["R1,c,5,1", "R2,c,4,2"], start=1):
            topic.publish(texts(spark, "raw_line", [line]))
            deadline = time.monotonic() + 60
            while table.read().count() < expected_count:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join(60)
    assert_rows(
        table.read().select("id", "title"), [("R1c", "Title"), ("R2c", "Title")]
    )


def test_each_batch_is_upserted_via_staging_table(spark, tmp_path, metadata, caplog):
    caplog.set_level(logging.INFO, "starledger")
    settings = make_settings(spark, tmp_path)
    table = ReviewTable(spark, settings.target)
    table.replace(
        make_df(
            spark,
            REVIEW_SCHEMA,
            [
                ("abc", "abc", "", utc_from_epoch(9), 3.0),
                ("Sc", "c", "S", utc_from_epoch(9), 3.0),
            ],
        )
    )
    ingest_ratings(metadata, settings)
    assert (
        "1 updated and 0 inserted" in caplog.text
        and "2 updated and 1 inserted" in caplog.text
    )
    staging_df = spark.read.parquet(*table.stage.folders())
    assert staging_df.schema == REVIEW_SCHEMA
    for df in (staging_df, table.read()):
        assert_rows(
            df, [("abc", "abc", "", *EXPECTED_TABLE_ROW[3:]), PLACEHOLDER_ROW, NAN_ROW]
        )


def test_resumes_existing_deployment_from_committed_offsets_with_column_mapping(
    spark, tmp_path, metadata
):
    column_mapping = ColumnMapping({"reviewer_id": "who", "review_date_time": "rated"})
    commit_log = LakeTable(spark, f"{tmp_path}/offsets", OFFSET_COMMIT_SCHEMA)
    commit_log.replace(
        make_df(
            spark,
            OFFSET_COMMIT_SCHEMA,
            [(7, "g", "ratings", 0, 3), (8, "g", "other", 0, 9)],
        )
    )
    group = LoggedGroup(commit_log, "g")
    settings = replace(
        make_settings(spark, tmp_path, 2), group=group, create_tables=False
    )
    table = ReviewTable(spark, settings.target, column_mapping)
    table.ensure()
    with pytest.raises(ValueError, match="lacks reviewer_id"):
        ingest_ratings(metadata, settings)

    settings = replace(settings, column_names=column_mapping)
    with stopped_at_commit("offsets", 2, published=False):
        ingest_ratings(metadata, settings)
    assert group.positions() == {("ratings", 0): 4, ("other", 0): 9}
    folders_per_run = []
    for new_checkpoint in ("once", "twice"):
        restart_settings = replace(settings, checkpoint=f"{tmp_path}/{new_checkpoint}")
        reviews_df = ingest_ratings(metadata, restart_settings).read()
        assert (
            reviews_df.schema.simpleString()
            == column_mapping.schema(REVIEW_SCHEMA).simpleString()
        )
        assert_rows(
            reviews_df,
            [("abc", "bc", "a", *EXPECTED_TABLE_ROW[3:]), PLACEHOLDER_ROW, NAN_ROW],
        )
        folders_per_run.append(table.folders() + commit_log.folders())
    assert folders_per_run[0] == folders_per_run[1] and group.positions() == {
        ("ratings", 0): 6,
        ("other", 0): 9,
    }


def test_reloaded_metadata_applies_to_next_batch(spark, tmp_path):
    source = replay(make_messages(spark, ["a,P,1,1", "b,P,1,1"]), f"{tmp_path}/two", 1)
    settings = replace(make_settings(spark, tmp_path), source=source)

    def load_metadata():
        return make_catalog(
            spark,
            ("P", "New" if open_table(spark, settings.target).folders() else "Old"),
        )

    reviews_df = ingest_ratings(
        make_catalog(spark), settings, ReloadPolicy(load_metadata, every_seconds=0)
    ).read()
    assert_rows(reviews_df.select("id", "title"), [("aP", "Old"), ("bP", "New")])
