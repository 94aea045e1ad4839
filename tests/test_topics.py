"""Tests for folder-backed topics and the parts of the Kafka and search adapters that need no server.

All lines and addresses are synthetic.
"""

import json
import re

import pytest

from starledger.jobs.imports import publish_file
from starledger.operators.parsing import arrival_order
from starledger.schemas import MESSAGE_SCHEMA, REVIEW_SCHEMA
from starledger.sinks.search import SearchIndex, index_mapping
from starledger.sources.topics import (
    FolderTopic,
    from_kafka_records,
    build_start_offset_filter,
    ensure_min_batches,
    open_topic,
    replay,
    replay_in_batches,
    starting_offsets,
)
from starledger.streaming.consumers import drain_backlog
from tests.builders import make_df, make_messages, utc_from_epoch
from tests.compare import assert_rows, collect_rows


def test_every_line_is_published_unchanged_and_in_order(spark, tmp_path):
    lines = ["a,b,5,1", "", " padded ", "a,b,5,1", '夜,"x', "header"]
    (tmp_path / "ratings.csv").write_text("\n".join(lines), encoding="utf-8")
    for _ in range(2):
        publish_file(spark, f"{tmp_path}/ratings.csv", f"{tmp_path}/topic")
    published = collect_rows(
        FolderTopic(f"{tmp_path}/topic").read(spark).select("msg_id", "raw_line")
    )
    assert [line for _, line in sorted(dict(published).items())] == lines * 2


def test_publish_requires_destination(spark, tmp_path):
    with pytest.raises(ValueError, match="required"):
        publish_file(spark, str(tmp_path), "")


def get_batch_numbers_by_offset(spark, topic, tmp_path) -> list[int]:
    delivered = drain_backlog(spark, topic, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    return [
        message.batch_no for message in delivered.read().orderBy("msg_offset").collect()
    ]


def test_replay_preserves_order_and_respects_batch_size_limit(spark, tmp_path):
    topic = replay(
        make_messages(spark, [None, *"abcdefghij"]).repartition(5),
        f"{tmp_path}/topic",
        4,
    )
    batch_numbers = get_batch_numbers_by_offset(spark, topic, tmp_path)
    assert len(batch_numbers) == 11 and batch_numbers == sorted(batch_numbers)
    assert max(map(batch_numbers.count, batch_numbers)) <= 4


def test_replay_preserves_order_with_fixed_batch_count(spark, tmp_path):
    topic = replay_in_batches(
        make_messages(spark, "abc" * 10).repartition(5), f"{tmp_path}/topic", 3
    )
    batch_numbers = get_batch_numbers_by_offset(spark, topic, tmp_path)
    assert (
        len(batch_numbers) == 30
        and batch_numbers == sorted(batch_numbers)
        and set(batch_numbers) == {0, 1, 2}
    )


def test_kafka_address_is_parsed_into_read_options():
    address = "kafka://a.example:9092,b.example:9092/ratings"
    topic = open_topic(address, 500, {"kafka.group.id": "g"})
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "ratings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "g",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://a.example:9092")


def test_kafka_records_convert_to_messages_in_arrival_order(spark):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    records = [
        (b"c", "t", 1, 0, utc_from_epoch(2)),
        (None, "t", 0, 8, utc_from_epoch(1)),
        (b"a", "t", 0, 7, utc_from_epoch(1)),
    ]
    converted = from_kafka_records(make_df(spark, schema, records))
    assert converted.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_rows(converted.orderBy(arrival_order()).select("raw_line")) == [
        ("a",),
        (None,),
        ("c",),
    ]
    assert_rows(
        converted.select("partition_id", "msg_offset"), [(1, 0), (0, 8), (0, 7)]
    )


def test_kafka_ordering_handles_equal_timestamps_and_large_offsets(spark):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    partition_offsets = [(0, 2**20 - 1), (0, 2**20), (0, 2**40), (1, 2**20)]
    converted = from_kafka_records(
        make_df(
            spark,
            schema,
            [
                (b"", "t", *position, utc_from_epoch(1))
                for position in partition_offsets[::-1]
            ],
        )
    )
    ordered = converted.select(arrival_order().alias("at")).distinct().orderBy("at")
    assert (
        collect_rows(ordered.select("at.partition_id", "at.msg_offset"))
        == partition_offsets
    )


def test_kafka_partitions_start_at_given_offset_or_earliest():
    start_offsets = {("a", 1): 2**40, ("unsubscribed", 0): 5}
    offsets = json.loads(
        starting_offsets([("a", 0), ("a", 1), ("b", 0)], start_offsets)
    )
    assert offsets == {"a": {"0": -2, "1": 2**40}, "b": {"0": -2}}


def test_start_offset_filter_is_pushed_down_to_folder_scan(spark, tmp_path, capsys):
    rows = [
        (0, topic, partition, offset)
        for topic in "abc"
        for partition in range(6)
        for offset in range(6)
    ]
    make_df(spark, MESSAGE_SCHEMA, rows).write.parquet(f"{tmp_path}/topic")
    start_offsets = {("a", 1): 5, ("a", 2): 1, ("a", 4): 99, ("b", 0): 3}
    pending = (
        FolderTopic(f"{tmp_path}/topic")
        .read(spark)
        .filter(build_start_offset_filter(start_offsets))
    )
    pending.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,5\)", capsys.readouterr().out
    )
    expected = [row for row in rows if row[3] >= start_offsets.get(row[1:3], 0)]
    assert_rows(pending.drop("arrived_at", "raw_line"), expected)


@pytest.mark.parametrize("files", [1, 6])
def test_archive_is_copied_only_if_it_has_too_few_files(spark, tmp_path, files):
    make_messages(spark, "abc" * 10).repartition(files).write.parquet(
        f"{tmp_path}/archive"
    )
    topic = ensure_min_batches(spark, f"{tmp_path}/archive", f"{tmp_path}/spare", 3)
    batch_numbers = get_batch_numbers_by_offset(spark, topic, tmp_path)
    assert len(batch_numbers) == 30 and set(batch_numbers) == {0, 1, 2}
    assert (tmp_path / "spare").exists() == (files == 1)


def test_search_index_disables_dynamic_mapping_and_auto_create(spark):
    options = SearchIndex(spark, "reviews", {"es.index.auto.create": "true"}).options
    assert (options["es.write.operation"], options["es.index.auto.create"]) == (
        "upsert",
        "false",
    )
    mapping = index_mapping()["mappings"]
    assert (
        mapping["dynamic"] is False
        and list(mapping["properties"]) == REVIEW_SCHEMA.names
    )
    assert mapping["properties"]["title"]["fields"]["raw"]["ignore_above"] == 256
    assert len(mapping["properties"]["review_date_time"]["format"].split("||")) == 7
