"""Rating message sources: Kafka topics, or Parquet directories that emulate them."""

from __future__ import annotations

import json
import math
import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starledger.folders import Location, ManagedFolder
from starledger.schemas import MESSAGE_SCHEMA
from starledger.session import estimated_bytes
from starledger.sources.kafka_admin import KafkaAdmin, PartitionOffsets

KAFKA_SCHEME = "kafka://"

_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
_MAX_SEGMENT_ROWS = 4_000_000
_MIN_SEGMENT_ROWS = 10_000
_MIN_SEGMENT_BYTES = 256 * 1024
_MAX_SEGMENTS = 100_000
_KAFKA_EARLIEST = -2

# By default, Spark's file source ignores files over a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "36500d"


class Topic(Protocol):
    """A log of keyless messages that can be appended to and consumed as a stream."""

    def stream(
        self, spark: SparkSession, start_offsets: PartitionOffsets | None = None
    ) -> DataFrame:
        """Return a stream of messages matching ``schemas.MESSAGE_SCHEMA``.

        Each partition starts at its entry in ``start_offsets``, defaulting to the earliest offset.
        """

    def publish(self, lines: DataFrame) -> None:
        """Append one message for every ``raw_line``."""


def _max_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that caps batches by file count if given, else by bytes per core."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _max_batch_bytes(spark))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first."""
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so match the file with a glob.
        parent, slash, filename = path.rpartition("/")
        path = f"{parent}{slash}{{{filename}}}"
    return build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def build_start_offset_filter(start_offsets: PartitionOffsets) -> Column:
    """Build a predicate that excludes messages before ``start_offsets``.

    The predicate can be pushed down to skip Parquet row groups. It does a binary search over
    partition ids, so each row is evaluated in logarithmic time.
    """
    partition = col("partition_id")

    def build_filter(offsets: Sequence[tuple[int, int]]) -> Column:
        if len(offsets) == 1:
            return (partition != offsets[0][0]) | (col("msg_offset") >= offsets[0][1])
        low = offsets[: len(offsets) // 2]
        high = offsets[len(offsets) // 2 :]
        return (partition < high[0][0]) & build_filter(low) | (
            partition >= high[0][0]
        ) & build_filter(high)

    by_topic: dict[str, list] = {}
    for (topic, partition_id), offset in sorted(start_offsets.items()):
        by_topic.setdefault(topic, []).append((partition_id, offset))
    predicates = [
        (col("topic") != topic) | build_filter(offsets)
        for topic, offsets in by_topic.items()
    ]
    return reduce(and_, predicates, lit(True))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, which are consumed in write order."""

    path: str
    files_per_batch: int | None = None

    def stream(
        self, spark: SparkSession, start_offsets: PartitionOffsets | None = None
    ) -> DataFrame:
        """Stream messages, oldest file first. The scan skips those before ``start_offsets``."""
        messages = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        return (
            messages.filter(build_start_offset_filter(start_offsets))
            if start_offsets
            else messages
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, lines: DataFrame) -> None:
        """Append ``lines`` with increasing, non-consecutive ids. Use one publisher at a time."""
        spark = lines.sparkSession
        topic_dir = Location(spark, self.path)
        existing_files = topic_dir.names()
        max_id = (
            self.read(spark).agg(F.max("msg_id")).first()[0] if existing_files else None
        )
        numbered = lines.withColumn(
            "msg_id", monotonically_increasing_id() + (max_id or 0) + 1
        )
        messages = numbered.select(
            "msg_id",
            lit(topic_dir.path.rpartition("/")[2]).alias("topic"),
            lit(0).cast("long").alias("partition_id"),
            col("msg_id").alias("msg_offset"),
            current_timestamp().alias("arrived_at"),
            "raw_line",
        )
        _publish_messages(messages, topic_dir, _MAX_SEGMENT_ROWS)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    For reads, ``name`` may be a comma-separated list of topics. ``options`` are passed through to
    the connector, e.g. ``kafka.group.id`` or ``startingOffsets``.
    """

    servers: str
    name: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the connector's read options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**options, **self.options}

    def admin(self, spark: SparkSession) -> KafkaAdmin:
        """Create an admin client from the connector's ``kafka.``-prefixed options."""
        kafka_options = {
            key: value
            for key, value in self.read_options().items()
            if key.startswith("kafka.")
        }
        return KafkaAdmin(
            spark,
            {key.removeprefix("kafka."): value for key, value in kafka_options.items()},
        )

    def stream(
        self, spark: SparkSession, start_offsets: PartitionOffsets | None = None
    ) -> DataFrame:
        """Stream from ``start_offsets`` (default: earliest). A checkpoint takes precedence."""
        options = self.read_options()
        if start_offsets:
            partitions = self.admin(spark).partitions(self.name.split(","))
            options["startingOffsets"] = starting_offsets(partitions, start_offsets)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(self, lines: DataFrame) -> None:
        """Send every ``raw_line`` as the value of a record without a key."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        lines.select(col("raw_line").alias("value")).write.save(
            format="kafka", **options
        )


def starting_offsets(
    partitions: Sequence[tuple[str, int]], start_offsets: PartitionOffsets
) -> str:
    """Build the ``startingOffsets`` JSON, which must list all subscribed ``partitions``."""
    offsets: dict[str, dict] = {}
    for topic, partition_id in partitions:
        offsets.setdefault(topic, {})[partition_id] = start_offsets.get(
            (topic, partition_id), _KAFKA_EARLIEST
        )
    return json.dumps(offsets)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Kafka has no sequence number across partitions, so ``msg_id`` is the record timestamp in
    milliseconds. Ties are broken by topic, partition and offset; see
    ``schemas.ARRIVAL_SCHEMA``.
    """
    return records.select(
        unix_millis("timestamp").alias("msg_id"),
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("raw_line"),
    )


def open_topic(
    address: str,
    batch_limit: int | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://host:port/name`` address, else a ``FolderTopic``.

    ``batch_limit`` counts messages for Kafka and files for a directory.
    """
    if not address:
        raise ValueError("a topic or folder is required")
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, batch_limit)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address!r}")
    return KafkaTopic(servers, name, batch_limit, kafka_options or {})


def replay(
    archive: DataFrame,
    path: str,
    messages_per_batch: int,
    order_by: Sequence[str] = ("msg_id",),
) -> FolderTopic:
    """Replay archived messages unchanged into a new topic, sorted by ``order_by``.

    Ranges of the archive are sorted and written in parallel with a row limit per file. The number
    of files per batch is capped so that no batch exceeds ``messages_per_batch``.
    """
    if messages_per_batch < 1:
        raise ValueError(
            f"a batch must hold at least one message, got {messages_per_batch}"
        )
    spark = archive.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files_per_batch = max(
        min(cores, messages_per_batch // _MIN_SEGMENT_ROWS),
        math.ceil(messages_per_batch / _MAX_SEGMENT_ROWS),
    )
    ordered = archive.select(*MESSAGE_SCHEMA.names).orderBy(*order_by)
    _publish_messages(
        ordered, Location(spark, path), messages_per_batch // files_per_batch
    )
    return FolderTopic(path, files_per_batch)


def replay_in_batches(
    archive: DataFrame,
    path: str,
    num_batches: int,
    order_by: Sequence[str] = ("msg_id",),
) -> FolderTopic:
    """Like :func:`replay`, but split the archive into ``num_batches`` roughly equal batches.

    More batches are used if they would otherwise be too large. Each range partition becomes one
    file, which avoids a count and a sort.
    """
    spark = archive.sparkSession
    size_bytes = estimated_bytes(archive)
    cores = spark.sparkContext.defaultParallelism
    files_per_batch = min(cores, 1 + size_bytes // (num_batches * _MIN_SEGMENT_BYTES))
    num_files = max(
        num_batches * files_per_batch,
        min(size_bytes // _BATCH_BYTES_PER_CORE, _MAX_SEGMENTS),
    )
    partitioned = archive.select(*MESSAGE_SCHEMA.names).repartitionByRange(
        num_files, *order_by
    )
    _publish_messages(partitioned, Location(spark, path))
    return FolderTopic(path, files_per_batch)


def ensure_min_batches(
    spark: SparkSession, archive_path: str, scratch_path: str, min_batches: int
) -> FolderTopic:
    """Open an archive as a topic with at least ``min_batches`` batches, in no guaranteed order.

    The archive's files are streamed in place. If there are too few, the data is first split into
    smaller files under ``scratch_path``.
    """
    messages = FolderTopic(archive_path).read(spark)
    if estimated_bytes(messages) >= min_batches * _max_batch_bytes(spark):
        return FolderTopic(archive_path)
    if (num_files := len(messages.inputFiles())) >= min_batches:
        return FolderTopic(archive_path, num_files // min_batches)
    rows_per_file = min(math.ceil(messages.count() / min_batches), _MAX_SEGMENT_ROWS)
    messages.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        scratch_path
    )
    return FolderTopic(
        scratch_path, max(1, len(Location(spark, scratch_path).names()) // min_batches)
    )


def _publish_messages(
    messages: DataFrame, topic_dir: Location, messages_per_file: int = 0
) -> None:
    """Append ``messages`` to ``topic_dir`` so that a stream reads them in their current order.

    Files are written in parallel to a staging directory hidden from consumers. The file source
    orders by modification time, so each file gets an increasing timestamp before it is moved into
    place. Without ``messages_per_file``, each partition becomes one file.
    """

    def file_sort_key(filename: str) -> tuple[int, ...]:
        return tuple(
            map(int, re.fullmatch(r"part-(\d+)-.*[-.]c(\d+)\..*", filename).groups())
        )

    staging_dir = ManagedFolder(topic_dir.spark, topic_dir.path, "_incoming")
    messages.write.option("maxRecordsPerFile", messages_per_file).parquet(
        staging_dir.path
    )
    mtime_ms = 0
    for filename in sorted(staging_dir.names(), key=file_sort_key):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        segment = staging_dir / filename
        segment.set_modified_millis(mtime_ms)
        segment.move_to(topic_dir / f"{mtime_ms}-{filename}")
    staging_dir.remove()
