"""Consumer group offset tracking, backed by Kafka or a commit log table.

Offsets are held in driver memory, one per topic partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import Protocol

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from starledger.analytics.offsets import get_committed_offsets
from starledger.schemas import TOPIC_PARTITION_KEY
from starledger.sinks.lake import LakeTable
from starledger.sources.kafka_admin import KafkaAdmin, PartitionOffsets


class ConsumerGroup(Protocol):
    """Interface for reading and committing a consumer group's offsets."""

    def positions(self) -> PartitionOffsets:
        """Return the next offset to read for each partition that has a commit."""

    def commit(self, offsets: PartitionOffsets, batch_id: str) -> None:
        """Commit ``offsets``, leaving other partitions unchanged."""


class LoggedGroup:
    """A consumer group backed by a commit log table matching ``schemas.OFFSET_COMMIT_SCHEMA``."""

    def __init__(self, commit_log: LakeTable, name: str):
        self.commit_log = commit_log
        self.name = name

    def positions(self) -> PartitionOffsets:
        """Return each partition's latest committed offset, even if an earlier one was higher."""
        committed = get_committed_offsets(
            self.commit_log.read().filter(col("consumer_group") == self.name)
        )
        return {
            (row.topic, row.partition_id): row.next_offset
            for row in committed.collect()
        }

    def commit(self, offsets: PartitionOffsets, batch_id: str) -> None:
        """Append one commit per partition in ``offsets``. Idempotent for a given ``batch_id``."""
        if not offsets:
            return
        rows = [
            (next(self._ids), *partition, offset)
            for partition, offset in offsets.items()
        ]
        arrow_table = pa.table(
            list(map(list, zip(*rows))),
            ["commit_id", *TOPIC_PARTITION_KEY, "next_offset"],
        )
        commits = self.commit_log.spark.createDataFrame(arrow_table).withColumns(
            {"consumer_group": lit(self.name), "committed_at": current_timestamp()}
        )
        self.commit_log.append(commits, batch_id)

    @cached_property
    def _ids(self) -> Iterator[int]:
        """Iterator of new commit ids. The log has a single writer, so it is read only once."""
        (max_id,) = self.commit_log.read().agg(F.max("commit_id")).first()
        return count((max_id or 0) + 1)


@dataclass(frozen=True)
class KafkaGroup:
    """A consumer group that stores its offsets in Kafka, where lag monitors can see them."""

    admin: KafkaAdmin
    name: str

    def positions(self) -> PartitionOffsets:
        """Fetch the group's committed offsets from the brokers."""
        return self.admin.committed(self.name)

    def commit(self, offsets: PartitionOffsets, batch_id: str) -> None:
        """Commit ``offsets`` to the brokers."""
        if offsets:
            self.admin.commit(self.name, offsets)
