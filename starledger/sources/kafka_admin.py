"""Kafka admin operations missing from Spark's connector: partition listing and group offsets.

Uses the Kafka client bundled with the connector, called through the Spark session's JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Maps (topic, partition) to the offset of the next message to read.
PartitionOffsets = Mapping[tuple[str, int], int]


@dataclass(frozen=True)
class KafkaAdmin:
    """Kafka admin client. ``settings`` are client properties such as ``bootstrap.servers``."""

    spark: SparkSession
    settings: Mapping[str, str] = field(repr=False)

    def partitions(self, topics: Sequence[str]) -> list[tuple[str, int]]:
        """Return all (topic, partition) pairs for ``topics``."""
        with self._client() as client:
            descriptions = client.describeTopics(list(topics)).allTopicNames().get()
            return [
                (topic, info.partition())
                for topic in topics
                for info in descriptions[topic].partitions()
            ]

    def committed(self, group_id: str) -> PartitionOffsets:
        """Return the consumer group's committed offsets."""
        with self._client() as client:
            offsets = (
                client.listConsumerGroupOffsets(group_id)
                .partitionsToOffsetAndMetadata()
                .get()
            )
            committed = [
                (tp, entry) for tp, entry in offsets.items() if entry is not None
            ]
            return {
                (tp.topic(), tp.partition()): entry.offset() for tp, entry in committed
            }

    def commit(self, group_id: str, offsets: PartitionOffsets) -> None:
        """Commit ``offsets``. Kafka rejects this while another consumer is active in the group."""
        kafka = self.spark._jvm.org.apache.kafka
        java_offsets = self.spark._jvm.java.util.HashMap()
        for (topic, partition_id), offset in offsets.items():
            entry = kafka.clients.consumer.OffsetAndMetadata(offset)
            java_offsets.put(kafka.common.TopicPartition(topic, partition_id), entry)
        with self._client() as client:
            client.alterConsumerGroupOffsets(group_id, java_offsets).all().get()

    def _client(self) -> closing:
        return closing(
            self.spark._jvm.org.apache.kafka.clients.admin.Admin.create(
                dict(self.settings)
            )
        )
