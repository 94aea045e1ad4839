"""Intermediate tables kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starledger.folders import ManagedFolder
from starledger.session import is_local_mode


def _new_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    folder = ManagedFolder(spark, root, f"starledger-{purpose}")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _new_folder(spark, purpose).path


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder like :func:`create_scratch_folder`, but remove it on context exit."""
    folder = _new_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    folder: ManagedFolder
    observation: Observation

    @cached_property
    def measures(self) -> dict[str, Any]:
        """The requested metrics and ``row_count``, keyed by name."""
        return self.observation.get

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.measures["row_count"]

    def discard(self) -> None:
        """Delete the backing files early; ``rows`` cannot be read afterwards."""
        self.folder.remove()


def materialize(rows: DataFrame, purpose: str, **metrics: Column) -> Materialized:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage like ``checkpoint()``, but the copy is columnar and has accurate size
    statistics for join planning. ``metrics`` are aggregates computed in the same pass.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, purpose)
    observation = Observation()
    aggregates = [column.alias(name) for name, column in metrics.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *aggregates
    )
    # Disabling dictionary encoding speeds up the write and keeps file size closer to in-memory size.
    observed_df.write.mode("append").option("parquet.enable.dictionary", False).parquet(
        folder.path
    )
    return Materialized(
        spark.read.schema(rows.schema).parquet(folder.path), folder, observation
    )


class BucketedScratchTable:
    """A scratch table bucketed by its ``lot`` column, which ranges from 0 to ``count - 1``.

    Buckets can be deleted individually, so a step that reads some buckets, writes its output and
    deletes them never stores two full copies. Files are uncompressed because the rows are expected
    to contain packed binary data.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, schema: StructType, count: int
    ):
        self._folder = _new_folder(spark, purpose)
        self._schema = schema
        self._lots = [
            ManagedFolder(spark, self._folder.path, "folder=lot") for _ in range(count)
        ]
        for bucket in self._lots:
            bucket.make_folder()

    def append(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append ``rows`` and return the ``metrics`` and ``row_count`` observed during the write."""
        observation = Observation()
        aggregates = [column.alias(name) for name, column in metrics.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("row_count"), *aggregates
        )
        partition_col = lit(
            [bucket.name.removeprefix("folder=") for bucket in self._lots]
        )[col("lot")]
        bucketed_df = observed_df.select(
            *self._schema.names, partition_col.alias("folder")
        )
        writer = bucketed_df.write.mode("append").option(
            "parquet.enable.dictionary", False
        )
        writer.partitionBy("folder").parquet(
            self._folder.path, compression="uncompressed"
        )
        return observation.get

    def read(self, bucket_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        buckets = (
            self._lots
            if bucket_ids is None
            else [self._lots[bucket_id] for bucket_id in bucket_ids]
        )
        return self._folder.spark.read.schema(self._schema).parquet(
            *[bucket.path for bucket in buckets]
        )

    def discard(self, bucket_ids: Iterable[int]) -> None:
        """Delete the files of the given buckets, which cannot be read afterwards."""
        for bucket_id in bucket_ids:
            self._lots[bucket_id].remove()
