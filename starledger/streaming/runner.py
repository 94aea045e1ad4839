"""Run a stream through a batch handler, checkpointing progress only after the handler returns."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starledger.session import default_settings
from starledger.sinks.commits import STREAM_SEPARATOR
from starledger.sinks.lake import ConflictError, KeyedTable

log = logging.getLogger(__name__)

BatchFunction = Callable[[DataFrame, str], None]

# Keyed state grows with the data, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming job.

    With ``interval_seconds``, the job processes a batch at that interval until it is stopped.
    Otherwise it processes the available data and exits, which suits scheduled runs.
    """

    checkpoint: str
    interval_seconds: int | None = None

    def consume(
        self, stream: DataFrame, handler: BatchFunction, *to_compact: KeyedTable
    ) -> None:
        """Call ``handler`` with each micro-batch of ``stream`` and the batch's name.

        Batch names are stable across retries and unique across checkpoints, so tables use them to
        make writes idempotent. The tables in ``to_compact`` are compacted in the background when
        due, so compaction never blocks a batch.
        """
        self._run(stream, handler, "append", to_compact)

    def consume_aggregate(
        self,
        stream: DataFrame,
        handler: BatchFunction,
        is_committed: Callable[[str], bool],
        *to_compact: KeyedTable,
    ) -> None:
        """Like :meth:`consume`, but for a streaming aggregation in update output mode.

        State only advances when a batch is computed, so a retried batch for which ``is_committed``
        is true is still recomputed, and its output is discarded.
        """

        def handle_or_discard(batch_df: DataFrame, batch: str) -> None:
            if is_committed(batch):
                batch_df.write.save(format="noop", mode="append")
            else:
                handler(batch_df, batch)

        with default_settings(stream.sparkSession, _STATE_SETTINGS):
            self._run(stream, handle_or_discard, "update", to_compact)

    def _run(
        self,
        stream: DataFrame,
        handler: BatchFunction,
        mode: str,
        to_compact: Sequence[KeyedTable],
    ) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch = f"{query_id}{STREAM_SEPARATOR}{batch_id}"
            try:
                handler(batch_df, batch)
            except Exception:
                log.exception("batch %s failed; the next run starts with it", batch)
                raise
            schedule_compaction()

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        with _background_compaction(
            stream.sparkSession, to_compact
        ) as schedule_compaction:
            query = writer.start(checkpointLocation=self.checkpoint)
            try:
                query.awaitTermination()
            finally:
                query.stop()


@contextmanager
def _background_compaction(
    spark: SparkSession, tables: Sequence[KeyedTable]
) -> Iterator[Callable[[], None]]:
    """Yield a function that starts any due compaction of ``tables`` if the worker thread is idle.

    A failure is re-raised by the next call or on context exit, which waits for the thread.
    """

    def compact() -> None:
        for table in tables:
            try:
                table.compact_if_due()
            except ConflictError:
                log.info(
                    "%s was rewritten during its compaction, which is dropped",
                    table.path,
                )

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(lambda: None)

        def schedule_compaction() -> None:
            nonlocal future
            if tables and future.done():
                future.result()
                future = pool.submit(compact_in_job_group)

        compact_in_job_group = inheritable_thread_target(spark)(compact)
        yield schedule_compaction
    future.result()


def parse_batch_number(batch: str) -> int:
    """Extract the zero-based batch number from a batch name."""
    return int(batch.rpartition(STREAM_SEPARATOR)[2])
