"""Apply vectorised functions to the texts of a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.llm.frames import unique_column_name
from starledger.shipping import ship_package

# A worker's arrays take about 50 times the size of the text being processed.
_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256
_HELD_COUNTS = 600_000

# Arrow batches are stored off-heap, with one copy in the executor and one in its Python worker.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * _CHUNK_BYTES

BlockFunction = Callable[[dict], Mapping[str, Any]]


@dataclass(frozen=True)
class TextTransform:
    """A vectorised transform that derives columns from texts.

    ``compute`` receives an Arrow array of texts, with nulls replaced by empty strings, plus one
    array for each of ``inputs``. It returns a value per text for every column of ``schema``, keyed
    by column name.
    """

    schema: str
    compute: Callable[..., Mapping[str, Any]]
    inputs: Sequence[Column] = ()

    def beside(self, other: TextTransform | None) -> TextTransform:
        """Fuse this transform and ``other``, which must only read texts, into a single pass."""
        if other is None:
            return self
        first, second = self.compute, other.compute
        return TextTransform(
            f"{self.schema}, {other.schema}",
            lambda texts, *inputs: {**first(texts, *inputs), **second(texts)},
            self.inputs,
        )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and cap the Arrow batch size unless it is already set."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))


@cache
def settle_worker() -> None:
    """Exclude the loaded modules from garbage collection, once per Python worker.

    Workers run GC after every task, and traversing those modules costs more than a short task.
    """
    gc.collect()
    gc.freeze()


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def iter_chunks(texts: pa.Array, *extra_columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield consecutive slices of the arrays with about 1 MB of text, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    num_chunks = max(1, round(sizes.sum() / _CHUNK_BYTES))
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) * num_chunks // sizes.sum()))
        + 1
    )
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield [column[start:end] for column in (texts, *extra_columns)]


def annotate(docs: DataFrame, transform: TextTransform) -> DataFrame:
    """Add the columns of ``transform`` to ``docs``. Only its inputs are serialised to Python."""
    prepare_workers(docs.sparkSession)
    spark_schema = StructType.fromDDL(transform.schema)
    compute = transform.compute
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_texts(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(compute(*chunk), arrow_schema)
            for chunk in iter_chunks(*columns)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # The UDF is pure. Marking it nondeterministic stops the optimizer rerunning it for a filter.
    transform_udf = arrow_udf(transform_texts, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "measured")
    annotated_df = docs.withColumn(
        result_col, transform_udf(sanitized_text(), *transform.inputs)
    )
    return (
        annotated_df.drop(*spark_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def flat_map_texts(docs: DataFrame, transform: TextTransform) -> DataFrame:
    """Apply a ``transform`` that returns any number of rows per batch of texts."""
    return _map_chunks(docs, transform, lambda batches: batches)


def compute_partial_counts(docs: DataFrame, transform: TextTransform) -> DataFrame:
    """Like :func:`flat_map_texts`, for rows whose last column is a ``count`` the caller will sum.

    Each task pre-aggregates as many rows as it can buffer before returning them to the JVM.
    """
    return _map_chunks(docs, transform, _combine_counts)


def flat_map_blocks(
    blocks: DataFrame, schema: str, compute: BlockFunction
) -> DataFrame:
    """Like :func:`flat_map_texts`, but ``compute`` receives each multi-text row as a dict."""
    return _map_blocks(blocks, schema, compute, lambda batches: batches)


def compute_partial_block_counts(
    blocks: DataFrame, schema: str, compute: BlockFunction
) -> DataFrame:
    """Like :func:`compute_partial_counts`, for the output of :func:`flat_map_blocks`."""
    return _map_blocks(blocks, schema, compute, _combine_counts)


def _map_blocks(
    blocks: DataFrame,
    columns: str,
    compute: BlockFunction,
    postprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    spark_schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        rows = (row for batch in batches for row in batch.to_pylist())
        return postprocess(
            pa.RecordBatch.from_pydict(compute(row), arrow_schema) for row in rows
        )

    return blocks.mapInArrow(process_partition, spark_schema)


def _map_chunks(
    docs: DataFrame,
    transform: TextTransform,
    postprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    spark_schema = StructType.fromDDL(transform.schema)
    compute = transform.compute
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in iter_chunks(*batch.columns))
        return postprocess(
            pa.RecordBatch.from_pydict(compute(*chunk), arrow_schema)
            for chunk in chunks
        )

    return docs.select(sanitized_text(), *transform.inputs).mapInArrow(
        process_partition, spark_schema
    )


def _combine_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_by_key(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(partial_counts)
        groups = table.group_by(table.column_names[:-1], use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(table.column_names)
            .to_batches()
        )

    buffer, num_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_new_rows += len(batch)
        if num_new_rows >= _HELD_COUNTS:
            buffer, num_new_rows = sum_by_key(buffer), 0
            if sum(map(len, buffer)) >= _HELD_COUNTS:
                yield from buffer
                buffer = []
    if buffer:
        yield from sum_by_key(buffer)
