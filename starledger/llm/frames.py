"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, struct, when, xxhash64
from pyspark.sql.window import Window

from starledger.operators.skew import skew_aware_join
from starledger.scratch import Materialized, materialize

BROADCAST_BYTES_SETTING = "spark.starledger.llm.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 48 << 20
_KEY_ROW_BYTES = 64
_DOCUMENT_COL = "document"


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the maximum size in bytes of a model or key list that may be broadcast."""
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_result_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Append ``results`` to ``rows``, dropping all existing columns with the same names."""
    temp_col = unique_column_name(rows, "results")
    result_struct = struct(*[value.alias(name) for name, value in results.items()])
    return (
        rows.withColumn(temp_col, result_struct)
        .drop(*results)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``; nest the rest in a struct to avoid result column collisions."""
    staged_df = docs.withColumn(
        unique_column_name(docs, "text"), col("text")
    ).withColumn("text", lit(""))
    text = col(staged_df.columns[-1]).alias("text")
    row_struct = struct("*").dropFields(staged_df.columns[-1])
    return staged_df.select("doc_id", text, row_struct.alias(_DOCUMENT_COL))


def unpack_documents(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Restore the rows packed by :func:`pack_documents`, taking their text from ``text_col``.

    If there is an ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    unpacked_df = rows.select(f"{_DOCUMENT_COL}.*")
    old_col = unique_column_name(unpacked_df, "old")
    new_col = unique_column_name(unpacked_df, "new")
    docs = rows.select(
        f"{_DOCUMENT_COL}.*", col("text").alias(old_col), col(text_col).alias(new_col)
    )
    if "n_chars" in docs.columns:
        length = F.length(new_col).cast(docs.schema["n_chars"].dataType)
        changed = col(new_col) != col(old_col)
        docs = docs.withColumn(
            "n_chars", when(changed, length).otherwise(col("n_chars"))
        )
    return docs.withColumn("text", col(new_col)).drop(old_col, new_col)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, even if their column names are invalid in Parquet."""
    renamed_df = rows.toDF(*[f"column_{n}" for n in range(len(rows.columns))])
    return materialize(renamed_df, "scores").rows.toDF(*rows.columns)


def row_key() -> Column:
    """Return a join key for documents that also works with null or duplicate IDs."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def join_by_key(
    docs: DataFrame, key: Column, lookup: Materialized, how: str
) -> DataFrame:
    """Join documents on ``key`` to a narrow, fixed-width lookup table keyed by its first column.

    The lookup table is broadcast to avoid shuffling the texts if its size, estimated from its row
    count, is within the threshold. Otherwise both sides are shuffled, with hot keys salted.
    """
    key_col = unique_column_name(docs, "key")
    left = docs.withColumn(key_col, key)
    right = lookup.rows.toDF(key_col, *lookup.rows.columns[1:])
    if lookup.row_count * _KEY_ROW_BYTES <= get_broadcast_threshold(docs):
        return left.join(broadcast(right), key_col, how).drop(key_col)
    return skew_aware_join(left, right, [key_col], how).drop(key_col)


def compute_quantiles_by_key(
    rows: DataFrame,
    key: str,
    value: Column,
    quantiles: Mapping[str, float],
    step: float = 0.001,
) -> DataFrame:
    """Compute the named quantiles of ``value`` per ``key``, rounded up to a multiple of ``step``.

    The quantiles come from a histogram of all rows, so a skewed key costs no more than any other,
    and the result does not depend on the partitioning.
    """
    histogram = rows.groupBy(key, ceil(value / step).alias("bin")).count()
    key_window = Window.partitionBy(key)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bin")) / F.sum(
        "count"
    ).over(key_window)
    return (
        histogram.withColumn("reached", cumulative_fraction)
        .groupBy(key)
        .agg(
            *[
                (F.min(when(col("reached") >= quantile, col("bin"))) * step).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
    )
