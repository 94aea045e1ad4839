"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

Multiple models that share an alphabet of integer symbols are built together. Each is stored so that

    log p(symbol | history) = sum over the orders of  backoff(context) + gain(context, symbol)

where ``backoff`` is the log of the probability mass a context reserves for the next lower order,
and ``gain`` is the log ratio of an observed n-gram's probability to its backoff-only probability.
Unseen n-grams and contexts contribute zero. A text's log-probability is therefore a sum of table
entries, which can be looked up in any order and on any executor.

Symbols are 32-bit integers starting at ``FIRST_SYMBOL``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    element_at,
    explode,
    least,
    lit,
    log,
    log1p,
    size,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.window import Window

from starledger.llm.arrays import (
    sizes_to_bounds,
    hash_combine,
    distinct,
    concat_ranges,
    spark_xxhash64,
    window_hashes,
)
from starledger.llm.batches import (
    TextTransform,
    compute_partial_block_counts,
    compute_partial_counts,
)
from starledger.llm.hashed import Features
from starledger.operators.skew import skew_aware_join, rows_per_task
from starledger.scratch import materialize

START, END, FIRST_SYMBOL = 0, 1, 2

_GAIN, _BACKOFF = 0, 1

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# (distinct n-grams as columns, index of the n-gram ending at each token, token offsets per text)
Ngrams = tuple[list[np.ndarray], np.ndarray, np.ndarray]


def _extract_ngrams(symbols: np.ndarray, bounds: np.ndarray, order: int) -> Ngrams:
    """Extract one n-gram per symbol and trailing ``END``, left-padding each text with ``START``."""
    sizes = np.diff(bounds)
    separator = [END] + [START] * (order - 1)
    terminated = np.insert(
        symbols, np.repeat(bounds[1:], order), np.tile(separator, len(sizes))
    )
    padded = np.pad(terminated, (order - 1, 0), constant_values=START).astype(np.uint64)
    starts = concat_ranges(bounds[:-1] + order * np.arange(len(sizes)), sizes + 1)
    ngram_ids, unique_indices = distinct(window_hashes(padded, order)[starts])
    columns = [
        padded[starts[unique_indices] + offset].astype(np.int32)
        for offset in range(order)
    ]
    return columns, ngram_ids, sizes_to_bounds(sizes + 1)


def count_ngrams(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    order: int,
) -> DataFrame:
    """Count n-grams in ``text`` per integer ``model``, returning ``model``, ``gram`` and ``count``.

    ``tokenize`` converts texts to symbols and their bounds.
    """
    symbol_cols, schema = _build_count_schema(order)

    def count_batch(texts: pa.Array, model_ids: pa.Array) -> dict:
        columns, ngram_ids, bounds = _extract_ngrams(*tokenize(texts), order)
        token_models = np.repeat(model_ids.to_numpy(), np.diff(bounds))
        pair_ids, unique_indices = distinct(hash_combine([token_models, ngram_ids]))
        symbols = {
            name: column[ngram_ids[unique_indices]]
            for name, column in zip(symbol_cols, columns)
        }
        return {
            "model": token_models[unique_indices],
            **symbols,
            "count": np.bincount(pair_ids),
        }

    return _sum_counts(
        compute_partial_counts(
            docs, TextTransform(schema, count_batch, [col("model")])
        ),
        symbol_cols,
    )


def count_block_ngrams(
    blocks: DataFrame, read_ngrams: Callable[[dict], Ngrams], order: int
) -> DataFrame:
    """Count n-grams like :func:`count_ngrams`, for rows holding many texts of one ``model``."""
    symbol_cols, schema = _build_count_schema(order)

    def count_block(row: dict) -> dict:
        columns, ngram_ids, _ = read_ngrams(row)
        model_ids = np.full(len(columns[0]), row["model"])
        return {
            "model": model_ids,
            **dict(zip(symbol_cols, columns)),
            "count": np.bincount(ngram_ids),
        }

    return _sum_counts(
        compute_partial_block_counts(blocks, schema, count_block), symbol_cols
    )


def _build_count_schema(order: int) -> tuple[list[str], str]:
    symbol_cols = [f"symbol_{position}" for position in range(order)]
    return symbol_cols, ", ".join(
        ["model int", *[f"{name} int" for name in symbol_cols], "count long"]
    )


def _sum_counts(counts: DataFrame, symbol_cols: Sequence[str]) -> DataFrame:
    totals = counts.groupBy("model", *symbol_cols).agg(F.sum("count").alias("count"))
    return totals.select("model", array(*symbol_cols).alias("gram"), "count")


def extract_ngram_features(
    symbols: np.ndarray, bounds: np.ndarray, order: int
) -> Features:
    """Return the :func:`estimate` keys whose weights sum to each token's natural log-probability."""
    return ngrams_to_features(_extract_ngrams(symbols, bounds, order))


def ngrams_to_features(ngrams: Ngrams) -> Features:
    """Build features like :func:`extract_ngram_features`, from already extracted n-grams."""
    columns, ngram_ids, token_bounds = ngrams

    def hash_keys(entry_type: int, key_columns: list[np.ndarray]) -> np.ndarray:
        entry_types = np.full(len(columns[0]), entry_type)
        return spark_xxhash64([entry_types, *key_columns])

    keys = [
        hash_keys(entry_type, key_columns)
        for start in range(len(columns))
        for entry_type, key_columns in (
            (_GAIN, columns[start:]),
            (_BACKOFF, columns[start:-1]),
        )
    ]
    return Features(keys, ngram_ids, token_bounds)


def _ngram_suffix(length: Column | int) -> Column:
    return F.slice("gram", -length, length)


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Append all lower-order n-grams, each counted by its number of distinct preceding symbols."""
    if order == 1:
        return counts
    suffixes = explode(
        array(*[_ngram_suffix(length) for length in range(2, order + 1)])
    )
    exploded = counts.select("model", suffixes.alias("gram"), "frequency")
    continuation_counts = (
        exploded.groupBy("model", "gram")
        .agg(F.sum("frequency").alias("frequency"))
        .groupBy("model", _ngram_suffix(size("gram") - 1).alias("gram"))
        .agg(F.count("*").alias("count"), F.sum("frequency").alias("frequency"))
    )
    return counts.unionByName(continuation_counts)


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` for each ``model`` and ``length``."""
    counts_of_counts = {count: count_if(col("count") == count) for count in range(1, 5)}
    scale = try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimated = count - (count + 1) * scale * try_divide(
            counts_of_counts[count + 1], counts_of_counts[count]
        )
        is_valid = (estimated > 0) & (estimated < count)
        discounts.append(when(is_valid, estimated).otherwise(fallback))
    return ngrams.groupBy("model", "length").agg(array(*discounts).alias("discounts"))


def discounts_from_counts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts from the number of n-grams seen 1, 2, 3 and 4 times."""
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        divisor = (counts_of_counts[0] + 2 * counts_of_counts[1]) * counts_of_counts[
            count - 1
        ]
        estimated = (
            count
            - (count + 1) * counts_of_counts[0] * counts_of_counts[count] / divisor
            if divisor
            else 0
        )
        discounts.append(estimated if 0 < estimated < count else fallback)
    return discounts


def _with_discount_and_context(ngrams: DataFrame) -> DataFrame:
    return (
        ngrams.join(broadcast(_estimate_discounts(ngrams)), ["model", "length"])
        .withColumn(
            "discount", element_at("discounts", least("count", lit(3)).cast("int"))
        )
        .withColumn(
            "context", xxhash64(lit(_BACKOFF), F.slice("gram", 1, col("length") - 1))
        )
    )


def _apply_discounts(
    ngrams: DataFrame, total_count: Column, total_discount: Column
) -> DataFrame:
    """Materialize each n-gram's discounted probability (``own``) and backoff weight (``left``).

    ``total_count`` and ``total_discount`` are sums over the n-gram's context.
    """
    probabilities = ngrams.select(
        "model",
        "length",
        "context",
        "frequency",
        xxhash64(lit(_GAIN), "gram").alias("key"),
        xxhash64(lit(_GAIN), F.slice("gram", 2, col("length") - 1)).alias("shorter"),
        ((col("count") - col("discount")) / total_count).alias("own"),
        (total_discount / total_count).alias("left"),
    )
    return materialize(probabilities, "grams").rows


def _apply_discounts_by_window(ngrams: DataFrame) -> DataFrame:
    """Use a window for alphabets that fit in one task: a context has at most one row per symbol."""
    context_window = Window.partitionBy("model", "context")
    sums = (F.sum(name).over(context_window) for name in ("count", "discount"))
    return _apply_discounts(_with_discount_and_context(ngrams), *sums)


def _apply_discounts_by_join(ngrams: DataFrame) -> DataFrame:
    """Use a skew-aware join for alphabets of any size, spreading large contexts across tasks."""
    materialized = materialize(ngrams, "all-gram-counts")
    join_keys = ["model", "context"]
    with_discounts = _with_discount_and_context(materialized.rows)
    sums = F.sum("count").alias("total"), F.sum("discount").alias("withheld")
    context_totals = materialize(
        with_discounts.groupBy(*join_keys).agg(*sums), "gram-contexts"
    )
    joined = skew_aware_join(with_discounts, context_totals.rows, join_keys, "inner")
    discounted = _apply_discounts(joined, col("total"), col("withheld"))
    materialized.discard()
    context_totals.discard()
    return discounted


def estimate(
    counts: DataFrame, order: int, num_models: int, alphabet: int
) -> DataFrame:
    """Return ``key``, ``model``, ``weight`` and ``frequency`` for model IDs below ``num_models``.

    ``counts`` has one row per ``model`` and ``gram``. Every model backs off to the uniform
    distribution over ``alphabet`` symbols, including ``END``; a model with no counts is uniform.
    """
    highest_order = materialize(
        counts.withColumn("frequency", col("count")), "gram-counts"
    )
    ngrams = _with_continuation_counts(highest_order.rows, order).withColumn(
        "length", size("gram")
    )
    if alphabet <= rows_per_task(counts.sparkSession):
        discounted = _apply_discounts_by_window(ngrams)
    else:
        discounted = _apply_discounts_by_join(ngrams)
    highest_order.discard()

    probability = col("own") + col("left") * col("lower")
    order_dfs = [
        discounted.filter(col("length") == 1).withColumn("lower", lit(1 / alphabet))
    ]
    for length in range(2, order + 1):
        lower_order = (
            order_dfs[-1]
            .select("model", "key", probability)
            .toDF("model", "shorter", "lower")
        )
        order_dfs.append(
            discounted.filter(col("length") == length).join(
                lower_order, ["model", "shorter"]
            )
        )

    gain = log1p(col("own") / (col("left") * col("lower")))
    gains = [
        df.select("key", "model", gain.alias("weight"), "frequency") for df in order_dfs
    ]
    backoffs = discounted.groupBy("context", "model").agg(
        log(F.min("left")), F.sum("frequency")
    )
    uniform = counts.sparkSession.range(num_models, numPartitions=1).select(
        xxhash64(lit(_BACKOFF)), col("id").cast("int"), -log(lit(alphabet)), lit(1)
    )
    return reduce(DataFrame.union, [*gains, backoffs, uniform])


def sum_per_model(value: Column, num_models: int) -> Column:
    """Return an aggregate expression that sums ``value`` per ``model`` into a float array."""
    sums = [
        F.sum(when(col("model") == n, value).otherwise(0)) for n in range(num_models)
    ]
    return array(*sums).cast("array<float>")


def build_table_entries(weights: DataFrame, num_models: int) -> DataFrame:
    """Pivot ``weights`` into hashed table entries, with one row per key and one value per model."""
    return weights.groupBy("key").agg(
        sum_per_model(col("weight"), num_models).alias("values"),
        F.sum("frequency").alias("frequency"),
    )
