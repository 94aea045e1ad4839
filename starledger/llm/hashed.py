"""Exact lookup tables of any size from 64-bit hashes to vectors, read in tasks as sorted arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    monotonically_increasing_id,
    struct,
    zip_with,
)

from starledger.llm.arrays import (
    sizes_to_bounds,
    segments_to_arrow,
    matrix_to_arrow,
    reduce_segments,
)
from starledger.llm.batches import TextTransform, annotate, flat_map_blocks
from starledger.llm.frames import (
    get_broadcast_threshold,
    unique_column_name,
    checkpoint_to_parquet,
)
from starledger.operators.skew import skew_aware_join
from starledger.scratch import Materialized, materialize

_FREQUENCY_BITS = 56


class SortedHashIndex:
    """A binary search index over sorted ``keys``, with one row of ``values`` per key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order]

    @classmethod
    def from_arrow(
        cls, keys: pa.Array, values: pa.Array, width: int
    ) -> SortedHashIndex:
        """Build an index from Arrow arrays of keys and of value lists of length ``width``."""
        return cls(
            keys.to_numpy(), values.flatten().to_numpy().reshape(len(keys), width)
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``keys`` (zeros if missing) and a mask of the keys found."""
        values = np.zeros((len(keys), self.values.shape[1]), self.values.dtype)
        if not len(self.keys):
            return values, np.zeros(len(keys), bool)
        # Search in ascending key order for better cache locality on large tables.
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.int64)
        indices[order] = np.searchsorted(self.keys[:-1], keys[order])
        found = self.keys[indices] == keys
        values[found] = self.values.take(indices[found], axis=0)
        return values, found


@dataclass(frozen=True)
class Features:
    """The lookup keys for the tokens in a batch of texts.

    Token ``i`` has type ``kinds[i]`` and looks up ``column[kinds[i]]`` for every column in
    ``keys``. ``bounds`` holds the token offsets of each text.
    """

    keys: Sequence[np.ndarray]
    kinds: np.ndarray
    bounds: np.ndarray


class HashedTable:
    """A two-tier lookup table of ``key``, ``values`` (``width`` floats) and ``frequency``.

    The ``head`` holds the most frequent entries that fit within the broadcast threshold and is
    broadcast as sorted arrays. It serves nearly all lookups, including all hot keys. Any remaining
    entries form the ``tail``, a materialized table accessed with a join. The split only affects
    where an entry is looked up; no entries are dropped.
    """

    def __init__(self, entries: DataFrame, width: int):
        threshold_counts = [
            count_if(col("frequency") >= 1 << bit) for bit in range(_FREQUENCY_BITS)
        ]
        materialized = materialize(entries, "model", reaching=array(*threshold_counts))
        max_head_size = get_broadcast_threshold(entries) // self.entry_bytes(width)
        head_sizes = (
            [*materialized.measures["reaching"], 0] if materialized.row_count else [0]
        )
        cutoff_bit = next(
            bit for bit, size in enumerate(head_sizes) if size <= max_head_size
        )
        in_head = col("frequency") >= 1 << cutoff_bit

        head = materialized.rows.filter(in_head).select("key", "values").toArrow()
        head_index = SortedHashIndex.from_arrow(
            *[column.combine_chunks() for column in head.columns], width
        )
        self.width = width
        self.head = entries.sparkSession.sparkContext.broadcast(head_index)
        self.tail = None
        if head_sizes[cutoff_bit] < materialized.row_count:
            self.tail = materialized.rows.filter(~in_head).select("key", "values")
        else:
            materialized.discard()

    @staticmethod
    def entry_bytes(width: int) -> int:
        """Return the size in bytes of one head entry."""
        return 8 + 4 * width

    def add_up(
        self,
        docs: DataFrame,
        extract_features: Callable[[pa.Array], Sequence[Features]],
        output_col: str,
        extra_transform: TextTransform | None = None,
    ) -> DataFrame:
        """Replace ``text`` with the struct ``output_col`` and any ``extra_transform`` columns.

        The ``sums`` field is the sum of all values looked up for the text, and ``tokens`` is the
        text's token count in the first group returned by ``extract_features``.
        """
        head, has_tail = self.head, self.tail is not None
        tokens_col, sums_col, missed_col = (
            unique_column_name(docs, name) for name in ("tokens", "sums", "missed")
        )

        def score_batch(texts: pa.Array) -> dict:
            groups = extract_features(texts)
            totals, missing_keys = _sum_from_head(head.value, groups, has_tail)
            return {
                tokens_col: np.diff(groups[0].bounds),
                sums_col: matrix_to_arrow(totals),
                missed_col: missing_keys,
            }

        transform = TextTransform(
            f"{tokens_col} long, {sums_col} array<double>, {missed_col} array<long>",
            score_batch,
        )
        scored = annotate(docs, transform.beside(extra_transform)).drop("text")
        if has_tail:
            scored = self._add_tail(scored, sums_col, missed_col)
        result = struct(col(tokens_col).alias("tokens"), col(sums_col).alias("sums"))
        return scored.withColumn(output_col, result).drop(
            tokens_col, sums_col, missed_col
        )

    def add_up_blocks(
        self,
        blocks: DataFrame,
        read_block: Callable[[dict], tuple[np.ndarray, np.ndarray, Sequence[Features]]],
    ) -> Materialized:
        """Compute ``tokens`` and ``sums`` per ``key`` as in :meth:`add_up`, for multi-text rows.

        ``read_block`` returns the keys, initial sums and features of the texts in a row.
        """
        head, has_tail = self.head, self.tail is not None

        def score_block(row: dict) -> dict:
            keys, initial_sums, groups = read_block(row)
            totals, missing_keys = _sum_from_head(head.value, groups, has_tail)
            token_counts = np.diff(groups[0].bounds)
            return dict(
                key=keys,
                tokens=token_counts,
                sums=matrix_to_arrow(initial_sums + totals),
                missed=missing_keys,
            )

        schema = "key long, tokens long, sums array<double>, missed array<long>"
        scored = flat_map_blocks(blocks, schema, score_block)
        if not has_tail:
            return materialize(scored.drop("missed"), "scores")
        head_scores = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )
        combined = self._with_tail(head_scores.rows, "row", "sums", "missed").drop(
            "missed"
        )
        scores = materialize(combined, "scores")
        head_scores.discard()
        return scores

    def _add_tail(self, scored: DataFrame, sums_col: str, missed_col: str) -> DataFrame:
        row_id_col = unique_column_name(scored, "row")
        # Generated row IDs are nondeterministic, so checkpoint before using them as a join key.
        checkpointed = checkpoint_to_parquet(
            scored.withColumn(row_id_col, monotonically_increasing_id())
        )
        return self._with_tail(checkpointed, row_id_col, sums_col, missed_col)

    def _with_tail(
        self, head_scores: DataFrame, row_id_col: str, sums_col: str, missed_col: str
    ) -> DataFrame:
        tail_col = unique_column_name(head_scores, "rest")
        lookups = head_scores.select(row_id_col, explode(missed_col).alias("key"))
        totals = array(*[F.sum(col("values")[n]) for n in range(self.width)])
        tail_scores = (
            skew_aware_join(lookups, self.tail, ["key"], "inner")
            .groupBy(row_id_col)
            .agg(totals.alias(tail_col))
        )
        combined = coalesce(
            zip_with(sums_col, tail_col, lambda x, y: x + y), col(sums_col)
        )
        return (
            head_scores.join(tail_scores, row_id_col, "left")
            .withColumn(sums_col, combined)
            .drop(row_id_col, tail_col)
        )


def _sum_from_head(
    head: SortedHashIndex, groups: Sequence[Features], collect_missing: bool
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's sum of values found in ``head`` and, optionally, its missing keys."""
    text_count = len(groups[0].bounds) - 1
    totals = np.zeros((text_count, head.values.shape[1]))
    text_ids = [np.empty(0, np.int64)]
    missing_keys = [np.empty(0, np.int64)]
    for group in groups:
        sums_by_type = np.zeros((len(group.keys[0]), totals.shape[1]))
        for column in group.keys:
            values, found = head.find(column)
            sums_by_type += values
            if collect_missing and not found.all():
                token_indices = np.flatnonzero(~found[group.kinds])
                text_ids.append(
                    np.searchsorted(group.bounds, token_indices, "right") - 1
                )
                missing_keys.append(column[group.kinds[token_indices]])
        for total, values in zip(totals.T, np.ascontiguousarray(sums_by_type.T)):
            total += reduce_segments(np.add, values[group.kinds], group.bounds)
    text_ids = np.concatenate(text_ids)
    missing_keys = np.concatenate(missing_keys)
    bounds = sizes_to_bounds(np.bincount(text_ids, minlength=text_count))
    return totals, segments_to_arrow(
        missing_keys[np.argsort(text_ids, kind="stable")], bounds
    )
