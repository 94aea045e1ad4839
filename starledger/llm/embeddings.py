"""Word and character n-gram embeddings for the toxicity network.

Words and character n-grams are hashed into one table, so there are no out-of-vocabulary terms. A
word's input is its own row concatenated with the pooled rows of its n-grams. The first value of a
row is computed from counts, not trained: it scores how strongly the word or n-gram is associated
with label 1, which lets the network find a few predictive words in long texts from few examples.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starledger.llm.arrays import sizes_to_bounds, mix64, concat_ranges, reduce_segments
from starledger.llm.words import flatten_to_bytes, string_hashes

_ROW_BITS = 20
_NUM_ROWS = 1 << _ROW_BITS
_EMBEDDING_DIM = 4
_NGRAM_BYTE_LENGTHS = (5, 7)
_STANDARD_ERRORS = 3.0

INPUT_DIM = 2 * _EMBEDDING_DIM


@dataclass(frozen=True)
class SubwordIndices:
    """Embedding row indices for words and their n-grams; ``bounds`` delimits each word's n-grams."""

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array) -> SubwordIndices:
        """Hash ``terms``. N-grams are taken from the UTF-8 bytes, with a space at either end."""
        data, offsets = flatten_to_bytes(terms)
        padded = np.pad(np.insert(data, offsets, ord(" ")), (0, 8))
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        term_starts = offsets[:-1] + np.arange(len(terms))
        lengths = np.diff(offsets) + 2

        widths = np.minimum(lengths[:, None], _NGRAM_BYTE_LENGTHS)
        counts = lengths[:, None] - widths + 1
        ngram_starts = concat_ranges(
            np.repeat(term_starts, len(_NGRAM_BYTE_LENGTHS)), counts.ravel()
        )
        masks = np.repeat((1 << 8 * widths.ravel()) - 1, counts.ravel()).view(np.uint64)
        ngram_rows = mix64(byte_windows[ngram_starts] & masks) >> 64 - _ROW_BITS
        return cls(
            string_hashes(terms) % _NUM_ROWS,
            ngram_rows.astype(np.int32),
            sizes_to_bounds(counts.sum(1)),
        )

    def take(self, term_ids: np.ndarray) -> SubwordIndices:
        """Return the subword indices of the terms selected by ``term_ids``."""
        sizes = self.bounds[term_ids + 1] - self.bounds[term_ids]
        ngram_rows = self.grams[concat_ranges(self.bounds[term_ids], sizes)]
        return SubwordIndices(self.words[term_ids], ngram_rows, sizes_to_bounds(sizes))

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        """Score each embedding row's association with label 1, from 0 to 1.

        ``counts[label, term]`` is the term's document frequency for that label. The score is how
        far the Wilson lower bound on the row's positive rate exceeds the base rate.
        """
        rows = np.concatenate([self.words, self.grams])
        negative, positive = (
            np.bincount(
                rows,
                np.concatenate([doc_freqs, np.repeat(doc_freqs, np.diff(self.bounds))]),
                _NUM_ROWS,
            )
            for doc_freqs in counts
        )
        total = negative + positive
        z_squared = _STANDARD_ERRORS**2
        margin = np.sqrt(
            z_squared * (positive * negative / np.maximum(total, 1) + z_squared / 4)
        )
        lower_bound = (positive + z_squared / 2 - margin) / (total + z_squared)
        base_rate = (positive.sum() + 1) / (total.sum() + 2)
        return np.maximum((lower_bound - base_rate) / (1 - base_rate), 0).astype(
            np.float32
        )


class Embeddings:
    """Embedding table for hashed words and n-grams.

    Most rows stay zero, so the table is compressed when pickled. Decompression is lazy, so a
    process that only forwards the table never decompresses it.
    """

    def __init__(self, compressed: bytes | None = None) -> None:
        self._packed = compressed

    def __reduce__(self) -> tuple:
        if "table" not in vars(self):
            return Embeddings, (self._packed,)
        return Embeddings, (pa.compress(self.table, "zstd", asbytes=True),)

    @cached_property
    def table(self) -> np.ndarray:
        """The embedding matrix, with one vector per row."""
        table = np.zeros((_NUM_ROWS, _EMBEDDING_DIM), np.float32)
        if self._packed is not None:
            pa.CompressedInputStream(pa.BufferReader(self._packed), "zstd").readinto(
                table
            )
        return table

    def set_evidence(self, evidence: np.ndarray) -> None:
        """Overwrite the count-based evidence score of every row."""
        self.table[:, 0] = evidence

    def vectors(self, subwords: SubwordIndices) -> np.ndarray:
        """Concatenate each term's row with its n-grams' max evidence and mean trained values."""
        ngram_values = self.table.take(subwords.grams, axis=0).T
        bounds = subwords.bounds
        sizes = np.diff(bounds).astype(np.float32)
        max_evidence = reduce_segments(np.maximum, ngram_values[0], bounds)
        means = [
            reduce_segments(np.add, values, bounds) / sizes
            for values in ngram_values[1:]
        ]
        return np.column_stack(
            [self.table.take(subwords.words, axis=0), max_evidence, *means]
        )

    def descend(
        self, subwords: SubwordIndices, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Take a gradient descent step, given loss ``gradients`` with respect to :meth:`vectors`."""
        sizes = np.diff(subwords.bounds)
        for column in range(1, _EMBEDDING_DIM):
            ngram_gradients = (gradients[:, _EMBEDDING_DIM + column] / sizes).astype(
                np.float32
            )
            np.subtract.at(
                self.table[:, column],
                subwords.words,
                learning_rate * gradients[:, column],
            )
            np.subtract.at(
                self.table[:, column],
                subwords.grams,
                learning_rate * np.repeat(ngram_gradients, sizes),
            )
