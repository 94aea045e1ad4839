"""A Bloom filter over 64-bit hashes, built with Spark and probed inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from starledger.llm.arrays import mix64
from starledger.llm.batches import TextTransform, flat_map_texts

_NUM_PROBES = 8


def _probe_index_and_mask(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask for the given probe."""
    probe_hashes = mix64(mix64(hashes) + np.uint64(probe))
    word_indices = (probe_hashes >> 6) % np.uint64(num_words)
    return word_indices.view(np.int64), (np.uint64(1) << (probe_hashes & 63)).view(
        np.int64
    )


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set with no false negatives. False positives increase as it fills.

    At three bytes per hash, the false positive rate is 4 in 100,000.
    """

    words: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], size_bytes: int
    ) -> BloomFilter:
        """Build a filter of ``size_bytes`` from the hashes of the ``text`` column of ``df``."""
        num_words = max(1, size_bytes // 8)

        def compute_bit_masks(texts: pa.Array) -> dict:
            hashes = hash_fn(texts)
            probes = [
                _probe_index_and_mask(hashes, probe, num_words)
                for probe in range(_NUM_PROBES)
            ]
            return dict(zip(("word", "mask"), np.concatenate(probes, axis=1)))

        masks_df = flat_map_texts(
            df, TextTransform("word long, mask long", compute_bit_masks)
        )
        merged_masks = (
            masks_df.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that the filter might contain."""
        remaining = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            word_indices, masks = _probe_index_and_mask(
                hashes[remaining], probe, len(self.words)
            )
            remaining = remaining[(self.words[word_indices] & masks) != 0]
        return remaining
