"""Shingling and one-permutation MinHash with optimal densification (Shrivastava, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from starledger.llm.arrays import (
    sizes_to_bounds,
    hash_combine,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from starledger.llm.words import NON_SPACE, TokenizedBatch

BITMAP_WORDS = 8

_PROBE_BATCH_SIZE = 1 << 20


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with their bounds.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedBatch(texts, NON_SPACE)
    sizes = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    pad_positions = np.repeat(words.bounds[1:], shingle_size - 1)
    padded = np.insert(words.term_hashes[words.ids], pad_positions, 0).view(np.uint64)
    starts = concat_ranges(
        words.bounds[:-1] + (shingle_size - 1) * np.arange(len(sizes)), sizes
    )
    hashes = mix64(window_hashes(padded, shingle_size)[starts])
    bounds = sizes_to_bounds(sizes)

    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[bounds] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, bounds)


def _assign_bins(hashes: np.ndarray, bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(bins) >> 32).astype(np.int64)


def compute_signatures(hashes: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """Compute ``bins`` MinHash values per set, whose collision probability is Jaccard similarity.

    The hash range is split into bins, each keeping its minimum value. An empty bin probes other
    bins in its own random order, shared across all sets, and copies the first non-empty one.
    The signature of an empty set is all zeros.
    """
    flat_bins = bounds_to_segment_ids(bounds) * bins + _assign_bins(hashes, bins)
    min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    signatures = np.zeros((len(bounds) - 1) * bins, np.uint64)
    is_filled = np.zeros(len(signatures), bool)
    signatures[flat_bins[min_indices]], is_filled[flat_bins[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(np.diff(bounds) > 0, bins))
    num_attempts = 0
    while len(empty_bins):
        attempts = (
            num_attempts
            + 1
            + np.arange(max(1, min(num_attempts, _PROBE_BATCH_SIZE // len(empty_bins))))
        )
        probe_order = _assign_bins(
            mix64(np.arange(bins)[:, None] << 32 | attempts), bins
        )
        local_bins = empty_bins % bins
        probes = probe_order[local_bins] + (empty_bins - local_bins)[:, None]
        source_bins = probes[
            np.arange(len(empty_bins)), is_filled[probes].argmax(axis=1)
        ]
        signatures[empty_bins] = signatures[source_bins]
        empty_bins = empty_bins[~is_filled[source_bins]]
        num_attempts = attempts[-1]
    return signatures.reshape(-1, bins)


def compute_lsh_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each signature to a signed 64-bit LSH bucket."""
    rows = np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0)
    return mix64(hash_combine(rows) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def build_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap per set, where each shingle flips one bit (Sandes et al., 2020).

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    num_sets = len(bounds) - 1
    num_bits = 64 * BITMAP_WORDS
    flips = np.bincount(
        bounds_to_segment_ids(bounds) * num_bits + _assign_bins(hashes, num_bits),
        minlength=num_sets * num_bits,
    )
    return np.packbits(flips & 1).view(np.int64).reshape(num_sets, BITMAP_WORDS)
