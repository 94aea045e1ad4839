"""Vectorized tokenization of text batches without allocating a Python object per token."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starledger.llm.arrays import (
    sizes_to_bounds,
    hash_combine,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    reduce_segments,
)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# A token is a run of bytes of the same nonzero class. Non-ASCII bytes are treated as letters.
NON_SPACE = build_byte_classes(rb"\S")
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")
ALPHANUMERIC_OR_MARKS = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"\S")


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``strings``, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte of ``data`` through the lookup ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string, stable across batches and processes."""
    data, bounds = flatten_to_bytes(strings)
    positions = concat_ranges(np.ones(len(strings), np.int64), np.diff(bounds))
    return mix64(reduce_segments(np.add, mix64(positions << 8 | data), bounds)).view(
        np.int64
    )


def _build_string_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(sizes_to_bounds(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers)


class TokenizedBatch:
    """The tokens of a batch of texts, in order.

    Tokens are dictionary-encoded into ``terms`` and ``ids`` so that expensive operations run once
    per distinct term. ``bounds`` holds the token offsets that delimit each text.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes, lower_ascii: bool = True):
        self._data, self._offsets = flatten_to_bytes(
            pc.ascii_lower(texts) if lower_ascii else texts
        )
        class_ids = np.pad(translate(self._data, byte_classes), 1)
        in_token = class_ids != 0
        is_boundary = class_ids[:-1] != class_ids[1:]
        is_boundary[self._offsets] = True
        self._starts = np.flatnonzero(is_boundary & in_token[1:])
        self._ends = np.flatnonzero(is_boundary & in_token[:-1])
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self._inside = in_token[1:-1]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return _build_string_array(
            self._data[self._inside], self.sizes
        ).dictionary_encode()

    @cached_property
    def terms(self) -> pa.Array:
        """The distinct tokens in the batch."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each token in ``terms``."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each token in bytes."""
        return self._ends - self._starts

    def fingerprints(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full token; cheaper than dictionary encoding."""
        windows = np.ndarray(
            len(self._data), "<u8", np.pad(self._data, (0, 8)), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = np.maximum(64 - 8 * remaining, 0).view(np.uint64)
            return mix64(hash_combine([remaining, windows[starts] << excess_bits]))

        sizes = self.sizes
        hashes = hash_chunks(self._starts, sizes)
        long_idx = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes.take(long_idx) - 1) >> 3
        token_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
        tail_hashes = hash_chunks(
            self._starts.take(token_idx) + offsets, sizes.take(token_idx) - offsets
        )
        np.add.at(hashes, token_idx, tail_hashes)
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the tokens at ``indices`` as strings."""
        starts = self._starts.take(indices)
        sizes = self._ends.take(indices) - starts
        return _build_string_array(self._data.take(concat_ranges(starts, sizes)), sizes)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return bounds_to_segment_ids(self.bounds)

    @cached_property
    def term_hashes(self) -> np.ndarray:
        """The hash of each term, computed with :func:`string_hashes`."""
        return string_hashes(self.terms)

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return reduce_segments(np.add, token_values.astype(np.int64), self.bounds)

    def places(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the tokens within one text, in code points."""
        start, end = self._offsets[text_idx : text_idx + 2]
        code_points = sizes_to_bounds(self._data[start:end] & 0xC0 != 0x80)
        token_slice = slice(*self.bounds[text_idx : text_idx + 2])
        return (
            code_points[self._starts[token_slice] - start],
            code_points[self._ends[token_slice] - start],
        )
