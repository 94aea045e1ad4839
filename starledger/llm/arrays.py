"""NumPy hashing and segment utilities shared by the operators' per-batch code.

A batch of texts is stored as one flat array plus an offsets array, ``bounds``: the items of text
``i`` run from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

# The primes of the XXH64 hash, and the seed of Spark's ``xxhash64``.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_SPARK_SEED = 42

# Header fields: value count, overflow value count, and bytes per overflow value.
_SHAPE_HEADER = struct.Struct("<IIB")
_OVERFLOW_MARKER = 255


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed uint64 values with the bijective XXH64 avalanche step."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 33
    mixed *= _PRIME_2
    mixed ^= mixed >> 29
    mixed *= _PRIME_3
    mixed ^= mixed >> 32
    return mixed


def spark_xxhash64(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute Spark's ``xxhash64`` over non-negative 32-bit ``columns``."""
    state = np.array([_SPARK_SEED], np.uint64)
    for column in columns:
        state = (state + _PRIME_5 + np.uint64(4)) ^ (
            column.astype(np.uint64) * _PRIME_1
        )
        state = mix64(((state << 23) | (state >> 41)) * _PRIME_2 + _PRIME_3)
    return state.view(np.int64)


def hash_combine(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine integer columns into one cheap 64-bit hash per row, with no avalanche step."""
    first, *rest = columns
    combined = first.astype(np.uint64)
    for column in rest:
        combined *= _PRIME_1
        combined += column.astype(np.uint64, copy=False)
    return combined


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Apply :func:`hash_combine` to each sliding window of ``width`` values, by start index."""
    num_windows = max(len(values) - width + 1, 0)
    return hash_combine(
        values[offset : offset + num_windows] for offset in range(width)
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense code for each value and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(values, size_hint=1 << 14)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(values))
    return codes, indices


def sort_and_group_hashes(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique uint64 ``hashes``, the argsort, and a mask of group starts."""
    # Sorting values is much faster than argsort, so pack the indices into the low bits.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes.take(order)
    is_group_start = np.ones(len(hashes), bool)
    is_group_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes.compress(is_group_start), order, is_group_start


def inverse_indices(order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Map each input of :func:`sort_and_group_hashes` to its index among the unique hashes."""
    group_ids = is_group_start.astype(np.int32 if len(order) < 1 << 31 else np.int64)
    group_ids[:1] = 0
    inverse = np.empty_like(group_ids)
    inverse[order] = np.cumsum(group_ids, dtype=group_ids.dtype, out=group_ids)
    return inverse


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique uint64 ``hashes`` and the index of each input among them."""
    unique_hashes, order, is_group_start = sort_and_group_hashes(hashes)
    return unique_hashes, inverse_indices(order, is_group_start).astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Serialise and compress non-negative integers; small values take less than a byte each."""
    overflow = values.compress(values >= _OVERFLOW_MARKER)
    overflow = overflow.astype(np.min_scalar_type(overflow.max(initial=0)))
    byte_planes = overflow.view(np.uint8).reshape(-1, overflow.itemsize).T
    payload = (
        np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8).tobytes()
        + byte_planes.tobytes()
    )
    header = _SHAPE_HEADER.pack(len(values), len(overflow), overflow.itemsize)
    return header + pa.compress(payload, "zstd", asbytes=True)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of :func:`pack`. ``dtype`` must be wide enough for the values."""
    size, num_overflow, width = _SHAPE_HEADER.unpack_from(packed)
    payload = pa.decompress(
        packed[_SHAPE_HEADER.size :], size + num_overflow * width, "zstd"
    )
    payload = np.frombuffer(payload, np.uint8)
    values = payload[:size].astype(dtype)
    overflow = (
        np.column_stack(list(payload[size:].reshape(width, num_overflow)))
        .ravel()
        .view(f"u{width}")
    )
    values[np.flatnonzero(payload[:size] == _OVERFLOW_MARKER)] = overflow
    return values


def dictionary_encode(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a matrix with many duplicate columns as a dictionary and one code per column."""
    if len(matrix) > 1:
        codes, unique_indices = distinct(hash_combine(matrix))
        return matrix.take(unique_indices, axis=1), codes
    codes = matrix[0].copy()
    overflow_indices = np.flatnonzero(matrix[0] >= _OVERFLOW_MARKER)
    codes[overflow_indices] = np.arange(
        _OVERFLOW_MARKER, _OVERFLOW_MARKER + len(overflow_indices)
    )
    return (
        np.concatenate([np.arange(_OVERFLOW_MARKER), matrix[0].take(overflow_indices)])[
            None
        ],
        codes,
    )


def pack_dictionary_encoded(dictionary: np.ndarray, codes: np.ndarray) -> bytes:
    """Like :func:`pack`, for dictionary-encoded columns. Duplicates become back-references."""
    shape = (len(dictionary), len(codes))
    if len(dictionary) == 1:
        return pack(np.concatenate([shape, dictionary[0].take(codes)]))
    dense_codes, used_codes = pd.factorize(
        codes, size_hint=min(len(codes), dictionary.shape[1])
    )
    is_first = np.diff(np.maximum.accumulate(dense_codes), prepend=-1) > 0
    used_entries = dictionary.take(used_codes, axis=1).ravel()
    return pack(np.concatenate([shape, (dense_codes + 1) * ~is_first, used_entries]))


def unpack_coded(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_dictionary_encoded` into a dictionary and codes."""
    values = unpack(packed)
    (num_rows, num_columns), values = values[:2], values[2:]
    if num_rows == 1:
        return dictionary_encode(values[None])
    codes = values[:num_columns] - 1
    dictionary = values[num_columns:].reshape(num_rows, -1)
    codes[np.flatnonzero(codes < 0)] = np.arange(dictionary.shape[1])
    return dictionary.copy(), codes


def pack_columns(matrix: np.ndarray) -> bytes:
    """Serialise a whole matrix in the :func:`pack_dictionary_encoded` format."""
    if len(matrix) == 1:
        return pack(np.concatenate([matrix.shape, matrix[0]]))
    return pack_dictionary_encoded(*dictionary_encode(matrix))


def unpack_columns(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_columns` into the original matrix."""
    dictionary, codes = unpack_coded(packed)
    return dictionary.take(codes, axis=1)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``; empty segments get ``fill_value``."""
    is_nonempty = bounds[1:] > bounds[:-1]
    result = np.full((len(is_nonempty), *values.shape[1:]), fill_value, values.dtype)
    result[is_nonempty] = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    return result


def segments_to_arrow(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    return segments_to_arrow(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5
