"""Score texts with full-vocabulary Kneser-Ney models without materializing an n-gram table.

Most n-grams of a corpus occur once, so such a table is many times the size of the text. Instead the
texts are stored as blocks of token IDs and processed from the highest order down to unigrams:

1. Each block sends its distinct n-grams, sorted by hash, as lookup requests to their hash buckets.
   An n-gram is sent once per block, regardless of its frequency.
2. Each bucket sums the counts and responds in request order, so responses need no keys. It also
   assigns one block as the owner of each n-gram.
3. The owner adds the n-gram to the counts of its suffix and its context, which are one order lower.

Each block ends up with the corpus-wide counts of its own n-grams. Both shuffles run in several
passes, so that only some of the shuffle files are on disk at any time. Each pass adds overhead, so
small passes are used only where disk usage peaks.

Shape models read the same blocks. For them, steps 1 and 2 are run on the unigrams beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starledger.llm.arrays import (
    sizes_to_bounds,
    dictionary_encode,
    hash_combine,
    distinct,
    matrix_to_arrow,
    mix64,
    pack,
    pack_dictionary_encoded,
    pack_columns,
    reduce_segments,
    inverse_indices,
    unique_with_inverse,
    sort_and_group_hashes,
    unpack,
    unpack_coded,
    unpack_columns,
)
from starledger.llm.batches import (
    iter_chunks,
    prepare_workers,
    sanitized_text,
    settle_worker,
)
from starledger.llm.kneser_ney import (
    END,
    FIRST_SYMBOL,
    START,
    Ngrams,
    discounts_from_counts,
)
from starledger.llm.words import ALPHANUMERIC_OR_MARKS, TokenizedBatch
from starledger.scratch import BucketedScratchTable, Materialized, materialize
from starledger.session import default_settings, eager_shuffle_cleanup

BLOCK_TOKENS_SETTING = "spark.starledger.llm.blockTokens"

_DEFAULT_BLOCK_TOKENS = 1_200_000
_CACHED_TOKENS = 16_000
_BUCKETS_PER_PASS = 12
_NUM_SHARDS = 16
_UNCOUNTED = -1

# Highest-order responses are small. The others accumulate, so each pass is smaller than the last.
_MIN_PASSES = 3
_MAX_PASSES = 5
_PASS_RATIO = 0.8

# With Spark's default file open cost of 4 MB, a task would read only one or two blocks.
_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# Per-model count statistics (``tally``): counts of counts for 1, 2, 3, 4 and 5+, and the total count.
_NUM_COUNT_STATS = 6

_BINARY_TYPE = pa.binary()
_BLOCK_KEY_FIELDS = {"block": pa.int64(), "lot": pa.int32()}
_TEXT_FIELDS = dict.fromkeys(
    ["text_keys", "sizes", "terms", "numbers", "occurrences", "ids"], _BINARY_TYPE
)
_ROLE_FIELDS = {"model": pa.int32(), "scored": pa.bool_()}
_SIZE_FIELDS = dict.fromkeys(["tokens", "term_count", "words"], pa.int64())
_NEW_BLOCK_SCHEMA = pa.schema(_TEXT_FIELDS | _SIZE_FIELDS | {"shapes": _BINARY_TYPE})
_BLOCK_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | _ROLE_FIELDS
    | _TEXT_FIELDS
    | {"sums": pa.list_(_BINARY_TYPE), "offers": pa.list_(_BINARY_TYPE)}
)
_INITIAL_BLOCK_SCHEMA = _BLOCK_SCHEMA.append(_NEW_BLOCK_SCHEMA.field("shapes"))
_INDEXED_BLOCK_SCHEMA = pa.schema(
    [*_INITIAL_BLOCK_SCHEMA, ("owned", _BINARY_TYPE), ("word_counts", _BINARY_TYPE)]
)
_LOOKUP_REQUEST_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | {
        "model": pa.int32(),
        "bucket": pa.int32(),
        "keys": _BINARY_TYPE,
        "counts": _BINARY_TYPE,
    }
)
_LOOKUP_RESPONSE_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | {
        "bucket": pa.int32(),
        "sums": _BINARY_TYPE,
        "owned": _BINARY_TYPE,
        "ranks": _BINARY_TYPE,
    }
    | {"tally": pa.list_(pa.int64())}
)
_SCORE_SCHEMA = pa.schema(
    {"key": pa.int64(), "tokens": pa.int64(), "sums": pa.list_(pa.float64())}
)

_ShapeFunction = Callable[[pa.Array], np.ndarray]


def text_key() -> Column:
    """Return the join key of a text in the output of :func:`compute_log_likelihoods`."""
    return xxhash64(sanitized_text())


def _pack_hashes(hashes: np.ndarray) -> bytes:
    """Serialize hashes, delta-encoding the top three bytes, which compress well when sorted.

    The other five bytes are effectively random and are stored uncompressed.
    """
    high = (hashes >> 32).astype(np.uint32)
    deltas = np.diff(high >> 8, prepend=np.uint32(0)) & 0xFFFFFF
    count = len(hashes).to_bytes(4, "little")
    return b"".join([count, hashes.astype("<u4"), high.astype(np.uint8), pack(deltas)])


def _unpack_hashes(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    hashes = np.cumsum(unpack(packed[4 + 5 * count :])).view(np.uint64)
    hashes <<= 8
    hashes |= np.frombuffer(packed, np.uint8, count, 4 + 4 * count)
    hashes <<= 32
    hashes |= np.frombuffer(packed, "<u4", count, 4)
    return hashes


def _build_block(chunks: Sequence[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Merge chunks into one row. Texts are wrapped in ``START``/``END``; frequent terms get low IDs."""
    keys, sizes, terms, ids, *shapes = zip(*chunks)
    offsets = sizes_to_bounds([len(chunk_terms) for chunk_terms in terms])
    keys, sizes, terms = map(np.concatenate, (keys, sizes, terms))
    terms, term_indices = unique_with_inverse(terms.view(np.uint64))
    ids = np.concatenate(
        [term_indices[offset:][chunk_ids] for offset, chunk_ids in zip(offsets, ids)]
    )
    occurrences = np.bincount(ids)
    frequency_order = np.argsort(-occurrences, kind="stable")
    ranks = np.empty(len(terms), np.uint32)
    ranks[frequency_order] = FIRST_SYMBOL + np.arange(len(terms))
    ids = ranks.take(ids)
    ids = np.insert(
        ids,
        np.repeat(sizes_to_bounds(sizes), 2)[1:-1],
        np.tile([START, END], len(sizes)),
    )
    terms = np.insert(terms[frequency_order], 0, [START, END])
    block = {
        "text_keys": keys.tobytes(),
        "sizes": pack(sizes + 2),
        "terms": _pack_hashes(terms),
        "occurrences": pack(
            np.insert(occurrences[frequency_order], 0, [len(sizes)] * 2)
        ),
        "ids": pack(ids),
        "tokens": len(ids),
        "term_count": len(terms),
        "words": sizes.sum(),
    }
    if shapes:
        term_shapes = np.empty(len(frequency_order), np.int64)
        term_shapes[term_indices] = np.concatenate(shapes[0])
        block["shapes"] = pack(term_shapes[frequency_order])
    return pa.RecordBatch.from_pylist([block], _NEW_BLOCK_SCHEMA)


def _blocks(
    docs: DataFrame, block_tokens: int, shapes_of: _ShapeFunction | None
) -> DataFrame:
    def tokenize_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        buffer, num_tokens = [], 0
        for texts, keys in (
            chunk for batch in batches for chunk in iter_chunks(*batch.columns)
        ):
            words = TokenizedBatch(texts, ALPHANUMERIC_OR_MARKS)
            hashes = words.fingerprints()
            ids, unique_positions = distinct(hashes)
            chunk = (
                keys.to_numpy().copy(),
                words.counts,
                hashes.take(unique_positions),
                ids,
            )
            buffer.append(
                (*chunk, shapes_of(words.spelled(unique_positions)))
                if shapes_of
                else chunk
            )
            num_tokens += len(ids) + 2 * len(texts)
            if num_tokens >= block_tokens:
                yield _build_block(buffer)
                buffer, num_tokens = [], 0
        if buffer:
            yield _build_block(buffer)

    texts = docs.select(sanitized_text(), text_key())
    return texts.mapInArrow(tokenize_into_blocks, from_arrow_schema(_NEW_BLOCK_SCHEMA))


class Block:
    """A stored block of tokenized texts whose fields are decoded lazily."""

    def __init__(self, row: dict):
        self._row = row

    @cached_property
    def text_keys(self) -> np.ndarray:
        """The :func:`text_key` of each text."""
        return np.frombuffer(self._row["text_keys"], np.int64)

    @cached_property
    def terms(self) -> np.ndarray:
        """``START``, ``END`` and the hashes of the distinct words."""
        if self._row["terms"]:
            return _unpack_hashes(self._row["terms"])
        return mix64(np.cumsum(unpack(self._row["numbers"], np.uint64)))

    @cached_property
    def occurrences(self) -> np.ndarray:
        """The frequency of each of the ``terms`` within this block."""
        return unpack(self._row["occurrences"])

    @cached_property
    def ids(self) -> np.ndarray:
        """The index into ``terms`` of the token at each position."""
        return unpack(self._row["ids"], np.uint32)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The token offsets of the text boundaries."""
        return sizes_to_bounds(unpack(self._row["sizes"]))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The signed hashes of the distinct words, excluding ``START`` and ``END``."""
        return self.terms[FIRST_SYMBOL:].view(np.int64)

    @cached_property
    def shapes(self) -> np.ndarray:
        """The word shape of each of the ``word_hashes``, if shapes were stored."""
        return unpack(self._row["shapes"])

    @cached_property
    def word_counts(self) -> np.ndarray:
        """The corpus-wide count of each word, with one row per corpus, if shapes were stored."""
        return unpack_columns(self._row["word_counts"])

    @cached_property
    def owned(self) -> np.ndarray:
        """A mask of the words for which this block is the sole owner, if shapes were stored."""
        return unpack(self._row["owned"], bool)

    def symbol_grams(self, symbols: np.ndarray, order: int) -> Ngrams:
        """Return the n-grams of the texts after mapping each word to its entry in ``symbols``."""
        symbols = np.concatenate([[START, END], symbols]).astype(np.int32)
        ngram_ids, positions = distinct(
            np.concatenate([*self.hashes(order, mix64(symbols))])
        )
        # Skip the first distinct n-gram: it is the start-of-text marker, not a token.
        columns, positions = [], positions[1:]
        for _ in range(order):
            columns.insert(0, symbols.take(self.ids.take(positions)))
            positions = positions - (columns[0] != START)
        return (
            columns,
            ngram_ids.compress(ngram_ids > 0) - 1,
            self.bounds - np.arange(len(self.bounds)),
        )

    def stretches(self) -> Iterator[np.ndarray]:
        """Yield ``bounds`` in chunks of whole texts, sized so their arrays fit in the CPU cache."""
        size = self.bounds[-1]
        split_points = np.searchsorted(
            self.bounds, [*range(0, size, _CACHED_TOKENS), size]
        )
        return (
            self.bounds[first : last + 1]
            for first, last in pairwise(np.unique(split_points))
        )

    def hashes(
        self, length: int, terms: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield, chunk by chunk, the hash of the ``length`` terms ending at each position.

        Short contexts are padded with ``START``. Pass ``terms`` to override the block's own terms.
        """
        terms = self.terms if terms is None else terms
        for bounds in self.stretches():
            hashes = symbols = terms.take(self.ids[bounds[0] : bounds[-1]])
            for _ in range(length - 1):
                hashes = np.concatenate(
                    [symbols[:1], hash_combine([hashes[:-1], symbols[1:]])]
                )
                hashes[bounds[:-1] - bounds[0]] = START
            yield hashes

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply ``sort_and_group_hashes`` to the block's n-gram :meth:`hashes`."""
        return sort_and_group_hashes(np.concatenate([*self.hashes(length)]))

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each position."""
        keys, sort_order, is_new = (
            self.runs(length) if length > 1 else sort_and_group_hashes(self.terms)
        )
        ngram_ids = inverse_indices(sort_order, is_new)
        return keys, ngram_ids if length > 1 else ngram_ids.take(self.ids)

    def spread(self, length: int, codes: np.ndarray) -> np.ndarray:
        """Expand ``codes``, ordered like :meth:`grams`, to the positions where each n-gram ends."""
        codes = codes.astype(np.min_scalar_type(codes.max()))
        if length == 1:
            return codes.take(unique_with_inverse(self.terms)[1]).take(self.ids)
        _, sort_order, is_new = self.runs(length)
        is_new[0] = False
        position_codes = np.empty(len(sort_order), codes.dtype)
        position_codes[sort_order] = codes.take(np.cumsum(is_new))
        return position_codes

    def examples(self, length: int) -> np.ndarray:
        """Return one end position for each distinct n-gram in :meth:`grams`."""
        _, sort_order, is_new = self.runs(length)
        return sort_order.compress(is_new)


def _split_range_geometrically(
    total: int, count: int, ratio: float = 1.0
) -> list[range]:
    """Split ``range(total)`` into ``count`` non-empty ranges, each about ``ratio`` times the last."""
    cum_weights = np.cumsum([0, *ratio ** np.arange(count)])
    bounds = [
        n + round((total - count) * weight / cum_weights[-1])
        for n, weight in enumerate(cum_weights)
    ]
    return [range(*pair) for pair in pairwise(bounds)]


@dataclass(frozen=True)
class _NgramLevel:
    """Hash-range partitioning of n-grams of one ``length`` into ``passes`` averaging ``buckets`` each.

    Each pass has ``ratio`` times as many buckets as the previous one. If ``ranked``, responses also
    include the rank of each key within its bucket.
    """

    length: int
    models: int
    passes: int
    buckets: int
    ratio: float = 1.0
    ranked: bool = False

    @classmethod
    def sized(
        cls, length: int, order: int, models: int, keys: int, keys_per_bucket: int
    ) -> _NgramLevel:
        max_passes, ratio = (
            (_MIN_PASSES, 1.0) if length == order else (_MAX_PASSES, _PASS_RATIO)
        )
        buckets = max(1, math.ceil(keys / keys_per_bucket))
        passes = min(max_passes, math.ceil(buckets / _BUCKETS_PER_PASS))
        return cls(length, models, passes, math.ceil(buckets / passes), ratio)

    @property
    def turns(self) -> list[range]:
        return _split_range_geometrically(
            self.passes * self.buckets, self.passes, self.ratio
        )

    def lowest(self, bucket: int) -> int:
        return (bucket << 64) // (self.passes * self.buckets)

    def cuts(
        self, keys: np.ndarray, buckets: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        lower_bounds = np.array([self.lowest(bucket) for bucket in buckets], np.uint64)
        return pairwise([*np.searchsorted(keys, lower_bounds), len(keys)])

    def due(self, block: Block, buckets: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes and counts of a block's distinct n-grams in ``buckets``."""
        low = self.lowest(buckets.start)
        high = self.lowest(buckets.stop) - 1
        if self.length == 1:
            term_indices = np.flatnonzero((block.terms >= low) & (block.terms <= high))
            keys, sort_order, _ = sort_and_group_hashes(block.terms.take(term_indices))
            return keys, block.occurrences.take(term_indices.take(sort_order))
        chunks = block.hashes(self.length)
        hashes = np.concatenate(
            [chunk.compress((chunk >= low) & (chunk <= high)) for chunk in chunks]
        )
        hashes.sort()
        run_starts = np.flatnonzero(
            np.append(len(hashes) > 0, hashes[1:] != hashes[:-1])
        )
        return hashes.take(run_starts), np.diff(run_starts, append=len(hashes))

    def questions(self, block: dict, turn: int) -> pa.RecordBatch:
        """Build a block's lookup requests for one pass, with its ``offer`` counts or else raw counts."""
        buckets = self.turns[turn]
        keys, occurrences = self.due(Block(block), buckets)
        if block["offer"]:
            dictionary, codes = unpack_coded(block["offer"])
        else:
            dictionary, codes = dictionary_encode(occurrences[None] * (keys != START))
        rows = [
            block
            | dict(
                bucket=n,
                keys=_pack_hashes(keys[lo:hi]),
                counts=pack_dictionary_encoded(dictionary, codes[lo:hi]),
            )
            for n, (lo, hi) in zip(buckets, self.cuts(keys, buckets))
            if lo < hi
        ]
        return pa.RecordBatch.from_pylist(rows, _LOOKUP_REQUEST_SCHEMA)

    def answers(self, bucket: pa.Table) -> pa.Table:
        """Respond to each request with per-model sums for its keys. The first also gets the ``tally``."""
        rows = bucket.sort_by("block").to_pylist()
        request_keys = [_unpack_hashes(row["keys"]) for row in rows]
        keys, key_indices = unique_with_inverse(np.concatenate(request_keys))
        key_indices = np.split(
            key_indices, sizes_to_bounds([len(hashes) for hashes in request_keys])[1:-1]
        )
        num_counters = len(unpack_columns(rows[0]["counts"]))
        sums = np.zeros((self.models, num_counters, len(keys)), np.int64)
        unowned = np.ones((self.models, len(keys)), bool)
        for row, indices in zip(rows, key_indices):
            owned = np.zeros(len(indices), bool)
            if row["model"] != _UNCOUNTED:
                dictionary, codes = unpack_coded(row["counts"])
                is_nonzero = dictionary.any(axis=0).take(codes)
                targets = indices.compress(is_nonzero)
                increments = dictionary.take(codes.compress(is_nonzero), axis=1)
                for total, counts in zip(sums[row["model"]], increments):
                    np.add.at(total, targets, counts)
                owned = unowned[row["model"]].take(indices)
                unowned[row["model"]][indices] = False
            row["owned"] = np.packbits(owned).tobytes()
        dictionary, codes = dictionary_encode(sums.reshape(-1, len(keys)))
        codes = codes.astype(np.min_scalar_type(dictionary.shape[1]))
        for row, indices in zip(rows, key_indices):
            row["sums"] = pack_dictionary_encoded(dictionary, codes.take(indices))
            row["ranks"] = pack(np.diff(indices, prepend=0)) if self.ranked else None
        count_stats = [
            [*np.bincount(np.minimum(counts, 5), minlength=6)[1:], counts.sum()]
            for counts in sums[:, 0]
        ]
        rows[0]["tally"] = np.append(count_stats, sums[:, 0].any(axis=0).sum())
        return pa.Table.from_pylist(rows, _LOOKUP_RESPONSE_SCHEMA)

    def offers(self, block: Block, counts: np.ndarray) -> list[bytes]:
        """Derive this level's counts, per pass, from the ``counts`` of a block's owned (n+1)-grams.

        Each (n+1)-gram adds one to its suffix's continuation count. A context gets the number of
        its extensions with a count of 1, 2, and 3 or more, and their total count in excess of 3.
        """
        positions = block.examples(self.length + 1).compress(counts > 0)
        keys, ngram_ids = block.grams(self.length)
        counts = counts.compress(counts > 0)
        contexts = ngram_ids.take(positions - 1)
        partial_counts = np.empty((5, len(keys)), np.int64)
        partial_counts[0] = np.bincount(ngram_ids.take(positions), minlength=len(keys))
        for row, mask in zip(
            partial_counts[1:], (counts == 1, counts == 2, counts > 2)
        ):
            row[:] = np.bincount(contexts.compress(mask), minlength=len(keys))
        frequent = np.flatnonzero(counts > 3)
        partial_counts[4] = np.bincount(
            contexts[frequent], counts[frequent] - 3, len(keys)
        )
        first_buckets = [buckets.start for buckets in self.turns]
        return [
            pack_columns(partial_counts[:, lo:hi])
            for lo, hi in self.cuts(keys, first_buckets)
        ]


def _ask(blocks: DataFrame, level: _NgramLevel, turn: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        return (
            level.questions(block, turn)
            for batch in batches
            for block in batch.to_pylist()
        )

    def build_responses(bucket: pa.Table) -> pa.Table:
        settle_worker()
        return level.answers(bucket)

    partial_counts = get("offers", turn).alias("offer")
    # Every bucket responds to all shards; without the hint, each task would write a file per shard.
    return (
        blocks.select(*_BLOCK_KEY_FIELDS, "model", *_TEXT_FIELDS, partial_counts)
        .mapInArrow(build_requests, from_arrow_schema(_LOOKUP_REQUEST_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(build_responses, from_arrow_schema(_LOOKUP_RESPONSE_SCHEMA))
        .hint("rebalance", "lot")
    )


def _decode_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's dictionary-encoded n-gram sums in hash order, and its ownership mask."""
    rows = responses.sort_by("bucket").select(["sums", "owned"]).to_pylist()
    bucket_dicts, codes_by_bucket = zip(*[unpack_coded(row["sums"]) for row in rows])
    dictionary, merged_codes = dictionary_encode(np.hstack(bucket_dicts))
    offsets = sizes_to_bounds([bucket_dict.shape[1] for bucket_dict in bucket_dicts])
    codes = [
        merged_codes[offset:].take(bucket_codes)
        for offset, bucket_codes in zip(offsets, codes_by_bucket)
    ]
    owned = [
        np.unpackbits(np.frombuffer(row["owned"], np.uint8), count=len(bucket_codes))
        for row, bucket_codes in zip(rows, codes_by_bucket)
    ]
    return dictionary, np.concatenate(codes), np.concatenate(owned)


def _assign_word_ids(blocks: DataFrame, responses: DataFrame) -> DataFrame:
    """Add corpus-wide word counts to the blocks and replace their word hashes with global IDs.

    A word's ID combines its bucket and its rank in that bucket. These are dense and compress well.
    """

    def assign_ids(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        settle_worker()
        (block,), (dictionary, codes, owned) = (
            block_table.to_pylist(),
            _decode_responses(block_responses),
        )
        rows = block_responses.sort_by("bucket").select(["bucket", "ranks"]).to_pylist()
        word_ids = [
            (row["bucket"] << 32) + np.cumsum(unpack(row["ranks"])) for row in rows
        ]
        term_indices = unique_with_inverse(Block(block).terms)[1]
        deltas = np.diff(np.concatenate(word_ids).take(term_indices), prepend=0)
        # A word has one owner per corpus. Keep only the owner in the first corpus that contains it.
        owned &= ((dictionary > 0).argmax(axis=0) == block["model"]).take(codes)
        block |= {
            "terms": None,
            "numbers": pack(deltas.view(np.uint64)),
            "owned": pack(owned.take(term_indices[FIRST_SYMBOL:])),
            "word_counts": pack_dictionary_encoded(
                dictionary, codes.take(term_indices[FIRST_SYMBOL:])
            ),
        }
        return pa.Table.from_pylist([block], _INDEXED_BLOCK_SCHEMA)

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(assign_ids, from_arrow_schema(_INDEXED_BLOCK_SCHEMA))


def _propagate_to_lower_order(
    blocks: DataFrame, responses: DataFrame, lower_level: _NgramLevel
) -> DataFrame:
    """Prepend responses to scored blocks' ``sums`` and store the next level's counts in ``offers``."""

    def propagate_counts(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        settle_worker()
        (block,), (dictionary, codes, owned) = (
            block_table.to_pylist(),
            _decode_responses(block_responses),
        )
        counts = (
            np.split(dictionary, lower_level.models)[block["model"]][0].take(codes)
            * owned
        )
        block["offers"] = lower_level.offers(Block(block), counts)
        if block["scored"]:
            block["sums"].insert(0, pack_dictionary_encoded(dictionary, codes))
        return pa.Table.from_pylist([block], _BLOCK_SCHEMA)

    projected_df = blocks.select(*_BLOCK_SCHEMA.names).drop("offers")
    cogrouped = projected_df.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(propagate_counts, from_arrow_schema(_BLOCK_SCHEMA))


class _NgramEstimate:
    """Kneser-Ney estimates for one model and order, from n-gram ``counts`` and ``context_stats``.

    The unigram backoff weight includes the uniform probability ``uniform_prob``.
    """

    def __init__(
        self,
        counts: np.ndarray,
        context_stats: np.ndarray,
        tally: np.ndarray,
        uniform_prob: float = 1.0,
    ):
        discounts = np.array([0, *discounts_from_counts(tally[:4].tolist())])
        n1, n2, n3_plus, excess = context_stats
        discount_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
        self._kept = counts - discounts[np.minimum(counts, 3)]
        self._total = np.maximum(n1 + 2 * n2 + 3 * n3_plus + excess, 1.0)
        self._left = np.where(discount_mass > 0, discount_mass / self._total, 1)
        self._backoff = np.log(self._left * uniform_prob).astype(np.float32)

    def interpolated(
        self,
        ngrams: np.ndarray,
        contexts: np.ndarray | int,
        lower_order_probs: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram probabilities, interpolated with those of their suffixes, and log weights.

        The weight is this order's contribution to the log-probability: a backoff term plus a gain
        term, rounded to the precision of a stored model's entries.
        """
        discounted_probs = self._kept.take(ngrams) / self._total.take(contexts)
        backoff_probs = self._left.take(contexts) * lower_order_probs
        gain = np.log1p(discounted_probs / backoff_probs).astype(np.float32)
        return discounted_probs + backoff_probs, np.add(
            self._backoff.take(contexts), gain, dtype=np.float64
        )


def _score_blocks(
    blocks: DataFrame, responses: DataFrame, level_stats: np.ndarray
) -> DataFrame:
    """Compute the log-likelihoods of each scored text, given the unigram ``responses``.

    ``level_stats`` has a row per order: per-model count statistics, then the distinct n-gram count.
    """
    count_stats = level_stats[:, :-1].reshape(len(level_stats), -1, _NUM_COUNT_STATS)
    # The vocabulary covers the known words, the end-of-text marker and one unknown-word token.
    models = count_stats.shape[1]
    vocab_size = max(level_stats[0, -1], 1) + 1

    def score_texts(
        block: Block,
        sums: Sequence[np.ndarray],
        codes: Sequence[np.ndarray],
        model: int,
    ) -> Iterator[np.ndarray]:
        stats, *higher_order_stats = count_stats[:, model]
        n1 = stats[0]
        n2 = stats[1]
        n3_plus = stats[2:-1].sum()
        context_stats = np.array(
            [[n1], [n2], [n3_plus], [stats[-1] - n1 - 2 * n2 - 3 * n3_plus]]
        )
        unigram_estimate = _NgramEstimate(
            sums[0][0], context_stats, stats, 1 / vocab_size
        )
        unigram_probs, unigram_log_probs = unigram_estimate.interpolated(
            np.arange(sums[0].shape[1]), 0, 1 / vocab_size
        )
        higher_order_estimates = [
            _NgramEstimate(ngram_sums[0], context_sums[1:], stats)
            for (context_sums, ngram_sums), stats in zip(
                pairwise(sums), higher_order_stats
            )
        ]
        for bounds in block.stretches():
            chunk_codes = [
                level_codes[bounds[0] : bounds[-1]].astype(np.int64)
                for level_codes in codes
            ]
            probs = unigram_probs.take(chunk_codes[0])
            log_probs = unigram_log_probs.take(chunk_codes[0])
            for estimate, (lower_codes, ngram_codes) in zip(
                higher_order_estimates, pairwise(chunk_codes)
            ):
                probs, weights = estimate.interpolated(
                    ngram_codes, np.roll(lower_codes, 1), probs
                )
                log_probs += weights
            log_probs[bounds[:-1] - bounds[0]] = 0
            yield reduce_segments(np.add, log_probs, bounds - bounds[0])

    def score_block(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        if not len(block_table):
            return _SCORE_SCHEMA.empty_table()
        settle_worker()
        (row,) = block_table.to_pylist()
        block = Block(row)
        levels = [
            _decode_responses(block_responses)[:2],
            *map(unpack_coded, row["sums"]),
        ]
        codes = [
            block.spread(length, codes) for length, (_, codes) in enumerate(levels, 1)
        ]
        sums_by_model = enumerate(
            zip(*[np.split(dictionary, models) for dictionary, _ in levels])
        )
        log_probs = [
            np.concatenate([*score_texts(block, sums, codes, model)])
            for model, sums in sums_by_model
        ]
        text_scores = matrix_to_arrow(np.column_stack(log_probs))
        return pa.table(
            [block.text_keys, np.diff(block.bounds) - 1, text_scores],
            schema=_SCORE_SCHEMA,
        )

    cogrouped = (
        blocks.where("scored")
        .drop("offers")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(score_block, from_arrow_schema(_SCORE_SCHEMA))


def _build_all_blocks(
    docs: DataFrame,
    corpora: Sequence[DataFrame],
    block_tokens: int,
    shapes_of: _ShapeFunction | None,
) -> DataFrame:
    """Build blocks for all texts. If ``docs`` is in ``corpora``, its blocks are counted and scored."""
    docs_model = next(
        (model for model, df in enumerate(corpora) if df is docs), _UNCOUNTED
    )
    block_dfs = [
        _blocks(df, block_tokens, shapes_of).withColumns(
            {"model": lit(n), "scored": lit(n == docs_model)}
        )
        for n, df in (dict(enumerate(corpora)) | {docs_model: docs}).items()
    ]
    blocks = reduce(DataFrame.union, block_dfs).withColumn(
        "block", monotonically_increasing_id()
    )
    shard = (col("block") + spark_partition_id()) % _NUM_SHARDS
    empty_array = array().cast("array<binary>")
    return blocks.withColumns(
        {"lot": shard.cast("int"), "sums": empty_array, "offers": empty_array}
    )


def _create_shards(
    spark: SparkSession, purpose: str, schema: pa.Schema
) -> BucketedScratchTable:
    return BucketedScratchTable(spark, purpose, from_arrow_schema(schema), _NUM_SHARDS)


@dataclass(frozen=True)
class WordBlocks:
    """Stored blocks of about ``block_tokens`` tokens each, with their total token and term counts.

    ``words`` counts only the words in the training corpora.
    """

    spark: SparkSession
    lots: BucketedScratchTable
    models: int
    block_tokens: int
    tokens: int
    terms: int
    words: int

    def counted(self) -> DataFrame:
        """Return the training corpora's rows, each tagged by ``model`` and readable as a :class:`Block`."""
        return self.lots.read().where(col("model") != _UNCOUNTED)

    def scored(self) -> DataFrame:
        """Return the rows of the documents to score, each readable as a :class:`Block`."""
        return self.lots.read().where("scored")

    def level(self, length: int, order: int) -> _NgramLevel:
        """Return the partitioning of n-grams of this ``length`` for a model of the given ``order``."""
        keys = self.tokens if length > 1 else self.terms
        return _NgramLevel.sized(length, order, self.models, keys, self.block_tokens)


def _run_lookup_passes(
    spark: SparkSession, blocks: BucketedScratchTable, level: _NgramLevel
) -> tuple[BucketedScratchTable, np.ndarray]:
    """Return all passes' responses, and per-model count statistics followed by the distinct key count."""
    responses = _create_shards(spark, "gram-sums", _LOOKUP_RESPONSE_SCHEMA)
    sums = [
        zeroifnull(F.sum(col("tally")[n]))
        for n in range(level.models * _NUM_COUNT_STATS + 1)
    ]
    pass_stats = [
        responses.append(_ask(blocks.read(), level, pass_index), tally=array(*sums))[
            "tally"
        ]
        for pass_index in range(level.passes)
    ]
    return responses, np.sum(pass_stats, axis=0)


def _consume_shards(
    blocks: BucketedScratchTable,
    responses: BucketedScratchTable,
    shard_ranges: Sequence[range],
) -> Iterator[list[DataFrame]]:
    """Yield the blocks and responses of each shard range, discarding the shards after use."""
    for shard_range in shard_ranges:
        yield [blocks.read(shard_range), responses.read(shard_range)]
        blocks.discard(shard_range)
        responses.discard(shard_range)


def _with_vocabulary(texts: WordBlocks) -> WordBlocks:
    responses, _ = _run_lookup_passes(
        texts.spark, texts.lots, replace(texts.level(1, 1), ranked=True)
    )
    shards = _create_shards(texts.spark, "word-blocks", _INDEXED_BLOCK_SCHEMA)
    for shard_dfs in _consume_shards(
        texts.lots,
        responses,
        _split_range_geometrically(_NUM_SHARDS, texts.level(2, 2).passes),
    ):
        shards.append(_assign_word_ids(*shard_dfs))
    return replace(texts, lots=shards)


@contextmanager
def word_blocks(
    docs: DataFrame,
    corpora: Sequence[DataFrame],
    shapes_of: _ShapeFunction | None = None,
) -> Iterator[WordBlocks]:
    """Tokenize all texts once for all models and yield the blocks, with Spark configured for them.

    With ``shapes_of``, each block also stores its words' shapes and their counts in the corpora.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    block_tokens = int(spark.conf.get(BLOCK_TOKENS_SETTING, str(_DEFAULT_BLOCK_TOKENS)))
    with eager_shuffle_cleanup(spark), default_settings(spark, _FILE_SETTINGS):
        shards = _create_shards(spark, "word-blocks", _INITIAL_BLOCK_SCHEMA)
        totals = shards.append(
            _build_all_blocks(docs, corpora, block_tokens, shapes_of),
            tokens=zeroifnull(F.sum("tokens")),
            terms=zeroifnull(F.sum("term_count")),
            words=zeroifnull(F.sum(when(col("model") != _UNCOUNTED, col("words")))),
        )
        sizes = [totals[name] for name in ("tokens", "terms", "words")]
        texts = WordBlocks(spark, shards, len(corpora), block_tokens, *sizes)
        if shapes_of:
            texts = _with_vocabulary(texts)
        yield texts
    texts.lots.discard(range(_NUM_SHARDS))


def compute_log_likelihoods(texts: WordBlocks, order: int) -> list[Materialized]:
    """Return materialized batches with one row per scored text and its :func:`text_key` as ``key``.

    ``sums`` holds the text's natural log-probability under each corpus's model, and ``tokens`` the
    number of predicted tokens. The models share one vocabulary. This consumes ``texts``.
    """
    spark, blocks, level_stats = texts.spark, texts.lots, []
    levels = [texts.level(length, order) for length in range(order, 0, -1)]
    for level, lower_level in pairwise(levels):
        responses, count_stats = _run_lookup_passes(spark, blocks, level)
        level_stats.insert(0, count_stats)
        shard_ranges = _split_range_geometrically(
            _NUM_SHARDS, _NUM_SHARDS if level.passes == _MAX_PASSES else level.passes
        )
        previous_blocks, blocks = blocks, _create_shards(
            spark, "word-blocks", _BLOCK_SCHEMA
        )
        for shard_dfs in _consume_shards(previous_blocks, responses, shard_ranges):
            blocks.append(_propagate_to_lower_order(*shard_dfs, lower_level))
    responses, count_stats = _run_lookup_passes(spark, blocks, levels[-1])
    # Scores are small, so each shard range frees enough disk space for one twice its size.
    shard_ranges = _split_range_geometrically(
        _NUM_SHARDS, max(level.passes for level in levels), 2.0
    )
    return [
        materialize(
            _score_blocks(*shard_dfs, np.array([count_stats, *level_stats])),
            "text-scores",
        )
        for shard_dfs in _consume_shards(blocks, responses, shard_ranges)
    ]
