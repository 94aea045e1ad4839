"""Word n-gram models over one shared, complete vocabulary.

Tokens are runs of letters and digits (with A-Z lowercased) or runs of punctuation and other marks.
A ``FULL_VOCABULARY`` model uses each token's 64-bit hash as its symbol, so every n-gram in the
corpus is counted.

A shape model is a class-based model (Brown et al., 1992) in which only frequent tokens get their
own symbol. Rare tokens are replaced in n-grams by their shape class, and their probability within
that class is estimated from their counts:

    p(word | history) = p(symbol | earlier symbols) * p(word | symbol)

Shape models store no n-grams of rare words, so they cannot memorise noise.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    first,
    lit,
    posexplode,
    struct,
    when,
)

from starledger.llm import kneser_ney
from starledger.llm.arrays import matrix_to_arrow, reduce_segments
from starledger.llm.batches import TextTransform, annotate, flat_map_blocks
from starledger.llm.frames import unique_column_name, checkpoint_to_parquet
from starledger.llm.gram_blocks import (
    Block,
    WordBlocks,
    text_key,
    compute_log_likelihoods,
    word_blocks,
)
from starledger.llm.hashed import Features, HashedTable
from starledger.llm.words import build_byte_classes, flatten_to_bytes, translate
from starledger.operators.skew import skew_aware_join
from starledger.scratch import Materialized, materialize
from starledger.session import eager_shuffle_cleanup

FULL_VOCABULARY = 0.0

# Returns the sum of log p(word | symbol) per text and model, and the symbol n-gram features.
_FeatureExtractor = Callable[[Block], tuple[np.ndarray, Features]]

# A token's shape combines its highest byte class with its length bucket.
_SHAPE_BYTE_CLASSES = build_byte_classes(rb"[\x80-\xff]", rb"[0-9]", rb"[^a-z]")
_LENGTH_BANDS = (4, 8, 16)
_NUM_SHAPES = (max(_SHAPE_BYTE_CLASSES) + 1) * (len(_LENGTH_BANDS) + 1)
_FIRST_WORD_ID = kneser_ney.FIRST_SYMBOL + _NUM_SHAPES

# Additive smoothing, applied to every word in a shape class plus one out-of-vocabulary word.
_PSEUDO_COUNT = 0.5


def _get_shape_ids(terms: pa.Array) -> np.ndarray:
    data, bounds = flatten_to_bytes(terms)
    byte_classes = reduce_segments(
        np.maximum, translate(data, _SHAPE_BYTE_CLASSES), bounds
    )
    length_buckets = np.searchsorted(_LENGTH_BANDS, np.diff(bounds), "right")
    return (
        kneser_ney.FIRST_SYMBOL
        + byte_classes * (len(_LENGTH_BANDS) + 1)
        + length_buckets
    )


def _build_vocabulary(
    blocks: WordBlocks, min_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of frequent words and the log-probabilities of unseen words.

    A word is frequent if it occurs at least ``min_count`` times. There is one unseen-word
    log-probability per model and shape.
    """

    def summarize(row: dict) -> dict:
        block = Block(row)
        is_frequent = block.word_counts.sum(axis=0) >= min_count
        is_rare = block.owned & ~is_frequent
        weights = [None, *block.word_counts.compress(is_rare, axis=1)]
        sums = [
            np.bincount(block.shapes.compress(is_rare), w, _FIRST_WORD_ID)
            for w in weights
        ]
        frequent_hashes = block.word_hashes[block.owned & is_frequent]
        return {
            "frequent": [frequent_hashes],
            "sums": matrix_to_arrow(np.array(sums, int).reshape(1, -1)),
        }

    block_rows = blocks.counted().drop("ids")
    summaries = flat_map_blocks(
        block_rows, "frequent array<long>, sums array<long>", summarize
    )
    materialized = materialize(summaries, "vocabulary")
    vocab_hashes = materialized.rows.select(explode("frequent")).toArrow()[0].to_numpy()
    sums = np.zeros((1 + blocks.models, _FIRST_WORD_ID))
    totals_by_pos = (
        materialized.rows.select(posexplode("sums")).groupBy("pos").sum("col")
    )
    for pos, total in totals_by_pos.collect():
        sums.flat[pos] = total
    materialized.discard()
    class_sizes, counts = sums[0] + 1, sums[1:]
    return np.sort(vocab_hashes), -np.log(counts / _PSEUDO_COUNT + class_sizes).astype(
        np.float32
    )


def _fit_shape_models(
    blocks: WordBlocks, order: int, min_share: float
) -> tuple[DataFrame, _FeatureExtractor]:
    """Fit shape models and return their table entries and feature extractor."""
    min_count = max(min_share * blocks.words, 1)
    vocab_hashes, unseen_log_probs = _build_vocabulary(blocks, min_count)
    broadcast_vocab = blocks.spark.sparkContext.broadcast(vocab_hashes)

    def get_symbols(block: Block) -> np.ndarray:
        symbols = block.shapes.copy()
        is_frequent = block.word_counts.sum(axis=0) >= min_count
        symbols[is_frequent] = _FIRST_WORD_ID + np.searchsorted(
            broadcast_vocab.value, block.word_hashes[is_frequent]
        )
        return symbols

    def extract_ngrams(row: dict) -> kneser_ney.Ngrams:
        block = Block(row)
        return block.symbol_grams(get_symbols(block), order)

    def extract_features(block: Block) -> tuple[np.ndarray, Features]:
        symbols = get_symbols(block)
        log_ratios = np.log1p(block.word_counts / _PSEUDO_COUNT).astype(np.float32)
        log_probs = np.add(
            log_ratios, unseen_log_probs[:, block.shapes], dtype=np.float64
        ) * (symbols < _FIRST_WORD_ID)
        term_log_probs = np.pad(log_probs, [(0, 0), (kneser_ney.FIRST_SYMBOL, 0)])
        sums = [
            reduce_segments(np.add, model_row.take(block.ids), block.bounds)
            for model_row in term_log_probs
        ]
        return np.column_stack(sums), kneser_ney.ngrams_to_features(
            block.symbol_grams(symbols, order)
        )

    counts = kneser_ney.count_block_ngrams(blocks.counted(), extract_ngrams, order)
    weights = kneser_ney.estimate(
        counts, order, blocks.models, alphabet=1 + _NUM_SHAPES + len(vocab_hashes)
    )
    return kneser_ney.build_table_entries(weights, blocks.models), extract_features


def _combine_model_entries(parts: Sequence[DataFrame], num_models: int) -> DataFrame:
    """Union the entries of ``parts``, giving each its own key space and slice of ``values``."""
    zeros = array_repeat(lit(0).cast("float"), num_models)
    padded_parts = [
        part.select(
            col("key").bitwiseXOR(part_idx).alias("key"),
            concat(*["values" if i == part_idx else zeros for i in range(len(parts))]),
            "frequency",
        )
        for part_idx, part in enumerate(parts)
    ]
    return reduce(DataFrame.union, padded_parts).toDF("key", "values", "frequency")


def _fit_shape_table(
    blocks: WordBlocks, order: int, shares: Sequence[float]
) -> tuple[Sequence[_FeatureExtractor], HashedTable]:
    """Fit shape models for each share and return their feature extractors and a combined table."""
    parts, extractors = zip(
        *[_fit_shape_models(blocks, order, share) for share in shares]
    )
    return extractors, HashedTable(
        _combine_model_entries(parts, blocks.models), blocks.models * len(parts)
    )


@dataclass(frozen=True)
class WordModels:
    """Modified Kneser-Ney models of several corpora, with the same vocabulary, order and smoothing.

    Full-vocabulary models are never stored; they are recomputed from ``corpora`` whenever texts are
    scored. Shape models are fitted lazily on first use. Both read the same blocks of word IDs.
    """

    corpora: Sequence[DataFrame]
    order: int
    shares: Sequence[float]
    _fitted: list = field(default_factory=list, init=False, repr=False, compare=False)

    @classmethod
    def fit(
        cls, corpora: Sequence[DataFrame], order: int, *own_symbol_shares: float
    ) -> WordModels:
        """Define one model per share and corpus, ordered by share, over all of the corpus ``text``.

        With ``FULL_VOCABULARY`` (the default), every token gets its own symbol. Any other share
        gives shape models, where a token needs at least that relative frequency to get its own
        symbol. At most ``1 / share`` tokens qualify, which bounds the broadcast vocabulary size.
        """
        shares = own_symbol_shares or (FULL_VOCABULARY,)
        if order < 1 or not all(
            share == FULL_VOCABULARY or 1e-6 <= share <= 1 for share in shares
        ):
            raise ValueError(
                "order must be positive and own_symbol_share 0 or between 1e-6 and 1"
            )
        return cls(corpora, order, shares)

    @property
    def _shape_shares(self) -> list[float]:
        return [share for share in self.shares if share != FULL_VOCABULARY]

    def _shape_models(
        self, blocks: WordBlocks
    ) -> tuple[Sequence[_FeatureExtractor], HashedTable]:
        if not self._fitted:
            self._fitted.append(
                _fit_shape_table(blocks, self.order, self._shape_shares)
            )
        return self._fitted[0]

    @property
    def table(self) -> HashedTable | None:
        """The lookup table for the shape models, or ``None`` if there are none."""
        if self._shape_shares and not self._fitted:
            with word_blocks(self.corpora[0], self.corpora, _get_shape_ids) as blocks:
                self._shape_models(blocks)
        return next((table for _, table in self._fitted), None)

    def log_probabilities(
        self, docs: DataFrame, output_col: str, also: TextTransform | None = None
    ) -> DataFrame:
        """Replace ``text`` with the struct ``output_col`` and add any columns produced by ``also``.

        In the struct, ``sums`` holds the text's natural log-probability under each model, and
        ``tokens`` holds the number of predictions: one per token plus one for the end of the text.
        """
        join_key = unique_column_name(docs, "text_key")
        likelihoods = self._likelihoods(docs).select("key", struct("tokens", "sums"))
        keyed_docs = docs.withColumn(join_key, text_key())
        if also:
            keyed_docs = annotate(keyed_docs, also)
        scores_col = unique_column_name(keyed_docs, "found")
        with eager_shuffle_cleanup(docs.sparkSession):
            joined = skew_aware_join(
                checkpoint_to_parquet(keyed_docs.drop("text")),
                likelihoods.toDF(join_key, scores_col),
                [join_key],
            )
        return joined.withColumn(output_col, col(scores_col)).drop(join_key, scores_col)

    def _likelihoods(self, docs: DataFrame) -> DataFrame:
        """Compute and materialize ``key``, ``tokens`` and ``sums`` for each distinct text."""
        with word_blocks(
            docs, self.corpora, _get_shape_ids if self._shape_shares else None
        ) as blocks:
            parts = [("shapes", self._by_shapes(blocks))] if self._shape_shares else []
            if FULL_VOCABULARY in self.shares:
                parts += [
                    ("words", part)
                    for part in compute_log_likelihoods(blocks, self.order)
                ]

            word_sums, shape_sums = (
                first(when(col("kind") == kind, col("sums")), ignorenulls=True)
                for kind in ("words", "shapes")
            )
            starts = itertools.count(1, blocks.models)
            shape_slices = (
                F.slice(shape_sums, start, blocks.models) for start in starts
            )
            sums = concat(
                *[
                    word_sums if s == FULL_VOCABULARY else next(shape_slices)
                    for s in self.shares
                ]
            )
            tagged = [part.rows.withColumn("kind", lit(kind)) for kind, part in parts]
            by_text = reduce(DataFrame.union, tagged).groupBy("key")
            merged = by_text.agg(first("tokens").alias("tokens"), sums.alias("sums"))
            likelihoods = materialize(merged, "text-scores").rows
        for _, part in parts:
            part.discard()
        return likelihoods

    def _by_shapes(self, blocks: WordBlocks) -> Materialized:
        extractors, table = self._shape_models(blocks)

        def extract_all_features(
            row: dict,
        ) -> tuple[np.ndarray, np.ndarray, list[Features]]:
            block = Block(row)
            emission_log_probs, feature_groups = zip(
                *[extract(block) for extract in extractors]
            )
            features = [
                Features(
                    [keys ^ part_idx for keys in group.keys], group.kinds, group.bounds
                )
                for part_idx, group in enumerate(feature_groups)
            ]
            return block.text_keys, np.hstack(emission_log_probs), features

        return table.add_up_blocks(blocks.scored(), extract_all_features)
