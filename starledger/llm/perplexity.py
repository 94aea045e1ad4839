"""Flag documents that are too short, too repetitive, or perplexity outliers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, lit, log, struct

from starledger.llm.arrays import hash_combine, distinct, window_hashes
from starledger.llm.batches import TextTransform
from starledger.llm.frames import (
    compute_quantiles_by_key,
    unique_column_name,
    checkpoint_to_parquet,
    with_result_columns,
)
from starledger.llm.word_models import FULL_VOCABULARY, WordModels
from starledger.llm.words import (
    NON_SPACE,
    TokenizedBatch,
    build_byte_classes,
    flatten_to_bytes,
    translate,
)
from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize

_SYMBOL_BYTE_CLASSES = build_byte_classes(rb"[#*$%&|<>]")
_LINE_BYTE_CLASSES = build_byte_classes(rb"[^\n]")
_REPEAT_WINDOW = 3
_SLOT_BITS = 12
_SLOTS_PER_WORD = 4
_SCORE_COLUMNS = ("word_perplexity", "perplexity")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`perplexity_filter`.

    Each language's bounds lie ``fence`` interquartile ranges (IQRs) beyond its log-perplexity
    quartiles. Unlike a fixed percentile, this rejects almost nothing from a clean corpus. The IQR
    is floored at ``min_spread`` so that heavy duplication cannot collapse the bounds.
    Both scores use the larger of their two IQRs: the word model scores its training texts so
    similarly that, with its own IQR, a third copy would be enough to flag a text as boilerplate.

    ``own_symbol_share`` applies only to the shape model; the word model uses the full vocabulary.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_spread: float = 0.2
    order: int = 3
    own_symbol_share: float = 1e-3


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    ngram_hashes = window_hashes(words.fingerprints(), _REPEAT_WINDOW)
    text_indices = words.text_numbers
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_REPEAT_WINDOW - 1 :]
    )
    # Identical n-grams in a text hash to the same slot, so single-entry slots can be skipped.
    slots = (ngram_hashes.take(starts) >> (64 - _SLOT_BITS)).view(np.int64)
    slots += _SLOTS_PER_WORD * words.bounds.take(text_indices.take(starts))
    starts = starts.compress((np.bincount(slots) > 1).take(slots))
    ngram_ids, _ = distinct(hash_combine([ngram_hashes[starts], text_indices[starts]]))
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.total(is_repeated)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedBatch(texts, _LINE_BYTE_CLASSES, lower_ascii=False)
    has_word = pc.match_substring_regex(lines.terms, r"[^\x20\x09-\x0D]")
    is_duplicate = has_word.to_numpy(zero_copy_only=False)[lines.ids]
    is_duplicate[distinct(hash_combine([lines.text_numbers, lines.ids]))[1]] = False
    return lines.total(is_duplicate)


def _compute_text_statistics(texts: pa.Array) -> dict:
    words = TokenizedBatch(texts, NON_SPACE, lower_ascii=False)
    data, offsets = flatten_to_bytes(texts)
    symbol_positions = np.flatnonzero(translate(data, _SYMBOL_BYTE_CLASSES).view(bool))
    # Multibyte characters always fall within a word.
    continuation_bytes = np.diff(offsets) - pc.utf8_length(texts).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.sizes) - continuation_bytes,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


TEXT_STATISTICS = TextTransform(
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
    _compute_text_statistics,
)


def _compute_perplexity_bounds(
    scored: DataFrame, language_col: str, bounds_col: str, rules: QualityRules
) -> DataFrame:
    """Compute each score's lower and upper bounds per language, as the struct ``bounds_col``."""
    eligible = scored.filter(~col("base_failed"))
    word_quartiles, shape_quartiles = (
        compute_quantiles_by_key(
            eligible,
            language_col,
            log(name),
            {f"lower_{name}": 0.25, f"upper_{name}": 0.75},
        )
        for name in _SCORE_COLUMNS
    )
    quartiles = {
        name: (col(f"lower_{name}"), col(f"upper_{name}")) for name in _SCORE_COLUMNS
    }
    iqrs = [upper - lower for lower, upper in quartiles.values()]
    margin = rules.fence * greatest(*iqrs, lit(rules.min_spread))
    score_bounds = [
        array(exp(lower - margin), exp(upper + margin)).alias(name)
        for name, (lower, upper) in quartiles.items()
    ]
    language_bounds = word_quartiles.join(shape_quartiles, language_col).select(
        language_col, struct(*score_bounds).alias(bounds_col)
    )
    return materialize(language_bounds, "bands").rows


def perplexity_filter(
    docs: DataFrame,
    clean_text: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Check each document against two base rules and two perplexity ranges for its ``lang``.

    Two modified Kneser-Ney models are trained on all of ``clean_text``, or all of ``docs`` if omitted.
    The word model uses the full vocabulary, and boilerplate scores below its lower bound. Because
    it also memorizes noise in its training data, the shape model represents rare words only by
    shape and count, so noise falls outside its bounds. Returns the columns of ``docs`` except
    ``text``, plus:

    * ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``),
      ``n_dup_lines`` (non-blank lines equal to an earlier one) and ``n_repeat_words`` (words in
      a trigram that occurs more than once in the text).
    * ``base_failed``: too few words or too many repeated words. These texts do not affect the bounds.
    * ``word_perplexity``, ``min_word_perplexity``, ``max_word_perplexity``: the word model's score
      and bounds.
    * ``perplexity``, ``min_perplexity``, ``max_perplexity``: the shape model's score and bounds.
    * ``kept``: the base rules pass and both scores are within their bounds, inclusive.

    Null or blank texts have zero counts and fail. Documents with a null ``lang`` share bounds.
    A language in which every document fails has null bounds. Duplicate rows are counted once per
    occurrence and get identical results. Existing columns with the same names are overwritten.
    """
    corpus = docs if clean_text is None else clean_text
    models = WordModels.fit(
        [corpus], rules.order, FULL_VOCABULARY, rules.own_symbol_share
    )
    likelihood_col, language_col, bounds_col = (
        unique_column_name(docs, name) for name in ("fit", "language", "band")
    )

    def compute_perplexity(model_index: int) -> Column:
        return exp(
            -col(likelihood_col)["sums"][model_index] / col(likelihood_col)["tokens"]
        )

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    with_metrics = with_result_columns(
        models.log_probabilities(docs, likelihood_col, also=TEXT_STATISTICS),
        base_failed=(col("n_words") < rules.min_words) | too_repetitive,
        word_perplexity=compute_perplexity(0),
        perplexity=compute_perplexity(1),
    )
    scored = checkpoint_to_parquet(with_metrics.drop(likelihood_col)).withColumn(
        language_col, struct("lang")
    )

    bound_exprs, is_valid = {}, ~col("base_failed")
    for name in _SCORE_COLUMNS:
        lower = col(bounds_col)[name][0]
        upper = col(bounds_col)[name][1]
        bound_exprs |= {f"min_{name}": lower, f"max_{name}": upper}
        is_valid &= col(name).between(lower, upper)
    with_bounds = skew_aware_join(
        scored,
        _compute_perplexity_bounds(scored, language_col, bounds_col, rules),
        [language_col],
    )
    return with_result_columns(with_bounds, **bound_exprs, kept=is_valid).drop(
        language_col, bounds_col
    )
