"""Language identification using one character-level Kneser-Ney model per language."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starledger.llm import kneser_ney
from starledger.llm.arrays import sizes_to_bounds
from starledger.llm.frames import (
    compute_quantiles_by_key,
    unique_column_name,
    with_result_columns,
)
from starledger.llm.hashed import Features, HashedTable
from starledger.llm.words import flatten_to_bytes
from starledger.scratch import materialize

UNDETERMINED = "und"

_MAX_LANGUAGES = 1_000
_CALIBRATION_FOLDS = 8
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-12, 7)]
_WORD_SEPARATOR = ord(" ")


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _tokenize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into lowercase letters, collapsing non-letters after a word into one separator."""
    lowered = pc.utf8_lower(texts)
    encoded = flatten_to_bytes(lowered)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32)
    bounds = sizes_to_bounds(pc.utf8_length(lowered).to_numpy())
    is_letter = _build_letter_mask().take(code_points)
    follows_letter = np.pad(is_letter, (1, 0))
    follows_letter[bounds] = False
    token_indices = np.flatnonzero(is_letter | follows_letter[:-1])
    return np.where(is_letter, code_points, _WORD_SEPARATOR)[
        token_indices
    ], np.searchsorted(token_indices, bounds)


def _with_entropies(
    docs: DataFrame, table: HashedTable, order: int, output_col: str
) -> DataFrame:
    """Replace ``text`` with a struct of ``length`` and ``entropies``; null if it has no letters."""

    def extract_features(texts: pa.Array) -> list[Features]:
        return [kneser_ney.extract_ngram_features(*_tokenize_characters(texts), order)]

    length = col(output_col)["tokens"]
    entropies = transform(col(output_col)["sums"], lambda log_prob: -log_prob / length)
    scores = struct(length.alias("length"), entropies.alias("entropies"))
    return table.add_up(docs, extract_features, output_col).withColumn(
        output_col, when(length > 1, scores)
    )


def _negative_log_posterior(
    scores: Column, entropy: Column, sharpness: Column
) -> Column:
    """Return the negative log posterior of the language that scores the text at ``entropy``.

    Adjacent characters are highly correlated, so evidence scales with the square root of length.
    """
    scale = sharpness * sqrt(scores["length"])
    min_entropy = array_min(scores["entropies"])
    normalizer = aggregate(
        scores["entropies"],
        lit(0.0),
        lambda acc, x: acc + exp((min_entropy - x) * scale),
    )
    return (entropy - min_entropy) * scale + log(normalizer)


def _collect_languages(labelled: DataFrame) -> list[str]:
    rows = labelled.select("lang").distinct().orderBy("lang").take(_MAX_LANGUAGES + 1)
    if len(rows) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values; is it a language code?"
        )
    return [language for (language,) in rows]


def _fit_tables(
    examples: DataFrame, num_languages: int, order: int
) -> tuple[HashedTable, HashedTable]:
    """Fit models with and without the holdout (``set_aside``) examples in a single pass."""
    by_fold = examples.withColumn(
        "model", col("language") + num_languages * col("set_aside").cast("int")
    )
    fold_counts = kneser_ney.count_ngrams(by_fold, _tokenize_characters, order)
    language = col("model") % num_languages
    model_ids = when(
        col("model") < num_languages, array(language, language + num_languages)
    )
    counts = (
        fold_counts.withColumn("model", explode(model_ids.otherwise(array(language))))
        .groupBy("model", "gram")
        .agg(F.sum("count").alias("count"))
    )
    alphabet_size = int(_build_letter_mask().sum()) + 2
    weights = materialize(
        kneser_ney.estimate(counts, order, 2 * num_languages, alphabet_size), "weights"
    ).rows
    full_entries, train_entries = (
        kneser_ney.build_table_entries(
            weights.filter(condition).withColumn("model", language), num_languages
        )
        for condition in (col("model") < num_languages, col("model") >= num_languages)
    )
    return HashedTable(full_entries, num_languages), HashedTable(
        train_entries, num_languages
    )


def _calibrate(
    holdout: DataFrame, num_languages: int, reject_share: float
) -> tuple[float, list[float]]:
    """Return the sharpness minimizing log loss on ``holdout``, and per-language entropy limits."""
    label_entropy = col("fit.entropies")[col("language")]
    scored = materialize(
        holdout.filter(col("fit").isNotNull()).withColumn("own", label_entropy),
        "entropies",
    )
    best = (
        scored.rows.withColumn("sharpness", explode(lit(_SHARPNESS_GRID)))
        .groupBy("sharpness")
        .agg(
            avg(
                _negative_log_posterior(col("fit"), col("own"), col("sharpness"))
            ).alias("loss")
        )
        .orderBy(F.round("loss", 4), "sharpness")
        .first()
    )
    # With fewer texts, even a limit at the maximum entropy would reject more than reject_share.
    eligible_languages = (
        scored.rows.groupBy("language").count().filter(col("count") * reject_share >= 1)
    )
    quantiles = compute_quantiles_by_key(
        scored.rows, "language", col("own"), {"limit": 1 - reject_share}
    )
    limits = dict(quantiles.join(eligible_languages, "language", "left_semi").collect())
    scored.discard()
    return best["sharpness"] if best else 1.0, [
        limits.get(n, np.inf) for n in range(num_languages)
    ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character-level models for ``languages``, with their calibration parameters."""

    languages: Sequence[str]
    order: int
    table: HashedTable
    sharpness: float
    entropy_limits: Sequence[float]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, reject_share: float = 0.005
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of all documents with a non-null ``lang``.

        For calibration, one in eight texts is held out and scored by models trained on the rest.
        Each language's entropy limit rejects ``reject_share`` of its holdout texts; a language with
        too few of them has no limit. With no training examples, the only language is ``und``.
        """
        labelled = docs.select("text", col("lang").cast("string")).filter(
            "lang IS NOT NULL"
        )
        languages = _collect_languages(labelled) or [UNDETERMINED]
        examples = labelled.select(
            "text",
            (array_position(lit(languages), col("lang")) - 1)
            .cast("int")
            .alias("language"),
            (pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias("set_aside"),
        )
        full_table, train_table = _fit_tables(examples, len(languages), order)
        holdout = _with_entropies(
            examples.filter("set_aside"), train_table, order, "fit"
        )
        return cls(
            languages,
            order,
            full_table,
            *_calibrate(holdout, len(languages), reject_share),
        )

    def identify(self, docs: DataFrame, min_confidence: float = 0.5) -> DataFrame:
        """Predict each document's language from ``text`` alone, replacing that column with:

        * ``closest_language``: the language with the lowest ``cross_entropy``, in nats per
          character. Ties are broken by name, in ascending order.
        * ``confidence``: the calibrated probability of that language among the trained languages.
        * ``language``: the closest language, or ``und`` if confidence is below ``min_confidence``
          or cross-entropy exceeds the language's limit, as it does for unseen languages.

        Null texts and texts without letters get ``und`` in both language columns, confidence 0 and
        null cross-entropy. Duplicate rows get the same result. Conflicting columns are overwritten.
        """
        scores_col = unique_column_name(docs, "fit")
        scores = col(scores_col)
        entropy = array_min(scores["entropies"])
        language_index = array_position(scores["entropies"], entropy).cast("int") - 1
        closest = get(lit(list(self.languages)), language_index)
        confidence = exp(-_negative_log_posterior(scores, entropy, lit(self.sharpness)))
        within_limit = entropy <= get(lit(list(self.entropy_limits)), language_index)
        is_confident = within_limit & (confidence >= min_confidence)
        return with_result_columns(
            _with_entropies(docs, self.table, self.order, scores_col),
            language=when(is_confident, closest).otherwise(UNDETERMINED),
            closest_language=coalesce(closest, lit(UNDETERMINED)),
            confidence=coalesce(confidence, lit(0.0)),
            cross_entropy=entropy,
        ).drop(scores_col)
