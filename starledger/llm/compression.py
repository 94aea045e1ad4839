"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starledger.llm.arrays import sigmoid
from starledger.llm.batches import TextTransform, annotate
from starledger.llm.labelled import LabelledSample, SampleLimits, fit_on_sample

_NUM_FOLDS = 3
_NEWTON_STEPS = 50

# Selecting short segments from all the training data lets a dictionary cover diverse text.
_DICT_TRAINING_PARAMS = {"k": 64, "d": 8, "split_point": 1.0}


@dataclass(frozen=True)
class CompressionConfig:
    """Settings for dictionary training and compression.

    A dictionary only helps until the compressor has built up history from the text itself. Texts
    are therefore split evenly into blocks of at most ``block_bytes``, compressed independently, so
    that the end of a text has the same weight as its start.
    """

    dictionary_bytes: int = 512 << 10
    block_bytes: int = 2 << 10
    level: int = 3

    def blocks(self, text: bytes) -> list[bytes]:
        """Split ``text`` into consecutive, evenly sized blocks."""
        num_blocks = -(-len(text) // self.block_bytes)
        return [
            text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
            for i in range(num_blocks)
        ]

    def dictionaries(self, texts: np.ndarray, labels: np.ndarray) -> list[bytes]:
        """Train one dictionary per label, using the same size for both to avoid bias."""
        blocks_by_label = [
            [block for text in texts[labels == label] for block in self.blocks(text)]
            for label in (0, 1)
        ]
        size = min(
            self.dictionary_bytes,
            *[sum(map(len, blocks)) for blocks in blocks_by_label],
        )
        params = {**_DICT_TRAINING_PARAMS, "level": self.level}
        try:
            return [
                zstandard.train_dictionary(size, blocks, **params).as_bytes()
                for blocks in blocks_by_label
            ]
        except zstandard.ZstdError:
            # Not enough training data: fall back to the raw text as the dictionary.
            return [b"".join(blocks)[:size] for blocks in blocks_by_label]

    def advantages(
        self, dictionaries: Sequence[bytes], texts: Sequence[bytes]
    ) -> np.ndarray:
        """Return the bytes saved per input byte by the second dictionary relative to the first."""
        blocks_by_text = [self.blocks(text) for text in texts]
        compressed_sizes = []
        for dictionary in dictionaries:
            compress = zstandard.ZstdCompressor(
                self.level,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            compressed_sizes.append(
                [
                    sum(len(compress(block)) for block in blocks)
                    for blocks in blocks_by_text
                ]
            )
        return np.subtract(*compressed_sizes) / np.maximum(
            [len(text) for text in texts], 1
        )


def _fit_logistic(scores: np.ndarray, sample: LabelledSample) -> tuple[float, float]:
    """Fit the Platt (1999) scaling slope and intercept, weighted to the population class priors."""
    labels = sample.labels
    counts = np.bincount(sample.labels)
    targets = np.where(
        labels == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2)
    )
    weights = (np.array(sample.population) / counts)[labels]
    scale = scores.std() or 1.0
    features = np.column_stack([scores / scale, np.ones(len(scores))])

    def log_loss(candidate_coefs: np.ndarray) -> float:
        logits = features @ candidate_coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return coefs[0] / scale, coefs[1]


@dataclass(frozen=True)
class CompressionClassifier:
    """A logistic model of the size difference between low- and high-quality dictionary outputs."""

    compression: CompressionConfig
    dictionaries: Sequence[bytes]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limits: SampleLimits = SampleLimits(),
        compression: CompressionConfig = CompressionConfig(),
    ) -> CompressionClassifier:
        """Fit on a sample of the labelled documents, bounded by ``sample_limits``.

        ``labels`` maps ``doc_id`` to ``label``, where 1 means high quality. Calibration uses
        out-of-fold scores. If either class has fewer than three texts, every score is the prior
        probability of high quality.
        """
        return fit_on_sample(
            docs,
            labels,
            sample_limits,
            lambda sample: cls._from_sample(sample, compression),
        )

    @classmethod
    def _from_sample(
        cls, sample: LabelledSample, compression: CompressionConfig
    ) -> CompressionClassifier:
        if not sample.has_of_each(_NUM_FOLDS):
            return cls(compression, [b"", b""], 0.0, sample.prior_logit)
        texts = sample.texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        out_of_fold_scores = np.empty(len(texts))
        for fold in range(_NUM_FOLDS):
            is_held_out = sample.folds(_NUM_FOLDS) == fold
            dictionaries = compression.dictionaries(
                texts[~is_held_out], sample.labels[~is_held_out]
            )
            out_of_fold_scores[is_held_out] = compression.advantages(
                dictionaries, texts[is_held_out]
            )
        dictionaries = compression.dictionaries(texts, sample.labels)
        return cls(
            compression, dictionaries, *_fit_logistic(out_of_fold_scores, sample)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``size_difference`` and ``quality``, the probability that a text is high quality.

        The difference is the compressed size under the low-quality dictionary minus that under the
        high-quality one, per input byte. Null or empty text has a difference of 0 and is scored
        accordingly. Duplicate rows get the same score. Columns of the same name are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> dict:
            model = broadcast_model.value
            encoded_texts = texts.cast(pa.large_binary()).to_pylist()
            difference = model.compression.advantages(model.dictionaries, encoded_texts)
            quality = sigmoid(model.slope * difference + model.intercept)
            return {"size_difference": difference, "quality": quality}

        return annotate(
            docs, TextTransform("size_difference double, quality double", score_batch)
        )
