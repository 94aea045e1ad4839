"""Score toxicity with a bidirectional recurrent network over sliding windows of each text."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starledger.llm import recurrent
from starledger.llm.arrays import (
    sizes_to_bounds,
    distinct,
    concat_ranges,
    reduce_segments,
    sigmoid,
)
from starledger.llm.batches import TextTransform, annotate
from starledger.llm.embeddings import INPUT_DIM, Embeddings, SubwordIndices
from starledger.llm.frames import pack_documents, unpack_documents
from starledger.llm.labelled import LabelledSample, SampleLimits, fit_on_sample
from starledger.llm.words import ALPHANUMERIC, TokenizedBatch

_WINDOW_BATCH_SIZE = 512
_FOLDS = 8
_STEPS_PER_FOLD = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. ``window`` and ``stride`` are measured in words."""

    window: int = 32
    stride: int = 24
    hidden: int = 8
    steps: int = 256
    texts_per_step: int = 32
    rate: float = 0.03
    embedding_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be between 1 and window, or words would be skipped"
            )


@dataclass(frozen=True)
class Windows:
    """Sliding windows: term IDs per time step, a non-padding mask, and window offsets per text."""

    terms: np.ndarray
    present: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(
        cls, ids: np.ndarray, bounds: np.ndarray, training: TrainingConfig
    ) -> Windows:
        """Build windows that cover every word. Each text's last window ends at its last word."""
        sizes = np.diff(bounds)
        max_offsets = np.maximum(sizes - training.window, 0)
        counts = np.where(sizes > 0, 1 - (-max_offsets // training.stride), 0)
        offsets = concat_ranges(np.zeros_like(counts), counts) * training.stride
        starts = np.repeat(bounds[:-1], counts) + np.minimum(
            offsets, np.repeat(max_offsets, counts)
        )
        positions = starts + np.arange(training.window)[:, None]
        mask = positions < np.repeat(bounds[1:], counts)
        return cls(
            ids[np.where(mask, positions, starts)], mask, sizes_to_bounds(counts)
        )

    def inputs(
        self, vectors: np.ndarray, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs and mask for the windows at ``indices``, given one vector per term."""
        return (
            vectors.take(self.terms[:, indices], axis=0).swapaxes(1, 2),
            self.present[:, indices],
        )


def _count_texts_by_group_and_term(
    batch: TokenizedBatch, groups: np.ndarray, group_count: int
) -> np.ndarray:
    """Return the document frequency of each term within each group of texts."""
    counts = np.zeros((group_count, len(batch.terms)), np.int32)
    for group, (start, end) in zip(groups, pairwise(batch.bounds)):
        counts[group, batch.ids[start:end]] += 1
    return counts


class ToxicityModel:
    """Recurrent toxicity classifier. A text's score is the maximum over its windows."""

    def __init__(self, training: TrainingConfig):
        rng = np.random.default_rng(training.seed)
        self.training = training
        self.embeddings = Embeddings()
        self.weights = recurrent.init_weights(INPUT_DIM, training.hidden, rng)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on a sample of the labelled documents, capped by ``limits``.

        ``labels`` maps ``doc_id`` to ``label``, where 1 means toxic. Unless the sample contains
        both classes, every text with at least one word scores the toxic class prior, which is below
        0.5 if nothing is labelled.
        """
        return fit_on_sample(
            docs, labels, limits, lambda sample: cls._from_sample(sample, training)
        )

    @classmethod
    def _from_sample(
        cls, sample: LabelledSample, training: TrainingConfig
    ) -> ToxicityModel:
        model = cls(training)
        model.weights["output"][:] = 0
        model.weights["output_bias"][:] = sample.prior_logit
        if sample.has_of_each(1):
            model._train(sample)
        return model

    def _train(self, sample: LabelledSample) -> None:
        """Train on texts from one fold per step, using out-of-fold evidence features.

        This avoids target leakage, so the network learns how reliable evidence is for unseen texts.
        """
        training, labels = self.training, sample.labels
        rng = np.random.default_rng(training.seed)
        batch = TokenizedBatch(sample.texts, ALPHANUMERIC)
        subwords = SubwordIndices.of(batch.terms)
        folds = sample.folds(_FOLDS)
        counts = _count_texts_by_group_and_term(
            batch, 2 * folds + labels, 2 * _FOLDS
        ).reshape(_FOLDS, 2, -1)
        evidence = [
            subwords.evidence(counts.sum(axis=0) - fold_counts)
            for fold_counts in counts
        ]

        optimiser = recurrent.Adam(self.weights)
        for step in range(training.steps):
            fold = step // _STEPS_PER_FOLD % _FOLDS
            if step % _STEPS_PER_FOLD == 0:
                self.embeddings.set_evidence(evidence[fold])
            candidates = np.flatnonzero((folds == fold) & (batch.counts > 0))
            text_indices = rng.permutation(candidates)[: training.texts_per_step]
            if len(text_indices):
                lr_scale = min(1.0, 2 * (1 - step / training.steps))
                self._learn(
                    batch,
                    subwords,
                    text_indices,
                    labels[text_indices],
                    optimiser,
                    lr_scale,
                )
        self.embeddings.set_evidence(subwords.evidence(counts.sum(axis=0)))

    def _learn(
        self,
        batch: TokenizedBatch,
        subwords: SubwordIndices,
        text_indices: np.ndarray,
        labels: np.ndarray,
        optimiser: recurrent.Adam,
        lr_scale: float,
    ) -> None:
        """Take one log-loss gradient step, backpropagating through each text's top window."""
        tokens = batch.ids[
            concat_ranges(batch.bounds[text_indices], batch.counts[text_indices])
        ]
        ids, unique_indices = distinct(tokens)
        subwords = subwords.take(tokens[unique_indices])
        vectors = self.embeddings.vectors(subwords)
        windows = Windows.over(
            ids, sizes_to_bounds(batch.counts[text_indices]), self.training
        )
        logits = self._logits(vectors, windows)
        top_windows = np.array(
            [
                start + logits[start:end].argmax()
                for start, end in pairwise(windows.bounds)
            ]
        )

        weight_grads, input_grads = recurrent.compute_gradients(
            self.weights,
            *windows.inputs(vectors, top_windows),
            lambda logit: (sigmoid(logit) - labels) / len(labels),
        )
        optimiser.step(weight_grads, lr_scale * self.training.rate)
        self.embeddings.descend(
            subwords.take(windows.terms[:, top_windows].ravel()),
            input_grads.swapaxes(1, 2).reshape(-1, INPUT_DIM),
            lr_scale * self.training.embedding_rate,
        )

    def _logits(self, vectors: np.ndarray, windows: Windows) -> np.ndarray:
        logits = np.empty(windows.bounds[-1])
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch_slice] = recurrent.forward(
                self.weights, *windows.inputs(vectors, batch_slice)
            )
        return logits

    def score_texts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of :meth:`score` for one batch."""
        batch = TokenizedBatch(texts, ALPHANUMERIC)
        windows = Windows.over(batch.ids, batch.bounds, self.training)
        logits = self._logits(
            self.embeddings.vectors(SubwordIndices.of(batch.terms)), windows
        )
        return {
            "toxicity": reduce_segments(np.maximum, sigmoid(logits), windows.bounds),
            "n_windows": np.diff(windows.bounds),
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity`` (0 to 1) and ``n_windows`` (the number of windows scored) to ``docs``.

        Only ``text`` is read. Null texts and texts without words have no windows and score 0.
        Duplicate rows get identical scores. Existing columns with the same names are overwritten.
        The broadcast model is 16 MB regardless of corpus size.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "toxicity double, n_windows long"
        return annotate(
            docs,
            TextTransform(
                schema, lambda texts: broadcast_model.value.score_texts(texts)
            ),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows that score below ``threshold``, keeping the input columns."""
        return unpack_documents(
            self.score(pack_documents(docs)).filter(col("toxicity") < threshold)
        )
