"""Fit a classifier on a bounded sample of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from starledger.scratch import materialize
from starledger.shipping import ship_package

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of texts and total bytes to sample per label."""

    texts: int = 2_500
    text_bytes: int = 8 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Deduplicated, untruncated ``texts`` in random order, with binary ``labels`` (0 or 1).

    ``population`` is the number of distinct texts per label before sampling.
    """

    texts: pa.Array
    labels: np.ndarray
    population: tuple[int, int]

    @classmethod
    def of(
        cls, batches: Iterable[pa.RecordBatch], population: tuple[int, int]
    ) -> LabelledSample:
        """Build a sample from ``text`` and ``label`` rows, sorted by the sampling key ``draw``."""
        if not (batch_list := list(batches)):
            return cls(pa.array([], pa.string()), np.empty(0, np.int64), population)
        rows = pa.concat_batches(batch_list).sort_by("draw")
        return cls(rows["text"], rows["label"].to_numpy(), population)

    @property
    def prior_logit(self) -> float:
        """The smoothed log-odds of label 1 in the population (probability 1/3 if it is empty)."""
        return np.log((self.population[1] + 0.5) / (self.population[0] + 1))

    def folds(self, num_folds: int) -> np.ndarray:
        """Assign each text a fold ID below ``num_folds``, stratified by label."""
        fold_ids = np.empty(len(self.labels), np.int64)
        fold_ids[np.argsort(self.labels, kind="stable")] = (
            np.arange(len(fold_ids)) % num_folds
        )
        return fold_ids

    def has_of_each(self, min_count: int) -> bool:
        """Return whether both labels have at least ``min_count`` texts."""
        return bool(np.bincount(self.labels, minlength=2).min() >= min_count)


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    train: Callable[[LabelledSample], Model],
) -> Model:
    """Run ``train`` on an executor with a sample of texts labelled 0 or 1 and return the model.

    Other labels, null IDs and empty texts are ignored. Texts are deduplicated, and conflicting
    labels resolve to 1. Sampling depends only on the texts, and only sampled texts are shuffled.
    """
    sampling_key = xxhash64("text").alias("draw")
    size = octet_length("text").alias("size")
    label = col("label").try_cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).select(
        "doc_id", label.alias("label")
    )
    candidates = materialize(
        docs.select("doc_id", sampling_key, size)
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("label").alias("label"))
        .filter(col("size") > 0),
        "labelled",
        positive=count_if(col("label") == 1),
    )
    sampled_rows = [
        row
        for value in (0, 1)
        for row in _take_within_limits(candidates.rows, value, limits)
    ]
    positive_count = candidates.measures["positive"]
    population = (candidates.row_count - positive_count, positive_count)
    candidates.discard()
    if not sampled_rows:
        return train(LabelledSample.of([], population))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train(LabelledSample.of(batches, population))
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    ship_package(docs.sparkSession)
    columns = dict(zip(("draw", "size", "label"), np.array(sampled_rows, np.int64).T))
    sampled_keys = broadcast(docs.sparkSession.createDataFrame(pa.table(columns)))
    sample = (
        docs.select(sampling_key, size, "text")
        .join(sampled_keys, ["draw", "size"])
        .select("draw", "label", make_valid_utf8("text").alias("text"))
        .dropDuplicates(["draw"])
    )
    (model_row,) = (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return pickle.loads(model_row.model)


def _take_within_limits(
    candidates: DataFrame, label: int, limits: SampleLimits
) -> list[tuple[int, int, int]]:
    eligible = candidates.filter(
        (col("label") == label) & (col("size") <= limits.text_bytes)
    )
    rows = eligible.orderBy("draw").take(limits.texts)
    cumulative_bytes = np.cumsum([row["size"] for row in rows])
    return rows[: np.searchsorted(cumulative_bytes, limits.text_bytes, "right")]
