"""Tests for the RNN toxicity classifier and its training. The insults are invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from starledger.llm import queries, recurrent
from starledger.llm.arrays import sizes_to_bounds
from starledger.llm.labelled import SampleLimits, fit_on_sample
from starledger.llm.toxicity import ToxicityModel, TrainingConfig, Windows
from starledger.sources.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import column, make_documents, labels, make_random_words, prose

INSULTS = ["grumblefax", "grumblefop", "grumblefug", "snarp"]


def make_toxic_text(rng, num_words):
    words = make_random_words(rng, num_words) + rng.choices(INSULTS, k=2)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(3)
    texts = [
        make_toxic_text(rng, 70) if n % 4 == 0 else prose(rng, 70) for n in range(400)
    ]
    return ToxicityModel.fit(
        make_documents(spark, texts), labels(spark, [1, 0, 0, 0] * 100)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grad = recurrent.compute_gradients(
        weights, inputs, mask, lambda logits: 2 * logits
    )
    for values, grad in [
        (inputs, input_grad),
        *[(weights[name], weight_grads[name]) for name in weights],
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append((recurrent.forward(weights, inputs, mask) ** 2).sum())
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


def test_windows_overlap_and_cover_all_words_within_text_bounds():
    sizes = [0, 1, 31, 32, 33, 56, 57, 0, 500]
    bounds = sizes_to_bounds(sizes)
    windows = Windows.over(np.arange(bounds[-1]), bounds, TrainingConfig())
    for text_index in range(len(sizes)):
        window_indices = range(*windows.bounds[text_index : text_index + 2])
        window_terms = [
            set(windows.terms[windows.present[:, n], n]) for n in window_indices
        ]
        assert set().union(*window_terms) == set(
            range(*bounds[text_index : text_index + 2])
        )
        assert all(left & right for left, right in zip(window_terms, window_terms[1:]))


def test_detects_insult_anywhere_in_long_text(spark, model):
    long_text = prose(random.Random(4), 60_000)
    texts = [
        long_text,
        f"{long_text} Snarp!",
        f"grumblefop {long_text}",
        "",
        None,
        "?!",
    ]
    scores = column(model.score(make_documents(spark, texts)), "toxicity")
    assert scores[0] < 0.5 < min(scores[1:3]) and scores[3:] == [0, 0, 0]
    assert column(model.drop_toxic(make_documents(spark, texts)), "doc_id") == [
        0,
        3,
        4,
        5,
    ]


def test_detects_unseen_spelling_from_character_features(model):
    context = prose(random.Random(5), 40)
    scores = model.score_texts(
        pa.array([f"{context} grumblefiz", f"{context} wuzzlefiz"])
    )
    assert scores["toxicity"][0] > 0.5 > scores["toxicity"][1]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    texts = (
        [f"{n:09}" + "x" * (n % 2) * 91 for n in range(300)]
        + ["copy"] * 50
        + [None, ""]
    )
    docs_df = make_documents(spark, texts)
    labels_df = labels(spark, [0, 1] * 149 + [None, 7] + [0, 1] * 26)
    sample, repartitioned_sample = (
        fit_on_sample(
            df, labels_df, SampleLimits(texts=20, text_bytes=1000), lambda x: x
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample.texts == repartitioned_sample.texts and sample.population == (
        149,
        150,
    )
    assert np.bincount(sample.labels).tolist() == [20, 10]


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    results_pdf = scores_df.join(
        read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = results_pdf.groupby("toxic").predicted.mean()
    assert (
        len(results_pdf) > 500 and positive_rates[1] > 0.85 and positive_rates[0] < 0.02
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df, docs_df = (
        read_table(spark, small_dir, name) for name in ("labels", "documents")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    expected = collect_rows(queries.toxicity_scores(spark, small_dir))
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)
