"""Tests for the compression classifier. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest
import zstandard

from starledger.llm import queries
from starledger.llm.compression import CompressionConfig, CompressionClassifier
from starledger.sources.tables import read_table
from tests.llm.corpora import column, make_documents, labels, make_random_words, prose


def shouted(draw, count):
    return "!!! ".join(make_random_words(draw, count)).upper()


@pytest.mark.parametrize("size", [0, 1, 2048, 2049, 10_000])
def test_blocks_are_bounded_and_reconstruct_input(size):
    text = random.Random(size).randbytes(size)
    blocks = CompressionConfig().blocks(text)
    assert b"".join(blocks) == text and all(0 < len(block) <= 2048 for block in blocks)


@pytest.mark.parametrize("examples", [3, 150])
def test_score_reflects_compressed_sizes_of_full_text(spark, examples):
    rng = random.Random(1)
    train_texts = [
        make_text(rng, 80) for _ in range(examples) for make_text in (prose, shouted)
    ]
    model = CompressionClassifier.fit(
        make_documents(spark, train_texts), labels(spark, [1, 0] * examples)
    )
    test_texts = [
        prose(rng, 80),
        shouted(rng, 80),
        prose(rng, 2000) + shouted(rng, 20_000),
    ]
    scored_df = model.score(make_documents(spark, test_texts))
    quality = column(scored_df, "quality")
    assert quality[0] > 0.5 > max(quality[1:])

    text = test_texts[0].encode()
    negative_size, positive_size = (
        len(
            zstandard.ZstdCompressor(
                3, zstandard.ZstdCompressionDict(dictionary)
            ).compress(text)
        )
        for dictionary in model.dictionaries
    )
    assert column(scored_df, "size_difference")[0] == pytest.approx(
        (negative_size - positive_size) / len(text)
    )


def test_single_class_labels_give_smoothed_prior_as_score(spark):
    docs = make_documents(spark, ["a", "b", "c", None])
    model = CompressionClassifier.fit(docs, labels(spark, [1, 1, 1, 0]))
    assert column(model.score(docs), "quality") == pytest.approx([3.5 / 4.5] * 4)


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scores = queries.quality_scores(spark, large_dir).where("held_out")
    rows = scores.join(read_table(spark, large_dir, "labels"), "doc_id").toPandas()
    acceptance_rate = rows.groupby("quality").predicted.mean()
    assert len(rows) > 1000 and acceptance_rate[1] > 0.97 and acceptance_rate[0] < 0.15
    bins = rows.groupby(np.floor(rows.score * 5))
    assert (bins.score.sum() - bins.quality.sum()).abs().sum() / len(rows) < 0.03
