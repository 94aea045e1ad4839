"""Tests for full-vocabulary models on multi-block corpora, including their disk usage."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import udf

from starledger.folders import ManagedFolder
from starledger.llm import gram_blocks
from starledger.llm.arrays import (
    mix64,
    pack,
    pack_columns,
    unique_with_inverse,
    unpack,
    unpack_columns,
)
from starledger.llm.gram_blocks import BLOCK_TOKENS_SETTING
from starledger.llm.word_models import FULL_VOCABULARY, WordModels, _get_shape_ids
from starledger.session import default_settings
from tests.llm.corpora import (
    SOUTHERN_SYLLABLES,
    column,
    make_documents,
    make_unique_words,
    prose,
)
from tests.llm.test_language_models import (
    compute_full_vocab_scores,
    compute_reference_scores,
    tokens,
)


@pytest.mark.parametrize("top", [1, 255, 256, 70_000, 2**62])
def test_pack_unpack_round_trip(top):
    matrix = np.random.default_rng(0).integers(0, top, (3, 50), endpoint=True)[
        :, [*range(50)] * 9
    ]
    for submatrix in (matrix, matrix[:1], matrix[:, :0]):
        assert np.array_equal(unpack_columns(pack_columns(submatrix)), submatrix)
        assert np.array_equal(unpack(pack(submatrix[0])), submatrix[0])


def test_sorts_hashes_differing_only_in_low_bits():
    hashes = np.array([2**63 + 1, 3, 2**63, 1, 3, 2**64 - 1, 0], np.uint64)
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_across_blocks_and_passes(spark, order):
    rng = random.Random(order)
    texts = [prose(rng, 60) for _ in range(40)] + ["ka to ka"] * 300 + ["", None]
    target = [*texts[:5], prose(rng, 60, SOUTHERN_SYLLABLES)]
    docs = make_documents(spark, texts)
    with default_settings(spark, {BLOCK_TOKENS_SETTING: "150"}):
        models = WordModels.fit([make_documents(spark, target), docs], order)
        scores = column(models.log_probabilities(docs, "fit"), "fit")
    assert [score["tokens"] for score in scores] == [
        len(tokens(text)) + 1 for text in texts
    ]
    expected = compute_full_vocab_scores([target, texts], texts, order)
    np.testing.assert_allclose([score["sums"] for score in scores], expected, rtol=1e-5)


def test_multi_block_word_and_shape_models_scan_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(text):
        rows_read.add(1)
        return text

    rng = random.Random(7)
    corpus = [prose(rng, 60) + ". Kato 42!?" for _ in range(30)] + ["", None]
    texts = [*corpus[-6:], prose(rng, 60, SOUTHERN_SYLLABLES)]
    instrumented_text = udf(count_reads, "string").asNondeterministic()("text")
    with default_settings(spark, {BLOCK_TOKENS_SETTING: "150"}):
        corpora = [make_documents(spark, corpus).withColumn("text", instrumented_text)]
        models = WordModels.fit(corpora, 3, FULL_VOCABULARY, 0.004)
        scores = column(
            models.log_probabilities(make_documents(spark, texts), "fit"), "fit"
        )
    assert rows_read.value == len(corpus)
    shape_scores = np.array(list(compute_reference_scores([corpus], texts, 3, 0.004))).T
    expected = np.hstack([compute_full_vocab_scores([corpus], texts, 3), shape_scores])
    np.testing.assert_allclose([score["sums"] for score in scores], expected, rtol=1e-5)


def test_encoded_words_use_at_most_one_byte_each(spark):
    docs = make_documents(
        spark, [" ".join(make_unique_words(stem, 5000)) for stem in ("ka", "to", "ka")]
    )
    with default_settings(spark, {BLOCK_TOKENS_SETTING: "4000"}):
        with gram_blocks.word_blocks(docs, [docs], _get_shape_ids) as stored_blocks:
            rows = [row.asDict() for row in stored_blocks.scored().collect()]
    assert all(row["terms"] is None and len(row["numbers"]) < 5000 for row in rows)
    blocks = [gram_blocks.Block(row) for row in rows]
    assert len({key for block in blocks for key in block.word_hashes}) == 10_000
    assert sum(block.owned.sum() for block in blocks) == 10_000
    assert sorted(block.word_counts.sum() for block in blocks) == [5000, 10_000, 10_000]


def test_full_vocab_trigrams_use_less_disk_than_raw_text(spark, tmp_path, monkeypatch):
    sizes, original_remove = [], ManagedFolder.remove

    def measure_and_remove(folder):
        sizes.append(sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")))
        original_remove(folder)

    def make_temp_folder(session, purpose):
        return ManagedFolder(session, str(tmp_path), purpose)

    monkeypatch.setattr(ManagedFolder, "remove", measure_and_remove)
    monkeypatch.setattr("starledger.scratch._new_folder", make_temp_folder)
    rng = random.Random(6)
    texts = [prose(rng, 1000) for _ in range(200)]
    docs = make_documents(spark, texts)
    assert len(
        WordModels.fit([docs], 3).log_probabilities(docs, "fit").collect()
    ) == len(texts)
    assert 0 < max(sizes) < sum(map(len, texts))


def test_trigram_pass_does_not_hold_all_block_hashes_in_memory():
    sizes = np.array([0, 40_000, 0, *[500] * 800, 0])
    token_ids = np.random.default_rng(0).integers(0, 30, sizes.sum())
    encoded_texts = (np.arange(len(sizes)), sizes, mix64(np.arange(1, 31)), token_ids)
    (block,) = gram_blocks._build_block([encoded_texts]).to_pylist()
    level = gram_blocks._NgramLevel(length=3, models=1, passes=8, buckets=2)
    tracemalloc.start()
    batches = [
        level.questions(block | {"offer": None}, pass_index)
        for pass_index in range(level.passes)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 12 * len(token_ids)

    padded = [
        [-1, -1, *text.tolist(), -2]
        for text in np.split(token_ids, np.cumsum(sizes)[:-1])
    ]
    expected = Counter(
        gram for text in padded for gram in zip(text, text[1:], text[2:])
    )
    packed = [counts for batch in batches for counts in batch["counts"].to_pylist()]
    counts = np.hstack([unpack_columns(part)[0] for part in packed])
    assert sorted(counts[counts > 0]) == sorted(expected.values())
