"""Tests for the number of passes needed to count a large corpus's highest-order n-grams."""

import random

import numpy as np

from starledger.llm import gram_blocks
from starledger.llm.relevance import cross_entropy_difference
from starledger.session import default_settings
from tests.llm.corpora import make_documents, prose
from tests.llm.test_language_models import compute_full_vocab_scores, tokens


def test_multi_block_bigrams_are_counted_in_three_passes(spark, monkeypatch):
    ngram_lengths, original_ask = [], gram_blocks._ask

    def spy_ask(blocks, level, pass_index):
        ngram_lengths.append(level.length)
        return original_ask(blocks, level, pass_index)

    monkeypatch.setattr(gram_blocks, "_ask", spy_ask)
    rng = random.Random(8)
    texts = [prose(rng, 100) for _ in range(20)]
    with default_settings(spark, {gram_blocks.BLOCK_TOKENS_SETTING: "30"}):
        scores = cross_entropy_difference(
            make_documents(spark, texts), make_documents(spark, texts[:5])
        )
    assert ngram_lengths.count(2) == 3
    token_counts = [[len(tokens(text)) + 1] for text in texts]
    expected = -compute_full_vocab_scores([texts[:5], texts], texts, 2) / token_counts
    losses = scores.orderBy("doc_id").select("target_loss", "background_loss").collect()
    np.testing.assert_allclose(losses, expected, atol=1e-5)
