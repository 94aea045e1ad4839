"""Tests for n-gram models and relevance scoring against a reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starledger.llm import kneser_ney, queries
from starledger.llm.frames import BROADCAST_BYTES_SETTING
from starledger.llm.relevance import cross_entropy_difference
from starledger.llm.word_models import FULL_VOCABULARY, WordModels
from starledger.session import default_settings
from starledger.sources.tables import read_table
from tests.llm.corpora import (
    NORTHERN_SYLLABLES,
    SOUTHERN_SYLLABLES,
    column,
    make_documents,
    make_unique_words,
    prose,
)

NUM_WORD_SHAPES = 16


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sequences, order, alphabet):
        self.order, self.alphabet = order, alphabet
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            gram for sequence in sequences for gram in self.grams(sequence)
        )
        for length in range(order, 0, -1):
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            self.discounts[length] = [0, *self.estimate(Counter(counts.values()))]
            counts = Counter(gram[1:] for gram in counts)

    @staticmethod
    def estimate(count_freqs):
        for count, fallback in enumerate(kneser_ney.FALLBACK_DISCOUNTS, 1):
            divisor = (count_freqs[1] + 2 * count_freqs[2]) * count_freqs[count]
            discount = (
                count - (count + 1) * count_freqs[1] * count_freqs[count + 1] / divisor
                if divisor
                else 0
            )
            yield discount if 0 < discount < count else fallback

    def grams(self, sequence):
        padded = ["<s>"] * (self.order - 1) + [*sequence, "</s>"]
        return [tuple(padded[n : n + self.order]) for n in range(len(sequence) + 1)]

    def probability(self, gram):
        if not gram:
            return 1 / self.alphabet
        backoff_prob = self.probability(gram[1:])
        next_counts = self.followers.get(gram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(gram)]
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def log_probability(self, sequence):
        return sum(math.log(self.probability(gram)) for gram in self.grams(sequence))


def tokens(text):
    return re.findall(
        rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+", (text or "").encode().lower()
    )


def shape(token):
    patterns = [rb"[^0-9a-z\x80-\xff]", rb"[0-9]", rb"[\x80-\xff]", rb""]
    char_class = next(pattern for pattern in patterns if re.search(pattern, token))
    return char_class, sum(len(token) >= length for length in (4, 8, 16))


def compute_reference_scores(corpora, texts, order, min_frequency):
    word_counts = Counter(
        token for corpus in corpora for text in corpus for token in tokens(text)
    )
    frequent = {
        word
        for word, count in word_counts.items()
        if count >= min_frequency * word_counts.total()
    }
    shape_vocab_sizes = Counter(shape(word) for word in word_counts.keys() - frequent)

    def to_symbols(text):
        return [word if word in frequent else shape(word) for word in tokens(text)]

    def get_rare_words(text):
        return [word for word in tokens(text) if word not in frequent]

    for corpus in corpora:
        model = ReferenceKneserNeyModel(
            map(to_symbols, corpus), order, 1 + NUM_WORD_SHAPES + len(frequent)
        )
        rare_counts = Counter(word for text in corpus for word in get_rare_words(text))
        shape_totals = Counter(map(shape, rare_counts.elements()))
        yield [
            model.log_probability(to_symbols(text))
            + sum(
                math.log(
                    (rare_counts[w] + 0.5)
                    / (shape_totals[shape(w)] + 0.5 * (shape_vocab_sizes[shape(w)] + 1))
                )
                for w in get_rare_words(text)
            )
            for text in texts
        ]


def compute_full_vocab_scores(corpora, texts, order):
    vocabulary = {
        token for corpus in corpora for text in corpus for token in tokens(text)
    }
    models = [
        ReferenceKneserNeyModel(map(tokens, corpus), order, len(vocabulary) + 2)
        for corpus in corpora
    ]
    return np.array(
        [[model.log_probability(tokens(text)) for model in models] for text in texts]
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(["abracadabra", "abba", ""], 3, alphabet=7)
    for history in [("<s>", "<s>"), ("a", "b"), ("z", "a"), ("z", "z")]:
        total = sum(
            model.probability((*history, symbol)) for symbol in [*"abcdrz", "</s>"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "room"), [(1, 10**6), (3, 10**6), (3, 3000)])
def test_word_models_match_reference_regardless_of_broadcast_limit(spark, order, room):
    rng = random.Random(order)
    corpora = [
        [prose(rng, 60, syllables) + ". Kato 42!?" for _ in range(25)] + ["", None]
        for syllables in (
            NORTHERN_SYLLABLES,
            NORTHERN_SYLLABLES[:4] + SOUTHERN_SYLLABLES[:4],
        )
    ]
    texts = [
        *corpora[0][-5:],
        *corpora[1][:3],
        prose(rng, 200, SOUTHERN_SYLLABLES),
        "?" * 40,
        "ka",
    ]
    with default_settings(spark, {BROADCAST_BYTES_SETTING: str(room)}):
        models = WordModels.fit(
            [make_documents(spark, corpus) for corpus in corpora], order, 0.004
        )
        scored_docs = models.log_probabilities(make_documents(spark, texts), "fit")
    assert (models.table.tail is None) == (room > 3000)
    assert 0 < len(models.table.head.value.keys) * models.table.entry_bytes(2) <= room
    scores = column(scored_docs, "fit")
    assert [score["tokens"] for score in scores] == [
        len(tokens(text)) + 1 for text in texts
    ]
    expected = np.array(list(compute_reference_scores(corpora, texts, order, 0.004))).T
    np.testing.assert_allclose([score["sums"] for score in scores], expected, rtol=1e-5)


def test_jointly_fitted_full_vocab_and_shape_models_match_reference(spark, either_size):
    rng = random.Random(5)
    corpora = [
        [prose(rng, 40, syllables) + ". Kato 42!?" for _ in range(15)] + ["", None]
        for syllables in (
            NORTHERN_SYLLABLES,
            NORTHERN_SYLLABLES[:4] + SOUTHERN_SYLLABLES[:4],
        )
    ]
    texts = [
        *corpora[0][-5:],
        *corpora[1][:3],
        prose(rng, 50, SOUTHERN_SYLLABLES),
        "ka",
    ]
    models = WordModels.fit(
        [make_documents(spark, corpus) for corpus in corpora], 3, FULL_VOCABULARY, 0.004
    )
    scores = column(
        models.log_probabilities(make_documents(spark, texts), "fit"), "fit"
    )
    shape_scores = np.array(list(compute_reference_scores(corpora, texts, 3, 0.004))).T
    expected = np.hstack([compute_full_vocab_scores(corpora, texts, 3), shape_scores])
    np.testing.assert_allclose([score["sums"] for score in scores], expected, rtol=1e-5)


def test_unseen_in_domain_texts_have_lower_loss_difference(spark):
    rng = random.Random(2)
    target = make_documents(
        spark, [prose(rng, 80, SOUTHERN_SYLLABLES) for _ in range(30)]
    )
    texts = [
        prose(rng, 80, SOUTHERN_SYLLABLES if n < 5 else NORTHERN_SYLLABLES)
        for n in range(40)
    ]
    docs = make_documents(spark, [*texts, None, " "])
    background_texts = [
        prose(rng, 80, SOUTHERN_SYLLABLES if n < 5 else NORTHERN_SYLLABLES)
        for n in range(40)
    ]
    out_of_sample, in_sample = (
        column(cross_entropy_difference(docs, target, background), "loss_difference")
        for background in (make_documents(spark, background_texts), None)
    )
    assert max(out_of_sample[:5]) < 0 < 1 < min(out_of_sample[5:40])
    assert max(in_sample[:5]) < min(in_sample[5:40])
    assert out_of_sample[40:] == in_sample[40:] == [None, None]


def test_relevance_reflects_word_order_of_rare_target_phrase(spark, either_size):
    # Each word of the phrase makes up less than one in 30,000 tokens.
    phrase = make_unique_words("term", 8)
    filler = " ".join(make_unique_words("common", 10) * 10_000)
    target = [" ".join(phrase)]
    texts = [" ".join(phrase), " ".join(phrase[::-1]), filler]
    scores = cross_entropy_difference(
        make_documents(spark, texts), make_documents(spark, target)
    )
    rows = scores.orderBy("doc_id").collect()
    assert rows[0].loss_difference < rows[1].loss_difference - 1
    token_counts = [[len(tokens(text)) + 1] for text in texts]
    expected = -compute_full_vocab_scores([target, texts], texts, 2) / token_counts
    losses = [(row.target_loss, row.background_loss) for row in rows]
    np.testing.assert_allclose(losses, expected, atol=1e-5)


def test_low_quality_docs_have_higher_loss_difference_than_unlabelled(
    spark, medium_dir
):
    scores = queries.relevance_scores(spark, medium_dir)
    rows = scores.join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(rows) == read_table(spark, medium_dir, "documents").count()
    unlabelled, low_quality = (
        rows.loss_difference[mask] for mask in (rows.quality.isna(), rows.quality == 0)
    )
    assert low_quality.quantile(0.1) > unlabelled.quantile(0.75)
