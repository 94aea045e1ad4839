"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm import minhash, near_duplicates, queries
from starledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from starledger.llm.statements import get_sql_statement
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import make_documents, make_unique_words


def cluster_brute_force(texts):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.getrandbits(40)}"
    return edited


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of exact pair comparisons per pass, starting with the hub-spoke pairs."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.row_count)
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    return pair_counts


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signature_agreement_approximates_jaccard_similarity(size):
    texts = []
    for pair in range(60):
        words = make_unique_words(f"p{pair}", size)
        texts += [" ".join(words), " ".join(words[: size * 3 // 4])]
    signatures = minhash.compute_signatures(
        *minhash.build_shingle_sets(pa.array([*texts, ""]), 1), bins=200
    )
    assert signatures[:-1].all() and not signatures[-1].any()
    assert np.mean(signatures[:-1:2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.02
    )
    assert not (signatures[0] == signatures[2]).any()


def test_groups_match_brute_force(spark, either_size):
    rng = random.Random(7)
    base = make_unique_words("base", 120)
    passage = make_unique_words("passage", 60)
    chain = make_unique_words("chain", 300)
    word_lists = [
        apply_random_edits(rng, base, rng.randrange(6)) for _ in range(60)
    ] + [base] * 30
    word_lists += [passage + make_unique_words(f"own{n}", n % 30) for n in range(3, 70)]
    word_lists += [chain[start : start + 100] for start in range(0, 200, 12)]
    word_lists += [
        make_unique_words("limit", 7),
        make_unique_words("limit", 8),
        make_unique_words("under", 78),
        make_unique_words("under", 103),
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, "", " \n", None, "One\ttwo", "one  TWO ", "one two three", "É", "é"]
    rng.shuffle(texts)
    assert_rows(
        near_duplicate_groups(make_documents(spark, texts)), cluster_brute_force(texts)
    )


def test_finds_duplicate_pair_when_neither_text_matches_bucket_hub(spark):
    # With one band of one row, the pair only collides in a bucket whose hub is the passage alone.
    texts = []
    for case in range(12):
        passage, suffix = make_unique_words(f"passage{case}", 100), make_unique_words(
            f"more{case}", 40
        )
        texts += [
            " ".join(words)
            for words in (passage, passage + suffix, [*passage, *suffix, "end"])
        ]
    groups = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(bands=1, band_rows=1)
    )
    assert_rows(groups, cluster_brute_force(texts))


def test_comparison_count_stays_linear_for_skewed_groups(spark, compared):
    rng = random.Random(8)
    base = make_unique_words("base", 150)
    passage = make_unique_words("passage", 70)
    word_lists = [apply_random_edits(rng, base, 1) for _ in range(1500)]
    word_lists += [passage + make_unique_words(f"own{n}", 25) for n in range(1500)]
    groups = near_duplicate_groups(make_documents(spark, map(" ".join, word_lists)))
    assert_rows(
        groups.select("component_id").distinct(), [[0], *zip(range(1500, 3000))]
    )
    assert sum(compared) < 20 * len(word_lists)


def test_near_threshold_group_is_merged_without_comparing_all_pairs(spark, compared):
    rng = random.Random(9)
    base = make_unique_words("base", 150)
    # The shorter texts become the bucket hubs but are not near-duplicates of any other text.
    word_lists = [apply_random_edits(rng, base, 1 + n % 4) for n in range(600)]
    texts = [
        " ".join(words)
        for words in word_lists
        + [apply_random_edits(rng, base[1:], 8) for _ in range(60)]
    ]
    assert_rows(
        near_duplicate_groups(make_documents(spark, texts)), cluster_brute_force(texts)
    )
    assert sum(compared[1:]) < 30 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (" ".join(make_unique_words(stem, 40)) for stem in "abc")
    rows = [
        (2, text_a),
        (2, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (None, text_b),
        (2, text_c),
    ]
    rows += [(5, ""), (5, ""), (6, None)]
    deduplicated = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", rows)
    )
    assert_rows(deduplicated, [(2, text_a), *rows[4:]])


def test_duplicate_groups_query_matches_sql(spark, medium_dir):
    groups = queries.duplicate_groups(spark, medium_dir)
    assert_matches_sql(
        groups, get_sql_statement("duplicate_groups"), medium_dir, at_least=200
    )
