"""Tests for token quotas against iterative redistribution, and mixing against a per-leaf sort."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from starledger.llm import queries
from starledger.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    mix_sources,
    compute_token_quotas,
)
from starledger.sources.tables import read_table
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
RECIPE = MixtureConfig(
    [
        MixtureLevel("domain", {"web": 3, "books": 2}),
        MixtureLevel("lang", {"en": 2, "books/en": 0.5, "la": 0}),
        MixtureLevel("source", {"hot": 2}),
    ],
    max_epochs=2,
)


def make_corpus():
    rng = random.Random(9)
    choices = (
        ["web"] * 6 + ["books", None],
        ["en"] * 5 + ["de", "la", None],
        ["hot"] * 6 + [*"ab"],
    )
    return [
        (n, "word\n" * rng.randrange(40), *map(rng.choice, choices)) for n in range(700)
    ]


def allocate_reference_budget(capacities, budget, path=()):
    """Split the budget by weight, repeatedly redistributing any excess over a child's capacity."""
    if len(path) == len(RECIPE.levels):
        return {path: budget}
    child_capacities, level, allocated = Counter(), RECIPE.levels[len(path)], {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[: len(path) + 1]] += capacity
    weights = {
        child: level.weights.get(
            "/".join(map(str, child)), level.weights.get(child[-1], 1)
        )
        for child in child_capacities
    }
    while weights:
        unit_quota = (budget - sum(allocated.values())) / sum(weights.values())
        capped = {
            child: child_capacities[child]
            for child in weights
            if child_capacities[child] <= unit_quota * weights[child]
        }
        allocated |= capped or {
            child: unit_quota * weight for child, weight in weights.items()
        }
        weights = {
            child: weight for child, weight in weights.items() if child not in allocated
        }
    subtree_quotas = [
        allocate_reference_budget(capacities, child_budget, child)
        for child, child_budget in allocated.items()
    ]
    return {leaf: quota for quotas in subtree_quotas for leaf, quota in quotas.items()}


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    sizes = {
        ("x", "en", "a"): 10,
        ("x", "en", "b"): 900,
        ("x", "de", "a"): 30,
        ("y", "en", "a"): 900,
    }
    docs = make_df(
        spark, SCHEMA, [(0, "w " * size, *leaf) for leaf, size in sizes.items()]
    )
    config = MixtureConfig(
        [MixtureLevel("domain"), MixtureLevel("lang"), MixtureLevel("source")],
        total_tokens=400,
    )
    expected = [
        (*leaf, sizes[leaf], quota) for leaf, quota in zip(sizes, (10, 160, 30, 200))
    ]
    assert_rows(compute_token_quotas(docs, config), expected)


@pytest.mark.parametrize("budget", [0, 1001, 12_345, 10**9])
def test_quotas_match_reference_allocation(spark, budget):
    capacities = Counter()
    for _, text, *leaf in make_corpus():
        if text and leaf[1] != "la":
            capacities[tuple(leaf)] += RECIPE.max_epochs * len(text.split())
    result = compute_token_quotas(
        make_df(spark, SCHEMA, make_corpus()), replace(RECIPE, total_tokens=budget)
    )
    quotas = {row[:3]: row[4] for row in collect_rows(result)}
    assert quotas == pytest.approx(allocate_reference_budget(capacities, budget), abs=3)
    assert sum(quotas.values()) == min(budget, capacities.total())


def test_leaf_quota_is_filled_with_full_epochs_then_shortest_prefix(spark, either_size):
    docs = make_df(spark, SCHEMA, make_corpus())
    sort_keys = array(
        *[
            xxhash64(
                lit(RECIPE.seed), lit(epoch).cast("long"), xxhash64("doc_id", "text")
            )
            for epoch in range(RECIPE.max_epochs)
        ]
    )
    docs_by_leaf = defaultdict(list)
    for doc_id, text, *leaf, doc_keys in collect_rows(
        docs.where("text != ''").select("*", sort_keys)
    ):
        docs_by_leaf[tuple(leaf)] += [
            (*epoch_and_key, doc_id, len(text.split()))
            for epoch_and_key in enumerate(doc_keys)
        ]
    expected = []
    for *leaf, _, quota in collect_rows(compute_token_quotas(docs, RECIPE)):
        for epoch, _, doc_id, n_tokens in sorted(docs_by_leaf[tuple(leaf)]):
            if quota > 0:
                expected.append((doc_id, n_tokens, epoch))
                quota -= n_tokens
    assert {epoch for *_, epoch in expected} == {0, 1}
    mix = mix_sources(docs.repartition(7), RECIPE)
    assert_rows(mix.select("doc_id", "n_tokens", "epoch"), expected)


def test_different_seeds_sample_different_docs_with_custom_token_count(spark):
    docs = make_df(spark, SCHEMA, [(n, "text", "web") for n in range(200)])
    first, second = (
        mix_sources(
            docs, MixtureConfig([MixtureLevel("domain")], 500, seed=seed), lit(10)
        ).collect()
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 50 and set(first) != set(second)


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="one epoch"):
        MixtureConfig([MixtureLevel("lang")], max_epochs=0)


def test_training_mix_matches_domain_weights_without_python_udfs(
    spark, large_dir, capsys
):
    mix = queries.training_mix(spark, large_dir)
    mix.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    tokens_by_domain = dict(collect_rows(mix.groupBy("domain").sum("n_tokens")))
    texts = collect_rows(read_table(spark, large_dir, "documents").select("text"))
    budget = queries.TRAINING_RECIPE.corpus_share * sum(
        len(text.split()) for (text,) in texts
    )
    shares = {domain: count / budget for domain, count in tokens_by_domain.items()}
    assert shares == pytest.approx(queries.TRAINING_RECIPE.levels[0].weights, abs=0.01)
