"""Tests for the suffix automaton and benchmark leak detection against brute-force search."""

import random
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starledger.llm import queries
from starledger.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_leaks,
)
from starledger.llm.statements import get_sql_statement
from starledger.llm.suffix_automaton import SuffixAutomaton
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import column, make_documents, make_unique_words

BENCHMARK_ITEM = " ".join(make_unique_words("q", 14))


def make_benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.lists(st.tuples(st.text("abc", max_size=9), st.integers(1, 4))),
    st.text("aabbcd"),
)
def test_automaton_finds_longest_matches_and_all_windows(items, text):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [window for _, window in items]
    )
    expected_lengths = [
        max(n for n in range(end + 1) if text[end - n : end] in " ".join(dict(items)))
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected_lengths
    assert {
        (a, b, n) for a, b, _, indices in automaton.occurrences(text) for n in indices
    } == {
        (start, start + window, index)
        for index, (item, window) in enumerate(items)
        for start in range(len(text) - window + 1)
        if text[start : start + window] in item
    }


@pytest.mark.parametrize("automaton_bytes", [10**6, 100])
def test_leaks_match_sql_with_single_or_multiple_automata(
    spark, tmp_path, automaton_bytes
):
    rng = random.Random(2)

    def random_text(length):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", ", ", "_"]) for _ in range(length)
        )

    items = [
        (n * 7, random_text(length))
        for n, length in enumerate([0, 6, 7, 9, 10, 11, 25, 30])
    ]
    benchmark = make_benchmark(
        spark, [*items, items[-1], (3, None), (100, items[1][1]), (7, random_text(8))]
    )
    docs = make_documents(
        spark, [*[random_text(rng.randrange(60)) for _ in range(150)], None, ""]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    leaks = find_leaks(
        docs, benchmark, DecontaminationConfig(automaton_bytes=automaton_bytes)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    sql = f"SELECT doc_id, n_words, n_hit, items_sha256 FROM ({get_sql_statement('benchmark_leaks')})"
    assert_matches_sql(leaks, sql, str(tmp_path))
    assert 30 < leaks.filter("n_hit > 0").count() < 150


def test_match_is_flagged_by_length_or_coverage(spark):
    docs = make_documents(
        spark,
        [" ".join(make_unique_words("q", length)) for length in (6, 7, 9, 10, 14)],
    )
    benchmark = make_benchmark(spark, [(None, BENCHMARK_ITEM)])
    assert column(find_leaks(docs, benchmark), "longest_match") == [0, 0, 0, 10, 14]
    by_coverage = find_leaks(docs, benchmark, DecontaminationConfig(min_coverage=0.5))
    assert column(by_coverage, "n_hit") == [0, 7, 9, 10, 14]
    assert column(by_coverage, "item_ids")[:2] == [[], [""]]


def test_removes_leaked_passages_until_none_remain(spark):
    outer_words = make_unique_words("r", 12)
    filler = "é " * 300_000
    nested = " ".join(
        ["before", *outer_words[:6], BENCHMARK_ITEM, *outer_words[6:], "after"]
    )
    texts = [
        f"🎬 ({BENCHMARK_ITEM.upper()}) end",
        nested,
        f"{filler}{BENCHMARK_ITEM}",
        f"{BENCHMARK_ITEM}.",
        "clean",
        "",
        None,
    ]
    benchmark = make_benchmark(spark, [(1, BENCHMARK_ITEM), (2, " ".join(outer_words))])
    cleaned = decontaminate(make_documents(spark, texts), benchmark).select(
        "doc_id", "text", "n_chars"
    )
    expected = [(0, "🎬 () end", 8), (1, "before  after", 13), (2, filler, len(filler))]
    assert_rows(cleaned, [*expected, (4, "clean", 5), (5, "", 0), (6, None, 0)])


def test_removes_nested_leaks_across_automata(spark):
    items = [make_unique_words(stem, 12) for stem in "rstu"]
    nested = [
        " ".join(["before", *outer[:6], *inner, *outer[6:], "after"])
        for outer, inner in permutations(items, 2)
    ]
    benchmark = make_benchmark(spark, list(enumerate(map(" ".join, items))))
    cleaned = decontaminate(
        make_documents(spark, nested),
        benchmark,
        DecontaminationConfig(automaton_bytes=60),
    )
    assert column(cleaned, "text") == ["before  after"] * len(nested)


def test_multiple_automata_match_single_automaton_on_edge_cases(spark, either_size):
    docs = make_documents(
        spark, [f"a {BENCHMARK_ITEM} b", "Two words!", "two other words", "", None]
    )
    edge_cases = docs.union(docs).union(docs.withColumn("doc_id", lit(None)))
    edge_cases = edge_cases.withColumns(
        {name: lit("own") for name in ("n_hit", "key", "_suspect", "report")}
    )
    benchmark = make_benchmark(
        spark, [(1, BENCHMARK_ITEM), (2, "two words"), (3, "...")]
    )
    single = find_leaks(edge_cases, benchmark)
    sharded = find_leaks(
        edge_cases, benchmark, DecontaminationConfig(automaton_bytes=40)
    )
    assert sharded.dtypes == single.dtypes
    assert sorted(map(repr, sharded.collect())) == sorted(map(repr, single.collect()))


def test_corpus_is_scanned_twice_regardless_of_automaton_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [" ".join(make_unique_words(stem, 12)) for stem in "rstu"]
    docs = make_documents(spark, [items[0], "clean"])
    benchmark = make_benchmark(spark, list(enumerate(items)))
    leaks = find_leaks(
        docs.mapInArrow(count_reads, docs.schema),
        benchmark,
        DecontaminationConfig(automaton_bytes=40),
    )
    assert sorted(row.n_hit for row in leaks.collect()) == [0, 12]
    assert rows_read.value == 2 * docs.count()


def test_empty_benchmark_produces_no_hits(spark):
    assert column(
        find_leaks(make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])),
        "n_hit",
    ) == [0]


def test_benchmark_leaks_query_matches_sql(spark, medium_dir):
    leaks = queries.benchmark_leaks(spark, medium_dir)
    assert_matches_sql(
        leaks, get_sql_statement("benchmark_leaks"), medium_dir, at_least=200
    )
    assert not leaks.filter("contaminated").isEmpty()
