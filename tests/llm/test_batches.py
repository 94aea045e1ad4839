"""Tests for tokenization, hashing and batching against Python and Spark reference results."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, xxhash64

from starledger.llm import batches, words
from starledger.llm.arrays import spark_xxhash64
from starledger.llm.frames import compute_quantiles_by_key
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows

TEXTS = st.lists(st.text("aB9 \t\n\x0b\x1c\x00_.é 夜🎬", max_size=30), max_size=6)
PATTERNS = {
    "NON_SPACE": r"[^\x20\x09-\x0D]+",
    "ALPHANUMERIC": r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@pytest.mark.parametrize("classes", PATTERNS)
@settings(deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_tokens_and_offsets_match_regex(classes, texts):
    tokenized = words.TokenizedBatch(
        pa.array(["cut off", *texts], pa.string())[1:], getattr(words, classes)
    )
    terms = tokenized.terms.to_pylist()
    for doc_index, text in enumerate(texts):
        term_ids = tokenized.ids[
            tokenized.bounds[doc_index] : tokenized.bounds[doc_index + 1]
        ]
        expected = [
            (m[0], *m.span()) for m in re.finditer(PATTERNS[classes], text.lower())
        ]
        assert (
            list(zip([terms[i] for i in term_ids], *tokenized.places(doc_index)))
            == expected
        )


def test_string_hashes_are_batch_independent_and_distinct():
    strings = ["ab", "ba", "", "a", "a\x00", "\x00a"]
    batch_hashes = words.string_hashes(pa.array(strings)).tolist()
    assert batch_hashes == [
        words.string_hashes(pa.array([value]))[0] for value in strings
    ]
    assert len(set(batch_hashes)) == len(strings)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(["a" * 8, "b" * 8, "a", "\x00", "é", " ", " "])))
)
def test_fingerprints_match_only_for_equal_tokens(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    tokenized = words.TokenizedBatch(
        pa.array(["cut off", *texts], pa.string())[1:], words.NON_SPACE
    )
    expected = " ".join(texts).split()
    hashes = tokenized.fingerprints().tolist()
    assert tokenized.spelled(np.arange(len(hashes))).to_pylist() == expected
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_numpy_xxhash64_matches_spark(spark):
    rows = [(0, 0, 0), (1, 2, 3), (2**31 - 1, 0x10FFFF, 7)]
    hashed_df = make_df(spark, "a int, b int, c int", rows).select(
        xxhash64("a", array("b", "c"))
    )
    assert [value for (value,) in collect_rows(hashed_df)] == spark_xxhash64(
        np.array(rows).T
    ).tolist()


def test_chunks_are_bounded_and_do_not_split_texts():
    texts = ["x" * 3_000_000, *["y" * 1000] * 3000, *[""] * 9000]
    chunks = [chunk.to_pylist() for (chunk,) in batches.iter_chunks(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert (
        max(map(len, chunks)) < 5000
        and max(sum(map(len, chunk)) for chunk in chunks[1:]) < 2**20
    )


def test_partial_counts_preserve_totals_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(batches, "_HELD_COUNTS", 5)
    partials = [
        pa.record_batch({"key": [n, n + 1, 0], "count": [1, 2, 3]})
        for n in range(1, 10)
    ]
    combined = pa.Table.from_batches(
        batches._combine_counts(iter(partials))
    ).to_pandas()
    assert len(combined) < 27
    expected = pa.Table.from_batches(partials).to_pandas().groupby("key").sum()
    assert combined.groupby("key").sum().equals(expected)


def test_quantiles_are_computed_from_all_rows(spark):
    df = spark.range(1, 1001).select((col("id") > 900).alias("key"), "id")
    quantiles = compute_quantiles_by_key(
        df, "key", col("id"), {"low": 0.25, "high": 1.0}, step=1.0
    )
    assert_rows(quantiles, [(False, 225.0, 900.0), (True, 925.0, 1000.0)])
