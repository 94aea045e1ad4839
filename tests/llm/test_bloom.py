"""Tests that the Bloom filter has no false negatives and few false positives."""

import pyarrow as pa
import pytest

from starledger.llm.bloom import BloomFilter
from starledger.llm.words import string_hashes
from tests.llm.corpora import make_documents, make_unique_words


@pytest.mark.parametrize(
    ("count", "size_bytes", "most_mistakes"), [(2_000, 6_000, 20), (0, 0, 0)]
)
def test_no_false_negatives_and_few_false_positives(
    spark, count, size_bytes, most_mistakes
):
    members = make_unique_words("in", count)
    non_members = make_unique_words("out", 100_000)
    bloom_filter = BloomFilter.of(
        make_documents(spark, members), string_hashes, size_bytes
    )
    assert (
        len(bloom_filter.candidates(string_hashes(pa.array(members, pa.string()))))
        == count
    )
    assert (
        len(bloom_filter.candidates(string_hashes(pa.array(non_members))))
        <= most_mistakes
    )
