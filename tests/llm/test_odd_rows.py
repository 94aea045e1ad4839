"""Operator edge cases: null, blank, malformed or long text, duplicates, name clashes, no rows."""

import random

import pytest
from pyspark.sql.functions import coalesce, col, lit, nullif, unhex, when

from starledger.llm.compression import CompressionClassifier
from starledger.llm.decontamination import find_leaks
from starledger.llm.language_id import LanguageIdentifier
from starledger.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from starledger.llm.near_duplicates import near_duplicate_groups
from starledger.llm.perplexity import perplexity_filter
from starledger.llm.relevance import cross_entropy_difference
from starledger.llm.sanitisation import Sanitiser
from starledger.llm.secret_scan import scan_secrets
from starledger.llm.toxicity import ToxicityModel, TrainingConfig
from tests.builders import make_df
from tests.llm.corpora import DOCUMENT_SCHEMA, prose

RNG = random.Random(12)
DUPLICATE_ROW = (3, prose(RNG, 60), "xx", "web", 1)
ROWS = [
    (None, None, None, None, None),
    (None, prose(RNG, 60), "xx", "web", 1),
    (1, None, "xx", "web", None),
    (2, "", "xx", None, 0),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (4, " \n\t\x00", None, "web", 4),
    (5, prose(RNG, 250_000), "yy", "web", 1),
    (6, "x" * 1_500_000, "yy", "web", 1),
    *[(n, prose(RNG, 60), "xx", "books", 1) for n in range(7, 16)],
]
INTERNAL_COLUMN_NAMES = [
    "model",
    "key",
    "count",
    "row",
    "_row",
    "_key",
    "_sums",
    "_measured",
    "_results",
]


def make_labels(docs):
    return docs.select("doc_id", nullif(col("doc_id") % 3, lit(2)).alias("label"))


def items(docs):
    return docs.filter("doc_id < 4").select(col("doc_id").alias("item_id"), "text")


# Each entry pairs an operator with the expected values of selected output columns for null text.
OPERATORS = {
    "relevance": (
        lambda docs: cross_entropy_difference(docs, docs.filter("doc_id > 6")),
        {"n_tokens": 0, "loss_difference": None},
    ),
    "perplexity": (
        perplexity_filter,
        {"n_words": 0, "base_failed": True, "kept": False},
    ),
    "near duplicates": (near_duplicate_groups, {"n_shingles": 0, "kept": True}),
    "toxicity": (
        lambda docs: ToxicityModel.fit(
            docs, make_labels(docs), training=TrainingConfig(steps=8)
        ).score(docs),
        {"toxicity": 0, "n_windows": 0},
    ),
    "language": (
        lambda docs: LanguageIdentifier.fit(docs).identify(docs),
        {"language": "und", "closest_language": "und", "confidence": 0},
    ),
    "secrets": (scan_secrets, {"secrets": []}),
    "compression": (
        lambda docs: CompressionClassifier.fit(docs, make_labels(docs)).score(docs),
        {"size_difference": 0},
    ),
    "leaks": (
        lambda docs: find_leaks(docs, items(docs)),
        {"n_words": 0, "item_ids": []},
    ),
    "personal data": (
        lambda docs: Sanitiser.fit(docs).find(docs),
        {"personal_data": []},
    ),
}


def make_edge_case_documents(spark, output_columns):
    """Build ``ROWS`` with one invalid UTF-8 text and columns that clash with ``output_columns``."""
    invalid_utf8 = when(col("doc_id") == 7, unhex(lit("61FF20C3")).cast("string"))
    extra_columns = [
        *INTERNAL_COLUMN_NAMES,
        *output_columns,
        *map(str.upper, output_columns),
        "a.b c",
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, ROWS).withColumn(
        "text", coalesce(invalid_utf8, "text")
    )
    return docs.select("*", *[lit("extra").alias(name) for name in extra_columns])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(spark, name):
    operator, null_defaults = OPERATORS[name]
    result = operator(make_edge_case_documents(spark, null_defaults)).drop(
        "text", "clean_text", "redacted_text"
    )
    rows = [row.asDict() for row in result.drop("sanitised_text").collect()]
    assert sorted(row["doc_id"] or 0 for row in rows) == [row[0] or 0 for row in ROWS]
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert all(
        null_defaults.items() <= row.items() for row in rows if row["doc_id"] in (1, 2)
    )
    assert all(
        row.get(column, "extra") == "extra"
        for row in rows
        for column in INTERNAL_COLUMN_NAMES
    )
    assert name == "near duplicates" or {*INTERNAL_COLUMN_NAMES, "a.b c"} <= set(
        result.columns
    )
    first, second = (row for row in rows if row["doc_id"] == 3)
    assert all(
        second[key] in (value, pytest.approx(value))
        for key, value in first.items()
        if key != "leaks"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_produces_empty_output(spark, name):
    operator, null_defaults = OPERATORS[name]
    result = operator(make_df(spark, DOCUMENT_SCHEMA, []))
    assert result.collect() == [] and null_defaults.keys() <= set(result.columns)


def test_full_corpus_mix_includes_every_row_with_tokens(spark):
    config = MixtureConfig([MixtureLevel("lang"), MixtureLevel("source")])
    mix = (
        mix_sources(make_edge_case_documents(spark, ["epoch", "n_tokens"]), config)
        .drop("text")
        .collect()
    )
    assert sorted(row.doc_id or 0 for row in mix) == [0, 3, *range(3, 16)]
    assert all(
        (row.epoch, row["_row"], row["a.b c"]) == (0, "extra", "extra") for row in mix
    )
    assert mix_sources(make_df(spark, DOCUMENT_SCHEMA, []), config).collect() == []
