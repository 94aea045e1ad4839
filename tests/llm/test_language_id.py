"""Tests for language identification on synthetic languages and held-out documents."""

import random
import re

import pytest
from pyspark.sql.functions import col, crc32, when

from starledger.llm import queries
from starledger.llm.language_id import LanguageIdentifier
from starledger.sources.tables import read_table
from tests.llm.corpora import (
    NORTHERN_SYLLABLES,
    SOUTHERN_SYLLABLES,
    column,
    make_documents,
    prose,
)
from tests.llm.test_language_models import ReferenceKneserNeyModel

RNG = random.Random(4)
CORPORA = {
    "north": [prose(RNG, 30, NORTHERN_SYLLABLES) for _ in range(400)],
    "south": [prose(RNG, 30, SOUTHERN_SYLLABLES) for _ in range(400)],
}


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    north, south = (
        make_documents(spark, texts, lang) for lang, texts in CORPORA.items()
    )
    unlabelled = make_documents(spark, ["zzz"] * 50, lang=None)
    return LanguageIdentifier.fit(
        north.union(south).union(unlabelled), reject_share=0.05
    )


def test_cross_entropies_match_reference(spark, identifier):
    texts = ["Karul, 12 TOVIK-Ö", "  badí oze. ", "夜 x"]
    alphabet_size = sum(chr(code_point).isalpha() for code_point in range(0x110000)) + 2
    models = [
        ReferenceKneserNeyModel(corpus, identifier.order, alphabet_size)
        for corpus in CORPORA.values()
    ]
    normalised = [re.sub(r"[\W\d]+", " ", text.lower()).lstrip() for text in texts]
    expected = [
        min(-m.log_probability(t) for m in models) / (len(t) + 1) for t in normalised
    ]
    actual = column(identifier.identify(make_documents(spark, texts)), "cross_entropy")
    assert actual == pytest.approx(expected, rel=1e-5)


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    rng = random.Random(5)
    mostly_south = prose(rng, 500) + " " + prose(rng, 20_000, SOUTHERN_SYLLABLES)
    texts = [prose(rng, 200), mostly_south, "the weather is fine", "12 + 3!", "", None]
    result = identifier.identify(make_documents(spark, texts))
    assert column(result, "closest_language")[:2] == ["north", "south"]
    assert column(result, "closest_language")[2] in CORPORA
    assert column(result, "language")[::2] == ["north", "und", "und"]
    assert column(result, "closest_language")[3:] == ["und"] * 3
    assert column(result, "confidence")[0] > 0.99 and column(result, "confidence")[
        3:
    ] == [0, 0, 0]


def test_known_language_rejection_rate_is_near_configured_rate(spark, identifier):
    rng = random.Random(6)
    result = identifier.identify(
        make_documents(spark, [prose(rng, 30) for _ in range(1000)])
    )
    assert 5 <= column(result, "language").count("und") <= 150


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_table(spark, medium_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled = docs.withColumn(
        "lang", when(is_held_out, "wrong").otherwise(col("lang"))
    )
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .toPandas()
    )
    held_out = rows[rows.held_out]
    assert (
        len(rows) == docs.count() and len(held_out) == docs.where(is_held_out).count()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert "wrong" not in set(rows.lang_pred) and rows.score.between(0, 1).all()
