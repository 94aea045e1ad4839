"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

NORTHERN_SYLLABLES = ("ka", "rul", "to", "vik", "sen", "ö", "hal", "mur")
SOUTHERN_SYLLABLES = ("ba", "dí", "o", "ze", "lla", "qui", "ña", "pe")


def make_random_words(
    draw: random.Random, count: int, syllables: Sequence[str] = NORTHERN_SYLLABLES
) -> list[str]:
    """Generate random words of one to four syllables, so some are frequent and many are rare."""
    return [
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(count)
    ]


def prose(
    draw: random.Random, count: int, syllables: Sequence[str] = NORTHERN_SYLLABLES
) -> str:
    return " ".join(make_random_words(draw, count, syllables))


def make_unique_words(prefix: str, count: int) -> list[str]:
    """Generate distinct words that do not collide with those of any other prefix."""
    return [f"{prefix}w{i}" for i in range(count)]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "xx"
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = [
        (i, text, lang, "web", text and len(text) or 0) for i, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return make_df(spark, "doc_id long, label int", enumerate(values))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row["doc_id"])]
