"""Helpers for string columns, keys and exact-match keyword values."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, explode, length, translate, when

KEYWORD_LIMIT = 256

DECIMAL_LITERAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator, which must be selected as a top-level column.

    The optimizer inlines ordinary expressions into every filter that references them. A generator
    blocks this, so an expensive parse runs once per row however many filters use its result.
    """
    return explode(array(expr))


def review_id() -> Column:
    """Build the upsert key by concatenating ``reviewer_id`` and ``asin``; null if either is null."""
    return concat("reviewer_id", "asin")


def ascii_upper(text: Column) -> Column:
    """Uppercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def to_keyword(text: Column) -> Column:
    """Return ``text`` as the index's exact-match keyword, or null if it exceeds 256 characters."""
    return when(length(text) <= KEYWORD_LIMIT, text)
