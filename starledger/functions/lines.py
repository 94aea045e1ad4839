"""Parsing of rating lines: ``reviewer,asin,stars,epoch seconds``, with no quoting or trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    size,
    split,
    transform,
    translate,
    trim,
    unix_seconds,
    when,
)

from starledger.functions.text import DECIMAL_LITERAL, matches_fully
from starledger.functions.times import parse_document_date, is_epoch_seconds

# Placeholder values substituted for a malformed line.
PLACEHOLDER_RATING = {
    "reviewer_id": "NA",
    "asin": "NA",
    "overall": 0.0,
    "unix_review_time": "0000",
}

_HEX_LITERAL = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?[0-9]++"
_WHITESPACE_PATTERN = r"[\x00-\x20]*+"

# Matches JVM floating-point syntax. Spark's cast would also accept "nan" and "inf".
_STARS_PATTERN = rf"{_WHITESPACE_PATTERN}[+-]?(?:(?:{DECIMAL_LITERAL}|{_HEX_LITERAL})[dDfF]?|NaN|Infinity){_WHITESPACE_PATTERN}"


def split_line(line: Column) -> Column:
    """Split ``line`` into its first four fields plus any unsplit remainder."""
    return split(line, ",", 5)


def line_error_reason(fields: Column) -> Column:
    """Return the rejection reason for the output of :func:`split_line`, or null if it is valid.

    Trailing empty fields are ignored, so an empty timestamp is accepted only if a non-empty field
    follows it. The timestamp value is not validated here.
    """
    has_fourth_field = (get(fields, 3) != "") | get(fields, 4).rlike("[^,]")
    return (
        when(fields.isNull(), "null_line")
        .when(size(fields) < 2, "no_comma")
        .when(get(fields, 0) == "", "empty_reviewer")
        .when(~has_fourth_field.eqNullSafe(True), "too_few_fields")
        .when(~matches_fully(get(fields, 2), _STARS_PATTERN), "bad_rating")
    )


def repair_line(line: Column) -> Column:
    """Fix common formatting errors in ``line``.

    Replace semicolons and tabs with commas and remove double quotes. Trim the timestamp field and
    convert dates or epoch milliseconds to epoch seconds.
    """
    fields = split_line(translate(line, ';\t"', ",,"))

    def normalize_field(field: Column, index: Column) -> Column:
        trimmed = trim(field)
        epoch_seconds = unix_seconds(parse_document_date(trimmed)["parsed_time"]).cast(
            "string"
        )
        normalized = when(is_epoch_seconds(trimmed), trimmed).otherwise(
            coalesce(epoch_seconds, trimmed)
        )
        return when(index == 3, normalized).otherwise(field)

    return array_join(transform(fields, normalize_field), ",")
