"""Tests for parsing rating lines and delimited files. All lines, including malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import format_string

from starledger.operators.parsing import filter_valid_lines, parse_lines
from starledger.schemas import PRODUCT_EXPORT_SCHEMA, RATING_SCHEMA
from starledger.sources.delimited import read_delimited
from starledger.sources.ratings import read_ratings
from tests.builders import texts
from tests.compare import assert_rows
from tests.odd_tables import INF, NAN

PLACEHOLDER_ROW = ("NA", "NA", 0.0, "0000", True)

LINES = {
    "R1,0000000012,5.0,1378425600": (
        "R1",
        "0000000012",
        5.0,
        "1378425600",
        False,
        None,
    ),
    "R1,P1,4,1,extra,more": ("R1", "P1", 4.0, "1", False, None),
    "R1,P1,4,1,,": ("R1", "P1", 4.0, "1", False, None),
    " R1,,5,1": (" R1", "", 5.0, "1", False, None),
    "R1,P1,5,,x": ("R1", "P1", 5.0, "", False, "bad_time"),
    "R1,P1,5,,,\n": ("R1", "P1", 5.0, "", False, "bad_time"),
    "R1,P1,5,abc": ("R1", "P1", 5.0, "abc", False, "bad_time"),
    "R1,P1,5,1\n": ("R1", "P1", 5.0, "1\n", False, "bad_time"),
    "R1,P1,5,12345678901": ("R1", "P1", 5.0, "12345678901", False, "bad_time"),
    None: (*PLACEHOLDER_ROW, "null_line"),
    "": (*PLACEHOLDER_ROW, "no_comma"),
    "R1;P1;5;1": (*PLACEHOLDER_ROW, "no_comma"),
    ",": (*PLACEHOLDER_ROW, "empty_reviewer"),
    ",P1,5,1": (*PLACEHOLDER_ROW, "empty_reviewer"),
    "R1,": (*PLACEHOLDER_ROW, "too_few_fields"),
    "R1,P1,5": (*PLACEHOLDER_ROW, "too_few_fields"),
    "R1,P1,5,": (*PLACEHOLDER_ROW, "too_few_fields"),
    "R1,P1,5,,,,": (*PLACEHOLDER_ROW, "too_few_fields"),
    "reviewer,asin,stars,time": (*PLACEHOLDER_ROW, "bad_rating"),
    '"R1","P1","5","1"': (*PLACEHOLDER_ROW, "bad_rating"),
}

VALID_NUMBERS = {
    "4.": 4.0,
    ".5": 0.5,
    "+.3e1": 3.0,
    "\x01 5.0\t": 5.0,
    "4F": 4.0,
    "4.3f": 4.3,
    "0x1p2": 4.0,
    "0X.8P3d": 4.0,
    "-NaN": NAN,
    "+Infinity": INF,
    "1e999": INF,
}
INVALID_NUMBERS = [
    "",
    ".",
    "e1",
    "1e",
    "0x1",
    "nan",
    "inf",
    "NaNd",
    "4 5",
    "４",
    "4 ",
    "--4",
]


def test_lines_parse_to_fields_or_placeholder_row(spark):
    parsed = parse_lines(texts(spark, "raw_line", LINES))
    expected = [(line, *fields) for line, fields in LINES.items()]
    assert_rows(
        parsed.select("raw_line", *RATING_SCHEMA.names, "malformed", "reason"), expected
    )


def test_rating_accepts_only_valid_number_formats(spark):
    stars_df = texts(spark, "stars", [*VALID_NUMBERS, *INVALID_NUMBERS])
    parsed = parse_lines(
        stars_df.withColumn("raw_line", format_string("R,P,%s,1", "stars"))
    )
    assert_rows(
        parsed.filter("NOT malformed").select("stars", "overall"), VALID_NUMBERS.items()
    )


def test_valid_lines_require_in_range_rating_and_valid_timestamp(spark):
    lines = [
        "a,P,1,1",
        "b,P,5,1",
        "c,P,0.9,1",
        "d,P,NaN,1",
        "e,P,5.1,1",
        "f,P,3,x",
        "broken",
    ]
    assert_rows(
        filter_valid_lines(texts(spark, "raw_line", lines)).select("reviewer_id"),
        ["a", "b"],
    )


def test_read_ratings_preserves_raw_lines(spark, tmp_path):
    (tmp_path / "ratings.csv").write_bytes(b"R1,P1,4,7\r\nbroken\n")
    ratings = read_ratings(spark, str(tmp_path), "lines")
    assert_rows(
        ratings, [("R1", "P1", 4.0, "7", "R1,P1,4,7"), (*PLACEHOLDER_ROW[:4], "broken")]
    )
    with pytest.raises(ValueError, match="format"):
        read_ratings(spark, str(tmp_path), "xml")


EXPORT_LINES = {
    "P1|Title|9.5|url|text": ("P1", "Title", 9.5, "url", "text"),
    "'P2'|'a|b'|'12.0'|''|'it\\'s'": ("P2", "a|b", 12.0, None, "it's"),
    "P3|'never closed|1.0|url": ("P3", "never closed|1.0|url", None, None, None),
    "P4| padded |9,5|| end ": ("P4", " padded ", None, None, " end "),
    "P5|it's|NaN|u|d|extra|more": ("P5", "it's", None, "u", "d"),
    'P6|"x|3D': ("P6", '"x', None, None, None),
    "P7|' inside '|-.5": ("P7", " inside ", -0.5, None, None),
    "P8| 'a|b'": ("P8", " 'a", None, None, None),
    "P9|'ends \\''|1|'": ("P9", "ends '", 1.0, None, None),
    "#P10": ("#P10", None, None, None, None),
    "|": (None, None, None, None, None),
    "''": (None, None, None, None, None),
    "asin|title|price|im_url|description": (
        "asin",
        "title",
        None,
        "im_url",
        "description",
    ),
}


def test_read_delimited_parses_product_export(spark, tmp_path):
    (tmp_path / "export.txt").write_text("\n".join(["", "  ", *EXPORT_LINES]))
    assert_rows(
        read_delimited(spark, str(tmp_path), "|", "'", PRODUCT_EXPORT_SCHEMA),
        EXPORT_LINES.values(),
    )


def test_read_delimited_with_custom_delimiter_quote_and_schema(spark, tmp_path):
    (tmp_path / "export.txt").write_text('"a\tb"\tP1\t4.5\t7\n')
    assert_rows(
        read_delimited(spark, str(tmp_path), "\t", '"', RATING_SCHEMA),
        [("a\tb", "P1", 4.5, "7")],
    )
