"""Tests for parsing product JSON. All records, including malformed ones, are synthetic."""

import gzip
import json

import pytest

from starledger.jobs.imports import load_products
from starledger.operators.product_json import count_field_types, parse_updates
from starledger.operators.products import latest_records
from starledger.sinks.lake import open_table
from starledger.sources.metadata import read_metadata
from tests.builders import make_df, texts
from tests.compare import assert_rows

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "5",
    '[{"asin": "P"}]',
    '{"asin": "P"',
    '{"asin": "P"} x',
    '{"asin": "P"}]',
    '{"asin": "P"}], [{}',
    '{"asin": "P"}]], "x": [[1',
    '{"asin": "P"}]], "values": [[{"asin": "Q"}',
    '{"asin": "P", 1.5: 2}',
    '{"asin": "P", "price": 01.5}',
    '{"asin": "P"}, {"asin": "Q"}',
    '{"asin": "P",}',
    "{'asin': 'P'}",
    '{"asin": "P", "price": NaN}',
]


def test_update_must_be_single_valid_json_object(spark):
    parsed = parse_updates(
        texts(spark, "json_line", [*INVALID_JSON_OBJECTS, "{}", '{"ASIN": "P"}'])
    )
    reason_counts = parsed.groupBy("reason").count()
    assert_rows(
        reason_counts, [("not_an_object", len(INVALID_JSON_OBJECTS)), ("no_asin", 2)]
    )


def test_values_are_coerced_to_schema_types(spark):
    lines = [
        ' {"asin": "", "title": "caf\\u00e9\\n", "price": "7.99"} ',
        '{"asin": 12, "title": {"a": [1, true]}, "price": -3}',
        '{"asin": "a", "title": false, "price": "$7.99", "related": {"x": 1, "x": 2}}',
        '{"asin": "b", "title": null, "price": "NaN"}',
        '{"asin": "c", "price": 1e3}',
    ]
    assert_rows(
        parse_updates(texts(spark, "json_line", lines)).select(
            "asin", "title", "price"
        ),
        [
            ("", "café\n", 7.99),
            ("12", '{"a":[1,true]}', -3.0),
            ("a", "false", None),
            ("b", None, None),
            ("c", None, 1000.0),
        ],
    )


def test_numeric_literals_are_preserved_in_string_fields(spark):
    values = [
        "1e400",
        "-0.12345678901234567890123",
        "9" * 30,
        '[1.10,{"a":2E-3,"b":"1.50,"},7]',
    ]
    lines = [
        f'{{"asin": "a\\" 1.5,", "title": {value} , "price": 2.50}}' for value in values
    ]
    parsed = parse_updates(texts(spark, "json_line", lines)).select(
        "asin", "title", "price"
    )
    assert_rows(parsed, [('a" 1.5,', value, 2.5) for value in values])


def test_field_type_counts_distinguish_quoted_and_unquoted_values(spark):
    lines = [
        '{"a": "5", "b": 5, "c": "true", "d": true, "e": null, "": [], "x.\\"y": {"k": 1, "k": 2}}',
        '{"a": "[", "a": "{"}',
        json.dumps({"b": '\\"' * 50_000}),
        "{}",
    ]
    assert_rows(
        count_field_types(texts(spark, "json_line", lines + INVALID_JSON_OBJECTS)),
        [
            ("a", "string", 2, 0.5),
            ("b", "number", 1, 0.25),
            ("b", "string", 1, 0.25),
            ("c", "string", 1, 0.25),
            ("d", "boolean", 1, 0.25),
            ("e", "null", 1, 0.25),
            ("", "array", 1, 0.25),
            ('x."y', "object", 1, 0.25),
        ],
    )


def test_malformed_json_is_rejected_per_line_or_per_array_file(spark, tmp_path):
    files = [
        (
            1,
            "lines",
            '{"asin": "a"}\r\n\r\n  \nbroken\n{"asin": "a"}\n{"title": "keyless"}',
        ),
        (2, "array", '[\n{"asin": "b"},\n{"asin": "c"}\n]\n'),
        (3, "array", '[{"asin": "d"}, {"asin": "e"'),
        (4, "array", None),
    ]
    table = load_products(
        make_df(spark, "file_id long, layout string, body string", files),
        f"{tmp_path}/products",
        f"{tmp_path}/rejected",
    )
    assert_rows(
        table.read().select("file_id", "asin"), [(1, "a"), (1, "a"), (2, "b"), (2, "c")]
    )
    rejected = open_table(spark, f"{tmp_path}/rejected").read()
    assert_rows(
        rejected.select("file_id", "text"), [(1, "broken"), (3, files[2][2]), (4, None)]
    )


@pytest.mark.parametrize("layout", ["lines", "array"])
def test_latest_record_is_chosen_by_file_then_record_order(spark, tmp_path, layout):
    def serialize_products(*titles: str) -> bytes:
        records = [{"asin": title[0], "title": title} for title in titles]
        json_lines = "\n".join(map(json.dumps, records))
        return (
            json_lines if layout == "lines" else json.dumps(records, indent=2)
        ).encode()

    (tmp_path / "1.json").write_bytes(serialize_products("a1", "b1", "a2", "c1"))
    (tmp_path / "2.json.gz").write_bytes(gzip.compress(serialize_products("b2")))
    latest = latest_records(read_metadata(spark, str(tmp_path), layout), ["title"])
    assert_rows(latest, [("a", "a2"), ("b", "b2"), ("c", "c1")])
