"""Strict JSON parsing for product records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from starledger.functions.text import matches_fully

# Nested and unknown fields are omitted so the parser skips them without materializing them.
PRODUCT_JSON_SCHEMA = "struct<asin:string,title:string,description:string,imUrl:string,brand:string,price:string>"
STRING_MAP_SCHEMA = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'

# Randomly generated per process to avoid collisions with input data.
_SENTINEL = f"#{uuid.uuid4().hex}"

# Starting at the end of the previous match, skip strings and integers and capture the next number
# with a fraction or exponent.
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)
_NEXT_FLOAT_PATTERN = rf'(?s)\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+"|(?!{_FLOAT_PATTERN})[-0-9][-+.0-9eE]*+)*+)({_FLOAT_PATTERN})'

# Declared fields have dedicated columns; nested fields are always dropped.
_DECLARED_FIELDS = ("asin", "title", "description", "imUrl", "price")
_NESTED_FIELDS = ("categories", "related", "salesRank")


def parse_json_objects(array_json: Column, object_schema: str) -> Column:
    """Parse exactly one JSON array of objects, returning null for any other input.

    At the top level, ``from_json`` ignores trailing text and treats an object as a one-element array.
    Wrapping the input in an envelope with a sentinel key and trailer prevents both. Floats are encoded
    as tagged strings to preserve precision, so read values with :func:`json_value_to_text`.
    """
    tagged_json = regexp_replace(array_json, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2"')
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), tagged_json, lit(f',[{{"asin":"{_SENTINEL}"}}]]}}')
    )
    schema = f"`{_SENTINEL}` array<array<{object_schema}>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        objects = get(parsed[_SENTINEL], 0)
        trailer = get(get(parsed[_SENTINEL], 1), 0)
        is_valid = parsed["corrupt"].isNull() & (trailer["asin"] == _SENTINEL)
        return when(is_valid & forall(objects, lambda item: item.isNotNull()), objects)

    return get(
        transform(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap), 0
    )


def json_value_to_text(value: Column) -> Column:
    """Decode a :func:`parse_json_objects` value to a plain string or full-precision compact JSON."""
    untagged = regexp_replace(value, f'"?{_SENTINEL}([-+.0-9eE]++)"?', "$1")
    return when(value.contains(_SENTINEL), untagged).otherwise(value)


def wrap_in_json_array(line: Column) -> Column:
    """Wrap ``line`` in square brackets, turning a JSON object into a one-element array."""
    return concat(lit("["), line, lit("]"))


def parse_json_object(line: Column, object_schema: str) -> Column:
    """Parse exactly one JSON object, returning null for any other input."""
    candidates = array(parse_json_objects(wrap_in_json_array(line), object_schema))
    return get(get(F.filter(candidates, lambda objects: size(objects) == 1), 0), 0)


def product_columns(product: Column) -> list[Column]:
    """Flatten a ``PRODUCT_JSON_SCHEMA`` struct. The price may be a number or a numeric string."""
    price = json_value_to_text(product["price"])
    return [
        json_value_to_text(product["asin"]).alias("asin"),
        json_value_to_text(product["title"]).alias("title"),
        json_value_to_text(product["description"]).alias("description"),
        json_value_to_text(product["imUrl"]).alias("im_url"),
        json_value_to_text(product["brand"]).alias("brand"),
        when(matches_fully(price, _JSON_NUMBER), price.try_cast("double")).alias(
            "price"
        ),
    ]


def further_fields(product: Column) -> Column:
    """Return a ``STRING_MAP_SCHEMA`` map without its null, declared and known nested fields."""
    extra_keys = F.filter(
        array_distinct(map_keys(product)),
        lambda key: ~key.isin(*_DECLARED_FIELDS, *_NESTED_FIELDS)
        & product[key].isNotNull(),
    )
    entries = transform(
        extra_keys, lambda key: struct(key, json_value_to_text(product[key]))
    )
    return map_from_entries(entries).alias("further_fields")


def infer_field_types(line: Column) -> Column:
    """Return an array of top-level ``(field_name, json_type)`` structs, or null if not a JSON object.

    ``"5"`` and ``5`` are indistinguishable once parsed as strings, so every string literal is first
    prefixed with ``s``. The first character of each value then identifies its type.
    """
    tagged_json = regexp_replace(line, _JSON_STRING, '"s$1"')

    def describe_field(fields: Column, name: Column) -> Column:
        first_char = substring(fields[name], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(name, lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    def describe_all_fields(fields: Column) -> Column:
        names = array_distinct(map_keys(fields))
        return transform(names, lambda name: describe_field(fields, name))

    return get(
        transform(
            array(parse_json_object(tagged_json, STRING_MAP_SCHEMA)),
            describe_all_fields,
        ),
        0,
    )
