"""Parse JSON files and update lines into product rows, and profile their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from starledger.functions.json_records import (
    PRODUCT_JSON_SCHEMA,
    wrap_in_json_array,
    infer_field_types,
    further_fields,
    parse_json_object,
    parse_json_objects,
    product_columns,
)
from starledger.functions.text import with_optimizer_barrier
from starledger.scratch import materialize

LINES_LAYOUT = "lines"
ARRAY_LAYOUT = "array"


def parse_files(
    files: DataFrame, object_schema: str = PRODUCT_JSON_SCHEMA
) -> DataFrame:
    """Split files into fragments and parse them; each is accepted or rejected as a whole.

    ``files`` has ``file_id``, ``layout`` and ``body``. In the ``lines`` layout, each non-blank line
    is a fragment and must be a single object; otherwise the whole body is one fragment and must be
    an array of objects. The result replaces ``body`` with ``piece_no``, ``text`` and ``products``,
    which is null for rejected fragments.
    """
    is_json_lines = col("layout") == LINES_LAYOUT
    fragments = when(is_json_lines, split("body", r"\r\n|\n|\r")).otherwise(
        array("body")
    )
    array_text = when(is_json_lines, wrap_in_json_array(col("text"))).otherwise(
        col("text")
    )
    return (
        files.select("*", posexplode(fragments).alias("piece_no", "text"))
        .drop("body")
        .filter(~is_json_lines | col("text").rlike(r"\S"))
        .withColumn(
            "products",
            with_optimizer_barrier(parse_json_objects(array_text, object_schema)),
        )
        .withColumn(
            "products", when(~is_json_lines | (size("products") == 1), col("products"))
        )
    )


def keyed_products(pieces: DataFrame) -> DataFrame:
    """Return one flat row per parsed object with a non-null ``asin``, in file order."""
    products = pieces.select("file_id", explode("products").alias("product"))
    return products.select("file_id", *product_columns(col("product"))).dropna(
        subset="asin"
    )


def open_records(pieces: DataFrame) -> DataFrame:
    """Extract the records that have an ``asin`` from fragments parsed with ``STRING_MAP_SCHEMA``.

    Includes ``further_fields`` and ``record_no``, which orders records by file and then position.
    """
    products = pieces.select(
        "file_id", "piece_no", posexplode("products").alias("place", "product")
    )
    product = col("product")
    record_no = struct("file_id", "piece_no", "place").alias("record_no")
    records = products.select(
        record_no, *product_columns(product), further_fields(product)
    )
    return records.dropna(subset="asin")


def get_rejected_fragments(pieces: DataFrame) -> DataFrame:
    """Return the files and lines that failed to parse, with their full text and a ``reason``."""
    reason = when(col("layout") == LINES_LAYOUT, "not_an_object").otherwise(
        "not_an_array_of_objects"
    )
    rejected = pieces.filter(isnull("products"))
    return rejected.select("file_id", "piece_no", "text", reason.alias("reason"))


def parse_updates(updates: DataFrame) -> DataFrame:
    """Add product fields from ``json_line``, with a ``reason`` for non-objects or a null key."""
    product = col("_product")
    reason = when(product.isNull(), "not_an_object").when(
        product["asin"].isNull(), "no_asin"
    )
    parsed = with_optimizer_barrier(
        parse_json_object(col("json_line"), PRODUCT_JSON_SCHEMA)
    )
    return updates.withColumn("_product", parsed).select(
        *updates.columns, *product_columns(product), reason.alias("reason")
    )


def count_field_types(lines: DataFrame) -> DataFrame:
    """Count the objects in ``json_line`` by top-level field name and JSON type."""
    # Append a null sentinel field to every object so that the same pass also yields the total.
    sentinel = lit(None).cast("struct<field_name:string,json_type:string>")
    counts = (
        lines.select(
            with_optimizer_barrier(infer_field_types(col("json_line"))).alias("fields")
        )
        .select(inline(array_append("fields", sentinel)))
        .groupBy("field_name", "json_type")
        .agg(count("*").alias("record_count"))
    )
    profile = materialize(counts, "field-census", objects=F.max("record_count"))
    share = col("record_count") / lit(profile.measures["objects"])
    return profile.rows.dropna(subset="field_name").withColumn("share", share)
