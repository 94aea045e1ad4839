"""Schemas for the library's input and output records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable ``fields``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


RATING_SCHEMA = build_schema(
    reviewer_id=TEXT, asin=TEXT, overall=DOUBLE, unix_review_time=TEXT
)

POSITION_SCHEMA = build_schema(topic=TEXT, partition_id=LONG, msg_offset=LONG)

# These fields form the composite key that orders and uniquely identifies messages.
ARRIVAL_SCHEMA = build_schema(build_schema(msg_id=LONG), POSITION_SCHEMA)
MESSAGE_SCHEMA = build_schema(ARRIVAL_SCHEMA, arrived_at=INSTANT, raw_line=TEXT)
REJECTED_MESSAGE_SCHEMA = build_schema(ARRIVAL_SCHEMA, raw_line=TEXT, reason=TEXT)

OFFSET_COMMIT_SCHEMA = build_schema(
    commit_id=LONG,
    consumer_group=TEXT,
    topic=TEXT,
    partition_id=LONG,
    next_offset=LONG,
    committed_at=INSTANT,
)

PRODUCT_SCHEMA = build_schema(
    asin=TEXT, title=TEXT, description=TEXT, im_url=TEXT, price=DOUBLE
)
PRODUCT_UPDATE_SCHEMA = build_schema(update_no=LONG, changed_at=INSTANT, json_line=TEXT)
PRODUCT_EXPORT_SCHEMA = build_schema(
    asin=TEXT, title=TEXT, price=DOUBLE, im_url=TEXT, description=TEXT
)

REVIEW_SCHEMA = build_schema(
    id=TEXT,
    asin=TEXT,
    reviewer_id=TEXT,
    review_date_time=INSTANT,
    overall=DOUBLE,
    price=DOUBLE,
    description=TEXT,
    im_url=TEXT,
    title=TEXT,
)
INDEXED_REVIEW_SCHEMA = build_schema(REVIEW_SCHEMA, request_count=LONG)
OPEN_INDEXED_REVIEW_SCHEMA = build_schema(
    INDEXED_REVIEW_SCHEMA, further_fields=MapType(TEXT, TEXT)
)

MONTHLY_SUMMARY_SCHEMA = build_schema(
    asin=TEXT, review_month=DATE, rating_count=LONG, avg_rating=DOUBLE
)

PAIR_KEY = ("reviewer_id", "asin")
EVENT_KEY = ("reviewer_id", "asin", "unix_review_time")
TOPIC_PARTITION_KEY = ("topic", "partition_id")
REVIEW_PRODUCT_FIELDS = ("price", "description", "im_url", "title")


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping from the library's review column names to a store's names, where they differ."""

    renamed: Mapping[str, str]

    def __post_init__(self) -> None:
        if unknown := sorted(self.renamed.keys() - set(REVIEW_SCHEMA.names)):
            raise ValueError(f"not review columns: {', '.join(unknown)}")
        names = {self.of(name).lower() for name in REVIEW_SCHEMA.names}
        if len(names) < len(REVIEW_SCHEMA) or not all(
            n.isascii() and n.isidentifier() for n in names
        ):
            raise ValueError(
                f"column names must be plain and different: {dict(self.renamed)}"
            )

    def of(self, name: str) -> str:
        """Return the store's name for the library column ``name``."""
        return self.renamed.get(name, name)

    def schema(self, schema: StructType) -> StructType:
        """Return ``schema`` with the store's column names."""
        return build_schema(**{self.of(field.name): field.dataType for field in schema})

    def to_store(self, df: DataFrame) -> DataFrame:
        """Rename columns from the library's names to the store's names."""
        return df.toDF(*map(self.of, df.columns)) if self.renamed else df

    def from_store(self, df: DataFrame) -> DataFrame:
        """Rename columns from the store's names to the library's names."""
        reverse_mapping = {
            store_name: name for name, store_name in self.renamed.items()
        }
        return (
            df.toDF(*[reverse_mapping.get(name, name) for name in df.columns])
            if reverse_mapping
            else df
        )


IDENTITY_MAPPING = ColumnMapping({})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, dropping any others."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    cast_exprs = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in schema
    ]
    return df.selectExpr(*cast_exprs)


def require_fields(actual: StructType, expected: StructType, dataset_name: str) -> None:
    """Raise ``ValueError`` if an ``expected`` field is missing from ``actual`` or differs in type."""
    actual_fields = {field.simpleString() for field in actual}
    missing = [
        field.simpleString()
        for field in expected
        if field.simpleString() not in actual_fields
    ]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks {', '.join(missing)}; it is {actual.simpleString()}"
        )
