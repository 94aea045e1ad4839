"""Elasticsearch sink for reviews. Requires the Elasticsearch Spark connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.text import KEYWORD_LIMIT
from starledger.functions.times import CALENDAR_FORMATS, EPOCH_MILLIS
from starledger.schemas import (
    DOUBLE,
    INSTANT,
    IDENTITY_MAPPING,
    REVIEW_SCHEMA,
    TEXT,
    ColumnMapping,
    conform_to_schema,
    require_fields,
)

_CONNECTOR = "org.elasticsearch.spark.sql"


def index_mapping() -> dict[str, Any]:
    """Return the mapping used to create the index. Unmapped fields are not indexed."""
    keyword_subfield = {"raw": {"type": "keyword", "ignore_above": KEYWORD_LIMIT}}
    type_mappings = {
        TEXT: {"type": "text", "fields": keyword_subfield},
        DOUBLE: {"type": "double"},
        INSTANT: {
            "type": "date",
            "format": "||".join([*CALENDAR_FORMATS, EPOCH_MILLIS]),
        },
    }
    properties = {field.name: type_mappings[field.dataType] for field in REVIEW_SCHEMA}
    return {"mappings": {"dynamic": False, "properties": properties}}


class SearchIndex:
    """Sink for an existing ``index``. ``options`` are connector settings such as ``es.nodes``."""

    def __init__(
        self,
        spark: SparkSession,
        index: str,
        options: Mapping[str, str],
        names: ColumnMapping = IDENTITY_MAPPING,
    ):
        self.spark = spark
        self.names = names
        self.options = {
            **options,
            "es.resource": index,
            "es.index.auto.create": "false",
            "es.mapping.id": names.of("id"),
            "es.write.operation": "upsert",
        }

    def ensure(self, create: bool = True) -> None:
        """Validate that the index exists and has the review fields. Never creates the index."""
        expected_schema = self.names.schema(REVIEW_SCHEMA)
        require_fields(
            self._load().schema, expected_schema, f"index {self.options['es.resource']}"
        )

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Upsert ``df`` (one row per id) as partial documents. The connector omits null fields."""
        extra_columns = [name for name in df.columns if name == "further_fields"]
        documents = self.names.to_store(df.select(*REVIEW_SCHEMA.names, *extra_columns))
        documents.write.save(format=_CONNECTOR, mode="append", **self.options)

    def read(self) -> DataFrame:
        """Read all documents, conformed to the review schema."""
        return conform_to_schema(self._load(), self.names.schema(REVIEW_SCHEMA))

    def _load(self) -> DataFrame:
        return self.spark.read.load(format=_CONNECTOR, **self.options)
