"""Test helpers for building small DataFrames and injecting commit failures."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.folders import Location
from starledger.schemas import LONG, MESSAGE_SCHEMA, PRODUCT_SCHEMA, build_schema
from starledger.sources.topics import FolderTopic, replay

START_TIME = dt.datetime(2024, 3, 31, 21, 0)

STAGED_SCHEMA = (
    "stage_no long, batch_no long, id string, asin string, reviewer_id string,"
    " review_date_time string, overall double, price double, description string, im_url string,"
    " title string, brand string"
)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame, treating naive datetimes as UTC and padding short rows with nulls."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def texts(
    spark: SparkSession, column_name: str, values: Iterable[str | None]
) -> DataFrame:
    return make_df(spark, f"{column_name} string", [(value,) for value in values])


def utc_from_epoch(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def make_messages(
    spark: SparkSession,
    lines: Sequence[str | None],
    seconds: Sequence[float] | None = None,
) -> DataFrame:
    """Build single-partition messages from ``lines``, arriving ``seconds`` after ``START_TIME``."""
    arrival_times = [
        START_TIME + dt.timedelta(seconds=s) for s in seconds or range(len(lines))
    ]
    rows = [
        (i, "ratings", 0, i, arrival_times[i], line) for i, line in enumerate(lines)
    ]
    return make_df(spark, MESSAGE_SCHEMA, rows)


def make_batched_topic(
    archive: DataFrame, path: str, *batches: Sequence[int]
) -> FolderTopic:
    """Build a topic that delivers ``batches`` in order, each given as a sequence of ``msg_id``."""
    for msg_ids in batches:
        replay(
            archive.where(col("msg_id").isin(*msg_ids)).coalesce(1), path, len(msg_ids)
        )
    return FolderTopic(path, files_per_batch=1)


def make_catalog(spark: SparkSession, *products: Sequence) -> DataFrame:
    """Build metadata from ``(asin, title, description, im_url, price)`` rows, numbered in order."""
    rows = [(record_no, *product) for record_no, product in enumerate(products)]
    return make_df(
        spark, build_schema(build_schema(record_no=LONG), PRODUCT_SCHEMA), rows
    )


@contextmanager
def stopped_at_commit(table: str, number: int, published: bool) -> Iterator[None]:
    """Inject and expect a failure just before or after the ``number``-th commit to ``table``."""
    make_marker = Location.make_empty_file
    commit_paths = []

    def make_marker_or_fail(marker: Location) -> None:
        if f"/{table}/commits/" in marker.path:
            commit_paths.append(marker.path)
        should_fail = len(commit_paths) == number
        if published or not should_fail:
            make_marker(marker)
        if should_fail:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Location, "make_empty_file", make_marker_or_fail)
        yield
