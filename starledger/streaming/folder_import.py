"""Scheduled incremental import of rating files. Each run appends only unprocessed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from starledger.operators.parsing import parse_lines
from starledger.schemas import DOUBLE, INSTANT, TEXT, build_schema
from starledger.session import cached, side_by_side
from starledger.sinks.lake import LakeTable
from starledger.sources.topics import build_file_stream_reader
from starledger.streaming.runner import StreamRun

IMPORTED_RATING = build_schema(
    reviewer_id=TEXT, asin=TEXT, overall=DOUBLE, review_date_time=INSTANT
)
REJECTED_LINE = build_schema(file_path=TEXT, raw_line=TEXT, reason=TEXT)


def import_new_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    quarantine_path: str,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> LakeTable:
    """Append ratings from new text files in ``input_dir`` and quarantine malformed lines."""
    ratings = LakeTable(spark, output, IMPORTED_RATING)
    quarantine = LakeTable(spark, quarantine_path, REJECTED_LINE)
    ratings.ensure()
    quarantine.ensure()

    def process_batch(parsed: DataFrame, batch_id: str) -> None:
        with cached(parsed):
            side_by_side(
                spark,
                lambda: ratings.append(parsed.filter(isnull("reason")), batch_id),
                lambda: quarantine.append(parsed.filter(isnotnull("reason")), batch_id),
            )

    files = build_file_stream_reader(spark, files_per_batch).text(input_dir)
    lines = files.select("_metadata.file_path", col("value").alias("raw_line"))
    run.consume(parse_lines(lines), process_batch)
    return ratings
