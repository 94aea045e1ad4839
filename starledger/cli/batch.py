"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starledger.cli import options
from starledger.cli.options import (
    Command,
    read_metadata_from_args,
    option,
    read_ratings_from_args,
    required,
)
from starledger.jobs import imports, loading, maintenance, recovery
from starledger.operators.product_json import ARRAY_LAYOUT, LINES_LAYOUT
from starledger.schemas import PRODUCT_EXPORT_SCHEMA
from starledger.sinks.averages import IncrementalAverages
from starledger.sinks.database import ReviewDatabase
from starledger.sinks.lake import LakeTable, open_table
from starledger.sinks.reviews import ReviewIndex, ReviewTable
from starledger.sources import topics
from starledger.sources.delimited import read_delimited
from starledger.sources.metadata import read_json_files


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every line of a ratings file as one keyless message."""
    imports.publish_file(spark, args.file, args.destination)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay archived messages into a file-based topic that delivers them in arrival order."""
    topic = topics.replay(
        spark.read.parquet(args.archive), args.destination, args.batch_messages
    )
    print(f"consume {topic.path} with --batch-limit {topic.files_per_batch}")


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Validate, deduplicate and enrich a whole ratings file into a table partitioned by month."""
    ratings = read_ratings_from_args(spark, args)
    metadata = read_metadata_from_args(spark, args)
    imports.import_history(ratings, metadata, args.output, args.quarantine)


def load_metadata(spark: SparkSession, args: Namespace) -> None:
    """Load JSON metadata files into a flat product table."""
    files = read_json_files(spark, args.files, args.layout)
    imports.load_products(files, args.output, args.quarantine)


def load_export(spark: SparkSession, args: Namespace) -> None:
    """Load headerless delimited files, using the product export schema by default."""
    schema = StructType.fromDDL(args.schema) if args.schema else PRODUCT_EXPORT_SCHEMA
    df = read_delimited(spark, args.files, args.separator, args.quote, schema)
    LakeTable(spark, args.output, schema).replace(df)


def conform(spark: SparkSession, args: Namespace) -> None:
    """Write staged reviews that conform to the relational schema and quarantine the rest."""
    loading.conform_stage(spark.read.parquet(args.staged), args.output, args.quarantine)


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert staged batches of reviews into a relational database through its staging table."""
    properties = dict(args.property)
    database = ReviewDatabase(
        spark, args.url, args.table_name, properties, args.connections
    )
    loading.load_stage_into_database(
        spark.read.parquet(args.staged), database, args.quarantine
    )


def create_index(spark: SparkSession, args: Namespace) -> None:
    """Create an empty review index for ingestion if it does not already exist."""
    ReviewIndex(spark, args.output, is_open=args.further_fields).ensure()


def load_documents(spark: SparkSession, args: Namespace) -> None:
    """Upsert partial review documents into an index, creating it if it is missing."""
    requests = spark.read.parquet(args.requests)
    loading.apply_requests(requests, args.output, args.quarantine, args.delivery)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined ratings and merge them into the review table, keeping newer reviews."""
    quarantine = open_table(spark, args.quarantine)
    table = ReviewTable(spark, args.table)
    recovery.replay_quarantine(
        quarantine, table, read_metadata_from_args(spark, args), args.receipts
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact pending review batches and any staged log into a month-partitioned table version."""
    table = ReviewTable(spark, args.table)
    table.ensure(create=False)
    if args.staged:
        maintenance.compact_log(table, spark.read.parquet(args.staged))
    else:
        table.compact()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the review table's product fields from the latest metadata."""
    maintenance.refresh_in_place(
        ReviewTable(spark, args.table), read_metadata_from_args(spark, args)
    )


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly product averages of the review table, partitioned by month."""
    maintenance.summarize_reviews(open_table(spark, args.table).read(), args.output)


def maintain_averages(spark: SparkSession, args: Namespace) -> None:
    """Apply new staged batches to monthly averages initialized from the review table."""
    averages = IncrementalAverages(spark, args.output, key=["id"])
    averages.start_from(open_table(spark, args.table).read())
    maintenance.maintain_averages(averages, spark.read.parquet(args.staged))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute one month of the monthly summary from the ratings and overwrite only that month."""
    summary = maintenance.open_summary_table(spark, args.output)
    maintenance.backfill_month(summary, read_ratings_from_args(spark, args), args.month)


_PUBLISH_OPTIONS = (
    option("file", "a UTF-8 text file, or a folder of them"),
    option(
        "destination",
        "kafka://host:port/topic, or the folder that stands in for a topic",
    ),
)
_REPLAY_OPTIONS = (
    option("archive", "the Parquet folder of archived messages"),
    option("destination", "the new folder that stands in for a topic"),
    required(
        "--batch-messages", "the most messages in one batch", type=options.positive
    ),
)
_JSON_FILE_OPTIONS = (
    required("--files", "the JSON file or folder"),
    required(
        "--layout",
        "one object per line, or one array per file",
        choices=(LINES_LAYOUT, ARRAY_LAYOUT),
    ),
)
_EXPORT_OPTIONS = (
    required("--files", "the delimited file or folder"),
    option("--separator", "the character between fields", default="|"),
    option("--quote", "the character that encloses a field", default="'"),
    option("--schema", "the fields, written like 'asin string, price double'"),
)
_STAGED_OPTION = required("--staged", "the Parquet folder of staged reviews")
_DATABASE_OPTIONS = (
    _STAGED_OPTION,
    required("--url", "the JDBC address"),
    options.TABLE_NAME,
    option("--property", "a connection property", **options.KEY_VALUE_KWARGS),
    option(
        "--connections",
        "the most connections at once",
        type=options.positive,
        default=8,
    ),
)
_REQUESTS_OPTION = required("--requests", "the Parquet folder of upsert requests")
_DELIVERY_OPTION = option(
    "--delivery", "the series that the request numbers belong to", default="requests"
)
_RECEIPTS_OPTION = required(
    "--receipts", "the folder of the table that traces recovered reviews"
)
_STAGED_LOG_OPTION = option(
    "--staged",
    "staged reviews to fold in; they replace only reviews that are not newer",
)
_OUTPUT_OPTIONS = (options.OUTPUT, options.QUARANTINE)

COMMANDS = (
    Command(publish, _PUBLISH_OPTIONS),
    Command(replay, _REPLAY_OPTIONS),
    Command(import_history, (*options.RATINGS, *options.METADATA, *_OUTPUT_OPTIONS)),
    Command(load_metadata, (*_JSON_FILE_OPTIONS, *_OUTPUT_OPTIONS)),
    Command(load_export, (*_EXPORT_OPTIONS, options.OUTPUT)),
    Command(conform, (_STAGED_OPTION, *_OUTPUT_OPTIONS)),
    Command(load_database, (*_DATABASE_OPTIONS, options.QUARANTINE)),
    Command(create_index, (options.OUTPUT, options.FURTHER_FIELDS)),
    Command(load_documents, (_REQUESTS_OPTION, _DELIVERY_OPTION, *_OUTPUT_OPTIONS)),
    Command(
        recover,
        (options.QUARANTINE, options.TABLE, *options.METADATA, _RECEIPTS_OPTION),
    ),
    Command(compact, (options.TABLE, _STAGED_LOG_OPTION)),
    Command(refresh, (options.TABLE, *options.METADATA)),
    Command(summarize, (options.TABLE, options.OUTPUT)),
    Command(maintain_averages, (options.TABLE, _STAGED_OPTION, options.OUTPUT)),
    Command(backfill, (*options.RATINGS, options.MONTH, options.OUTPUT)),
)
