"""Commands that run a streaming job."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.analytics.monthly import build_monthly_rankings
from starledger.cli import options
from starledger.cli.options import Command, read_metadata_from_args, option, required
from starledger.jobs.imports import load_products_with_extra_fields
from starledger.operators.dimension import ReloadPolicy
from starledger.schemas import (
    OFFSET_COMMIT_SCHEMA,
    PRODUCT_UPDATE_SCHEMA,
    ColumnMapping,
)
from starledger.scratch import create_scratch_folder
from starledger.sinks.lake import LakeTable
from starledger.sinks.reviews import read_reviews
from starledger.sources.metadata import with_ordered_file_id, read_json_files
from starledger.sources.topics import KafkaTopic, Topic, open_topic, stream_parquet
from starledger.streaming import catalog, consumers, dedupe, monitoring
from starledger.streaming.averages import maintain_monthly_averages
from starledger.streaming.folder_import import import_new_files
from starledger.streaming.groups import ConsumerGroup, KafkaGroup, LoggedGroup
from starledger.streaming.ingest import IngestSettings, ingest_ratings
from starledger.streaming.runner import StreamRun

_ADDRESS_HELP = "kafka://host:port/topic, or the folder that stands in for a topic"

_CHECKPOINT_OPTIONS = (
    required(
        "--checkpoint", "the folder for progress; a run with the same folder resumes"
    ),
    option(
        "--batch-limit",
        "the most messages (Kafka) or files per batch",
        type=options.positive,
    ),
)
_CONNECTOR_OPTION = option(
    "--source-option", "a Kafka connector setting", **options.KEY_VALUE_KWARGS
)
_SOURCE_OPTIONS = (
    required("--source", _ADDRESS_HELP),
    _CONNECTOR_OPTION,
    *_CHECKPOINT_OPTIONS,
)
_TRIGGER_OPTIONS = (
    option(
        "--interval", "the seconds between batches", type=options.positive, default=60
    ),
    option("--once", "work off what is there and stop", action="store_true"),
)
_STREAM_OPTIONS = (*_SOURCE_OPTIONS, *_TRIGGER_OPTIONS, options.OUTPUT)
_UPDATES_OPTION = required(
    "--updates", "the Parquet folder of update_no, changed_at and json_line"
)
_COMMIT_OPTIONS = (
    option(
        "--commits",
        "the folder of the table of committed offsets, if Kafka does not hold them",
    ),
    option("--initial-commits", "Parquet commits to start an empty commit table from"),
)
_INGEST_OPTIONS = (
    *_SOURCE_OPTIONS,
    *options.METADATA,
    required(
        "--target",
        "a folder; or a JDBC address for the table, or es:INDEX for the index",
    ),
    options.QUARANTINE,
    option(
        "--push-to-index",
        "Y writes to the index, anything else to the table",
        default="N",
    ),
    option("--no-create-tables", "fail if the table is missing", action="store_true"),
    option("--no-stand-ins", "set malformed lines aside as well", action="store_true"),
    options.TABLE_NAME,
    option(
        "--sink-option",
        "a database property or search setting",
        **options.KEY_VALUE_KWARGS,
    ),
    option(
        "--column",
        "a review column and what the target calls it",
        **options.KEY_VALUE_KWARGS,
    ),
    options.FURTHER_FIELDS,
    option(
        "--reload-metadata",
        "seconds after which to read it again",
        type=options.positive,
    ),
    option("--group", "a consumer group whose offsets are the start, and are moved on"),
    *_COMMIT_OPTIONS,
    option(
        "--ledger",
        "the folder for the order of applied messages, if not in the checkpoint",
    ),
)


def _open_topic_from_args(args: Namespace, address: str | None = None) -> Topic:
    return open_topic(
        address or args.source, args.batch_limit, dict(args.source_option)
    )


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic_from_args(args).stream(spark)


def _run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.once else args.interval)


def _get_consumer_group(spark: SparkSession, args: Namespace) -> ConsumerGroup:
    if args.commits:
        commit_log = LakeTable(spark, args.commits, OFFSET_COMMIT_SCHEMA)
        commit_log.ensure()
        if args.initial_commits and not commit_log.folders():
            commit_log.replace(spark.read.parquet(args.initial_commits))
        return LoggedGroup(commit_log, args.group)
    if not isinstance(topic := _open_topic_from_args(args), KafkaTopic):
        raise SystemExit("a group of a folder topic needs --commits")
    return KafkaGroup(topic.admin(spark), args.group)


def _load_product_metadata(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.further_fields:
        return read_metadata_from_args(spark, args)
    files_df = with_ordered_file_id(
        read_json_files(spark, args.metadata, args.metadata_layout)
    )
    scratch_path = create_scratch_folder(spark, "products")
    return load_products_with_extra_fields(
        files_df, scratch_path, f"{args.quarantine}/metadata"
    ).read()


def _run_ingestion(
    spark: SparkSession, args: Namespace, interval_seconds: int | None
) -> DataFrame:
    settings = IngestSettings(
        source=_open_topic_from_args(args),
        target=args.target,
        checkpoint=args.checkpoint,
        quarantine=args.quarantine,
        push_to_index=args.push_to_index,
        create_tables=not args.no_create_tables,
        interval_seconds=interval_seconds,
        keep_stand_ins=not args.no_stand_ins,
        table_name=args.table_name,
        sink_options=dict(args.sink_option),
        column_names=ColumnMapping(dict(args.column)),
        further_fields=args.further_fields,
        group=_get_consumer_group(spark, args) if args.group else None,
        ledger=args.ledger,
    )
    load_metadata = partial(_load_product_metadata, spark, args)
    reload_policy = (
        ReloadPolicy(load_metadata, args.reload_metadata)
        if args.reload_metadata
        else None
    )
    return read_reviews(
        ingest_ratings(load_metadata(), settings, reload_policy), settings.column_names
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Consume rating lines, add product metadata and upsert them into the table or the index."""
    _run_ingestion(spark, args, _run(args).interval_seconds)


def ingest_and_answer(spark: SparkSession, args: Namespace) -> None:
    """Ingest all available messages, then list a month's best, worst and rising products."""
    rankings_df = build_monthly_rankings(
        _run_ingestion(spark, args, None), args.month, args.length
    )
    options.present(rankings_df.orderBy("question", "place"), args)


def import_folder(spark: SparkSession, args: Namespace) -> None:
    """Incrementally append ratings from unprocessed text files in a folder."""
    import_new_files(
        spark, args.folder, args.output, args.quarantine, _run(args), args.batch_limit
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume consuming from a consumer group's committed offsets and commit the new offsets."""
    consumers.resume_group(
        spark,
        _open_topic_from_args(args),
        _get_consumer_group(spark, args),
        args.output,
        _run(args),
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Drain a backlog in bounded batches, writing each message with its batch number, then stop."""
    consumers.drain_backlog(
        spark, _open_topic_from_args(args), args.output, args.checkpoint
    )


def follow_products(spark: SparkSession, args: Namespace) -> None:
    """Initialize a product table from the metadata and upsert a stream of JSON updates into it."""
    table = catalog.init_product_table(
        read_metadata_from_args(spark, args), args.output
    )
    updates_df = stream_parquet(
        spark, args.updates, PRODUCT_UPDATE_SCHEMA, args.batch_limit
    )
    catalog.upsert_product_updates(updates_df, table, args.quarantine, _run(args))


def enrich_on_arrival(spark: SparkSession, args: Namespace) -> None:
    """Stream product updates and enrich each rating with the title and price as of its arrival."""
    updates_df = stream_parquet(spark, args.updates, PRODUCT_UPDATE_SCHEMA)
    metadata_df = read_metadata_from_args(spark, args)
    catalog.enrich_as_of_arrival(
        _read_message_stream(spark, args),
        updates_df,
        metadata_df,
        args.output,
        _run(args),
    )


def follow_averages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update monthly product averages; a re-rating replaces the earlier rating."""
    maintain_monthly_averages(
        _read_message_stream(spark, args), args.output, _run(args)
    )


def drop_repeats(spark: SparkSession, args: Namespace) -> None:
    """Append deduplicated rating events, regardless of how far apart duplicates arrive."""
    dedupe.dedupe_events(_read_message_stream(spark, args), args.output, _run(args))


def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Append messages, dropping resends of a rating event within the deduplication window."""
    state_path = f"{args.checkpoint}/recent-events"
    dedupe.suppress_resends(
        _read_message_stream(spark, args),
        args.output,
        state_path,
        _run(args),
        args.silence,
    )


def follow_metrics(spark: SparkSession, args: Namespace) -> None:
    """Count messages, malformed lines, invalid times, duplicates and unknown products per minute."""
    metadata_df = read_metadata_from_args(spark, args)
    monitoring.track_ingestion_metrics(
        _read_message_stream(spark, args), metadata_df, args.output, _run(args)
    )


def follow_traffic(spark: SparkSession, args: Namespace) -> None:
    """Union multiple source streams and track per-product traffic across them."""
    source_streams = [
        _open_topic_from_args(args, address).stream(spark) for address in args.sources
    ]
    monitoring.track_product_traffic(source_streams, args.output, _run(args))


def follow_activity(spark: SparkSession, args: Namespace) -> None:
    """Count valid messages per product and minute for burst detection."""
    monitoring.record_activity(
        _read_message_stream(spark, args), args.output, _run(args)
    )


_FOLDER_OPTION = required("--folder", "the folder that rating files are delivered to")
_CONSUMER_GROUP_OPTIONS = (required("--group", "the consumer group"), *_COMMIT_OPTIONS)
_STATE_TTL_OPTION = option(
    "--silence", "seconds an event is remembered", type=options.positive, default=300
)
_MULTI_SOURCE_OPTION = required("--sources", _ADDRESS_HELP, nargs="+")
_FILE_STREAM_OPTIONS = (
    *_CHECKPOINT_OPTIONS,
    *_TRIGGER_OPTIONS,
    options.OUTPUT,
    options.QUARANTINE,
)

COMMANDS = (
    Command(ingest, (*_INGEST_OPTIONS, *_TRIGGER_OPTIONS)),
    Command(
        ingest_and_answer,
        (*_INGEST_OPTIONS, options.MONTH, options.LENGTH, *options.RESULT),
    ),
    Command(import_folder, (_FOLDER_OPTION, *_FILE_STREAM_OPTIONS)),
    Command(resume, (*_STREAM_OPTIONS, *_CONSUMER_GROUP_OPTIONS)),
    Command(catch_up, (*_SOURCE_OPTIONS, options.OUTPUT)),
    Command(
        follow_products, (_UPDATES_OPTION, *options.METADATA, *_FILE_STREAM_OPTIONS)
    ),
    Command(enrich_on_arrival, (*_STREAM_OPTIONS, _UPDATES_OPTION, *options.METADATA)),
    Command(follow_averages, _STREAM_OPTIONS),
    Command(drop_repeats, _STREAM_OPTIONS),
    Command(drop_resends, (*_STREAM_OPTIONS, _STATE_TTL_OPTION)),
    Command(follow_metrics, (*_STREAM_OPTIONS, *options.METADATA)),
    Command(
        follow_traffic,
        (
            _MULTI_SOURCE_OPTION,
            _CONNECTOR_OPTION,
            *_CHECKPOINT_OPTIONS,
            *_TRIGGER_OPTIONS,
            options.OUTPUT,
        ),
    ),
    Command(follow_activity, _STREAM_OPTIONS),
)
