"""The main job: consume rating lines, add product metadata and upsert them into a review store."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starledger.analytics.offsets import offset_range_aggs
from starledger.functions.limits import first_violation
from starledger.functions.text import review_id
from starledger.operators.dimension import Dimension, ReloadPolicy, current_dimension
from starledger.operators.parsing import parse_lines
from starledger.operators.products import latest_records
from starledger.operators.reviews import (
    IDENTITY_FIELDS,
    index_documents,
    pair_histories,
    standing_ratings,
    table_rows,
)
from starledger.schemas import (
    IDENTITY_MAPPING,
    TOPIC_PARTITION_KEY,
    REJECTED_MESSAGE_SCHEMA,
    REVIEW_PRODUCT_FIELDS,
    ColumnMapping,
)
from starledger.scratch import materialize
from starledger.session import cached, side_by_side
from starledger.sinks.database import ReviewDatabase
from starledger.sinks.lake import KeyedTable, LakeTable
from starledger.sinks.reviews import ReviewIndex, ReviewSink, ReviewTable
from starledger.sinks.search import SearchIndex
from starledger.sources.topics import Topic
from starledger.streaming.groups import ConsumerGroup
from starledger.streaming.ledger import Ledger
from starledger.streaming.runner import StreamRun

log = logging.getLogger(__name__)

SEARCH_SCHEME = "es:"
DATABASE_SCHEME = "jdbc:"


@dataclass(frozen=True)
class IngestSettings:
    """Source and sink configuration for the ingestion job.

    Attributes:
        source: the topic or directory to read rating messages from.
        target: a directory, a JDBC URL for the table, or ``es:<index>`` for the index.
        checkpoint: the checkpoint location. A run with the same location resumes from it.
        quarantine: the table for rejected messages.
        push_to_index: ``Y`` or ``y`` writes to the index, anything else to the table.
        create_tables: whether to create a missing table. A missing index is never created.
        interval_seconds: the trigger interval; ``None`` processes the available data and stops.
        keep_stand_ins: whether to store malformed lines as placeholders instead of rejecting them.
        table_name: the name of the review table, if the target is a database.
        sink_options: JDBC connection properties or search connector options.
        column_names: the mapping from review columns to the target's column names.
        further_fields: whether to also write the metadata's ``further_fields`` to the index.
        group: a consumer group to read starting offsets from and commit to after each write.
        ledger: the directory that tracks applied message order; by default inside the checkpoint.
    """

    source: Topic
    target: str
    checkpoint: str
    quarantine: str
    push_to_index: str = "N"
    create_tables: bool = True
    interval_seconds: int | None = 60
    keep_stand_ins: bool = True
    table_name: str = "reviews"
    sink_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    column_names: ColumnMapping = IDENTITY_MAPPING
    further_fields: bool = False
    group: ConsumerGroup | None = None
    ledger: str | None = None

    @property
    def to_index(self) -> bool:
        """Whether reviews are written to the index instead of the table."""
        return self.push_to_index in ("Y", "y")


def open_sink(spark: SparkSession, settings: IngestSettings) -> ReviewSink:
    """Return the review sink configured by ``settings``."""
    target = settings.target
    options = settings.sink_options
    mapping = settings.column_names
    if target.startswith(DATABASE_SCHEME if settings.to_index else SEARCH_SCHEME):
        raise ValueError("the target does not suit the choice between table and index")
    if settings.further_fields and not settings.to_index:
        raise ValueError("only the index takes further fields")
    if target.startswith(SEARCH_SCHEME):
        return SearchIndex(spark, target.removeprefix(SEARCH_SCHEME), options, mapping)
    if target.startswith(DATABASE_SCHEME):
        return ReviewDatabase(
            spark, target, settings.table_name, options, names=mapping
        )
    if settings.to_index:
        return ReviewIndex(spark, target, mapping, settings.further_fields)
    return ReviewTable(spark, target, mapping)


def ingest_ratings(
    metadata: DataFrame, settings: IngestSettings, reload: ReloadPolicy | None = None
) -> ReviewSink:
    """Run the ingestion job and return the sink it wrote to.

    The result is equivalent to applying each message individually in arrival order, so duplicates
    and rating updates leave one row per id, regardless of batch boundaries or batch order.
    ``metadata`` is loaded once and shared by all batches of the run, unless the ``reload`` policy
    refreshes it between batches.
    """
    spark = metadata.sparkSession
    sink = open_sink(spark, settings)
    sink.ensure(create=settings.create_tables and not settings.to_index)
    quarantine = LakeTable(spark, settings.quarantine, REJECTED_MESSAGE_SCHEMA)
    quarantine.ensure()
    ledger = Ledger(spark, settings.ledger or f"{settings.checkpoint}/ledger")
    ledger.ensure()
    if not settings.to_index:
        ledger.start_from(lambda: settings.column_names.from_store(sink.read()))

    messages = settings.source.stream(
        spark, settings.group and settings.group.positions()
    )
    ratings = parse_lines(messages).drop("unix_review_time", "arrived_at")
    if settings.keep_stand_ins:
        ratings = ratings.withColumn("reason", when(~col("malformed"), col("reason")))

    fields = [*REVIEW_PRODUCT_FIELDS, *["further_fields"] * settings.further_fields]
    to_compact = [table for table in (sink, ledger) if isinstance(table, KeyedTable)]
    get_latest = partial(latest_records, fields=fields)
    reload_policy = reload and ReloadPolicy(
        lambda: get_latest(reload.read()), reload.every_seconds
    )
    with current_dimension(get_latest(metadata), "asin", reload_policy) as get_products:
        # An empty product dimension usually means that JSON files were read with the wrong layout.
        count = get_products().row_count
        log.log(
            logging.INFO if count else logging.WARNING,
            "loaded the metadata of %d products",
            count,
        )

        def load_batch(batch_df: DataFrame, batch: str) -> None:
            _BatchLoader(settings, sink, quarantine, ledger, get_products()).load(
                batch_df, batch
            )

        StreamRun(settings.checkpoint, settings.interval_seconds).consume(
            ratings, load_batch, *to_compact
        )
    return sink


@dataclass(frozen=True)
class _BatchLoader:
    """Validates and writes each micro-batch of parsed messages."""

    settings: IngestSettings
    sink: ReviewSink
    quarantine: LakeTable
    ledger: Ledger
    products: Dimension

    def load(self, messages: DataFrame, batch: str) -> None:
        """Quarantine messages with a rejection ``reason``, upsert the rest, then commit offsets."""
        with cached(self._judge(messages)) as validated_df:
            # Populate the cache first; otherwise each concurrent action would parse the batch.
            offset_ranges = self._account_for(validated_df, batch)
            side_by_side(
                messages.sparkSession,
                lambda: self._set_aside(validated_df, offset_ranges, batch),
                lambda: self._apply(validated_df.filter(isnull("reason")), batch),
            )
        if self.settings.group:
            end_offsets = {
                (row.topic, row.partition_id): row.until_offset for row in offset_ranges
            }
            self.settings.group.commit(end_offsets, batch)

    def _judge(self, messages: DataFrame) -> DataFrame:
        """Set the final rejection ``reason``, keeping ``raw_line`` only for rejected messages."""
        validated_df = messages
        if isinstance(self.sink, ReviewDatabase):
            # A single value that violates a column limit would fail its batch on every restart.
            reviews = self.products.enrich(messages).withColumn("id", review_id())
            reason = coalesce("reason", concat(lit("unfit_"), first_violation()))
            validated_df = reviews.withColumn("reason", reason).select(
                *messages.columns
            )
        return validated_df.withColumn(
            "raw_line", when(isnotnull("reason"), col("raw_line"))
        )

    def _account_for(self, messages: DataFrame, batch: str) -> list[Row]:
        """Log and return the batch's offset range and message counts for each topic partition."""
        partition_stats = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
            *offset_range_aggs(),
            count_if("malformed").alias("malformed"),
            F.count("reason").alias("set_aside"),
        )
        offset_ranges = sorted(partition_stats.collect())
        for row in offset_ranges:
            log.info("batch %s: %s", batch, row.asDict())
        return offset_ranges

    def _set_aside(
        self, messages: DataFrame, offset_ranges: list[Row], batch: str
    ) -> None:
        """Quarantine the rejected messages, if ``offset_ranges`` reports any."""
        if any(row.set_aside for row in offset_ranges):
            self.quarantine.append(messages.filter(isnotnull("reason")), batch)

    def _apply(self, ratings: DataFrame, batch: str) -> None:
        """Upsert the current rating for each id in the batch, then update the ledger."""
        histories = materialize(
            pair_histories(ratings), "pair-histories", oldest=F.min("first_arrival")
        )
        if histories.row_count:
            self._send(histories.rows, histories.measures["oldest"].msg_id, batch)
            self.ledger.upsert(histories, batch)
        histories.discard()

    def _send(self, new: DataFrame, oldest_msg_id: int | None, batch: str) -> None:
        # An index already reflects older messages, and they cannot supersede this batch.
        # A table still needs them, because it keeps the first reviewer-product pair for each id.
        min_msg_id = oldest_msg_id if self.settings.to_index else None
        histories = self.ledger.with_earlier(new, min_msg_id)
        if isinstance(self.sink, ReviewTable):
            # Include the table's existing rows in the same shuffle, before product text is added.
            current_ratings = standing_ratings(
                self._with_stored_pairs(histories, new.select("id"))
            )
            self.sink.upsert(table_rows(current_ratings, self.products, new), batch)
            return
        with cached(standing_ratings(histories)) as current_ratings:
            if self.settings.to_index:
                self.sink.upsert(index_documents(current_ratings, self.products), batch)
            else:
                self.sink.upsert(table_rows(current_ratings, self.products, new), batch)

    def _with_stored_pairs(self, histories: DataFrame, ids: DataFrame) -> DataFrame:
        """Union ``histories`` with the table's ``stored`` reviewer-product pairs for ``ids``.

        If all of the ledger's pending batches are also pending in the table, their ledger entries
        are used instead of the table's rows. These entries have the lowest precedence, because
        those batches preserved any existing pair.
        """
        ledger_batches = self.ledger.pending_batches().keys()
        skipped_batches = ()
        if ledger_batches <= self.sink.pending_batches().keys():
            ledger_pair = struct(lit(-1).cast("long").alias("commit"), *IDENTITY_FIELDS)
            histories = histories.withColumn(
                "stored", when(col("pending"), ledger_pair)
            )
            skipped_batches = ledger_batches
        return histories.unionByName(
            self.sink.stored_pairs(ids, skipped_batches), allowMissingColumns=True
        )
