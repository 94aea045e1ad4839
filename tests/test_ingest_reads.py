"""Tests for ingestion read and write counts, and for correct results when a pass is skipped."""

import logging
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from starledger.folders import Location, ManagedFolder
from starledger.jobs import imports
from starledger.schemas import MESSAGE_SCHEMA, REVIEW_SCHEMA
from starledger.session import default_settings, side_by_side
from starledger.sinks.lake import open_table
from starledger.sinks.reviews import ReviewIndex, ReviewTable
from starledger.sources.topics import replay
from starledger.streaming import ingest
from starledger.streaming.ingest import IngestSettings, ingest_ratings
from starledger.streaming.ledger import PAIR_HISTORY, Ledger
from tests.builders import make_catalog, make_batched_topic, make_df, make_messages
from tests.compare import assert_rows

# All rating lines and product records here, including malformed ones, are synthetic test data.


def make_settings(spark, tmp_path, lines, *batches) -> IngestSettings:
    return IngestSettings(
        source=make_batched_topic(
            make_messages(spark, lines), f"{tmp_path}/topic", *batches
        ),
        target=f"{tmp_path}/reviews",
        checkpoint=f"{tmp_path}/checkpoint",
        quarantine=f"{tmp_path}/rejected",
        interval_seconds=None,
    )


def to_index(spark, settings) -> IngestSettings:
    ReviewIndex(spark, settings.target).ensure()
    return replace(settings, push_to_index="Y")


@pytest.fixture
def watch_parser(spark, monkeypatch):
    """Count a module's parser input rows, recording the count whenever concurrent actions start."""

    def instrument_parser(module, parser_name, column):
        parsed_count = spark.sparkContext.accumulator(0)
        counts_at_fork = []
        parser = getattr(module, parser_name)
        counting_udf = udf(
            lambda text: parsed_count.add(1) or text
        ).asNondeterministic()

        def run_concurrently_spy(*actions):
            counts_at_fork.append(parsed_count.value)
            return side_by_side(*actions)

        def parser_spy(df, *options):
            return parser(df.withColumn(column, counting_udf(column)), *options)

        monkeypatch.setattr(module, parser_name, parser_spy)
        monkeypatch.setattr(module, "side_by_side", run_concurrently_spy)
        return parsed_count, counts_at_fork

    return instrument_parser


@pytest.fixture
def scanned_rows(monkeypatch):
    """Record how many Parquet rows each batch's existing-id lookup scans from each table."""
    batch_counts = []
    original_standing_ratings = ingest.standing_ratings

    def standing_ratings_spy(histories_df):
        session = histories_df.sparkSession
        with default_settings(session, {"spark.sql.adaptive.enabled": "false"}):
            lookup_df = histories_df.select("*")
            lookup_df.collect()
        leaf_nodes = lookup_df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [leaf_nodes.apply(index) for index in range(leaf_nodes.size())]
        row_counts = Counter()
        for scan in (
            scan for scan in scans if scan.nodeName().startswith("Scan parquet")
        ):
            table = (
                scan.relation().location().rootPaths().head().getParent().getParent()
            )
            row_counts[table.getName()] += scan.metrics().apply("numOutputRows").value()
        batch_counts.append(row_counts)
        return original_standing_ratings(histories_df)

    monkeypatch.setattr(ingest, "standing_ratings", standing_ratings_spy)
    return lambda table: [row_counts[table] for row_counts in batch_counts]


def test_messages_are_parsed_once_before_concurrent_actions(
    spark, tmp_path, watch_parser
):
    lines = ["a,P,5,1", "a,P,5,1", None, "", "b,P,1,soon"]
    settings = to_index(spark, make_settings(spark, tmp_path, lines, range(len(lines))))
    parsed_count, counts_at_fork = watch_parser(ingest, "parse_lines", "raw_line")
    reviews_df = ingest_ratings(make_catalog(spark, ("P", "Title")), settings).read()
    assert counts_at_fork[0] == parsed_count.value == len(lines)
    assert_rows(reviews_df.select("id", "request_count"), [("aP", 2), ("NANA", 2)])
    assert_rows(
        open_table(spark, settings.quarantine).read().select("raw_line"), [lines[-1:]]
    )


def test_product_files_are_parsed_once_before_concurrent_actions(
    spark, tmp_path, watch_parser
):
    bodies = ['{"asin":"P"}\n{"asin":"P"}\n{"title":"Keyless"}\n{broken', "", None]
    rows = [(file_id, "lines", body) for file_id, body in enumerate(bodies)]
    files_df = make_df(spark, "file_id long, layout string, body string", rows)
    parsed_count, counts_at_fork = watch_parser(imports, "parse_files", "body")
    products_table = imports.load_products_with_extra_fields(
        files_df, f"{tmp_path}/products", f"{tmp_path}/unreadable"
    )
    assert counts_at_fork[0] == parsed_count.value == len(bodies)
    assert_rows(products_table.read().select("asin"), [("P",), ("P",)])
    assert_rows(
        open_table(spark, f"{tmp_path}/unreadable").read().select("text"),
        [("{broken",)],
    )


@pytest.mark.parametrize("can_move", [True, False])
def test_histories_are_written_once_if_they_can_be_moved(
    spark, tmp_path, monkeypatch, can_move
):
    lines = ["a,P,1,1", "a,P,1,1", None, "a,P,5,2", "b,P,1,soon"]
    settings = to_index(
        spark, make_settings(spark, tmp_path, lines, [2, 3], [4], [0, 1])
    )
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_paths.append(path)
        original_parquet(writer, path)

    def fail_move(source, destination):
        raise OSError("simulated mount point")

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    if not can_move:
        monkeypatch.setattr(Location, "move_to", fail_move)
    reviews_df = ingest_ratings(make_catalog(spark), settings).read()
    assert_rows(
        reviews_df.select("id", "overall", "request_count"),
        [("aP", 5, 3), ("NANA", 0, 1)],
    )

    ledger = Ledger(spark, f"{settings.checkpoint}/ledger")
    assert len(ledger.folders()) == 2
    assert sum(folder in written_paths for folder in ledger.folders()) == (
        0 if can_move else 2
    )
    ledger.compact()
    assert ledger.read().schema == PAIR_HISTORY
    entries_df = ledger.read().selectExpr(
        "id", "first_arrival.msg_id first", "last_arrival.msg_id"
    )
    assert_rows(entries_df, [("aP", 0, 3), ("NANA", 2, 2)])


def test_partial_move_raises_error(spark, tmp_path, monkeypatch):
    source, destination = (
        ManagedFolder(spark, str(tmp_path), name) for name in ("from", "to")
    )
    for name in ("one", "two"):
        (source / name).make_empty_file()

    def fail_after_first_file(source, destination):
        (source / "one").move_to(destination / "one")
        raise OSError("simulated outage")

    monkeypatch.setattr(ManagedFolder, "move_to", fail_after_first_file)
    with pytest.raises(OSError, match="simulated outage"):
        source.try_move_to(destination)


def test_index_sink_scans_only_ledger_batches_that_can_supersede_current_batch(
    spark, tmp_path, scanned_rows
):
    # Two reviewer-product pairs collide on the id "abc"; only the first pair's product has a title.
    lines = ["ab,c,1,1", "a,bc,2,1", "r,P,3,1", "ab,c,3,1", "r,P,4,1", "a,bc,5,1"]
    settings = to_index(
        spark, make_settings(spark, tmp_path, lines, [0], [1], [4, 5], [2, 3])
    )
    reviews_df = ingest_ratings(make_catalog(spark, ("c", "Title")), settings).read()
    documents_df = reviews_df.select("id", "asin", "overall", "title", "request_count")
    assert_rows(documents_df, [("abc", "bc", 5, "Title", 4), ("rP", "P", 4, None, 2)])
    assert scanned_rows("ledger") == [0, 0, 0, 2]


@pytest.mark.parametrize("msg_id", [7, None])
def test_offsets_break_ties_for_equal_or_null_msg_ids(spark, tmp_path, msg_id):
    late_batch = [
        (msg_id, "ratings", 0, 0, None, "a,P,1,1"),
        (8, "ratings", 0, 2, None, "b,P,2,1"),
    ]
    for batch in ([(msg_id, "ratings", 0, 1, None, "a,P,5,1")], late_batch):
        replay(
            make_df(spark, MESSAGE_SCHEMA, batch).coalesce(1),
            f"{tmp_path}/topic",
            len(batch),
        )
    settings = to_index(spark, make_settings(spark, tmp_path, []))
    reviews_df = ingest_ratings(make_catalog(spark), settings).read()
    assert_rows(reviews_df.select("id", "overall"), [("aP", 5.0), ("bP", 2.0)])


def test_table_sink_does_not_rescan_its_own_batches(
    spark, tmp_path, scanned_rows, caplog
):
    caplog.set_level(logging.INFO, "starledger")
    lines = [
        "ab,c,1,1",
        "a,bc,2,1",
        "n,P,1,1",
        "s,P,1,1",
        "n,P,2,1",
        "s,P,2,1",
        None,
        "",
    ]
    settings = make_settings(spark, tmp_path, lines, [1, 2, 3, 6], [0, 4, 5, 7])
    unchanged_rows = [(None, "P", "x", None, 3.0), *[("uP", "P", "u", None, 3.0)] * 2]
    existing_df = make_df(
        spark, REVIEW_SCHEMA, [*unchanged_rows, ("sP", None, "s"), ("sP", None, "s")]
    )
    ReviewTable(spark, settings.target).replace(existing_df)
    reviews_df = ingest_ratings(make_catalog(spark), settings).read()
    upserted_rows = [
        ("abc", "c", "ab", 2.0),
        ("nP", "P", "n", 2.0),
        ("sP", None, "s", 2.0),
    ]
    expected = [
        *upserted_rows,
        ("NANA", "NA", "NA", 0.0),
        *[(*row[:3], 3.0) for row in unchanged_rows],
    ]
    assert_rows(reviews_df.select("id", "asin", "reviewer_id", "overall"), expected)
    assert (
        "1 updated and 3 inserted" in caplog.text
        and "4 updated and 0 inserted" in caplog.text
    )
    snapshot_row_count, row_count_with_pending_batch = scanned_rows("reviews")
    assert row_count_with_pending_batch == snapshot_row_count > 0


def test_rows_from_another_writer_keep_their_asin_and_reviewer_id(spark, tmp_path):
    lines = ["a,P,1,1", "ab,c,2,1", "ab,c,3,1"]
    table = ingest_ratings(
        make_catalog(spark), make_settings(spark, tmp_path, lines, [0])
    )
    table.upsert(make_df(spark, REVIEW_SCHEMA, [("abc", "bc", "a")]), "recovered")
    ingest_ratings(make_catalog(spark), make_settings(spark, tmp_path, lines, [1], [2]))
    pairs_df = table.read().select("asin", "reviewer_id", "overall")
    assert_rows(pairs_df, [("P", "a", 1.0), ("bc", "a", 3.0)])


def test_id_present_only_in_ledger_counts_as_inserted(spark, tmp_path, caplog):
    lines = ["a,P,1,1", "a,P,2,1"]
    table = ingest_ratings(
        make_catalog(spark), make_settings(spark, tmp_path, lines, [0])
    )
    table.replace(make_df(spark, REVIEW_SCHEMA, []))
    caplog.set_level(logging.INFO, "starledger")
    caplog.clear()
    ingest_ratings(make_catalog(spark), make_settings(spark, tmp_path, lines, [1]))
    assert "0 updated and 1 inserted" in caplog.text
    assert_rows(table.read().select("id", "overall"), [("aP", 2.0)])
