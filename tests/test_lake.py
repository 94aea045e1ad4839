"""Parquet tables: atomic writes, repeated batches, compaction and what may be removed."""

import datetime as dt
import re
import threading
from pathlib import Path

import pytest

from starledger.folders import Location
from starledger.jobs.maintenance import open_summary_table
from starledger.operators.merge import MergeRule
from starledger.schemas import LONG, MONTHLY_SUMMARY_SCHEMA, TEXT, build_schema
from starledger.sinks import commits, lake
from starledger.sinks.lake import (
    ConflictError,
    KeyedTable,
    LakeTable,
    MissingTableError,
    open_table,
)
from starledger.sources.topics import replay
from starledger.streaming.runner import StreamRun
from tests.builders import make_df, make_messages, stopped_at_commit
from tests.compare import assert_rows

COUNTER_SCHEMA = build_schema(key=TEXT, total=LONG)
SUM_MERGE_RULE = MergeRule(("key",), summed=("total",))
JANUARY = dt.date(2024, 1, 1)
FEBRUARY = dt.date(2024, 2, 1)


@pytest.fixture
def counters(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, f"{tmp_path}/counters", COUNTER_SCHEMA, SUM_MERGE_RULE)
    table.ensure()
    return table


def test_a_batch_is_taken_once(spark, tmp_path):
    for batch in ("a/b.c", "a/b.c", "other"):
        LakeTable(spark, str(tmp_path), COUNTER_SCHEMA).append(
            make_df(spark, COUNTER_SCHEMA, [(batch, 1)]), batch
        )
    assert_rows(open_table(spark, str(tmp_path)).read(), [("a/b.c", 1), ("other", 1)])


def test_an_unpublished_write_is_invisible_and_can_be_repeated(spark, counters):
    rows = make_df(spark, COUNTER_SCHEMA, [("a", 1)])
    with stopped_at_commit("counters", 1, published=False):
        counters.upsert(rows, "first")
    assert_rows(counters.read(), [])
    counters.upsert(rows, "first")
    assert_rows(counters.read(), [("a", 1)])


def test_a_missing_table_is_not_created_by_an_upsert(spark, tmp_path, counters):
    missing = KeyedTable(spark, f"{tmp_path}/missing", COUNTER_SCHEMA, counters.rule)
    with pytest.raises(MissingTableError):
        missing.upsert(make_df(spark, COUNTER_SCHEMA, [("a", 1)]), "first")
    with pytest.raises(MissingTableError):
        missing.ensure(create=False)
    assert not (tmp_path / "missing").exists()


def test_an_existing_table_is_checked_and_left_alone(spark, counters):
    counters.replace(make_df(spark, COUNTER_SCHEMA, [("a", 1)]))
    counters.ensure()
    assert_rows(counters.read(), [("a", 1)])
    with pytest.raises(ValueError, match="lacks total:string"):
        LakeTable(spark, counters.path, build_schema(key=TEXT, total=TEXT)).ensure()


def test_a_table_is_opened_with_the_rule_that_it_was_created_with(spark, counters):
    assert open_table(spark, counters.path).read().schema == COUNTER_SCHEMA
    for batch in ("first", "second"):
        counters.upsert(make_df(spark, COUNTER_SCHEMA, [("a", 1)]), batch)
    assert_rows(open_table(spark, counters.path).read(), [("a", 2)])
    with pytest.raises(ValueError, match="another way"):
        KeyedTable(
            spark, counters.path, COUNTER_SCHEMA, MergeRule(("key",), last=("total",))
        ).ensure()
    with pytest.raises(ValueError, match="another way"):
        LakeTable(spark, counters.path, COUNTER_SCHEMA).replace(
            make_df(spark, COUNTER_SCHEMA, [])
        )


def test_compaction_comes_when_it_is_due_and_changes_nothing(
    spark, counters, monkeypatch
):
    monkeypatch.setattr(lake, "_FEWEST_COMPACTED", 3)
    for number in range(11):
        counters.upsert(
            make_df(spark, COUNTER_SCHEMA, [("a", 1), (f"k{number % 2}", 2)]),
            f"b{number}",
        )
        counters.compact_if_due()
    counters.upsert(make_df(spark, COUNTER_SCHEMA, [("a", 1)]), "b0")
    assert len(counters.folders()) == 3
    assert_rows(counters.read(), [("a", 11), ("k0", 12), ("k1", 10)])
    assert_rows(
        counters.read_keys(make_df(spark, COUNTER_SCHEMA, [("k1",), ("new",)])),
        [("k1", 10)],
    )


def test_a_batch_published_during_compaction_survives(spark, counters, monkeypatch):
    counters.upsert(make_df(spark, COUNTER_SCHEMA, [("a", 1)]), "before")
    compactor = KeyedTable(spark, counters.path, COUNTER_SCHEMA, counters.rule)
    write = compactor._fill

    def write_late(*arguments):
        counters.upsert(make_df(spark, COUNTER_SCHEMA, [("a", 10)]), "meanwhile")
        return write(*arguments)

    monkeypatch.setattr(compactor, "_fill", write_late)
    compactor.compact()
    assert_rows(counters.read(), [("a", 11)])


def test_a_stream_goes_on_while_its_table_is_compacted(
    spark, tmp_path, counters, monkeypatch
):
    monkeypatch.setattr(lake, "_FEWEST_COMPACTED", 1)
    all_written = threading.Event()
    compact = counters.compact
    monkeypatch.setattr(counters, "compact", lambda: all_written.wait(60) and compact())

    def count(rows, batch):
        counters.upsert(rows.selectExpr("raw_line AS key", "1 AS total"), batch)
        if len(counters.batch_names()) == 3:
            all_written.set()

    stream = replay(make_messages(spark, "aba"), f"{tmp_path}/topic", 1).stream(spark)
    StreamRun(f"{tmp_path}/checkpoint").consume(stream, count, counters)
    assert len(counters.folders()) == 1
    assert_rows(counters.read(), [("a", 2), ("b", 1)])


def test_a_rewrite_keeps_a_batch_and_yields_to_a_snapshot_published_meanwhile(
    spark, counters
):
    def doubled_beside(write):
        def change(rows):
            write(
                make_df(spark, COUNTER_SCHEMA, [("a", 10)]),
                f"meanwhile-{write.__name__}",
            )
            return rows.selectExpr("key", "2 * total AS total")

        return change

    counters.replace(make_df(spark, COUNTER_SCHEMA, [("a", 1)]))
    counters.rewrite(doubled_beside(counters.upsert))
    assert_rows(counters.read(), [("a", 12)])
    with pytest.raises(ConflictError):
        counters.rewrite(doubled_beside(counters.replace))
    assert_rows(counters.read(), [("a", 10)])


def test_only_the_newest_markers_are_listed(spark, counters, monkeypatch):
    monkeypatch.setattr(commits, "_MARKERS_PER_FOLDER", 2)
    rows = make_df(spark, COUNTER_SCHEMA, [("a", 1)])
    listed = set()
    names = Location.names
    for number in range(6):
        counters.upsert(rows, f"stream#{number}")
    counters.compact()
    monkeypatch.setattr(
        Location, "names", lambda folder: listed.add(folder.path) or names(folder)
    )
    for number in (0, 6, 6):
        counters.upsert(rows, f"stream#{number}")
    assert_rows(counters.read(), [("a", 7)])
    assert listed == {f"{counters.path}/commits", f"{counters.path}/commits/3"}


def test_a_few_keys_are_sought_in_a_sorted_snapshot(
    spark, counters, monkeypatch, capsys
):
    monkeypatch.setattr(lake, "_SMALLEST_SOUGHT_BYTES", 0)
    counters.upsert(
        spark.range(5000).selectExpr("string(id) AS key", "id AS total"), "all"
    )
    counters.compact()
    stored = [row.key for row in spark.read.parquet(*counters.folders()).collect()]
    assert stored == sorted(stored)
    found = counters.read_keys(make_df(spark, COUNTER_SCHEMA, [("17",), ("4000",)]))
    found.explain("formatted")
    assert re.search(r"PushedFilters: .*In\(key, \[17,4000\]", capsys.readouterr().out)
    assert_rows(found, [("17", 17), ("4000", 4000)])


def test_a_writer_expires_only_its_own_old_versions(spark, tmp_path):
    def version(number):
        return make_df(spark, COUNTER_SCHEMA, [("version", number)])

    earlier_run = LakeTable(spark, str(tmp_path), COUNTER_SCHEMA)
    earlier_run.replace(version(0))
    table, folders = (
        LakeTable(spark, str(tmp_path), COUNTER_SCHEMA),
        earlier_run.folders(),
    )
    for number in (1, 2, 3):
        running_reader = table.read()
        table.replace(version(number))
        folders += table.folders()
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]
    assert_rows(running_reader, [("version", 2)])


def test_replacing_a_month_leaves_the_other_files_untouched(spark, tmp_path):
    def files():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("data/*/*02-01/*.parquet")
        }

    table = open_summary_table(spark, str(tmp_path))
    february = ("a", FEBRUARY, 1, 2.0)
    table.replace_all(
        make_df(spark, MONTHLY_SUMMARY_SCHEMA, [("a", JANUARY, 1, 1.0), february])
    )
    before = files()
    for _ in range(2):
        table.replace_month(
            JANUARY, make_df(spark, MONTHLY_SUMMARY_SCHEMA, [("b", JANUARY, 2, 5.0)])
        )
    assert_rows(table.read(), [("b", JANUARY, 2, 5.0), february])
    table.replace_month(JANUARY, make_df(spark, MONTHLY_SUMMARY_SCHEMA, []))
    assert_rows(open_table(spark, table.path).read(), [february])
    assert before and files() == before
