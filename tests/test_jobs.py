"""Tests for the side outputs and idempotency of the batch jobs."""

import datetime as dt
import logging
import re
from pathlib import Path

import pytest

from starledger.jobs import imports, maintenance, recovery
from starledger.plans.statements import get_sql_statement
from starledger.schemas import RATING_SCHEMA, REVIEW_SCHEMA
from starledger.sinks.lake import LakeTable, open_table
from starledger.sinks.reviews import ReviewTable
from starledger.sources.tables import read_table
from tests.builders import (
    STAGED_SCHEMA,
    make_catalog,
    make_df,
    make_messages,
    stopped_at_commit,
    utc_from_epoch,
)
from tests.compare import assert_rows


def list_partition_folders(table: LakeTable) -> list[str]:
    return sorted(
        path.name for folder in table.folders() for path in Path(folder).glob("*=*")
    )


def test_history_import(spark, tmp_path):
    valid_rows = [
        ("a", "P", 2.0, "1"),
        ("a", "P", 4.0, "2700000"),
        ("b", "Q", 1.0, "5"),
    ]
    invalid_rows = [
        (None, "P", 1.0, "1"),
        ("a", None, 1.0, "1"),
        ("a", "P", None, "1"),
        ("a", "P", 1.0),
    ]
    ratings_df = make_df(spark, RATING_SCHEMA, valid_rows + invalid_rows)
    metadata_df = make_catalog(spark, ("P", "Title"))
    for _ in range(2):
        table = imports.import_history(
            ratings_df, metadata_df, f"{tmp_path}/out", f"{tmp_path}/bad"
        )
    reviews_df = table.read().select("id", "overall", "title")
    assert_rows(reviews_df, [("aP", 4.0, "Title"), ("bQ", 1.0, None)])
    assert list_partition_folders(table) == [
        "review_month=1970-01-01",
        "review_month=1970-02-01",
    ]
    reasons_df = open_table(spark, f"{tmp_path}/bad").read().select("reason")
    assert_rows(
        reasons_df, [["no_reviewer"], ["no_product"], ["bad_rating"], ["bad_time"]]
    )


def test_history_import_validates_schema_before_writing(spark, tmp_path):
    ratings_df = make_df(spark, "reviewer_id string, asin string, overall string", [])
    with pytest.raises(ValueError, match="overall:double, unix_review_time:string"):
        imports.import_history(
            ratings_df, make_catalog(spark), f"{tmp_path}/out", f"{tmp_path}/bad"
        )
    assert not list(tmp_path.iterdir())


def test_quarantine_logs_row_count_per_reason(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "starledger")
    imports.quarantine_lines(
        make_messages(spark, ["x", "", None, "a,P,5,1"]), str(tmp_path)
    )
    assert (
        "2 rows for no_comma" in caplog.text and "1 rows for null_line" in caplog.text
    )


def test_repaired_lines_replace_only_older_reviews_and_are_removed_from_quarantine(
    spark, tmp_path
):
    # Synthetic lines with formatting errors typical of exports and spreadsheets.
    lines = [
        "a;P;1;50",
        '"b","P",2,"100"',
        "c\tP\t3\t 101 ,x",
        "d,P,4,1970/01/02",
        "d;P;5;86400",
    ]
    lines += [
        "e,P,1,10000000001999",
        "e,P,1,10000001999",
        "f,P,1,-1",
        None,
        "g;P;five;1",
        "h,P,1,1",
    ]
    quarantine = imports.quarantine_lines(
        make_messages(spark, lines), f"{tmp_path}/quarantine"
    )
    table = ReviewTable(spark, f"{tmp_path}/reviews")
    table.replace(
        make_df(
            spark,
            REVIEW_SCHEMA,
            [(f"{name}P", "", f"{name}P", utc_from_epoch(100), 5.0) for name in "abc"],
        )
    )

    def replay():
        metadata_df = make_catalog(spark, ("P", "Title"))
        return recovery.replay_quarantine(
            quarantine, table, metadata_df, f"{tmp_path}/receipts"
        )

    with stopped_at_commit("reviews", 1, published=True):
        replay()
    for _ in range(2):
        assert_rows(
            replay().read().select("id", "msg_id"), [("cP", 2), ("dP", 4), ("eP", 6)]
        )
        unchanged = [(name, utc_from_epoch(100), 5.0, None) for name in ("aP", "bP")]
        recovered = [
            ("c", utc_from_epoch(101), 3.0),
            ("d", utc_from_epoch(86400), 5.0),
            ("e", utc_from_epoch(10_000_001), 1.0),
        ]
        reviews_df = table.read().select(
            "reviewer_id", "review_date_time", "overall", "title"
        )
        assert_rows(reviews_df, unchanged + [(*row, "Title") for row in recovered])
        remaining_df = quarantine.read().select("msg_offset", "raw_line")
        assert_rows(remaining_df, [(offset, lines[offset]) for offset in (5, 7, 8, 9)])


def repair_line_reference(line: str) -> str:
    fields = re.split("[,;\t]", line.replace('"', ""))
    for raw_time in [field.strip(" ") for field in fields[3:4]]:
        fields[3] = raw_time
        if re.fullmatch("-[0-9]{1,13}|[0-9]{11,13}", raw_time):
            fields[3] = str(int(raw_time) // 1000)
        elif re.fullmatch(
            r"\d{4}([-/])\d\d\1\d\d( \d\d:\d\d:\d\d(\.\d{3})?)?", raw_time
        ):
            timestamp = dt.datetime.fromisoformat(raw_time.replace("/", "-"))
            fields[3] = str((timestamp - utc_from_epoch(0)) // dt.timedelta(seconds=1))
    return ",".join(fields)


def test_compaction_switches_versions_atomically(spark, tmp_path):
    table = ReviewTable(spark, f"{tmp_path}/reviews")
    table.replace(
        make_df(
            spark,
            REVIEW_SCHEMA,
            [(name, "P", name, utc_from_epoch(9), 1.0) for name in "ab"],
        )
    )
    log_rows = [
        (1, 1, "a", "P", "a", "1970-03-01 00:00:00", 2.0),
        (2, 1, "b", "P", "b", "1970-01-01 00:00:08", 2.0),
    ]
    with stopped_at_commit("reviews", 1, published=False):
        maintenance.compact_log(table, make_df(spark, STAGED_SCHEMA, log_rows))
    old_version_df = table.read().select("id", "overall")
    maintenance.compact_log(table, make_df(spark, STAGED_SCHEMA, log_rows))
    assert_rows(old_version_df, [("a", 1.0), ("b", 1.0)])
    maintenance.compact_log(table, make_df(spark, STAGED_SCHEMA, log_rows))
    assert_rows(table.read().select("id", "overall"), [("a", 2.0), ("b", 1.0)])
    assert list_partition_folders(table) == [
        "review_month=1970-01-01",
        "review_month=1970-03-01",
    ]


def test_metadata_refresh_is_idempotent(spark, odd_dir, tmp_path):
    def count_stale_reviews() -> int:
        flagged_table = maintenance.refresh_metadata(
            table.read(), metadata_df, f"{tmp_path}/flagged"
        )
        return flagged_table.read().filter("refreshed").count()

    metadata_df = read_table(spark, odd_dir, "product_meta")
    table = ReviewTable(spark, f"{tmp_path}/reviews")
    table.replace(read_table(spark, odd_dir, "stored_reviews"))
    assert count_stale_reviews() > 0
    maintenance.refresh_in_place(table, metadata_df)
    assert count_stale_reviews() == 0
    assert table.read().columns == REVIEW_SCHEMA.names and list_partition_folders(table)


def test_backfill_excludes_superseded_ratings(spark, tmp_path):
    review_rows = [
        ("aP", "P", "a", utc_from_epoch(0), 1.0),
        ("bQ", "Q", "b", utc_from_epoch(2700000), 2.0),
    ]
    summary_table = maintenance.summarize_reviews(
        make_df(spark, REVIEW_SCHEMA, review_rows), str(tmp_path)
    )
    rating_rows = [
        ("a", "P", 3.0, "1"),
        ("a", "P", 3.0, "2700000"),
        ("c", "R", 5.0, "1"),
    ]
    maintenance.backfill_month(
        summary_table, make_df(spark, RATING_SCHEMA, rating_rows), dt.date(1970, 1, 20)
    )
    expected = [("R", dt.date(1970, 1, 1), 1, 5.0), ("Q", dt.date(1970, 2, 1), 1, 2.0)]
    assert_rows(summary_table.read(), expected)
