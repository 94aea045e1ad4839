"""Tests that timestamps are parsed, truncated and formatted in UTC despite the New York session time zone."""

import datetime as dt

from pyspark.sql.functions import col

from starledger.functions import times
from tests.builders import make_df, texts, utc_from_epoch
from tests.compare import assert_rows

DST_GAP_TIME = dt.datetime(2023, 3, 12, 2, 30)
DST_GAP_TIME_WITH_MILLIS = DST_GAP_TIME.replace(microsecond=250000)

VALID_TIMESTAMPS = {
    "2023/03/12 02:30:00": (DST_GAP_TIME, "yyyy/MM/dd HH:mm:ss"),
    "2023/03/12 02:30:00.250": (DST_GAP_TIME_WITH_MILLIS, "yyyy/MM/dd HH:mm:ss.SSS"),
    "2024/02/29": (dt.datetime(2024, 2, 29), "yyyy/MM/dd"),
    "2023-03-12 02:30:00": (DST_GAP_TIME, "yyyy-MM-dd HH:mm:ss"),
    "2023-03-12 02:30:00.000": (DST_GAP_TIME, "yyyy-MM-dd HH:mm:ss.SSS"),
    "1582-10-10": (dt.datetime(1582, 10, 10), "yyyy-MM-dd"),
    "20231105": (dt.datetime(1970, 1, 1, 5, 37, 11, 105000), "epoch_millis"),
    "-86400000": (dt.datetime(1969, 12, 31), "epoch_millis"),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    "2023/11-05",
    "2023-11-05 ",
    "2023-11-05\n",
    "2023-11-05 24:00:00",
    "2023-11-05 23:59:60",
    "2023-11-05 06:00:00.5",
    "2023-11-05T06:00:00Z",
    "+5",
    "9" * 18,
]


def test_document_date_parser_returns_timestamp_and_format(spark):
    dates = texts(spark, "text", [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])
    parsed = dates.withColumn("found", times.parse_document_date(col("text"))).select(
        "text", "found.*"
    )
    expected = [(text, *fields) for text, fields in VALID_TIMESTAMPS.items()]
    assert_rows(parsed, expected + [(text, None, None) for text in INVALID_TIMESTAMPS])


def test_staging_parser_accepts_only_staging_format(spark):
    dates = texts(spark, "text", [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])
    timestamps = dates.select(times.parse_staging_timestamp(col("text")).alias("at"))
    assert_rows(timestamps.dropna(), [[DST_GAP_TIME]])


def test_review_months_and_timestamp_formatting_use_utc(spark):
    expected = [
        (
            utc_from_epoch(1704067199),
            dt.date(2023, 12, 1),
            "2023-12-31 23:59:59",
            "31/12/2023 23:59:59",
        ),
        (
            utc_from_epoch(1704067200),
            dt.date(2024, 1, 1),
            "2024-01-01 00:00:00",
            "1/1/2024 0:0:0",
        ),
        (DST_GAP_TIME, dt.date(2023, 3, 1), "2023-03-12 02:30:00", "12/3/2023 2:30:0"),
        (
            utc_from_epoch(-0.5),
            dt.date(1969, 12, 1),
            "1969-12-31 23:59:59.5",
            "31/12/1969 23:59:59",
        ),
    ]
    timestamps = make_df(spark, "review_date_time timestamp", expected)
    ts_col = col("review_date_time")
    derived_cols = [
        times.review_month(),
        times.format_utc_timestamp(ts_col),
        times.format_log_timestamp(ts_col),
    ]
    assert_rows(
        timestamps.select(
            times.parse_utc_timestamp(times.format_utc_timestamp(ts_col)), *derived_cols
        ),
        expected,
    )
    assert_rows(
        timestamps.filter(times.is_reviewed_in_months(dt.date(2023, 12, 15))),
        [[utc_from_epoch(1704067199)]],
    )


def test_shift_month_crosses_year_boundaries():
    assert times.shift_month(dt.date(2024, 1, 31), -1) == dt.date(2023, 12, 1)
    assert times.shift_month(dt.date(2023, 12, 1), 14) == dt.date(2025, 2, 1)
