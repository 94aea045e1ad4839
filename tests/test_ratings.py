"""Tests for selecting the latest rating per reviewer and product, breaking ties by highest rating."""

import datetime as dt
import math
import random

from starledger.operators.ratings import current_ratings
from starledger.schemas import RATING_SCHEMA
from tests.builders import make_df, utc_from_epoch
from tests.compare import assert_rows, collect_rows


def test_ratings_are_compared_and_returned_at_full_precision(spark):
    rng = random.Random(2)
    history = {}
    for reviewer in range(3000):
        stars = rng.choice([rng.uniform(1.1, 4.9), 2.0, 3.5, 4.0])
        candidates = [
            stars,
            math.nextafter(stars, 0),
            math.nextafter(stars, 9),
            1.0,
            5.0,
        ]
        max_ts = rng.choice([1, 1_704_067_200, 9_999_999_999])
        history[str(reviewer)] = [
            (max_ts - rng.randrange(2), rng.choice(candidates)) for _ in range(3)
        ]
    rows = [
        (reviewer_id, "P", stars, str(ts))
        for reviewer_id, events in history.items()
        for ts, stars in events
    ]
    expected = [
        (reviewer_id, "P", max(events)[1], utc_from_epoch(max(events)[0]), 3)
        for reviewer_id, events in history.items()
    ]
    assert sorted(
        collect_rows(current_ratings(make_df(spark, RATING_SCHEMA, rows)))
    ) == sorted(expected)


def test_timestamps_compare_numerically_and_invalid_rows_are_ignored(spark):
    rows = [("a", "P", 1.0, "9"), ("a", "P", 2.0, "10"), ("a", "P", 0.0, "11")]
    assert_rows(
        current_ratings(make_df(spark, RATING_SCHEMA, rows)),
        [("a", "P", 2.0, utc_from_epoch(10), 2)],
    )


def test_since_filter_drops_only_older_ratings(spark):
    rows = [
        ("a", "P", 1.0, "86399"),
        ("a", "P", 2.0, "86400"),
        ("b", "P", 3.0, "86399"),
    ]
    recent = current_ratings(
        make_df(spark, RATING_SCHEMA, rows), since=dt.date(1970, 1, 2)
    )
    assert_rows(recent.select("reviewer_id", "overall"), [("a", 2.0)])
