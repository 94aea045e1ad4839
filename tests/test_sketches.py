"""Tests that approximate aggregates match the exact values within their error bounds."""

import pytest

from starledger.plans.audits import (
    approx_arrival_delay_quantiles,
    approx_distinct_reviewers,
)
from tests.compare import collect_rows, view


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_reviewers_within_error_bounds(spark, data_dir):
    ratings = view("usable_ratings", data_dir)
    months = ratings.review_month.astype(str)
    ratings_by_period = dict(
        [
            ("all", ratings),
            *ratings.groupby(months.str[:4]),
            *ratings.groupby(months.str[:7]),
        ]
    )
    estimates = collect_rows(approx_distinct_reviewers(spark, data_dir))
    assert sorted(period for period, *_ in estimates) == sorted(ratings_by_period)
    for period, row_count, estimate in estimates:
        assert row_count == len(ratings_by_period[period])
        assert estimate == pytest.approx(
            ratings_by_period[period].reviewer_id.nunique(), rel=0.05, abs=2
        )


def test_approx_delay_quantiles_within_error_bounds(spark, data_dir):
    valid_messages = view("good_messages", data_dir)
    delay_seconds = (
        valid_messages.arrived.dt.floor("s") - valid_messages.review_date_time
    ).dt.total_seconds()
    delays_by_topic_hour = dict(
        list(
            delay_seconds.groupby(
                [valid_messages.topic, valid_messages.arrived.dt.floor("h")]
            )
        )
    )
    estimates = collect_rows(approx_arrival_delay_quantiles(spark, data_dir))
    assert len(estimates) == len(delays_by_topic_hour)
    for topic, hour, count, *quantiles in estimates:
        delays = delays_by_topic_hour[topic, hour]
        assert count == len(delays) and quantiles == sorted(quantiles)
        tolerance = count / 100 + 1
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = (delays < value).sum() + 1
            max_rank = (delays <= value).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
