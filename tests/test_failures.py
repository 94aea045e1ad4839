"""Tests for exactly-once writes and metrics under task retries, and for concurrent actions."""

import threading

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starledger.scratch import materialize
from starledger.session import side_by_side
from starledger.sinks.lake import LakeTable
from tests.compare import assert_rows

NUM_ROWS = 100_000


@pytest.fixture
def fragile(spark):
    """Return a range DataFrame whose tasks fail on their first attempt, after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    return spark.range(NUM_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_task_retry_does_not_double_count_metrics(fragile):
    materialized = materialize(fragile, "numbers", total=F.sum("id"))
    assert materialized.row_count == materialized.rows.count() == NUM_ROWS
    assert materialized.measures["total"] == sum(range(NUM_ROWS))


def test_task_retry_does_not_write_duplicates(spark, fragile, tmp_path):
    table = LakeTable(spark, str(tmp_path), fragile.schema)
    table.append(fragile, "numbers")
    assert_rows(
        table.read().agg(count("*"), count_distinct("id")), [(NUM_ROWS, NUM_ROWS)]
    )


def test_actions_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_job_group():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "loading")
    try:
        assert side_by_side(spark, get_job_group, get_job_group) == [
            "loading",
            "loading",
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_error_propagates_after_concurrent_action_completes(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(7).count())
        )
    assert counts == [7]
