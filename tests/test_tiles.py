"""Tests for the alternating fits: shuffle size per iteration and correctness across many tiles."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    md5,
    pmod,
    sha2,
    xxhash64,
)

from starledger.folders import ManagedFolder
from starledger.models import alternating, tiles
from starledger.models.alternating import (
    fit_biases,
    compute_reputation_weighted_averages,
)
from starledger.operators.skew import TASK_ROWS_SETTING
from starledger.scratch import materialize
from starledger.session import default_settings
from tests.compare import assert_rows, collect_rows

NUM_RATINGS = 60_000


def ratings(spark, num_ratings=NUM_RATINGS):
    """Generate three ratings per reviewer, spread across 100 products."""
    return spark.range(num_ratings).select(
        md5(floor(col("id") / 3).cast("string")).alias("reviewer_id"),
        (col("id") % 100).cast("string").alias("asin"),
        (1.0 + pmod(xxhash64("id"), 3) + col("id") % 2 * 2).alias("overall"),
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the bytes in new shuffle files whenever a table is deleted, as happens after each iteration."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            file for folder in local_dirs for file in folder.rglob("shuffle_*.data")
        }

    shuffle_sizes = []
    seen_files = list_shuffle_files()
    original_remove = ManagedFolder.remove

    def measure_and_remove(folder):
        new_files = list_shuffle_files() - seen_files
        total_bytes = 0
        for file in new_files:
            with suppress(FileNotFoundError):
                total_bytes += file.stat().st_size
        shuffle_sizes.append(total_bytes)
        seen_files.update(new_files)
        original_remove(folder)

    monkeypatch.setattr(ManagedFolder, "remove", measure_and_remove)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_sizes


def test_reputation_iteration_shuffles_under_one_byte_per_rating(spark, shuffled):
    compute_reputation_weighted_averages(ratings(spark), iterations=3)
    assert 0 < max(shuffled[1:]) < NUM_RATINGS


def test_reviewer_split_across_tiles_has_one_weight(spark):
    bot_df = ratings(spark, 100).withColumns(
        {"reviewer_id": lit("bot"), "overall": lit(1.5)}
    )
    ratings_df = ratings(spark, 300).union(bot_df)
    expected = collect_rows(
        compute_reputation_weighted_averages(ratings_df, iterations=2)
    )
    with default_settings(spark, {TASK_ROWS_SETTING: "20"}):
        assert_rows(
            compute_reputation_weighted_averages(ratings_df, iterations=2), expected
        )


def test_bias_iteration_shuffles_under_one_byte_per_rating(spark, shuffled):
    fit_biases(ratings(spark), iterations=3)
    assert 0 < max(shuffled[1:]) < NUM_RATINGS


def test_iteration_with_convergence_check_shuffles_under_one_byte_per_rating(
    spark, shuffled
):
    fit_biases(ratings(spark), iterations=4, damping=3.0, tolerance=1e-9)
    assert 0 < max(shuffled[1:]) < NUM_RATINGS


@pytest.fixture
def largest_task(monkeypatch):
    """Record the maximum rows written by a single task for each materialized table, keyed by purpose."""
    max_task_rows = {}

    def materialize_and_measure(df, purpose, **metrics):
        materialized = materialize(df, purpose, **metrics)
        rows_per_file = materialized.rows.groupBy("_metadata.file_path").count()
        max_task_rows[purpose] = rows_per_file.agg(F.max("count")).first()[0]
        return materialized

    for module in (alternating, tiles):
        monkeypatch.setattr(module, "materialize", materialize_and_measure)
    return max_task_rows


def test_tasks_stay_small_in_session_with_few_large_partitions(
    spark, tmp_path, largest_task
):
    num_ratings = 400_000
    path = str(tmp_path / "history")
    long_reviewer_id = sha2(concat("reviewer_id", "asin"), 512)
    ratings(spark, num_ratings).withColumn(
        "reviewer_id", long_reviewer_id
    ).write.parquet(path)
    pairs = spark.read.parquet(path).groupBy("reviewer_id", "asin")
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }
    with default_settings(spark, settings):
        original_conf = spark.conf.getAll
        fit_biases(pairs.agg(F.max("overall").alias("overall")), iterations=1)
        assert spark.conf.getAll == original_conf
    assert largest_task["ratings"] < num_ratings / 4
    assert largest_task["rating-tiles"] == 1


def test_reviewer_biases_shuffle_under_one_byte_per_rating(spark, shuffled):
    reviewers = materialize(
        fit_biases(ratings(spark), iterations=2).reviewers, "reviewers"
    )
    reviewers.discard()
    assert reviewers.row_count == NUM_RATINGS / 3
    assert 0 < max(shuffled[1:]) < NUM_RATINGS


@pytest.mark.parametrize("id_type", ["string", "long"])
def test_each_reviewer_has_one_bias_from_all_ratings_with_non_null_asin(
    spark, as_if_huge, id_type
):
    rows = [(0, f"P{n}", 1.0 + n % 5) for n in range(100)]
    rows += [(1 + n // 3, f"P{n % 7}", 1.0 + n % 4) for n in range(90)]
    rows += [
        (1, "P0", 1.0),
        (None, "P1", 2.0),
        (0, None, 5.0),
        (1, None, 5.0),
        (99, None, 1.0),
    ]
    schema = f"reviewer_id {id_type}, asin string, overall double"
    ratings_df = spark.createDataFrame(rows, schema)
    model = fit_biases(ratings_df, iterations=2)
    bias = F.sum(col("overall") - model.mean - col("product_bias")) / (count("*") + 5)
    expected = ratings_df.join(model.products, "asin").groupBy("reviewer_id").agg(bias)
    assert_rows(model.reviewers, collect_rows(expected))
