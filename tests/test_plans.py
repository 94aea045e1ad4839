"""Tests for the physical plan properties that keep the core jobs efficient at scale."""

import re

import pytest
from pyspark.sql.functions import col, length, lit, make_dt_interval, when

from starledger.analytics.monthly import build_monthly_rankings
from starledger.jobs.imports import import_history
from starledger.operators.dimension import held_dimension
from starledger.operators.merge import MergeRule, upsert
from starledger.operators.products import latest_records
from starledger.operators.skew import TASK_ROWS_SETTING
from starledger.plans import monthly, preparation
from starledger.session import default_settings
from starledger.sinks.reviews import ReviewTable, read_reviews
from starledger.sources.tables import read_table
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_latest_ratings_use_hash_aggregation_with_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(preparation.latest_rating_per_pair(spark, small_dir))
    assert (plan.count("Exchange"), plan.count("HashAggregate")) == (
        1,
        2,
    ) and "Sort" not in plan


def test_parsing_uses_no_shuffle_or_python_udf(spark, small_dir, plan_of):
    plan = plan_of(preparation.parse_rating_lines(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan and plan.count("split(") == 1


def test_monthly_rankings_prune_scans_and_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(monthly.top_bottom_products_of_month(spark, small_dir), "formatted")
    assert "GreaterThanOrEqual(overall,1.0)" in plan
    assert "ReadSchema: struct<record_no:bigint,asin:string,title:string>" in plan
    assert "row_number(), 5, Partial" in plan


def test_large_catalog_is_not_broadcast(spark, small_dir, as_if_huge, plan_of):
    plan = plan_of(preparation.enrich_ratings_with_metadata(spark, small_dir))
    assert "Broadcast" not in plan and "_salt" in plan


def test_cached_dimension_is_not_shuffled_or_sorted_per_batch(
    spark, as_if_huge, plan_of
):
    with held_dimension(
        spark.range(1000).withColumn("value", lit(1)), "id"
    ) as dimension:
        plan_above_cache = plan_of(dimension.enrich(spark.range(10))).partition(
            "InMemoryRelation"
        )[0]
    assert "InMemoryTableScan" in plan_above_cache
    assert (plan_above_cache.count("Exchange"), plan_above_cache.count("Sort [")) == (
        1,
        1,
    )


@pytest.mark.parametrize("width", [10, 50_000])
def test_hot_key_rows_are_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, width
):
    monkeypatch.setattr("starledger.operators.dimension._HOT_ROWS_BYTES", 1000)
    dimension_df = spark.range(4000).withColumn(
        "text", when(col("id") == 0, lit("x" * width))
    )
    facts = spark.range(1000).select((col("id") % 2 * col("id")).alias("id"))
    settings = {TASK_ROWS_SETTING: "20", "spark.sql.autoBroadcastJoinThreshold": "1k"}
    with default_settings(spark, settings), held_dimension(
        dimension_df, "id"
    ) as dimension:
        assert ("Broadcast" in plan_of(dimension.enrich(facts))) == (width == 10)
        assert dimension.enrich(facts).filter(length("text") == width).count() == 500


def test_rankings_prune_description_column_from_pending_batches(
    spark, small_dir, tmp_path, plan_of
):
    reviews = read_table(spark, small_dir, "stored_reviews")
    table = ReviewTable(spark, str(tmp_path))
    table.replace(reviews)
    table.upsert(reviews, "again")
    plan = plan_of(
        build_monthly_rankings(table.read(), monthly.REPORT_MONTH), "formatted"
    )
    schemas = re.findall("ReadSchema: .*", plan)
    assert schemas and not any("description" in schema for schema in schemas)


def test_rankings_push_down_month_filter_on_compacted_table(
    spark, small_dir, tmp_path, plan_of
):
    table = ReviewTable(spark, str(tmp_path))
    table.replace(read_table(spark, small_dir, "stored_reviews"), by_month=True)
    plan = plan_of(
        build_monthly_rankings(table.read(), monthly.REPORT_MONTH), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(review_date_time", plan)


def test_rankings_prune_to_two_partitions_with_pending_batches(
    spark, small_dir, tmp_path, as_if_huge, plan_of
):
    reviews = read_table(spark, small_dir, "stored_reviews")
    table = ReviewTable(spark, str(tmp_path))
    table.replace(reviews, by_month=True)
    for batch, days in (("first", 31), ("second", -40)):
        shifted_time = col("review_date_time") + make_dt_interval(lit(days))
        table.upsert(
            reviews.sample(0.3, days).withColumn("review_date_time", shifted_time),
            batch,
        )
    rankings = build_monthly_rankings(read_reviews(table), monthly.REPORT_MONTH)
    assert re.search(
        "PartitionFilters: .*2023-12-01.*2024-01-01", plan_of(rankings, "formatted")
    )
    assert_rows(
        rankings,
        collect_rows(build_monthly_rankings(table.read(), monthly.REPORT_MONTH)),
    )


def test_rankings_prune_imported_history_to_two_partitions(
    spark, small_dir, tmp_path, plan_of
):
    inputs = [
        read_table(spark, small_dir, name) for name in ("ratings", "product_meta")
    ]
    history = import_history(*inputs, f"{tmp_path}/history", f"{tmp_path}/rejected")
    rankings = build_monthly_rankings(history.read(), monthly.REPORT_MONTH)
    assert re.search(
        "PartitionFilters: .*2023-12-01.*2024-01-01", plan_of(rankings, "formatted")
    )
    expected_risers = monthly.biggest_risers_of_month(spark, small_dir).select(
        "place", "asin", "rise"
    )
    actual_risers = rankings.filter("question = 'riser'").select(
        "place", "asin", "score"
    )
    assert_rows(actual_risers, collect_rows(expected_risers))


def test_small_upsert_does_not_shuffle_target(spark, plan_of):
    target = spark.range(10_000).select("id", lit("old").alias("value"))
    changes = make_df(
        spark, "id long, value string, arrival long", [(1, "new", 1), (-1, "new", 2)]
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merged = upsert(target, changes, MergeRule(("id",), last=("value",)), "arrival")
        assert re.search("BroadcastHashJoin .*LeftAnti", plan_of(merged))
        assert_rows(merged.groupBy("value").count(), [("new", 2), ("old", 9_999)])
