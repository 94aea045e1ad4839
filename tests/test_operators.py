"""Tests that skew-aware operators match their standard equivalents and balance partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, when

from starledger.operators.as_of import as_of_join
from starledger.operators.dimension import held_dimension
from starledger.operators.ranking import number_rows, top_places
from starledger.operators.skew import HotKeys, PrepartitionedJoinSide, skew_aware_join
from starledger.session import default_settings
from tests.builders import make_df, utc_from_epoch
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where 50% of keys are 0, 10% are null and the rest are unique."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return spark.range(3200, numPartitions=32).select(
        key.alias("key"), lit("same").alias("fact")
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 3200, 3).select(
        col("id").cast("int").alias("key"), col("id") + 1
    )


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(as_if_huge, facts, dimension, how):
    assert_rows(
        skew_aware_join(facts, dimension, ["key"], how),
        collect_rows(facts.join(dimension, "key", how)),
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_huge, facts, dimension
):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_share(facts.join(dimension, "key", "left")) > 0.5
        assert (
            get_max_partition_share(skew_aware_join(facts, dimension, ["key"])) < 0.25
        )


def test_hot_key_detection_skips_small_input(facts):
    assert not HotKeys.find(facts, ["key"])


def test_salt_count_grows_with_key_frequency(spark, as_if_huge):
    key = when(col("id") < 1000, "hot").when(col("id") < 1030, "warm").otherwise("cold")
    df = spark.range(1040).select(key.alias("key"))
    salt_counts_df = (
        HotKeys.find(df, ["key"]).replicate(df.distinct()).groupBy("key").count()
    )
    assert_rows(salt_counts_df, [("hot", 64), ("warm", 16), ("cold", 1)])


def test_prepartitioned_side_matches_standard_join_and_is_unpersisted(
    as_if_huge, facts, dimension
):
    with PrepartitionedJoinSide(facts, "key", row_count=10**6) as join_side:
        assert_rows(
            join_side.join(dimension), collect_rows(facts.join(dimension, "key"))
        )
        assert get_max_partition_share(join_side.rows) < 0.25
    assert not join_side.rows.is_cached


def test_cached_dimension_rejects_mismatched_join_key_type(facts, dimension):
    with held_dimension(dimension, "key") as cached_dim, pytest.raises(
        ValueError, match="lacks key:int"
    ):
        cached_dim.enrich(facts)


def test_cached_dimension_matches_standard_join_and_is_unpersisted(
    spark, as_if_huge, facts
):
    dimension_df = spark.range(0, 3200, 3).select(col("id").alias("key"), "id")
    with held_dimension(dimension_df, "key") as cached_dim:
        assert_rows(
            cached_dim.enrich(facts),
            collect_rows(facts.join(dimension_df, "key", "left")),
        )
        assert get_max_partition_share(cached_dim.enrich(facts)) < 0.25
    assert not cached_dim.rows.is_cached


def test_range_partitioned_numbering_matches_window_row_number(spark):
    group = when(col("id") % 3 > 0, 0).otherwise(col("id") % 7).alias("group")
    df = spark.range(2000).select("id", group, (col("id") % 5).alias("score"))
    expected_row_number = row_number().over(
        Window.partitionBy("group").orderBy("score", "id")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, ["group"], ["score", "id"])
        assert_rows(
            numbered_df, collect_rows(df.withColumn("place", expected_row_number))
        )


def test_top_k_is_complete_for_large_k(spark):
    df = spark.range(1500).select("id", lit("all").alias("group"))
    ranked_df = top_places(df, ["group"], col("id") * 1.0, "id", 1200)
    assert_rows(ranked_df, [(1500 - rank, "all", rank) for rank in range(1, 1201)])


def test_floating_point_error_does_not_break_ties(spark):
    rows = [("g", "b", 0.1 + 0.2), ("g", "a", 0.3), ("g", "c", 0.2)]
    scores_df = make_df(spark, "group string, name string, score double", rows)
    ranked_df = top_places(scores_df, ["group"], col("score"), "name", 2)
    assert_rows(ranked_df.select("name", "place"), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="at least one"):
        top_places(scores_df, ["group"], col("score"), "name", 0)


def test_as_of_join_matches_brute_force_lookup(spark, as_if_huge):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "a", "b", None]
    events = [
        (n, rng.choice([*keys, "new"]), utc_from_epoch(rng.randrange(20, 60)))
        for n in range(200)
    ]
    versions = [
        (rng.choice(keys), utc_from_epoch(rng.randrange(80)), n) for n in range(60)
    ]

    def get_version_as_of(key, event_time):
        candidates = [
            (valid_from, n)
            for version_key, valid_from, n in versions
            if version_key == key and valid_from <= event_time
        ]
        return max(candidates)[1] if key and candidates else None

    joined_df = as_of_join(
        make_df(spark, "n long, key string, at timestamp", events),
        make_df(spark, "key string, since timestamp, number long", versions),
        "key",
        "at",
        "since",
        "number",
    )
    assert_rows(
        joined_df.select("n", "version.number"),
        [(n, get_version_as_of(*rest)) for n, *rest in events],
    )
