"""Tests for model scores against reference implementations and predictions against holdout data."""

import datetime as dt
import random
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, explode, format_string, lit, signum, when

from starledger.models import recommend, similarity
from starledger.models.alternating import fit_biases
from starledger.models.campaigns import CampaignDetector, build_campaign_report
from starledger.models.cold_start import predict_unrated
from starledger.models.recommend import Recommender
from starledger.models.segments import segment_reviewers
from starledger.operators.ratings import current_ratings
from starledger.plans import learning
from starledger.plans.statements import get_sql_statement
from starledger.schemas import RATING_SCHEMA
from starledger.sources.tables import read_table
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows, collect_rows, view

NEW_YEAR = dt.datetime(2024, 1, 1)


def compute_rmse(predicted, actual) -> float:
    return float(np.sqrt(((predicted - actual) ** 2).mean()))


def split(
    data_dir: str, cutoff: dt.datetime = NEW_YEAR
) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings = view("current_ratings", data_dir)
    return (
        ratings[ratings.review_date_time < cutoff],
        ratings[ratings.review_date_time >= cutoff],
    )


def test_debiased_ratings(spark, odd_dir, as_if_huge):
    ratings = view("current_ratings", odd_dir)
    mean, reviewer_bias = ratings.overall.mean(), 0.0

    def compute_damped_mean(residuals, key):
        groups = residuals.groupby(ratings[key])
        return groups.transform("sum") / (groups.transform("size") + 5)

    for _ in range(10):
        product_bias = compute_damped_mean(
            ratings.overall - mean - reviewer_bias, "asin"
        )
        reviewer_bias = compute_damped_mean(
            ratings.overall - mean - product_bias, "reviewer_id"
        )
    expected = ratings.overall.groupby(ratings.asin).agg(["size", "mean"])
    expected["adjusted"] = mean + product_bias.groupby(ratings.asin).first()
    assert_rows(
        learning.debiased_product_ratings(spark, odd_dir), expected.itertuples()
    )


def test_reputation_weighted_ratings(spark, odd_dir):
    ratings = view("current_ratings", odd_dir)
    weight = pd.Series(1.0, ratings.index)
    for _ in range(10):
        weighted_sum = (weight * ratings.overall).groupby(ratings.asin).transform("sum")
        score = weighted_sum / weight.groupby(ratings.asin).transform("sum")
        squared_errors = (ratings.overall - score) ** 2
        weight = 1 / (
            0.5 + squared_errors.groupby(ratings.reviewer_id).transform("mean")
        )
    expected = score.groupby(ratings.asin).agg(["size", "first"])
    assert_rows(
        learning.reputation_weighted_ratings(spark, odd_dir), expected.itertuples()
    )


def test_similarity_is_exact_with_small_block_size(spark, small_dir):
    ratings_df = current_ratings(read_table(spark, small_dir, "ratings"))
    similar_df = similarity.find_similar_products(ratings_df, block_size=2)
    assert_matches_sql(
        similar_df, get_sql_statement("similar_products"), small_dir, at_least=10
    )


def test_similarity_counts_bot_accounts_without_pair_explosion(spark):
    catalog_df = spark.range(60_000).select(col("id").cast("string").alias("asin"))
    bots_df = catalog_df.select(explode(array(lit("bot1"), lit("bot2"))), "asin")
    ratings_df = make_df(
        spark, "reviewer_id string, asin string", [("human", "1"), ("human", "2")]
    )
    similar_df = similarity.find_similar_products(ratings_df.union(bots_df))
    assert_rows(similar_df, [("1", 1, "2", 3, 1.0), ("2", 1, "1", 3, 1.0)])


@pytest.mark.parametrize(("bots", "products"), [(3, 30_000), (70, 3_000)])
def test_similarity_scales_linearly_when_bots_rate_every_product(spark, bots, products):
    catalog_df = spark.range(products).select(format_string("%05d", "id").alias("asin"))
    ratings_df = catalog_df.withColumn(
        "reviewer_id", explode(lit([f"bot{n}" for n in range(bots)]))
    )
    similar_df = similarity.find_similar_products(ratings_df)
    expected_neighbor = col("place") - (col("place") <= col("asin").cast("int")).cast(
        "int"
    )
    is_expected = col("similar_asin").cast("int") == expected_neighbor
    summary_df = similar_df.groupBy(
        is_expected, "shared_reviewers", "similarity"
    ).count()
    assert_rows(summary_df, [(True, bots, 1.0, 10 * products)])


def test_similarity_is_exact_with_overlapping_bot_and_human_ratings(spark, tmp_path):
    rng = random.Random(2)
    asins = [f"p{n}" for n in range(120)]
    rows = [(f"bot{n}", asin) for n in range(4) for asin in asins[n * 5 :]]
    rows += [(f"fan{n}", asin) for n in range(66) for asin in asins[100:]]
    rows += [
        (f"person{n}", asin)
        for n in range(150)
        for asin in rng.sample(asins[:102], n % 4 + 1)
    ]
    ratings_df = make_df(spark, RATING_SCHEMA, [(*pair, 5.0, "1") for pair in rows])
    ratings_df.write.parquet(f"{tmp_path}/ratings.parquet")
    assert_matches_sql(
        similarity.find_similar_products(ratings_df),
        get_sql_statement("similar_products"),
        str(tmp_path),
    )


def test_fit_biases_converges(spark, odd_dir):
    model = fit_biases(
        current_ratings(read_table(spark, odd_dir, "ratings")), None, 3.0, 0.005
    )
    ratings = view("current_ratings", odd_dir).merge(model.reviewers.toPandas())
    residuals = (ratings.overall - model.mean - ratings.reviewer_bias).groupby(
        ratings.asin
    )
    fitted_bias = model.products.toPandas().set_index("asin").product_bias
    assert (residuals.sum() / (residuals.size() + 3) - fitted_bias).abs().max() <= 0.005


def test_cold_start_model_learns_from_high_cardinality_feature(spark):
    rating = 1.0 + 4 * (col("id") % 2)
    products_df = spark.range(1000 * 41).select(
        col("id").alias("record_no"),
        col("id").cast("string").alias("asin"),
        (col("id") % 1000).cast("string").alias("brand"),
        rating.alias("overall"),
        *[lit("").alias(name) for name in ("title", "description")],
        lit([["Films"]]).alias("categories"),
        lit(1.0).alias("price"),
    )
    rated_df = products_df.where("record_no >= 1000")
    predictions_df = predict_unrated(rated_df, products_df).join(products_df, "asin")
    margin = (col("predicted_avg") - 3) * signum(col("overall") - 3)
    assert_rows(
        predictions_df.groupBy(margin > 0.3).count().where("count > 20").drop("count"),
        [[True]],
    )


def test_predicted_ratings_beat_mean_baseline(spark, large_dir):
    train, holdout = split(large_dir)
    predictions = learning.predict_ratings(spark, large_dir).toPandas()
    assert (
        len(predictions) == len(holdout) == len(predictions.merge(holdout))
        and predictions.predicted.between(1, 5).all()
    )
    assert compute_rmse(
        predictions.predicted, predictions.overall
    ) <= 0.9 * compute_rmse(train.overall.mean(), predictions.overall)


def test_forecast_beats_mean_baseline(spark, large_dir):
    train, _ = split(large_dir)
    forecasts_df = learning.forecast_monthly_averages(spark, large_dir)
    predictions = forecasts_df.where("actual_count >= 3").toPandas()
    assert len(predictions) >= 300
    baseline_rmse = compute_rmse(train.overall.mean(), predictions.actual_avg)
    assert (
        compute_rmse(predictions.forecast_avg, predictions.actual_avg)
        <= 0.85 * baseline_rmse
    )


def test_cold_start_predictions_beat_mean_baseline(spark, large_dir):
    train, _ = split(large_dir, dt.datetime(2023, 1, 1))
    predictions = (
        learning.rate_new_products(spark, large_dir)
        .where("actual_count >= 5")
        .toPandas()
    )
    assert len(predictions) >= 300
    baseline_rmse = compute_rmse(train.overall.mean(), predictions.actual_avg)
    assert (
        compute_rmse(predictions.predicted_avg, predictions.actual_avg)
        <= 0.93 * baseline_rmse
    )


def test_predictions_cover_expected_products_and_include_actuals(spark, odd_dir):
    def assert_predictions(predictions_df, asins, ratings):
        actual = ratings.groupby("asin").overall
        counts = actual.size().to_dict()
        means = actual.mean().to_dict()
        assert all(1 <= row[1] <= 5 for row in collect_rows(predictions_df))
        expected = [(asin, counts.get(asin, 0), means.get(asin)) for asin in asins]
        assert expected
        assert_rows(
            predictions_df.select("asin", "actual_count", "actual_avg"), expected
        )

    train, holdout = split(odd_dir)
    january_ratings = holdout[holdout.review_month == NEW_YEAR.date()]
    assert_predictions(
        learning.forecast_monthly_averages(spark, odd_dir),
        set(train.asin),
        january_ratings,
    )
    train, holdout = split(odd_dir, dt.datetime(2023, 1, 1))
    unrated_asins = set(view("last_records", odd_dir).asin) - set(train.asin)
    assert_predictions(
        learning.rate_new_products(spark, odd_dir), unrated_asins, holdout
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    is_holdout = col("unix_review_time").try_cast("long") >= 1_704_067_200
    flipped_rating = when(is_holdout, 6 - col("overall")).otherwise(col("overall"))
    ratings_df = read_table(spark, odd_dir, "ratings")
    ratings_df.withColumn("overall", flipped_rating).write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    expected = collect_rows(learning.predict_ratings(spark, odd_dir).drop("overall"))
    assert len(expected) == len(split(odd_dir)[1])
    assert_rows(
        learning.predict_ratings(spark, str(tmp_path)).drop("overall"), expected
    )


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    train, holdout = split(medium_dir)
    liked = holdout[holdout.overall >= 4].groupby("reviewer_id").asin.agg(set)
    popular = list(
        train.groupby("asin").size().sort_values(ascending=False, kind="stable").index
    )
    rated = train.groupby("reviewer_id").asin.agg(set)
    recommended = (
        learning.recommend_products(spark, medium_dir)
        .toPandas()
        .groupby("reviewer_id")
        .asin
    )
    hits = baseline_hits = 0
    for reviewer, asins in recommended:
        baseline_asins = islice(
            (asin for asin in popular if asin not in rated[reviewer]), 10
        )
        hits += not liked.get(reviewer, set()).isdisjoint(asins)
        baseline_hits += not liked.get(reviewer, set()).isdisjoint(baseline_asins)
    assert len(recommended) >= 500 and hits > 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, odd_dir, as_if_huge):
    model, (train, _) = Recommender(), split(odd_dir)
    metadata = view("last_records", odd_dir)
    category_paths = dict(zip(metadata.asin, metadata.categories))
    age_days = (NEW_YEAR - train.review_date_time).dt.total_seconds() / 86_400
    time_decay = (0.5 ** (age_days / model.half_life_days)).clip(1e-12)
    preference = time_decay.where(
        train.overall >= 4, time_decay * model.lukewarm_weight
    )
    popularity = preference.groupby(train.asin).sum()

    def get_categories(asin):
        paths = [path for path in category_paths.get(asin) or [] if path]
        prefixes = [path[: depth + 1] for path in paths for depth in range(len(path))]
        categories = {
            "".join(f"/{n}" for n in prefix if n is not None) for prefix in prefixes
        }
        return [*categories] or ["/"]

    category = popularity.index.to_series().map(get_categories).explode()
    product_popularity = popularity[category.index]
    category_share = product_popularity / product_popularity.groupby(
        category.to_numpy()
    ).transform("sum")
    global_share = popularity / popularity.sum()

    expected = []
    for reviewer, rated_asins in train.groupby("reviewer_id").asin:
        category_counts = category.map(category[rated_asins].value_counts()).fillna(0)
        max_category_score = (category_counts * category_share).groupby(level=0).max()
        scores = (max_category_score + model.curiosity * global_share) / (
            len(rated_asins) + model.curiosity
        )
        top_scores = (
            scores.drop(rated_asins)
            .round(9)
            .sort_values(ascending=False, kind="stable")[:10]
        )
        if len(rated_asins) >= 5:
            expected += [
                (reviewer, rank, *entry)
                for rank, entry in enumerate(top_scores.items(), 1)
            ]
    assert expected
    assert_rows(learning.recommend_products(spark, odd_dir), expected)


def test_categories_that_cannot_reach_top_k_are_pruned(spark, monkeypatch):
    popular_products = [(f"hit{n:02}", "Hits") for n in range(20)]
    niche_products = [
        (f"niche{category}-{n}", f"Niche{category}")
        for category in range(8)
        for n in range(30)
    ]
    records = [
        (n, asin, [[category]])
        for n, (asin, category) in enumerate(popular_products + niche_products)
    ]
    metadata_df = make_df(
        spark, "record_no long, asin string, categories array<array<string>>", records
    )
    pairs = [
        (f"fan{n}-{asin}", asin) for asin, _ in popular_products for n in range(10)
    ]
    pairs += [(f"fan-{asin}", asin) for asin, _ in niche_products]
    pairs += [
        ("active", asin) for asin, _ in popular_products[:2] + niche_products[::30]
    ]
    ratings_df = make_df(
        spark, RATING_SCHEMA, [(*pair, 5.0, "1700000000") for pair in pairs]
    )
    candidate_counts = []
    original_top_places = recommend.top_places

    def spy_top_places(df, *args):
        candidate_counts.append(df.count())
        return original_top_places(df, *args)

    monkeypatch.setattr(recommend, "top_places", spy_top_places)
    recommended_df = Recommender().recommend(
        current_ratings(ratings_df), metadata_df, NEW_YEAR.date()
    )
    assert_rows(
        recommended_df.select("place", "asin"),
        [(n - 1, f"hit{n:02}") for n in range(2, 12)],
    )
    assert 10 <= candidate_counts[0] <= len(popular_products)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_segments_explain_most_of_the_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings = view("current_ratings", data_dir).groupby("reviewer_id").overall
    stats = pd.DataFrame(
        {"n": ratings.size(), "mean": ratings.mean(), "spread": ratings.std(ddof=0)}
    )
    segments_df = learning.reviewer_segments(spark, data_dir)
    assert_rows(segments_df.drop("segment"), stats[stats.n >= 3].itertuples())

    reviewers = segments_df.toPandas()
    features = pd.concat(
        [np.log(reviewers.rating_count), reviewers.avg_rating, reviewers.rating_stddev],
        axis=1,
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(reviewers.segment).transform("mean")
    assert set(reviewers.segment) == set(range(5))
    assert (
        reviewers.segment.groupby([features[name].round(9) for name in features])
        .nunique()
        .max()
        == 1
    )
    assert (residuals**2).sum().sum() <= 0.5 * (scaled**2).sum().sum()


def test_identical_reviewers_form_one_segment(spark):
    rows = [(reviewer, asin, 4.3) for reviewer in "abcd" for asin in "PQR"]
    segments_df = segment_reviewers(make_df(spark, RATING_SCHEMA, rows))
    assert_rows(segments_df, [(reviewer, 3, 4.3, 0.0, 0) for reviewer in "abcd"])


def test_campaigns_are_distinguished_from_organic_bursts(spark, as_if_huge):
    # Synthetic data: steady background ratings, two campaigns, an organic launch burst and one
    # unrelated account that appears in all three.
    rng = random.Random(5)

    def to_unix_time(day):
        return str(day * 86_400)

    def make_burst(accounts, asins, rating, day):
        return [
            (a, p, rating, to_unix_time(day + rng.randrange(2)))
            for a in accounts
            for p in asins
        ]

    promoters, detractors, organic_accounts = (
        [f"{prefix}{n}" for n in range(8)] for prefix in ("fan", "foe", "guest")
    )
    rows = [
        (
            f"r{n}",
            rng.choice("ABCDEF"),
            float(rng.randint(1, 5)),
            to_unix_time(rng.randrange(400)),
        )
        for n in range(300)
    ]
    rows += (
        make_burst(promoters, "ABC", 5.0, 100)
        + make_burst(detractors, "DE", 1.0, 200)
        + make_burst(organic_accounts, "F", 5.0, 300)
    )
    for asin, rating, day in (("A", 5.0, 100), ("D", 1.0, 200), ("F", 5.0, 300)):
        rows += make_burst(["bystander"], asin, rating, day)
    rows += [
        (None, "A", 5.0, "8640000"),
        ("fan0", "F", float("nan"), "25920000"),
        rows[-1],
    ]

    ratings_df = current_ratings(make_df(spark, RATING_SCHEMA, rows))
    report_df = build_campaign_report(ratings_df, CampaignDetector())
    assert_rows(
        report_df.select(
            "direction", "account_count", "product_count", "reviewer_id", "asin"
        ),
        [("up", 8, 3, promoter, asin) for promoter in promoters for asin in "ABC"]
        + [
            ("down", 8, 2, detractor, asin) for detractor in detractors for asin in "DE"
        ],
    )
    april_ratings = [
        row[2]
        for row in rows[:300]
        if row[1] == "A" and 90 <= int(row[3]) // 86_400 < 120
    ]
    impact_df = (
        report_df.where("asin = 'A'")
        .select("avg_rating", "avg_without_campaigns")
        .distinct()
    )
    assert_rows(
        impact_df,
        [
            (
                float(np.mean(april_ratings + [5.0] * 9)),
                float(np.mean(april_ratings + [5.0])),
            )
        ],
    )


def test_campaign_is_detected_when_accounts_have_earlier_organic_bursts(spark):
    # Synthetic data: eight accounts each join a separate organic launch burst, then promote the
    # same three products.
    promoters = [f"fan{n}" for n in range(8)]
    rows = [(f"r{n}", "Old", 3.0, "0") for n in range(300)]
    for promoter in promoters:
        burst_accounts = [promoter, *[f"{promoter}-guest{n}" for n in range(7)]]
        rows += [
            (account, f"premiere-{promoter}", 5.0, "864000")
            for account in burst_accounts
        ]
    rows += [
        (promoter, asin, 5.0, "8640000") for promoter in promoters for asin in "ABC"
    ]
    flagged_df = CampaignDetector().campaign_ratings(
        current_ratings(make_df(spark, RATING_SCHEMA, rows))
    )
    assert_rows(
        flagged_df.select("reviewer_id", "asin"),
        [(promoter, asin) for promoter in promoters for asin in "ABC"],
    )


def test_random_overlap_between_large_bursts_is_not_a_campaign(spark):
    # Synthetic data: two product launches, each rated five stars by a random third of all accounts.
    rng = random.Random(6)
    accounts = [f"r{n}" for n in range(600)]
    rows = [(account, "Old", 3.0, "0") for account in accounts]
    rows += [
        (reviewer, asin, 5.0, "8640000")
        for asin in "AB"
        for reviewer in rng.sample(accounts, 200)
    ]
    ratings_df = current_ratings(make_df(spark, RATING_SCHEMA, rows))
    assert CampaignDetector().campaign_ratings(ratings_df).isEmpty()
    assert not CampaignDetector(min_lift=0).campaign_ratings(ratings_df).isEmpty()
