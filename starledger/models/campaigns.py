"""Detect coordinated campaigns: groups of accounts that inflate or deflate the same products.

A burst of extreme ratings on one product may be organic, for example after a release. Campaigns are
identified by the same accounts appearing in multiple bursts. Accounts are never compared pairwise:
each contributes one count per pair of its bursts, and very active accounts are split across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    date_from_unix_date,
    lag,
    lit,
    sqrt,
    try_divide,
    when,
)

from starledger.functions.times import DAY, period_number, review_month
from starledger.operators.graph import connected_components
from starledger.operators.pairs import tiled_self_join
from starledger.operators.skew import skew_aware_join
from starledger.schemas import PAIR_KEY
from starledger.scratch import materialize

_LOW_STARS, _HIGH_STARS = 1.5, 4.5


@dataclass(frozen=True)
class CampaignDetector:
    """Detects rating campaigns using configurable thresholds.

    Attributes:
        reach_days: days on either side of each day in the burst detection window.
        baseline_days: days on either side used to estimate a product's baseline rate.
        min_sigmas: Poisson standard deviations by which a burst must exceed the baseline.
        min_accounts: minimum number of accounts in a burst, and shared by two linked bursts.
        min_lift: minimum ratio of accounts shared by two bursts to the number expected by chance.
    """

    reach_days: int = 2
    baseline_days: int = 45
    min_sigmas: float = 3.0
    min_accounts: int = 5
    min_lift: float = 10.0

    def campaign_ratings(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings that belong to a campaign, with its ID and direction.

        ``ratings`` must have one row per reviewer-product pair. ``campaign_id`` consists of the
        date, product and direction of the campaign's first burst.
        """
        stars = col("overall")
        extreme_ratings = ratings.withColumns(
            {
                "direction": when(stars >= _HIGH_STARS, "up").when(
                    stars <= _LOW_STARS, "down"
                ),
                "day": period_number("review_date_time", DAY),
            }
        ).dropna(subset="direction")
        burst_days = materialize(self._burst_days(extreme_ratings), "burst-days").rows
        in_bursts = skew_aware_join(
            extreme_ratings, burst_days, ["asin", "direction", "day"], "inner"
        )
        burst_ratings = materialize(in_bursts, "burst-ratings").rows

        (num_accounts,) = ratings.agg(approx_count_distinct("reviewer_id")).first()
        candidates = skew_aware_join(
            burst_ratings,
            self._campaign_of_bursts(burst_ratings, num_accounts),
            ["burst"],
            "inner",
        )
        member_key = ["campaign_id", "reviewer_id"]
        # Exclude accounts in only one of a campaign's bursts, since that may be coincidental.
        members = (
            candidates.groupBy(*member_key)
            .count()
            .filter(col("count") > 1)
            .select(*member_key)
        )
        matched = skew_aware_join(candidates, members, member_key, "left_semi")
        return matched.select(
            "campaign_id", "direction", *PAIR_KEY, "overall", "review_date_time"
        )

    def _burst_days(self, extreme_ratings: DataFrame) -> DataFrame:
        """Return the days with an anomalously high number of extreme ratings.

        Nearby days are grouped into one ``burst``, whose ``size`` is its rating count.
        """
        by_day = Window.partitionBy("asin", "direction").orderBy("day")
        short_count = F.sum("count").over(
            by_day.rangeBetween(-self.reach_days, self.reach_days)
        )
        long_count = F.sum("count").over(
            by_day.rangeBetween(-self.baseline_days, self.baseline_days)
        )
        short_days = 2 * self.reach_days + 1
        surrounding_days = 2 * (self.baseline_days - self.reach_days)
        expected = (long_count - short_count + 1) * short_days / surrounding_days
        is_anomalous = (short_count >= self.min_accounts) & (
            short_count > expected + self.min_sigmas * sqrt(expected)
        )
        continues_burst = col("day") - lag("day").over(by_day) <= self.reach_days
        first_day = F.max(when(~col("goes_on").eqNullSafe(True), col("day"))).over(
            by_day
        )
        burst_id = concat_ws(
            " ", date_from_unix_date(first_day.cast("int")), "asin", "direction"
        )
        burst_size = F.sum("count").over(
            Window.partitionBy("asin", "direction", "burst")
        )
        return (
            extreme_ratings.groupBy("asin", "direction", "day")
            .count()
            .withColumn("unusual", is_anomalous)
            .filter("unusual")
            .withColumn("goes_on", continues_burst)
            .withColumn("burst", burst_id)
            .select("asin", "direction", "day", "burst", burst_size.alias("size"))
        )

    def _campaign_of_bursts(
        self, burst_ratings: DataFrame, num_accounts: int
    ) -> DataFrame:
        """Assign a ``campaign_id`` to each ``burst`` that shares enough accounts with another."""
        members = burst_ratings.select("reviewer_id", "burst", "size")
        expected_overlap = col("a.size") / max(num_accounts, 1) * col("b.size")
        edges = (
            tiled_self_join(members, "reviewer_id", "burst", lit(True))
            .filter(col("a.burst") < col("b.burst"))
            .groupBy("a", "b")
            .count()
            .filter(col("count") >= self.min_accounts)
            .filter(col("count") >= self.min_lift * expected_overlap)
            .select(col("a.burst").alias("source"), col("b.burst").alias("target"))
        )
        components = connected_components(edges)
        campaign_ids = components.groupBy("component").agg(
            F.min("node").alias("campaign_id")
        )
        labelled = skew_aware_join(components, campaign_ids, ["component"])
        return labelled.select(col("node").alias("burst"), "campaign_id")


def build_campaign_report(ratings: DataFrame, detector: CampaignDetector) -> DataFrame:
    """Return one row per campaign rating, with campaign size and impact on the monthly average.

    ``avg_rating`` is the product's average for that month. ``avg_without_campaigns`` excludes the
    ratings of all campaigns, and is null if no ratings remain.
    """
    current_ratings = materialize(ratings.drop("row_count"), "current-ratings").rows
    detected = detector.campaign_ratings(current_ratings).select("*", review_month())
    campaign_ratings = materialize(detected, "campaign-ratings").rows
    campaign_sizes = campaign_ratings.groupBy("campaign_id").agg(
        count_distinct("reviewer_id").alias("account_count"),
        count_distinct("asin").alias("product_count"),
    )
    month_key = ["asin", "review_month"]
    campaign_totals = campaign_ratings.groupBy(*month_key).agg(
        F.sum("overall").alias("own"), count("*").alias("own_n")
    )
    monthly_totals = current_ratings.groupBy("asin", review_month()).agg(
        F.sum("overall").alias("stars"), count("*").alias("n")
    )
    organic_avg = try_divide(col("stars") - col("own"), col("n") - col("own_n"))
    monthly_impact = campaign_totals.join(monthly_totals, month_key).select(
        *month_key,
        (col("stars") / col("n")).alias("avg_rating"),
        organic_avg.alias("avg_without_campaigns"),
    )
    with_sizes = skew_aware_join(campaign_ratings, campaign_sizes, ["campaign_id"])
    return skew_aware_join(
        with_sizes, monthly_impact, month_key, skewed_like=campaign_ratings
    ).select(
        "campaign_id",
        "direction",
        "account_count",
        "product_count",
        *PAIR_KEY,
        "overall",
        "review_date_time",
        "review_month",
        "avg_rating",
        "avg_without_campaigns",
    )
