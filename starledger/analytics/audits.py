"""Data quality audits for keys, deduplication, the metadata join and the two review stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    rtrim,
    struct,
    trim,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

from starledger.functions.text import ascii_upper, review_id
from starledger.functions.times import to_utc_date, review_month, to_utc_ntz
from starledger.operators.products import latest_records
from starledger.operators.ratings import filter_valid_ratings
from starledger.operators.reviews import UPDATED_FIELDS, VALUE_FIELDS, dated_stage
from starledger.operators.skew import skew_aware_join
from starledger.schemas import PAIR_KEY
from starledger.scratch import materialize


def find_id_collisions(ratings: DataFrame) -> DataFrame:
    """Find reviewer-product pairs whose ids collide, exactly or ignoring case and trailing spaces.

    Some database collations ignore both. Collisions are rare, so a hash-only first pass finds
    candidate ids, and only their pairs are compared as strings.
    """
    normalized_id = ascii_upper(rtrim(review_id()))
    hashed = (
        ratings.select(*PAIR_KEY)
        .dropna()
        .withColumn("id_hash", xxhash64(normalized_id))
    )
    pair_hash = xxhash64(*PAIR_KEY)
    hash_groups = hashed.groupBy("id_hash").agg(
        (F.min(pair_hash) != F.max(pair_hash)).alias("shared")
    )
    candidate_hashes = materialize(
        hash_groups.filter("shared").select("id_hash"), "suspect-ids"
    ).rows
    candidates = (
        skew_aware_join(hashed, candidate_hashes, ["id_hash"], "left_semi")
        .select(*PAIR_KEY)
        .distinct()
    )
    id_cols = {"id": review_id(), "folded_id": normalized_id}
    pairs = materialize(candidates.withColumns(id_cols), "suspect-pairs").rows

    pair_counts = pairs.groupBy("folded_id").agg(count("*").alias("pair_count"))
    exact_flags = pairs.groupBy("id").agg((count("*") > 1).alias("exact_clash"))
    collisions = skew_aware_join(
        pairs, pair_counts.filter(col("pair_count") > 1), ["folded_id"], "inner"
    )
    flagged_collisions = skew_aware_join(
        collisions, exact_flags, ["id"], skewed_like=pairs
    )
    return flagged_collisions.select(
        *PAIR_KEY, "folded_id", "pair_count", "exact_clash"
    )


def count_duplicates_by_month(ratings: DataFrame) -> DataFrame:
    """Count each month's valid rows as exact duplicates, conflicts, superseded or current ratings.

    A single aggregation uses three grouping sets: distinct rows, events and reviewer-product pairs.
    Each group is assigned to the month of its latest timestamp, and the four counts are derived
    from the differences between grouping levels.
    """
    event_key = [*PAIR_KEY, "at"]
    row_key = [*event_key, "overall"]
    groups = (
        filter_valid_ratings(ratings)
        .withColumn("at", unix_seconds("review_date_time"))
        .groupingSets([row_key, event_key, list(PAIR_KEY)], *row_key)
        .agg(
            count("*").alias("copies"),
            F.max("review_date_time").alias("review_date_time"),
        )
    )
    is_row_level = isnotnull("overall")
    is_pair_level = isnull("at")
    row_count = F.sum(when(is_row_level, col("copies")))
    distinct_count, event_count, pair_count = map(
        count_if, (is_row_level, ~is_row_level & ~is_pair_level, is_pair_level)
    )
    return groups.groupBy(review_month()).agg(
        row_count.alias("row_count"),
        (row_count - distinct_count).alias("exact_repeats"),
        (distinct_count - event_count).alias("conflicts"),
        (event_count - pair_count).alias("superseded"),
        pair_count.alias("current_count"),
    )


def count_timezone_shifts(current_ratings: DataFrame, timezone: str) -> DataFrame:
    """Count, per UTC month, the ratings that fall on a different day or month in ``timezone``."""
    local_time = convert_timezone(
        lit("UTC"), lit(timezone), to_utc_ntz("review_date_time")
    )
    local_date = local_time.cast("date")
    utc_date = to_utc_date("review_date_time")
    month_differs = trunc(local_date, "month") != trunc(utc_date, "month")
    return current_ratings.groupBy(review_month()).agg(
        count("*").alias("rating_count"),
        count_if(local_date != utc_date).alias("other_day_count"),
        count_if(month_differs).alias("other_month_count"),
    )


def find_missing_metadata(ratings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find rated products with a missing metadata record, title or price.

    For a product without a record, ``near_match`` is a catalog key that differs only in case or in
    surrounding spaces.
    """
    is_untitled = coalesce("title", lit("")) == ""
    gap_type = (
        when(is_untitled, "no_title")
        .when(isnull("price"), "no_price")
        .otherwise("none")
    )
    normalized_asin = ascii_upper(trim("asin")).alias("spelling")
    products = latest_records(metadata, [gap_type.alias("gap")])
    asin_lookup = (
        metadata.dropna(subset="asin")
        .groupBy(normalized_asin)
        .agg(F.min("asin").alias("match"))
    )
    gaps = (
        ratings.dropna(subset="asin")
        .groupBy("asin")
        .agg(count("*").alias("row_count"))
        .join(products, "asin", "left")
        .fillna({"gap": "no_record"})
        .filter(col("gap") != "none")
        .select("*", normalized_asin)
    )
    near_match = when(col("gap") == "no_record", col("match")).alias("near_match")
    return gaps.join(asin_lookup, "spelling", "left").select(
        "asin", "gap", "row_count", near_match
    )


def preview_merge(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Classify the last staged row for each id as ``insert``, ``update`` or ``unchanged``."""
    values = struct(*UPDATED_FIELDS)
    incoming = (
        dated_stage(staged)
        .groupBy("id")
        .agg(
            F.max("stage_no").alias("stage_no"), max_by(values, "stage_no").alias("new")
        )
    )
    new, old = col("new"), col("old")
    outcome = (
        when(old.isNull(), "insert").when(new == old, "unchanged").otherwise("update")
    )
    is_stale = (new["review_date_time"] < old["review_date_time"]).eqNullSafe(True)
    return incoming.join(target.select("id", values.alias("old")), "id", "left").select(
        "id", "stage_no", outcome.alias("outcome"), is_stale.alias("moves_back")
    )


def reconcile_review_stores(table: DataFrame, index: DataFrame) -> DataFrame:
    """Find ids that are missing from either review store or whose values differ between them."""
    values = struct(*VALUE_FIELDS)
    joined = table.select("id", values.alias("in_table")).join(
        index.select("id", values.alias("in_index")), "id", "full"
    )
    table_row = col("in_table")
    index_row = col("in_index")
    mismatch_type = (
        when(index_row.isNull(), "only_table")
        .when(table_row.isNull(), "only_index")
        .otherwise("different")
    )
    diff_fields = [
        when(~table_row[name].eqNullSafe(index_row[name]), name)
        for name in VALUE_FIELDS
    ]
    return joined.filter(~table_row.eqNullSafe(index_row)).select(
        "id",
        mismatch_type.alias("finding"),
        when(mismatch_type == "different", concat_ws(",", *diff_fields)).alias(
            "differing_fields"
        ),
        table_row["overall"].alias("table_overall"),
        index_row["overall"].alias("index_overall"),
    )
