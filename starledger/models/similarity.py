"""Exact item-item similarity based on shared reviewers.

Counting shared reviewers is a sparse matrix product whose cost is dominated by the most active
reviewers. The following optimizations handle that skew without capping or sampling:

* The most active reviewers are counted with a bitmask instead of through pairs. Each product has
  one bit per such reviewer, so the overlap of two products is the ``bit_count`` of a bitwise AND.
* Those reviewers are still needed to generate pairs that share no one else. But a pair must share
  at least ``min_shared`` reviewers, so each product can skip its ``min_shared - 1`` most active
  ones without losing any pair (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
* Products with identical reviewer sets are equally similar to any other product, so only the first
  few in each group can reach a top-k list. Likewise, among products with the same mask, only the
  few with the fewest ratings can qualify through the mask alone. No other product is considered as
  a neighbor, so the cost of accounts that rated the whole catalog is linear in their rating count
  rather than quadratic.
* Any remaining long product list is split into blocks, with one task per pair of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from starledger.operators.pairs import tiled_self_join
from starledger.operators.ranking import number_rows, top_places
from starledger.operators.skew import skew_aware_join
from starledger.schemas import PAIR_KEY
from starledger.scratch import materialize

_MASK_BITS = 63


def find_similar_products(
    ratings: DataFrame, top_k: int = 10, min_shared: int = 3, block_size: int = 256
) -> DataFrame:
    """Return each product's ``top_k`` nearest neighbors by cosine similarity.

    ``ratings`` must have one row per reviewer-product pair. Candidate pairs far outnumber ratings,
    so they are aggregated by integer index instead of string ID, and only the top-k are written.
    """
    indexed_ratings = _index_reviewers(
        materialize(ratings.select(*PAIR_KEY), "ratings").rows
    )
    products = _index_products(indexed_ratings, min_shared, top_k)
    pairs = _compute_pair_similarities(
        _build_candidate_entries(indexed_ratings, products, min_shared),
        min_shared,
        block_size,
    )
    neighbors = pairs.select(
        stack(lit(2), "one", "other", "other", "one").alias("product", "partner"),
        "shared_reviewers",
        "similarity",
    )
    ranked = top_places(neighbors, ["product"], col("similarity"), "partner", top_k)
    result = top_neighbors = materialize(ranked, "partners").rows
    for index_col, asin_col in (("product", "asin"), ("partner", "similar_asin")):
        asin_lookup = products.select("product", "asin").toDF(index_col, asin_col)
        result = skew_aware_join(
            result, asin_lookup, [index_col], "inner", skewed_like=top_neighbors
        )
    return result.select(
        "asin", "place", "similar_asin", "shared_reviewers", "similarity"
    )


def _index_reviewers(ratings: DataFrame) -> DataFrame:
    """Replace each rating's reviewer ID with an integer ``reviewer`` index.

    Also adds the reviewer's rating count (``activity``) and mask ``bit``, or 0 if not in the mask.
    """
    activity = ratings.groupBy("reviewer_id").agg(count("*").alias("activity"))
    indexed = activity.withColumn("reviewer", monotonically_increasing_id())
    reviewers = materialize(indexed, "reviewers").rows
    most_active = reviewers.orderBy(desc("activity"), "reviewer_id").take(_MASK_BITS)
    ranking = lit([row.reviewer for row in most_active]).cast("array<long>")
    ranked = reviewers.withColumn("place", array_position(ranking, col("reviewer")))
    with_bits = ranked.withColumn(
        "bit", expr("if(place > 0, shiftleft(1L, place - 1), 0L)")
    )
    indexed_ratings = skew_aware_join(ratings, with_bits, ["reviewer_id"]).select(
        "asin", "reviewer", "activity", "bit"
    )
    return materialize(indexed_ratings, "numbered-ratings").rows


def _index_products(
    indexed_ratings: DataFrame, min_shared: int, top_k: int
) -> DataFrame:
    """Assign a ``product`` index, in ``asin`` order, to products with ``min_shared`` or more ratings.

    ``leads_pool`` and ``leads_mask`` flag the first ``top_k + 1`` products per reviewer set and per
    ``mask``, respectively. One extra is needed because a product cannot be its own neighbor.
    """
    reviewer_set_hash = struct(
        *[bit_xor(xxhash64(lit(seed), "reviewer")) for seed in (0, 1)]
    )
    product_stats = indexed_ratings.groupBy("asin").agg(
        count("*").alias("size"),
        bit_or("bit").alias("mask"),
        reviewer_set_hash.alias("pool"),
    )
    indexed = number_rows(product_stats.filter(col("size") >= min_shared), [], ["asin"])
    products = flagged = indexed.withColumnRenamed("place", "product")
    for group_col in ("pool", "mask"):
        top_products = top_places(
            products, [group_col], -col("size").cast("double"), "product", top_k + 1
        )
        flags = top_products.select("product", lit(True).alias(f"leads_{group_col}"))
        flagged = flagged.join(flags, "product", "left")
    return materialize(flagged.drop("pool").fillna(False), "products").rows


def _build_candidate_entries(
    indexed_ratings: DataFrame, products: DataFrame, min_shared: int
) -> DataFrame:
    """Select ratings for candidate generation; ``weight`` is 1 for reviewers outside the mask."""
    in_mask = col("bit") != 0
    num_more_active = bit_count(col("mask").bitwiseAND(col("bit") - 1))
    is_top_in_group = (
        when(in_mask, col("leads_mask")).otherwise(col("leads_pool")).alias("leads")
    )
    entries = (
        skew_aware_join(
            indexed_ratings.filter(col("activity") > 1), products, ["asin"], "inner"
        )
        .filter(~in_mask | (num_more_active >= min_shared - 1))
        .select(
            "reviewer",
            "product",
            "size",
            "mask",
            (~in_mask).cast("int").alias("weight"),
            is_top_in_group,
        )
    )
    return materialize(entries, "entries").rows


def _compute_pair_similarities(
    entries: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Compute ``shared_reviewers`` and ``similarity`` for product pairs with ``one < other``."""
    a, b = col("a"), col("b")
    mask_overlap = bit_count(a["mask"].bitwiseAND(b["mask"]))
    product_pair = (a["product"], b["product"])
    return (
        tiled_self_join(entries, "reviewer", "product", col("leads"), block_size)
        .filter(~a["leads"] | (a["product"] < b["product"]))
        # Any other qualifying pair shares a reviewer outside the mask and is generated through them.
        .filter((a["weight"] > 0) | (mask_overlap >= min_shared))
        .groupBy(
            least(*product_pair).alias("one"), greatest(*product_pair).alias("other")
        )
        .agg(
            (F.sum(a["weight"]) + F.max(mask_overlap)).alias("shared_reviewers"),
            sqrt(F.max(a["size"].cast("double") * b["size"])).alias("norm"),
        )
        .filter(col("shared_reviewers") >= min_shared)
        .withColumn("similarity", col("shared_reviewers") / col("norm"))
    )
