"""Product graph analytics: connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, count, explode, lit

from starledger.functions.stars import has_valid_stars
from starledger.operators.graph import connected_components, page_rank
from starledger.operators.products import latest_records
from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize


def build_product_graph(
    metadata: DataFrame, relation: str
) -> tuple[DataFrame, DataFrame]:
    """Return all products as nodes and their distinct ``relation`` edges to other known nodes."""
    related_asins = array_distinct(col("related")[relation]).alias("listed")
    products = materialize(
        latest_records(metadata, [related_asins]), "product-links"
    ).rows
    nodes = products.select(col("asin").alias("node"))
    edges = products.select(
        col("asin").alias("source"), explode("listed").alias("target")
    )
    non_self_edges = edges.filter(col("source") != col("target"))
    valid_edges = skew_aware_join(
        non_self_edges, nodes.toDF("target"), ["target"], "left_semi"
    )
    return nodes, valid_edges.select("source", "target")


def find_product_clusters(metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each product's bought-together component: smallest asin, size and pooled rating."""
    nodes, edges = build_product_graph(metadata, "bought_together")
    rating_totals = (
        reviews.filter(has_valid_stars())
        .groupBy(col("asin").alias("node"))
        .agg(count("*").alias("n"), F.sum("overall").alias("star_sum"))
    )
    labelled_nodes = (
        nodes.join(connected_components(edges), "node", "left")
        .join(rating_totals, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    members = materialize(labelled_nodes, "families").rows
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("family_asin"),
        count("*").alias("family_size"),
        coalesce(F.sum("n"), lit(0)).alias("family_ratings"),
        (F.sum("star_sum") / F.sum("n")).alias("family_avg"),
    )
    products = members.select("component", col("node").alias("asin"))
    return skew_aware_join(products, component_stats, ["component"]).drop("component")


def compute_pagerank(
    metadata: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank and in-degree in the also-bought graph."""
    nodes, edges = build_product_graph(metadata, "also_bought")
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "asin"
    )
