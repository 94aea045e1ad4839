"""Iterative graph operators. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from starledger.operators.skew import (
    PrepartitionedJoinSide,
    repartition_if_small,
    skew_aware_join,
)
from starledger.scratch import Materialized, materialize
from starledger.shipping import ship_package

_LAYERS_BETWEEN_SHORTCUTS = 5


def _to_bidirectional_edges(df: DataFrame, left: Column, right: Column) -> DataFrame:
    def make_edge(source: Column, target: Column) -> Column:
        return struct(source.alias("source"), target.alias("target"))

    return df.select(inline(array(make_edge(left, right), make_edge(right, left))))


def _drop_low_degree_nodes(
    edges: DataFrame, side: str, min_degree: int
) -> Materialized:
    all_edges = materialize(edges, "edges")
    eligible = all_edges.rows.groupBy(side).count().filter(col("count") >= min_degree)
    node_ids = materialize(eligible.select(side), "strong-nodes")
    filtered_edges = materialize(
        skew_aware_join(all_edges.rows, node_ids.rows, [side], "left_semi"),
        "core-edges",
    )
    all_edges.discard()
    node_ids.discard()
    return filtered_edges


def _materialize_degrees(degrees: DataFrame, min_degree: int) -> Materialized:
    return materialize(
        degrees, "core-degrees", falling=count_if(col("degree") < min_degree)
    )


def _peel_layers(
    adjacency: PrepartitionedJoinSide, nodes: Materialized, min_degree: int
) -> Materialized:
    """Run several k-core peeling rounds and return the remaining nodes, including pending removals.

    Each round writes only the degrees it changes. Degrees only decrease, so the minimum is current.
    """
    layers = [nodes]
    is_low_degree = col("degree") < min_degree

    def get_remaining_degrees(df: DataFrame, *extra_cols: str) -> DataFrame:
        return (
            df.groupBy("source", *extra_cols)
            .agg(F.min("degree").alias("degree"))
            .filter(~is_low_degree)
        )

    def union_layers() -> DataFrame:
        return reduce(DataFrame.union, [layer.rows for layer in layers])

    while layers[-1].measures["falling"] and len(layers) <= _LAYERS_BETWEEN_SHORTCUTS:
        removed_edges = adjacency.join(
            layers[-1].rows.filter(is_low_degree).select("source")
        )
        decrements = removed_edges.groupBy(col("target").alias("source")).count()
        affected = get_remaining_degrees(
            union_layers().join(decrements, "source"), "count"
        )
        updated = affected.select(
            "source", (col("degree") - col("count")).alias("degree")
        )
        layers.append(_materialize_degrees(updated, min_degree))
    remaining = _materialize_degrees(
        get_remaining_degrees(union_layers()).union(
            layers[-1].rows.filter(is_low_degree)
        ),
        min_degree,
    )
    for layer in layers:
        layer.discard()
    return remaining


def _cascade_removals(
    adjacency: PrepartitionedJoinSide, nodes: Materialized, min_degree: int
) -> Materialized:
    """Mark entire chains of cascading removals at once, regardless of their length.

    A node with exactly ``min_degree`` edges is removed as soon as any neighbour is, so a connected
    component of such nodes is removed as a whole.
    """
    at_risk = nodes.rows.filter(col("degree") <= min_degree)
    node_ids = at_risk.select("source")
    subgraph = skew_aware_join(
        adjacency.join(node_ids), node_ids.toDF("target"), ["target"], "left_semi"
    )
    members = connected_components(subgraph).toDF("source", "component")
    removed_components = members.join(
        at_risk.filter(col("degree") < min_degree), "source"
    ).select("component")
    removed_nodes = skew_aware_join(
        members, removed_components.distinct(), ["component"], "left_semi"
    )
    degree = when(isnull("component"), col("degree")).otherwise(0).alias("degree")
    return _materialize_degrees(
        nodes.rows.join(removed_nodes, "source", "left").select("source", degree),
        min_degree,
    )


def bipartite_core(
    edges: DataFrame, left: str, right: str, min_degree: int
) -> DataFrame:
    """Return the k-core: the largest subset of ``edges`` with every degree at least ``min_degree``.

    Low-degree nodes are removed iteratively until none remain. Each round only updates neighbours
    of the nodes just removed, so the edges are partitioned once and never rewritten. ``left``
    should be the side with more low-degree nodes, as those are dropped before partitioning.
    """
    filtered_edges = _drop_low_degree_nodes(edges, left, min_degree)
    prefixes = {left: "l", right: "r"}
    endpoints = [concat(lit(prefix), side) for side, prefix in prefixes.items()]
    with PrepartitionedJoinSide(
        _to_bidirectional_edges(filtered_edges.rows, *endpoints),
        "source",
        2 * filtered_edges.row_count,
    ) as adjacency:
        degrees = adjacency.rows.groupBy("source").agg(count("*").alias("degree"))
        nodes = _peel_layers(
            adjacency, _materialize_degrees(degrees, min_degree), min_degree
        )
        while nodes.measures["falling"]:
            nodes = _peel_layers(
                adjacency, _cascade_removals(adjacency, nodes, min_degree), min_degree
            )

    core = filtered_edges.rows
    for side, prefix in prefixes.items():
        core_nodes = nodes.rows.filter(col("source").startswith(prefix))
        node_ids = core_nodes.select(substr("source", lit(2)).alias(side))
        core = skew_aware_join(
            core, node_ids, [side], "left_semi", skewed_like=filtered_edges.rows
        )
    return core.select(*edges.columns)


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each connected component in the batch as a star rooted at its smallest node."""
    endpoints = pa.concat_arrays(edges.columns)
    nodes = endpoints.unique().sort()
    source, target = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        source_root = root[source]
        target_root = root[target]
        np.minimum.at(
            root,
            np.maximum(source_root, target_root),
            np.minimum(source_root, target_root),
        )
        while (root[root] != root).any():
            root = root[root]
    star_edges = pa.record_batch({"source": nodes.take(root), "target": nodes})
    return star_edges.filter(root != np.arange(len(nodes)))


def _simplify_graph(edges: DataFrame, max_edges: int) -> Materialized:
    """Drop self-loops and duplicate edges and reduce each batch to stars, preserving components."""
    endpoints = ("source", "target")
    ordered = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    deduplicated = repartition_if_small(
        ordered.filter(col("source") != col("target")).distinct(), max_edges
    )
    return materialize(
        deduplicated.mapInArrow(partial(map, _to_star_edges), deduplicated.schema),
        "graph",
    )


def _contract_graph(graph: Materialized, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into a representative; return the node mapping and the contracted edges.

    The representative is the first among the node and its neighbours. Even iterations order nodes
    by value, which collapses stars. Odd iterations order them pseudorandomly, which shortens chains.
    """
    edges = graph.rows
    adjacency = _to_bidirectional_edges(edges, col("source"), col("target"))
    candidates = adjacency.select(
        col("source").alias("node"),
        explode(array("source", "target")).alias("candidate"),
    )
    hash_order = struct(xxhash64(lit(iteration), "candidate"), "candidate")
    representative = (
        min_by("candidate", hash_order) if iteration % 2 else F.min("candidate")
    )
    assignments = candidates.groupBy("node").agg(representative.alias("component"))
    mapping = materialize(
        repartition_if_small(assignments, 2 * graph.row_count), "merges"
    ).rows

    contracted = edges
    for endpoint in ("source", "target"):
        joined = skew_aware_join(
            contracted,
            mapping.withColumnRenamed("node", endpoint),
            [endpoint],
            "inner",
            edges,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return mapping, contracted


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``source``-``target`` edges with its connected ``component``.

    ``component`` is an arbitrary node of the component. Nodes that have only self-loops are
    omitted.

    The graph is contracted until no edges remain (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). A randomized iteration removes a constant fraction of the nodes in
    expectation, so even long chains take a logarithmic number of iterations.
    """
    ship_package(edges.sparkSession)
    input_edges = materialize(edges.select("source", "target"), "edges")
    graph = _simplify_graph(input_edges.rows, input_edges.row_count)
    input_edges.discard()
    mappings = []
    while graph.row_count:
        mapping, contracted = _contract_graph(graph, len(mappings))
        mappings.append(mapping)
        previous = graph
        graph = _simplify_graph(contracted, graph.row_count)
        previous.discard()

    labels = mappings.pop() if mappings else graph.rows.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = skew_aware_join(
            mapping, labels.toDF("component", "final"), ["component"]
        ).select("node", coalesce("final", "component").alias("component"))
        labels = materialize(resolved, "components").rows
    return labels


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank and return ``node``, ``in_links`` and ``score``; scores average 1.

    ``links`` holds distinct ``source`` and ``target`` pairs of ``nodes``. The scores of dangling
    nodes are redistributed evenly; their total is computed while writing the previous iteration.
    """
    edges = materialize(links, "links")
    dangling_score = coalesce(
        F.sum(when(col("out_links") == 0, col("score"))), lit(0.0)
    )

    def to_contributions(
        df: DataFrame, node_col: str, **overrides: Column
    ) -> DataFrame:
        defaults = {"in_links": lit(0), "out_links": lit(0), "score": lit(0.0)}
        columns = [
            value.alias(name) for name, value in {**defaults, **overrides}.items()
        ]
        return df.select(col(node_col).alias("node"), *columns)

    def sum_by_node(contributions: DataFrame) -> Materialized:
        sums = [F.sum(name).alias(name) for name in ("in_links", "out_links", "score")]
        return materialize(
            contributions.groupBy("node").agg(*sums), "scores", unlinked=dangling_score
        )

    scores = sum_by_node(
        to_contributions(nodes, "node", score=lit(1.0))
        .union(to_contributions(edges.rows, "target", in_links=lit(1)))
        .union(to_contributions(edges.rows, "source", out_links=lit(1)))
    )
    with PrepartitionedJoinSide(edges.rows, "source", edges.row_count) as by_source:
        for _ in range(iterations if scores.row_count else 0):
            base_score = (
                1 - damping + damping * scores.measures["unlinked"] / scores.row_count
            )
            shares = scores.rows.filter(col("out_links") > 0).select(
                col("node").alias("source"),
                try_divide("score", "out_links").alias("share"),
            )
            incoming = to_contributions(
                by_source.join(shares), "target", score=damping * col("share")
            )
            contributions = scores.rows.withColumn(
                "score", lit(base_score)
            ).unionByName(incoming)
            previous, scores = scores, sum_by_node(contributions)
            previous.discard()
    return scores.rows.drop("out_links")
