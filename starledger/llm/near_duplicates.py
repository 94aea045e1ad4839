"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never paired.
2. MinHash LSH assigns each node to buckets. Each bucket forms a star graph: members are compared
   only with its hub, using exact Jaccard similarity, so there are fewer pairs than bucket entries.
3. A star misses an edge between two members unless both match the hub. For buckets that still span
   multiple connected components, an exact prefix filter (Xiao et al., 2008) finds every
   cross-component edge. Texts that only share a passage produce no candidate pair. Each text is
   compared with its most likely candidates first and skips the rest of any component it has joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.window import Window

from starledger.llm import minhash
from starledger.llm.arrays import (
    segments_to_arrow,
    matrix_to_arrow,
    mix64,
    reduce_segments,
)
from starledger.llm.batches import TextTransform, annotate
from starledger.llm.frames import join_by_key, row_key, unique_column_name
from starledger.operators.graph import connected_components
from starledger.operators.skew import (
    repartition_if_small,
    skew_aware_join,
    disable_codegen_if_small,
)
from starledger.scratch import Materialized, materialize

# Factor by which the number of candidates per text grows with each pass.
_PARTNER_GROWTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match at ``min_percent`` Jaccard similarity or more over ``shingle_words``-word shingles.

    LSH misses a pair of similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``:
    by default 2 in 100,000 at the threshold, and 1 in 10 million at 80 percent.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5

    def links(self, shared: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes with ``shared`` common shingles meet the threshold."""
        return 100 * shared >= self.min_percent * (size + other_size - shared)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the size, 128-bit fingerprint and LSH buckets of each text's shingle set."""
        hashes, offsets = minhash.build_shingle_sets(texts, self.shingle_words)
        fingerprint_parts = [
            reduce_segments(np.add, values, offsets)
            for values in (hashes, mix64(hashes))
        ]
        signatures = minhash.compute_signatures(
            hashes, offsets, self.bands * self.band_rows
        )
        return {
            "size": np.diff(offsets),
            "fingerprint": [
                row.tobytes() for row in np.column_stack(fingerprint_parts)
            ],
            "buckets": matrix_to_arrow(
                minhash.compute_lsh_buckets(signatures, self.bands)
            ),
        }

    def shingles(self, texts: pa.Array) -> dict:
        """Return each text's full shingle set and its bitmap."""
        hashes, offsets = minhash.build_shingle_sets(texts, self.shingle_words)
        bitmap = matrix_to_arrow(minhash.build_bitmaps(hashes, offsets))
        return {
            "shingles": segments_to_arrow(hashes.view(np.int64), offsets),
            "bitmap": bitmap,
        }

    def overlap(self, texts: pa.Array, other_texts: pa.Array) -> dict:
        """Count the shingles each text shares with the corresponding entry of ``other_texts``."""
        (left, left_offsets), (right, right_offsets) = (
            minhash.build_shingle_sets(side, self.shingle_words)
            for side in (texts, other_texts)
        )
        pairs = zip(pairwise(left_offsets), pairwise(right_offsets))
        intersections = (
            np.intersect1d(left[a:b], right[c:d], True) for (a, b), (c, d) in pairs
        )
        return {"shared": [len(shingles) for shingles in intersections]}


def _materialize_like(
    rows: DataFrame, label: str, like: Materialized, **metrics: Column
) -> Materialized:
    """Materialize ``rows``, using the row count of ``like`` as an approximate upper bound."""
    return materialize(repartition_if_small(rows, like.row_count), label, **metrics)


def _first_row() -> Column:
    """Return an aggregate that selects the ``row`` with the smallest id, nulls last."""
    return min_by("row", struct(col("row.doc_id").isNull(), "row"))


def _build_nodes(sketches: DataFrame) -> Materialized:
    """Assign each distinct non-empty shingle set a ``node`` id and its first document's ``row``."""
    distinct_sets = (
        sketches.filter(col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(_first_row(), first("buckets"), count("*"))
        .toDF("fingerprint", "size", "row", "buckets", "copies")
    )
    return materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _build_spokes(nodes: Materialized) -> Materialized:
    """Return each bucket's non-hub members. The hub is the smallest set, the likeliest common subset."""
    members = nodes.rows.select("node", "size", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        min_by("node", _rank_with_random_tiebreak(col("size"))).alias("hub"),
        F.min("size").alias("hub_size"),
        count("*").alias("members"),
    )
    hubs = _materialize_like(bucket_stats.filter(col("members") > 1), "hubs", nodes)
    joined = join_by_key(members, col("bucket"), hubs, "inner")
    spokes = materialize(joined.filter(col("node") != col("hub")), "spokes")
    hubs.discard()
    return spokes


def _rank_with_random_tiebreak(rank: Column) -> Column:
    """Return a sort key on the integer ``rank``, breaking ties deterministically by node hash."""
    return rank + pmod(xxhash64("node"), 1 << 40) / (1 << 40)


def _materialize_node_texts(
    docs: DataFrame, nodes: Materialized, node_ids: DataFrame
) -> Materialized:
    """Materialize ``node``, ``size`` and ``text`` for the nodes in ``node_ids``."""
    selected_nodes = nodes.rows.join(node_ids.toDF("node").distinct(), "node").select(
        "row", "node", "size"
    )
    node_lookup = _materialize_like(selected_nodes, "wanted", nodes)
    matched_docs = join_by_key(
        docs.select("doc_id", "text"), row_key(), node_lookup, "inner"
    )
    utf8_texts = matched_docs.select(
        "node", "size", make_valid_utf8("text").alias("text")
    )
    return materialize(utf8_texts.dropDuplicates(["node"]), "texts")


def _confirmed(
    pairs: Materialized, texts: DataFrame, similarity: SimilarityConfig
) -> Materialized:
    """Return the ``source``-``target`` pairs whose exact Jaccard similarity meets the threshold."""
    with_source_text = skew_aware_join(
        pairs.rows, texts.toDF("source", "other_size", "other"), ["source"], "inner"
    )
    text_pairs = skew_aware_join(
        with_source_text,
        texts.toDF("target", "size", "text"),
        ["target"],
        "inner",
        pairs.rows,
    )
    overlaps = annotate(
        text_pairs, TextTransform("shared long", similarity.overlap, [col("other")])
    )
    is_match = similarity.links(col("shared"), col("size"), col("other_size"))
    return _materialize_like(
        overlaps.filter(is_match).select("source", "target"), "links", pairs
    )


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``; an isolated node is its own component."""
    joined = skew_aware_join(
        rows, components.select("node", "component").toDF(node_col, "found"), [node_col]
    )
    return joined.withColumn(output_col, coalesce("found", node_col)).drop("found")


def _spans_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("mixed")


def _find_unresolved_nodes(spokes: Materialized, components: DataFrame) -> Materialized:
    """Return ``node``, ``component`` and ``size`` for spokes whose bucket spans multiple components."""
    multi_spoke_rows = spokes.rows.filter(col("members") > 2).select(
        "bucket", "node", "size"
    )
    labelled = _with_component(multi_spoke_rows, components, "node", "component")
    mixed_buckets = _materialize_like(
        labelled.groupBy("bucket").agg(_spans_multiple_components()).filter("mixed"),
        "buckets",
        spokes,
    )
    members = join_by_key(labelled, col("bucket"), mixed_buckets, "left_semi")
    unresolved_nodes = members.select("node", "component", "size").distinct()
    return _materialize_like(
        unresolved_nodes, "unsettled", spokes, shingles=zeroifnull(F.sum("size"))
    )


def _build_prefix_index(
    texts: DataFrame, nodes: Materialized, similarity: SimilarityConfig
) -> Materialized:
    """Index the shingles that could be the rarest one a node shares with a cross-component match.

    ``remaining`` counts that shingle and the node's more frequent ones, which bounds the overlap.
    """
    node_texts = join_by_key(texts.drop("size"), col("node"), nodes, "inner")
    shingle_sets = annotate(
        node_texts,
        TextTransform("shingles array<long>, bitmap array<long>", similarity.shingles),
    )
    postings = shingle_sets.withColumn("shingle", explode("shingles")).drop(
        "text", "shingles"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), _spans_multiple_components()
    )
    max_rows = nodes.measures["shingles"]
    mixed_shingles = materialize(
        repartition_if_small(shingle_stats.filter("mixed").drop("mixed"), max_rows),
        "shingles",
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    ranked = join_by_key(postings, col("shingle"), mixed_shingles, "inner").withColumn(
        "remaining", row_number().over(frequency_window).cast("long")
    )
    in_prefix = similarity.links(col("remaining"), col("size"), col("remaining"))
    return materialize(
        repartition_if_small(ranked.filter(in_prefix).drop("frequency"), max_rows),
        "prefixes",
    )


def _rank_candidate_prefixes(
    prefixes: Materialized, similarity: SimilarityConfig
) -> Materialized:
    """Assign a comparison rank (``turn``) to the prefixes that could still connect two components.

    For each shingle, the node that could match the largest sets ranks first. The rest follow in
    pseudorandom order, about one per unit of ``turn``. ``waiting`` is one of the shingle's nodes,
    also chosen pseudorandomly.
    """
    threshold = similarity.min_percent
    scaled_size_bound = (100 + threshold) * col("remaining") - threshold * col("size")
    shingle_stats = prefixes.rows.groupBy("shingle").agg(
        max_by("node", _rank_with_random_tiebreak(scaled_size_bound)).alias(
            "likeliest"
        ),
        min_by("node", xxhash64("node")).alias("waiting"),
        F.min("size").alias("smallest"),
        count("*").alias("members"),
        _spans_multiple_components(),
    )
    mixed_shingles = _materialize_like(
        shingle_stats.filter("mixed"), "summary", prefixes
    )
    random_rank = _rank_with_random_tiebreak(lit(0)) * col("members")
    ranked_prefixes = (
        join_by_key(prefixes.rows, col("shingle"), mixed_shingles, "inner")
        .filter(similarity.links(col("remaining"), col("size"), col("smallest")))
        .withColumn(
            "turn", when(col("node") == col("likeliest"), 0).otherwise(random_rank)
        )
        .select("shingle", "node", "size", "remaining", "bitmap", "waiting", "turn")
    )
    return _materialize_like(
        ranked_prefixes, "queued", prefixes, last_turn=F.max("turn")
    )


def _find_cross_component_pairs(
    ranked_prefixes: DataFrame,
    components: DataFrame,
    in_current_pass: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find cross-component pairs by joining on shingle with the candidates ``in_current_pass``.

    The component of a shingle's ``waiting`` node, likely its largest, is excluded from the probe
    side of the join. This avoids self-joining a large group of near duplicates.
    """
    labelled = _with_component(ranked_prefixes, components, "node", "component")
    probes = _with_component(labelled, components, "waiting", "waiting").filter(
        "component != waiting"
    )
    candidates = labelled.filter(in_current_pass).select(
        "shingle",
        struct("node", "component", "size", "remaining", "bitmap").alias("other"),
    )
    bitmap = col("bitmap")
    other_bitmap = col("other.bitmap")
    hamming_distance = sum(
        bit_count(bitmap[i].bitwiseXOR(other_bitmap[i]))
        for i in range(minhash.BITMAP_WORDS)
    )
    bitmap_bound = (col("size") + col("other.size") - hamming_distance) / 2
    max_overlap = least("remaining", "other.remaining", bitmap_bound)
    return (
        skew_aware_join(probes, candidates, ["shingle"], "inner", ranked_prefixes)
        .filter(col("component") != col("other.component"))
        .filter(similarity.links(max_overlap, col("size"), col("other.size")))
        .select(least("node", "other.node"), greatest("node", "other.node"))
        .toDF("source", "target")
    )


def _merge_components(
    components: DataFrame, edges: DataFrame, nodes: Materialized
) -> DataFrame:
    """Merge the ``components`` that are connected by ``edges``."""
    for endpoint in ("source", "target"):
        edges = _with_component(edges, components, endpoint, endpoint)
    component_mapping = connected_components(edges)
    relabelled = _with_component(
        components, component_mapping, "component", "component"
    ).unionByName(component_mapping)
    return _materialize_like(relabelled.distinct(), "components", nodes).rows


def _merge_matching_candidates(
    components: DataFrame,
    ranked_prefixes: Materialized,
    texts: DataFrame,
    nodes: Materialized,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify all candidates in rank order, merging matching ``components`` after each pass."""
    start_rank, end_rank = 0, 2
    while (
        ranked_prefixes.row_count
        and start_rank <= ranked_prefixes.measures["last_turn"]
    ):
        in_current_pass = (col("turn") >= start_rank) & (col("turn") < end_rank)
        pairs = _find_cross_component_pairs(
            ranked_prefixes.rows, components, in_current_pass, similarity
        )
        candidates = _materialize_like(pairs.distinct(), "candidates", ranked_prefixes)
        if candidates.row_count:
            edges = _confirmed(candidates, texts, similarity)
            if edges.row_count:
                components = _merge_components(components, edges.rows, nodes)
        start_rank = end_rank
        end_rank = end_rank * _PARTNER_GROWTH
    return components


def _find_duplicate_components(
    docs: DataFrame, nodes: Materialized, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one match."""
    spokes = _build_spokes(nodes)
    can_match_hub = similarity.links(col("hub_size"), col("hub_size"), col("size"))
    required_nodes = when(can_match_hub, array("hub", "node")).when(
        col("members") > 2, array("node")
    )
    hub_pairs = (
        spokes.rows.filter(can_match_hub).select("hub", "node").toDF("source", "target")
    )
    with disable_codegen_if_small(docs.sparkSession, spokes.row_count):
        texts = _materialize_node_texts(
            docs, nodes, spokes.rows.select(explode(required_nodes))
        )
        candidates = _materialize_like(hub_pairs.distinct(), "candidates", spokes)
        components = connected_components(
            _confirmed(candidates, texts.rows, similarity).rows
        )
        unresolved_nodes = _find_unresolved_nodes(spokes, components)

    with disable_codegen_if_small(
        docs.sparkSession, unresolved_nodes.measures["shingles"]
    ):
        prefixes = _build_prefix_index(texts.rows, unresolved_nodes, similarity)
    with disable_codegen_if_small(
        docs.sparkSession, max(spokes.row_count, prefixes.row_count)
    ):
        ranked_prefixes = _rank_candidate_prefixes(prefixes, similarity)
        components = _merge_matching_candidates(
            components, ranked_prefixes, texts.rows, nodes, similarity
        )
    for table in (spokes, texts, ranked_prefixes):
        table.discard()
    return components


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's ``row`` key, shingle set ``size`` and the ``first`` row of its group."""
    sketch_transform = TextTransform(
        "size long, fingerprint binary, buckets array<long>", similarity.sketch
    )
    sketched = annotate(
        docs.select("text", row_key().alias("row")), sketch_transform
    ).drop("text")
    sketches = materialize(sketched, "sketches").rows
    nodes = _build_nodes(sketches)
    duplicate_nodes = (
        nodes.rows.join(
            _find_duplicate_components(docs, nodes, similarity), "node", "left"
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    canonical_rows = _materialize_like(
        duplicate_nodes.groupBy("component").agg(_first_row().alias("first")),
        "firsts",
        nodes,
    )
    with_canonical = join_by_key(
        duplicate_nodes, col("component"), canonical_rows, "inner"
    )
    group_lookup = with_canonical.select("fingerprint", "first")
    joined = join_by_key(
        sketches,
        col("fingerprint"),
        _materialize_like(group_lookup, "groups", nodes),
        "left",
    )
    nodes.discard()
    return joined.select("row", "size", coalesce("first", "row").alias("first"))


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
    equals the row's id. Null or blank texts have no shingles and never match. Each row is evaluated
    on its own text, so duplicate rows get identical results. ``component_id`` is null only if the
    group has no non-null id. Only ``doc_id`` and ``text`` are read.
    """
    doc_id = col("row.doc_id")
    canonical_id = col("first.doc_id")
    assignments = _assign_duplicate_groups(docs, similarity).select(
        doc_id, "size", canonical_id, doc_id.eqNullSafe(canonical_id)
    )
    return assignments.toDF("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group from :func:`near_duplicate_groups`.

    Keeps the row with the smallest id, or one copy if that row is duplicated. Texts without words
    belong to no group and are all retained.
    """
    row_counts = (
        _assign_duplicate_groups(docs, similarity)
        .filter(col("size") > 0)
        .groupBy("row", (col("row") == col("first")).alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(
        row_counts.filter(~col("is_first") | (col("count") > 1)), "surplus"
    )
    unique_docs = join_by_key(docs, row_key(), duplicate_keys, "left_anti")
    repeated_canonical_keys = materialize(
        duplicate_keys.rows.filter("is_first"), "repeated"
    )
    if not repeated_canonical_keys.row_count:
        return unique_docs
    key_col = unique_column_name(docs, "row")
    canonical_copies = join_by_key(
        docs, row_key(), repeated_canonical_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return unique_docs.union(canonical_copies.dropDuplicates([key_col]).drop(key_col))
