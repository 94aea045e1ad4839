"""Mix sources to target weights under a token budget, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    create_map,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import Window

from starledger.llm.frames import unique_column_name, with_result_columns
from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize

# Narrow down each cutoff by bucketing on this many leading bits of the sampling key, so that only
# 1/65,536 of a leaf needs to be sorted.
_RANGE_BITS = (8, 16)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column naming its nodes, and their weights among siblings.

    Keys of ``weights`` are node names or paths such as ``web/en``; paths take precedence. Unlisted
    nodes, including those with a null name, use ``default``. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path_cols: Sequence[str]) -> Column:
        """Return the weight of the node identified by ``path_cols``."""
        pairs = [
            lit(item)
            for key, value in self.weights.items()
            for item in (key, float(value))
        ]
        weight_map = create_map(*pairs).cast("map<string, double>")
        full_path = array_join(array(*path_cols), "/", null_replacement="")
        return coalesce(
            weight_map[full_path],
            weight_map[col(path_cols[-1])],
            lit(float(self.default)),
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The levels of the mixture tree, from the top down, and the token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    No document is used more than ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")
        if min(self.corpus_share, self.total_tokens or 0) < 0:
            raise ValueError("the budget cannot be negative")

    @property
    def path(self) -> list[str]:
        """The internal column names, one per level."""
        return [f"level_{depth}" for depth in range(len(self.levels))]

    def leaf(self) -> Column:
        """Return a document's leaf path as a struct, which makes comparisons null-safe."""
        node_names = [col(level.column).cast("string") for level in self.levels]
        return struct(
            *[name.alias(alias) for name, alias in zip(node_names, self.path)]
        )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def _allocate_sibling_quotas(nodes: DataFrame, path_cols: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` by ``weight`` into integer ``quota``, capped at ``capacity``.

    Uses water-filling: siblings saturate in order of capacity per weight. Each node's candidate
    level is the remaining budget per unit of remaining weight, assuming all earlier siblings are
    saturated. The highest candidate level is the one that exhausts the budget.
    """
    sort_keys = [col("capacity") / col("weight"), path_cols[-1]]
    sibling_window = Window.partitionBy("budget", *path_cols[:-1]).orderBy(*sort_keys)
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return coalesce(F.sum(name).over(preceding_window), lit(0))

    remaining_weight = greatest(
        F.sum("weight").over(full_window) - sum_preceding("weight"), col("weight")
    )
    fill_level = (col("budget") - sum_preceding("capacity")) / remaining_weight
    share = least(col("capacity"), F.max("level").over(full_window) * col("weight"))
    # Assign the rounding remainder to the last siblings, which are furthest from capacity.
    reverse_index = count("*").over(full_window) - row_number().over(sibling_window)
    gets_extra_token = reverse_index < col("budget") - F.sum("whole").over(full_window)
    return (
        nodes.withColumn("level", fill_level)
        .withColumn("whole", floor(share))
        .select(
            *path_cols,
            least("capacity", col("whole") + gets_extra_token.cast("long")).alias(
                "quota"
            ),
        )
    )


def _compute_leaf_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``leaf``, ``available`` tokens and ``quota`` for leaves with nonzero size and weight.

    A node's capacity is the sum over its leaves. A leaf's shortfall is therefore redistributed to
    its siblings, and only goes to an ancestor's siblings once that ancestor's subtree is exhausted.
    """
    path_cols = config.path
    weights = [
        level.weight(path_cols[: depth + 1])
        for depth, level in enumerate(config.levels)
    ]
    totals = doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("available"))
    materialized = materialize(totals, "leaves", tokens=F.sum("available"))
    leaves = materialized.rows.select("*", "leaf.*").filter(
        array_min(array(*weights)) > 0
    )

    budget = config.total_tokens
    if budget is None:
        budget = round(config.corpus_share * (materialized.measures["tokens"] or 0))
    parents = None
    for depth, weight in enumerate(weights, 1):
        capacity = (config.max_epochs * F.sum("available")).alias("capacity")
        nodes = (
            leaves.groupBy(*path_cols[:depth])
            .agg(capacity)
            .withColumn("weight", weight)
        )
        if parents is None:
            nodes = nodes.withColumn("budget", lit(budget).cast("long"))
        else:
            nodes = nodes.join(
                parents, struct(*path_cols[: depth - 1]) == parents["node"]
            )
        allocated = _allocate_sibling_quotas(nodes, path_cols[:depth])
        parents = allocated.select(struct(*path_cols[:depth]), "quota").toDF(
            "node", "budget"
        )
    quotas = leaves.select("leaf", "available").join(
        parents.toDF("leaf", "quota"), "leaf"
    )
    return materialize(quotas, "quotas").rows


def _sampling_key(doc_hash: Column, plan: Column, config: MixtureConfig) -> Column:
    """Return a document's seeded random sort key for its leaf's final, partial epoch."""
    return xxhash64(lit(config.seed), plan["whole_epochs"], doc_hash)


def _find_sampling_cutoffs(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, find the ``order_col`` where cumulative tokens reach ``rest``, and the remainder."""
    totals = df.groupBy("leaf", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    remaining = totals.withColumn("rest", col("rest") - preceding_tokens)
    return remaining.filter(col("rest").between(1, col("tokens"))).drop("tokens")


def _build_sampling_plans(
    doc_sizes: DataFrame, quotas: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Build a ``plan`` per ``leaf``: ``whole_epochs`` and the partial epoch cutoff ``last_draw``."""
    whole_epochs = expr("quota div available").alias("whole_epochs")
    remainder = (col("quota") % col("available")).alias("rest")
    epochs = quotas.select("leaf", struct(whole_epochs).alias("plan"), remainder)
    with_plans = skew_aware_join(doc_sizes, epochs, ["leaf"], "inner")
    candidates = with_plans.withColumn(
        "draw", _sampling_key(col("identity"), col("plan"), config)
    )
    for bits in _RANGE_BITS:
        bucketed = candidates.withColumn("range", shiftright("draw", 64 - bits))
        cutoff_ranges = materialize(
            _find_sampling_cutoffs(bucketed, "range"), "ranges"
        ).rows
        candidates = skew_aware_join(
            bucketed.drop("rest"), cutoff_ranges, ["leaf", "range"], "inner"
        )
    cutoffs = epochs.join(
        _find_sampling_cutoffs(candidates, "draw").select("leaf", "draw"),
        "leaf",
        "left",
    )
    plans = cutoffs.select(
        "leaf", col("plan").withField("last_draw", col("draw")).alias("plan")
    )
    return materialize(plans, "plans").rows


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _build_token_counts(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> tuple[DataFrame, Column]:
    """Return the narrow table of document sizes used for planning, and the token count column."""
    token_count = (
        word_count(col("text")) if token_count is None else token_count
    ).cast("long")
    doc_sizes = docs.select(config.leaf(), _document_hash(), token_count).toDF(
        "leaf", "identity", "tokens"
    )
    return materialize(doc_sizes, "sizes").rows.filter(col("tokens") > 0), token_count


def compute_token_quotas(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each leaf's path, ``available`` tokens and ``quota`` as used by :func:`mix_sources`."""
    quotas = _compute_leaf_quotas(
        _build_token_counts(docs, config, token_count)[0], config
    ).select("leaf.*", "available", "quota")
    return quotas.toDF(*[level.column for level in config.levels], "available", "quota")


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Build the training mix: one row per use of a document, with ``n_tokens`` and 0-based ``epoch``.

    ``token_count`` defaults to the word count of the text. Each leaf fills its quota with full
    epochs, then samples documents in seeded random order until the quota is reached. It therefore
    overshoots by less than one document, or one group of duplicate rows, which are sampled
    together. If the budget exceeds total capacity, everything is used ``max_epochs`` times.

    Documents with no tokens, such as null or blank texts, are excluded. Null is a valid node name.
    The result is independent of partitioning. Conflicting columns are overwritten.
    """
    doc_sizes, token_count = _build_token_counts(docs, config, token_count)
    temp_cols = [
        unique_column_name(docs, name) for name in ("leaf", "plan", "epoch", "size")
    ]
    leaf_col, plan_col, epoch_col, size_col = temp_cols
    plans = _build_sampling_plans(
        doc_sizes, _compute_leaf_quotas(doc_sizes, config), config
    ).toDF(leaf_col, plan_col)

    plan = col(plan_col)
    in_partial_epoch = coalesce(
        _sampling_key(_document_hash(), plan, config) <= plan["last_draw"], lit(False)
    )
    num_copies = (plan["whole_epochs"] + in_partial_epoch.cast("long")).cast("int")
    copies = when(num_copies > 0, array_repeat(token_count, num_copies))
    sampled = (
        skew_aware_join(
            docs.withColumn(leaf_col, config.leaf()), plans, [leaf_col], "inner"
        )
        .select("*", posexplode(copies).alias(epoch_col, size_col))
        .filter(col(size_col) > 0)
    )
    return with_result_columns(
        sampled, n_tokens=col(size_col), epoch=col(epoch_col)
    ).drop(*temp_cols)
