"""Tiled ratings layout for iterative product and reviewer updates, as in block ALS.

A tile holds the ratings of a subset of reviewers, and a block holds the values of a subset of
products. Each block has a routing table of which of its products each tile needs, and in what
order. An iteration therefore shuffles only numeric arrays with one entry per product and tile,
never IDs or ratings. Even a hot product costs just one entry per tile. A reviewer with too many
ratings for one task is split across tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrays_zip, col, inline, pmod, transform, xxhash64

from starledger.operators.skew import HotKeys, rows_per_task
from starledger.scratch import Materialized, materialize
from starledger.session import cached, shuffle_partitions
from starledger.shipping import ship_package

_MIN_TILE_ROWS = 25_000
_TILES_PER_CORE = 2

# A tiled rating is only three numbers, so a task can hold more of them than regular rows.
_TILE_ROWS_PER_TASK_ROW = 4

_PRODUCT_SUMS_SCHEMA = "block int, tile int, first array<double>, second array<double>"
_REVIEWER_SUMS_SCHEMA = "name binary, first double, second double"


@dataclass(frozen=True)
class UpdateRule:
    """Rule for computing a product's or reviewer's value from the values of the other side.

    ``terms`` maps each rating's stars and the other side's value to two terms.
    ``value`` computes the new value from the per-key sums of those terms.
    """

    terms: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _items(rows: pa.Table, name: str) -> pa.Array:
    """Flatten a list column into a single array."""
    return rows[name].combine_chunks().flatten()


def _to_list_array(
    items: pa.Array | np.ndarray, bounds: np.ndarray | None = None
) -> pa.Array:
    """Split ``items`` into lists at the ``bounds`` offsets, or wrap them in one list by default."""
    offsets = pa.array([0, len(items)] if bounds is None else bounds, pa.int32())
    return pa.ListArray.from_arrays(offsets, items)


def _build_tile(ratings: pa.Table) -> pa.Table:
    """Pack ratings into one row, dictionary-encoding reviewers and (in block order) products."""
    ratings = ratings.sort_by("block")
    reviewers, products = (
        ratings[name].combine_chunks().dictionary_encode("encode")
        for name in ("reviewer_id", "asin")
    )
    blocks, block_starts = np.unique(ratings["block"].to_numpy(), return_index=True)
    bounds = np.append(
        products.indices.to_numpy()[block_starts], len(products.dictionary)
    )
    split_indices = reviewers.indices.filter(
        ratings["is_split"].combine_chunks()
    ).unique()
    # Sort by product so that repeated indices compress well.
    order = np.argsort(products.indices.to_numpy(), kind="stable")
    arrays = {
        "stars": ratings["overall"].to_numpy()[order],
        "reviewers": reviewers.indices.take(order),
        "products": products.indices.take(order),
        "split": split_indices,
        "split_names": reviewers.dictionary.take(split_indices),
        "reviewer_names": reviewers.dictionary,
        "nameless": products.indices.filter(
            ratings["asin"].combine_chunks().is_null()
        ).unique(),
        "blocks": blocks,
        "bounds": bounds.astype(np.int32),
        "asins": _to_list_array(products.dictionary, bounds),
    }
    return pa.table(
        {
            "tile": ratings["tile"][:1],
            **{k: _to_list_array(v) for k, v in arrays.items()},
        }
    )


def _build_block(wanted: pa.Table) -> pa.Table:
    """Build a block's routing table: its distinct products and each tile's indices into them."""
    wanted = wanted.sort_by("tile")
    products = _items(wanted, "asins").dictionary_encode("encode")
    arrays = {
        "tiles": wanted["tile"].combine_chunks(),
        "places": _to_list_array(
            products.indices, wanted["asins"].combine_chunks().offsets
        ),
        "asins": products.dictionary,
    }
    return pa.table(
        {
            "block": wanted["block"][:1],
            **{k: _to_list_array(v) for k, v in arrays.items()},
        }
    )


def _sums(
    tile: pa.Table, rule: UpdateRule, side: str, other_values: np.ndarray
) -> list[np.ndarray]:
    """Sum both terms per key of ``side``, given the other side's value for each rating."""
    terms = rule.terms(_items(tile, "stars").to_numpy(), other_values)
    return [np.bincount(_items(tile, side).to_numpy(), term) for term in terms]


def _gather_product_values(tile: pa.Table, messages: pa.Table) -> np.ndarray:
    """Look up each rating's product value in the ``messages`` routed to the tile."""
    return _items(messages.sort_by("block"), "values").to_numpy()[
        _items(tile, "products").to_numpy()
    ]


def _compute_reviewer_sums(
    tile: pa.Table, rule: UpdateRule, messages: pa.Table
) -> list[np.ndarray]:
    return _sums(tile, rule, "reviewers", _gather_product_values(tile, messages))


def _compute_product_sums(
    tile: pa.Table, rule: UpdateRule, reviewer_values: np.ndarray
) -> pa.Table:
    blocks = _items(tile, "blocks")
    bounds = _items(tile, "bounds")
    first, second = (
        _to_list_array(sums, bounds)
        for sums in _sums(tile, rule, "products", reviewer_values)
    )
    tile_ids = pa.repeat(tile["tile"][0], len(blocks))
    return pa.table(
        {"block": blocks, "tile": tile_ids, "first": first, "second": second}
    )


@dataclass(frozen=True)
class RatingTiles:
    """Tiled ratings. Product values pass between iterations as (``block``, ``values``) rows."""

    tiles: DataFrame
    blocks: DataFrame
    names: DataFrame
    has_split_reviewers: bool

    def start(self, reviewer_value: float, product_rule: UpdateRule) -> DataFrame:
        """Compute the initial product values, with every reviewer set to ``reviewer_value``."""

        def aggregate_tile(tile: pa.Table) -> pa.Table:
            return _compute_product_sums(
                tile, product_rule, np.full(len(_items(tile, "stars")), reviewer_value)
            )

        by_tile = self.tiles.drop("reviewer_names").groupBy("tile")
        return self._values(
            by_tile.applyInArrow(aggregate_tile, _PRODUCT_SUMS_SCHEMA), product_rule
        )

    def step(
        self, values: DataFrame, reviewer_rule: UpdateRule, product_rule: UpdateRule
    ) -> DataFrame:
        """Run one iteration: update the reviewers from ``values`` and return new product values."""
        cogrouped = (
            self.tiles.drop("reviewer_names")
            .groupBy("tile")
            .cogroup(self._sent(values))
        )

        def aggregate_split_reviewers(tile: pa.Table, messages: pa.Table) -> pa.Table:
            split_indices = _items(tile, "split").to_numpy()
            first, second = (
                sums[split_indices]
                for sums in _compute_reviewer_sums(tile, reviewer_rule, messages)
            )
            return pa.table(
                {"name": _items(tile, "split_names"), "first": first, "second": second}
            )

        split_values = {}
        if self.has_split_reviewers:
            # Safe to collect: split reviewers are hot keys, so their number is bounded.
            partial_sums = cogrouped.applyInArrow(
                aggregate_split_reviewers, _REVIEWER_SUMS_SCHEMA
            )
            totals = partial_sums.groupBy("name").sum("first", "second").collect()
            split_values = {
                bytes(name): reviewer_rule.value(*sums) for name, *sums in totals
            }

        def aggregate_tile(tile: pa.Table, messages: pa.Table) -> pa.Table:
            reviewer_values = reviewer_rule.value(
                *_compute_reviewer_sums(tile, reviewer_rule, messages)
            )
            split_names = _items(tile, "split_names").to_pylist()
            reviewer_values[_items(tile, "split").to_numpy()] = [
                split_values[name] for name in split_names
            ]
            return _compute_product_sums(
                tile,
                product_rule,
                reviewer_values[_items(tile, "reviewers").to_numpy()],
            )

        return self._values(
            cogrouped.applyInArrow(aggregate_tile, _PRODUCT_SUMS_SCHEMA), product_rule
        )

    def named(self, values: DataFrame) -> DataFrame:
        """Explode per-block ``values`` into one (``asin``, ``value``) row per product."""
        pairs = arrays_zip(col("asins").alias("asin"), col("values").alias("value"))
        return self.names.join(values, "block").select(inline(pairs))

    def reviewers(self, values: DataFrame, reviewer_rule: UpdateRule) -> DataFrame:
        """Return each ``reviewer_id`` as a string, with its ``value`` given the product ``values``.

        Requires a layout built with ``with_reviewers=True``. Ratings with no product are excluded.
        """

        def sum_by_reviewer(
            tile: pa.Table, messages: pa.Table, split: bool
        ) -> pa.Table:
            has_product = ~np.isin(
                _items(tile, "products").to_numpy(), _items(tile, "nameless")
            )
            reviewer_indices = _items(tile, "reviewers").to_numpy()[has_product]
            distinct_indices = np.flatnonzero(np.bincount(reviewer_indices))
            selected = distinct_indices[
                np.isin(distinct_indices, _items(tile, "split")) == split
            ]
            terms = reviewer_rule.terms(
                _items(tile, "stars").to_numpy(), _gather_product_values(tile, messages)
            )
            sums = [
                np.bincount(reviewer_indices, term[has_product])[selected].astype(float)
                for term in terms
            ]
            names = _items(tile, "reviewer_names").take(selected)
            return pa.table([names, *sums], ["name", "first", "second"])

        def compute_values(sums: pa.Table) -> pa.Table:
            value = reviewer_rule.value(
                sums["first"].to_numpy(), sums["second"].to_numpy()
            )
            return pa.table({"name": sums["name"], "value": value})

        def compute_unsplit_values(tile: pa.Table, messages: pa.Table) -> pa.Table:
            return compute_values(sum_by_reviewer(tile, messages, split=False))

        def aggregate_split_reviewers(tile: pa.Table, messages: pa.Table) -> pa.Table:
            return sum_by_reviewer(tile, messages, split=True)

        cogrouped = self.tiles.groupBy("tile").cogroup(self._sent(values))
        result = cogrouped.applyInArrow(
            compute_unsplit_values, "name binary, value double"
        )
        if self.has_split_reviewers:
            partial_sums = cogrouped.applyInArrow(
                aggregate_split_reviewers, _REVIEWER_SUMS_SCHEMA
            )
            totals = (
                partial_sums.groupBy("name")
                .sum("first", "second")
                .toDF(*partial_sums.columns)
            )
            result = result.union(
                totals.groupBy("name").applyInArrow(compute_values, result.schema)
            )
        return result.select(col("name").cast("string").alias("reviewer_id"), "value")

    def _sent(self, values: DataFrame) -> GroupedData:
        """Route product values to the tiles that need them, grouped by tile."""
        tile_values = transform(
            "places", lambda indices: transform(indices, lambda i: col("values")[i])
        )
        routes = arrays_zip(col("tiles").alias("tile"), tile_values.alias("values"))
        messages = self.blocks.join(values.hint("merge"), "block").select(
            "block", inline(routes)
        )
        return messages.groupBy("tile")

    def _values(self, sums: DataFrame, product_rule: UpdateRule) -> DataFrame:
        def aggregate_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            indices = _items(block, "places").flatten().to_numpy()
            partial_sums = messages.sort_by("tile")
            totals = (
                np.bincount(indices, _items(partial_sums, name).to_numpy())
                for name in ("first", "second")
            )
            return pa.table(
                {
                    "block": block["block"],
                    "values": _to_list_array(product_rule.value(*totals)),
                }
            )

        cogrouped = self.blocks.groupBy("block").cogroup(sums.groupBy("block"))
        return cogrouped.applyInArrow(
            aggregate_block, "block int, values array<double>"
        )


def _choose_tile_count(ratings: Materialized) -> int:
    spark = ratings.rows.sparkSession
    row_count = ratings.row_count
    min_tiles = math.ceil(row_count / (_TILE_ROWS_PER_TASK_ROW * rows_per_task(spark)))
    target_parallelism = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        1, min_tiles, min(target_parallelism, math.ceil(row_count / _MIN_TILE_ROWS))
    )


@contextmanager
def tiled(ratings: Materialized, with_reviewers: bool = False) -> Iterator[RatingTiles]:
    """Yield a tiled layout of ``reviewer_id``, ``asin`` and ``overall``, cached until exit.

    The full set of reviewer IDs is retained only if ``with_reviewers`` is true.
    """
    spark = ratings.rows.sparkSession
    tile_count = _choose_tile_count(ratings)
    ship_package(spark)
    hot_keys = HotKeys.find(ratings.rows, ["reviewer_id"])
    asin_type = ratings.rows.schema["asin"].dataType.simpleString()

    def hash_bucket(*keys: str) -> Column:
        return pmod(xxhash64(*keys), tile_count).cast("int")

    bucketed = hot_keys.spread(ratings.rows).select(
        hash_bucket(*hot_keys.salted_keys).alias("tile"),
        hash_bucket("asin").alias("block"),
        hot_keys.is_hot().alias("is_split"),
        col("reviewer_id").cast("string").cast("binary").alias("reviewer_id"),
        "asin",
        col("overall").cast("double"),
    )
    tile_schema = (
        "tile int, stars array<double>, reviewers array<int>, products array<int>,"
        " split array<int>, split_names array<binary>, blocks array<int>, bounds array<int>,"
        f" reviewer_names array<binary>, nameless array<int>, asins array<array<{asin_type}>>"
    )
    block_schema = f"block int, tiles array<int>, places array<array<int>>, asins array<{asin_type}>"
    with ExitStack() as stack:

        def materialize_and_cache(
            rows: DataFrame, key: str
        ) -> tuple[DataFrame, DataFrame]:
            materialized = materialize(rows, f"rating-{key}s")
            stack.callback(materialized.discard)
            without_asins = materialized.rows.drop("asins")
            partitioned = without_asins.repartition(
                min(tile_count, shuffle_partitions(spark)), key
            )
            cached_df = stack.enter_context(
                cached(partitioned.sortWithinPartitions(key))
            )
            # Spark only uses a cache's partitioning and sort order once it is populated.
            cached_df.write.format("noop").mode("append").save()
            return cached_df, materialized.rows

        # Hash partitioning would put several tiles in one task and make their sort spill.
        by_tile = bucketed.repartitionById(tile_count, "tile").groupBy("tile")
        packed = by_tile.applyInArrow(_build_tile, tile_schema)
        tiles, with_asins = materialize_and_cache(
            packed if with_reviewers else packed.drop("reviewer_names"), "tile"
        )
        by_block = arrays_zip(col("blocks").alias("block"), "asins")
        routes = with_asins.select("tile", inline(by_block))
        blocks, with_asins = materialize_and_cache(
            routes.groupBy("block").applyInArrow(_build_block, block_schema), "block"
        )
        yield RatingTiles(
            tiles, blocks, with_asins.select("block", "asins"), bool(hot_keys)
        )
