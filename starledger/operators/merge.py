"""Upserts implemented as aggregations, equivalent to applying each key's rows in order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from starledger.session import fits_broadcast

_MIN_ARRIVAL_ORDER = -(2**63)


@dataclass(frozen=True)
class MergeRule:
    """Per-column policies for merging rows with the same ``key``; key columns are never null.

    Attributes:
        first: columns that keep the values of the earliest row.
        last: columns that take the values of the latest row, including nulls.
        last_known: columns that each take their latest non-null value.
        summed: columns that are summed.
        newest_by: columns of ``last`` that determine the latest row, with ties broken by arrival.
        lowest: columns that each keep their minimum value.
        overlaid: map columns merged to the latest value per entry; only for keys with few rows.
    """

    key: tuple[str, ...]
    first: tuple[str, ...] = ()
    last: tuple[str, ...] = ()
    last_known: tuple[str, ...] = ()
    summed: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    lowest: tuple[str, ...] = ()
    overlaid: tuple[str, ...] = ()

    @property
    def overwrites(self) -> bool:
        """Whether the last row to arrive replaces the entire row (last write wins)."""
        return self == MergeRule(self.key, last=self.last)

    def renamed(self, rename_column: Callable[[str], str]) -> MergeRule:
        """Return a copy of the rule with ``rename_column`` applied to every column name."""
        return MergeRule(*[tuple(map(rename_column, names)) for names in astuple(self)])


def _merge_maps(name: str, order: Column) -> Column:
    """Aggregate the maps in column ``name`` into one, keeping the latest value per map key."""
    version = struct(order, map_entries(name).alias("entries"))
    versions = sort_array(collect_list(when(isnotnull(name), version)), asc=False)

    def deduplicate_entries(entries: Column) -> Column:
        keys = entries["key"]
        return F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )

    return map_from_entries(
        transform(array(flatten(versions["entries"])), deduplicate_entries)[0]
    )


def merge_by_key(df: DataFrame, rule: MergeRule, arrival: str) -> DataFrame:
    """Merge ``df`` to one row per key, as if upserting its rows one by one in ``arrival`` order.

    Every policy is associative, so merging batches and then their results is equivalent to merging
    everything at once, and hot keys are partially aggregated before the shuffle. Each column has
    its own aggregate, so Spark can prune unused columns.
    """
    order = struct(*rule.newest_by, arrival) if rule.newest_by else col(arrival)
    aggregates = {
        **{name: min_by(name, order) for name in rule.first},
        **{name: max_by(name, order) for name in rule.last},
        **{
            name: max_by(name, when(isnotnull(name), order)) for name in rule.last_known
        },
        **{name: F.sum(name) for name in rule.summed},
        **{name: F.min(name) for name in rule.lowest},
        **{name: _merge_maps(name, order) for name in rule.overlaid},
    }
    return df.groupBy(*rule.key).agg(*aggregates.values()).toDF(*rule.key, *aggregates)


def upsert_changes(
    existing: DataFrame, changes: DataFrame, rule: MergeRule, arrival: str
) -> DataFrame:
    """Merge ``changes`` in ``arrival`` order, treating ``existing`` rows as the first to arrive.

    ``changes`` must consist of batches already merged by key, so that no key has many rows. Partial
    aggregation then has nothing to combine, and repartitioning first saves one of two sorts.
    """
    baseline = existing.withColumn(arrival, lit(_MIN_ARRIVAL_ORDER))
    versions = baseline.unionByName(changes, allowMissingColumns=True)
    return merge_by_key(versions.repartition(*rule.key), rule, arrival)


def upsert(
    target: DataFrame, changes: DataFrame, rule: MergeRule, arrival: str
) -> DataFrame:
    """Apply ``changes`` to ``target``: update matched keys, insert new ones and keep the rest.

    ``changes`` has the same requirements as in :func:`upsert_changes`. If the changed keys fit in a
    broadcast, a large target is not shuffled at all. Otherwise it is shuffled once.
    """
    key = list(rule.key)
    changed_keys = changes.select(*key)
    if fits_broadcast(target) or not fits_broadcast(changed_keys):
        return upsert_changes(target, changes, rule, arrival)
    unchanged = target.join(changed_keys, key, "left_anti")
    matched = target.join(changed_keys, key, "left_semi")
    return unchanged.unionByName(upsert_changes(matched, changes, rule, arrival))
