"""As-of join: match each event to the version of its key in effect at event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    unix_micros,
)

from starledger.operators.skew import HotKeys, align_key_types


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    tie_break: str,
) -> DataFrame:
    """Add ``version``, the key's latest row in ``versions`` at or before the event time.

    ``version`` is a struct of the non-key columns of ``versions``, or null if no version was in
    effect yet. Among versions with the same timestamp, the highest ``tie_break`` wins.

    Events and versions are unioned and sorted per key, so the cost scales with the sum of their row
    counts rather than the product. Versions that predate all events are first reduced to the latest
    per key. Events of hot keys are salted, and the remaining versions are replicated to each salt.
    """
    event_micros = unix_micros(event_time)
    version_micros = unix_micros(version_time)
    earliest, latest = events.agg(F.min(event_micros), F.max(event_micros)).first()
    version_struct = struct(*[name for name in versions.columns if name != key])
    candidate_versions = (
        align_key_types(versions, events, [key])
        .filter(isnotnull(key) & (version_micros <= lit(latest)))
        .groupBy(key, greatest(version_micros, lit(earliest)).alias("_at"))
        .agg(max_by(version_struct, struct(version_time, tie_break)).alias("_version"))
    )
    hot_keys = HotKeys.find(events, [key])
    timeline = hot_keys.spread(events.withColumn("_at", event_micros)).unionByName(
        hot_keys.replicate(candidate_versions), allowMissingColumns=True
    )
    is_event = isnull("_version")
    running_window = (
        Window.partitionBy(*hot_keys.salted_keys)
        .orderBy("_at", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "version", last("_version", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(*events.columns, "version")
    )
