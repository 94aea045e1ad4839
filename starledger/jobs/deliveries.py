"""Idempotent batching of a delivery's requests, even if its file is reloaded or appended to."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, bit_xor, col, lit, xxhash64

from starledger.sinks.lake import LakeTable

log = logging.getLogger(__name__)


class RequestBatcher:
    """Splits a named delivery into batches by its monotonically increasing ``request_no``.

    Each batch name encodes its upper bound and a checksum of its requests. A table's batch names thus
    give its high-water mark and show whether a file's earlier requests match those already applied.
    """

    def __init__(
        self, requests: DataFrame, name: str, target: LakeTable, max_new_batches: int
    ):
        self._prefix = f"{name}:"
        applied = self._applied(target)
        self._ends = [
            *applied,
            *_compute_batch_upper_bounds(
                requests, max(applied, default=None), max_new_batches
            ),
        ]
        checksums = _checksums(requests, self._ends)
        if any(
            checksums.get(bound, checksum) != checksum
            for bound, checksum in applied.items()
        ):
            raise ValueError(
                f"delivery {name!r} has already applied other requests under these numbers;"
                " load them as a delivery of another name"
            )
        if applied.keys() & checksums.keys():
            log.warning(
                "delivery %r: skipping the applied requests up to %d",
                name,
                max(applied),
            )
        self._checksums = checksums

    def batches_for(self, table: LakeTable) -> Iterator[tuple[str, Column]]:
        """Yield the name and filter predicate of each batch not yet applied to ``table``, in order."""
        high_water_mark = max(self._applied(table), default=None)
        request_no = col("request_no")
        for bound in self._ends:
            if bound in self._checksums and (
                high_water_mark is None or bound > high_water_mark
            ):
                predicate = (
                    request_no <= bound
                    if high_water_mark is None
                    else (request_no > high_water_mark) & (request_no <= bound)
                )
                yield f"{self._prefix}{bound}:{self._checksums[bound]}", predicate
                high_water_mark = bound

    def _applied(self, table: LakeTable) -> dict[int, int]:
        name_parts = [
            name.rsplit(":", 2) for name in table.batch_names() if name.count(":") >= 2
        ]
        return {
            int(bound): int(checksum)
            for delivery, bound, checksum in name_parts
            if f"{delivery}:" == self._prefix
        }


def _compute_batch_upper_bounds(
    requests: DataFrame, high_water_mark: int | None, max_batches: int
) -> list[int]:
    """Return the upper bounds of up to ``max_batches`` equal-width ranges above ``high_water_mark``."""
    pending_df = (
        requests
        if high_water_mark is None
        else requests.filter(col("request_no") > high_water_mark)
    )
    min_no, max_no = pending_df.agg(F.min("request_no"), F.max("request_no")).first()
    if min_no is None:
        return []
    return sorted(
        {max_no - (max_no - min_no) * i // max_batches for i in range(max_batches)}
    )


def _checksums(requests: DataFrame, upper_bounds: Sequence[int]) -> dict[int, int]:
    """Compute a checksum of the requests in each non-empty range, keyed by its upper bound."""
    candidate_bounds = F.filter(
        lit(upper_bounds).cast("array<long>"), lambda bound: bound >= col("request_no")
    )
    row_hash = xxhash64(*sorted(requests.columns))
    return dict(
        requests.groupBy(array_min(candidate_bounds)).agg(bit_xor(row_hash)).collect()
    )
