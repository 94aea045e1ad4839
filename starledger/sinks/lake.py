"""Parquet tables whose writes can be retried after a failure without duplicating or losing rows.

Spark cannot update plain Parquet in place, so data files are immutable. Each write goes to an empty
folder under ``data/`` and is committed by creating one marker file under ``commits/``. Readers only
scan committed folders, so writes are atomic, even on object stores. ``table.json`` stores the
declared schema and, for a keyed table, the merge rule.

A table supports one writer at a time. Only ``rewrite`` and ``compact`` may run concurrently with it.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from starledger.folders import Location, ManagedFolder
from starledger.functions.times import review_month
from starledger.operators.merge import MergeRule, merge_by_key, upsert_changes, upsert
from starledger.schemas import DATE, conform_to_schema, build_schema, require_fields
from starledger.session import estimated_bytes
from starledger.sinks.commits import Commit, CommitLog, TableVersion

log = logging.getLogger(__name__)

_DEFINITION_FILE = "table.json"

# Compact when pending batches reach the maximum count, or reach both the minimum count and this
# fraction of the snapshot size.
_MAX_PENDING_BATCHES = 256
_FEWEST_COMPACTED = 32
_COMPACTION_RATIO = 0.25

# Push down up to this many keys as a scan filter, provided the snapshot is large enough to
# benefit.
_MAX_LOOKUP_KEYS = 1_000
_SMALLEST_SOUGHT_BYTES = 64 << 20


class MissingTableError(RuntimeError):
    """Raised when accessing a table that has not been created."""


class ConflictError(RuntimeError):
    """Raised when a table is concurrently replaced during a rewrite."""


class LakeTable:
    """A table consisting of its latest snapshot and the batches appended since."""

    kind = "rows"
    rule: MergeRule | None = None

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._data = f"{self.path}/data"
        self._commits = CommitLog(Location(spark, f"{self.path}/commits"))
        self._own_folders: dict[Commit, ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._commits.root.exists()

    def ensure(self, create: bool = True) -> None:
        """Validate an existing table's definition, or create a missing table if ``create`` is set."""
        if create and not self.exists():
            rule = self.rule and asdict(self.rule)
            definition = {
                "kind": self.kind,
                "rule": rule,
                "schema": self.schema.jsonValue(),
            }
            Location(self.spark, f"{self.path}/{_DEFINITION_FILE}").write_text(
                json.dumps(definition)
            )
            self._commits.root.make_folder()
            return
        existing_table = open_table(self.spark, self.path)
        require_fields(existing_table.schema, self.schema, f"table {self.path}")
        if (existing_table.kind, existing_table.rule) != (self.kind, self.rule):
            raise ValueError(
                f"table {self.path} was created to combine its rows in another way"
            )

    def batch_names(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return [commit.label for commit in self._log().newest_first() if commit.label][
            ::-1
        ]

    def pending_batches(self) -> dict[str, int]:
        """Map the name of each batch since the latest snapshot to its ``commit`` number."""
        return {commit.label: commit.number for commit in self._log().current().batches}

    def has_batch(self, batch: str) -> bool:
        """Return whether a write named ``batch`` has been committed."""
        return self._log().has_batch(batch)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows``, unless ``batch`` has already been committed."""
        if not self.exists():
            self.ensure()
        if self.has_batch(batch):
            log.info("batch %s is already in %s and is skipped", batch, self.path)
        else:
            self._write(rows, revision=0, label=batch)

    def replace(self, rows: DataFrame, batch: str = "", by_month: bool = False) -> None:
        """Overwrite the table with ``rows``, unless ``batch`` has already been committed.

        ``by_month`` partitions the output by ``review_month``.
        """
        self.ensure()
        if not (batch and self.has_batch(batch)):
            self._write(rows, revision=1, label=batch, by_month=by_month)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], by_month: bool = False
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to its rows.

        The new snapshot is ordered directly after the last commit read, so concurrently committed
        batches are preserved. A concurrently committed snapshot raises :class:`ConflictError`.
        """
        base_version = self._log().current()
        commit_no, revision = (
            base_version.commits[-1][:2] if base_version.commits else (0, 0)
        )
        folder = self._fill(transform(self._rows(base_version)), commit_no, by_month)
        if self._log().current().snapshot != base_version.snapshot:
            folder.remove()
            raise ConflictError(
                f"table {self.path} was replaced meanwhile; run the job again"
            )
        self._publish(Commit(commit_no, revision + 1, folder.name, ""), folder)

    def read(self) -> DataFrame:
        """Read the current table version. Later writes are not visible in the result."""
        return self._rows(self._log().current())

    def folders(self) -> list[str]:
        """Return the current version's Parquet folders; older folders may be expired."""
        return [self._folder(commit) for commit in self._log().current().commits]

    def _log(self) -> CommitLog:
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.path}")
        return self._commits

    def _rows(self, version: TableVersion) -> DataFrame:
        snapshot, batches = version
        if not batches:
            return self._scan(snapshot)
        appended_df = self._scan_batches(batches).drop("commit")
        return (
            self._scan(snapshot).unionByName(appended_df) if snapshot else appended_df
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self._data}/{commit.folder}"

    def _scan(self, commit: Commit | None) -> DataFrame:
        if commit is None:
            null_cols = [lit(None).alias(name) for name in self.schema.names]
            return conform_to_schema(
                self.spark.range(1).select(*null_cols).limit(0), self.schema
            )
        df = self.spark.read.schema(self.schema).parquet(self._folder(commit))
        return conform_to_schema(df, self.schema)

    def _scan_batches(self, batches: Sequence[Commit]) -> DataFrame:
        """Read all ``batches`` in a single scan, tagging each row with its ``commit`` number."""
        if not batches:
            return self._scan(None).withColumn("commit", lit(0).cast("long"))
        reader = self.spark.read.schema(self.schema).option("basePath", self._data)
        commit_no = substring_index("commit", "-", 1).cast("long")
        return reader.parquet(*map(self._folder, batches)).withColumn(
            "commit", commit_no
        )

    def _write(
        self, rows: DataFrame, revision: int, label: str, by_month: bool = False
    ) -> None:
        latest_commit = next(self._log().newest_first(), None)
        commit_no = latest_commit.number + 1 if latest_commit else 1
        folder = self._fill(rows, commit_no, by_month)
        self._publish(Commit(commit_no, revision, folder.name, label), folder)

    def _fill(self, rows: DataFrame, commit_no: int, by_month: bool) -> ManagedFolder:
        folder = ManagedFolder(self.spark, self._data, f"commit={commit_no}")
        if by_month:
            _write_by_month(conform_to_schema(rows, self.schema), folder.path)
        else:
            conform_to_schema(rows, self.schema).write.parquet(folder.path)
        return folder

    def _publish(self, commit: Commit, folder: ManagedFolder) -> None:
        """Publish ``commit`` and, if it is a snapshot, delete expired data this instance wrote.

        Data from the previous snapshot onward is retained for active readers.
        """
        cutoff = self._commits.current().snapshot if commit.revision else None
        self._commits.publish(commit)
        self._own_folders[commit] = folder
        for expired_commit in [
            c for c in list(self._own_folders) if cutoff and c < cutoff
        ]:
            self._own_folders.pop(expired_commit).remove()


class KeyedTable(LakeTable):
    """A merge-on-read table with one row per key, upserted according to a :class:`MergeRule`.

    An upsert writes only its batch instead of rewriting the table. Reads apply those rows as
    updates to existing keys and inserts of new ones. Compaction writes the merged result as the
    next snapshot, sorted by key or, with ``by_month``, partitioned by month.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rule: MergeRule,
        by_month: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.rule = rule
        self._by_month = by_month

    def upsert(self, rows: DataFrame, batch: str, arrival: str | None = None) -> None:
        """Upsert ``rows``, unless ``batch`` has already been committed. The table must exist.

        ``arrival`` names the column that orders rows with the same key; omit it if keys are
        already unique.
        """
        self._log()
        self.append(merge_by_key(rows, self.rule, arrival) if arrival else rows, batch)

    def read_with_month(self) -> DataFrame:
        """Read reviews like :meth:`read`, adding a ``review_month`` column for partition pruning."""
        snapshot, pending = version = self._log().current()
        entries = (
            Location(self.spark, self._folder(snapshot)).names() if snapshot else []
        )
        if not (
            self.rule.overwrites and entries and entries[0].startswith("review_month=")
        ):
            return self._rows(version).select("*", review_month())
        reader = self.spark.read.schema(build_schema(self.schema, review_month=DATE))
        snapshot_df = reader.parquet(self._folder(snapshot))
        return self._overwritten(
            snapshot_df, pending, lambda rows: rows.select("*", review_month())
        )

    def versions_of(self, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot rows and pending rows that match ``keys`` on a full or partial key.

        Small key sets are pushed down as scan filters so that Parquet can skip non-matching pages.
        """
        snapshot, pending = self._log().current()
        scans, leading_key = [
            self._scan(snapshot),
            self._scan_batches(pending),
        ], keys.columns[0]
        if snapshot and estimated_bytes(scans[0]) >= _SMALLEST_SOUGHT_BYTES:
            lookup_values = [
                value
                for (value,) in keys.select(leading_key).take(_MAX_LOOKUP_KEYS + 1)
            ]
            if len(lookup_values) <= _MAX_LOOKUP_KEYS:
                scans = [
                    scan.filter(col(leading_key).isin(lookup_values)) for scan in scans
                ]
        snapshot_df, changes_df = (
            scan.join(keys, keys.columns, "left_semi") for scan in scans
        )
        return snapshot_df, changes_df

    def read_keys(self, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Return table rows matching ``rows`` on the full key, or on the subset given by ``key``."""
        snapshot_df, changes_df = self.versions_of(rows.select(*(key or self.rule.key)))
        return conform_to_schema(
            upsert_changes(snapshot_df, changes_df, self.rule, "commit"), self.schema
        )

    def compact(self) -> None:
        """Merge pending batches into a new snapshot without changing the table's contents."""
        if not (pending := self._log().current().batches):
            return
        if self._by_month:
            self.rewrite(lambda rows: rows, by_month=True)
        else:
            self.rewrite(lambda rows: rows.orderBy(*self.rule.key))
        log.info("compacted %d batches into %s", len(pending), self.path)

    def compact_if_due(self) -> None:
        """Compact if the pending batches have reached the count or size threshold."""
        snapshot, pending = self._log().current()
        if len(pending) < _FEWEST_COMPACTED:
            return
        size_threshold = _COMPACTION_RATIO * estimated_bytes(self._scan(snapshot))
        if (
            len(pending) >= _MAX_PENDING_BATCHES
            or estimated_bytes(self._scan_batches(pending)) >= size_threshold
        ):
            self.compact()

    def _rows(self, version: TableVersion) -> DataFrame:
        snapshot, pending = version
        if not pending:
            return self._scan(snapshot)
        if snapshot is None:
            return self._folded(pending)
        if self.rule.overwrites:
            return self._overwritten(self._scan(snapshot), pending, lambda rows: rows)
        merged_df = upsert(
            self._scan(snapshot), self._scan_batches(pending), self.rule, "commit"
        )
        return conform_to_schema(merged_df, self.schema)

    def _folded(self, pending: Sequence[Commit]) -> DataFrame:
        changes_df = self._scan_batches(pending)
        if len(pending) > 1:
            # Keys are unique within each batch, so map-side aggregation would not shrink the shuffle.
            changes_df = merge_by_key(
                changes_df.repartition(*self.rule.key), self.rule, "commit"
            )
        return conform_to_schema(changes_df, self.schema)

    def _overwritten(
        self,
        snapshot_df: DataFrame,
        pending: Sequence[Commit],
        add_columns: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply pending rows with an anti join and union, so filters push down to the snapshot."""
        key = list(self.rule.key)
        unchanged_df = snapshot_df.join(
            self._scan_batches(pending).select(*key), key, "left_anti"
        )
        return unchanged_df.select(*snapshot_df.columns).unionByName(
            add_columns(self._folded(pending))
        )


class MonthlyTable(LakeTable):
    """A table partitioned by ``review_month`` that supports overwriting individual partitions."""

    kind = "monthly"

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, partitioned by month."""
        self.replace(rows, by_month=True)

    def replace_month(self, month: dt.date, rows: DataFrame) -> None:
        """Overwrite only the ``month`` partition with the matching ``rows``, which may be empty."""
        first_day = month.replace(day=1)
        month_df = rows.filter(col("review_month") == first_day)
        self._write(month_df, revision=0, label=first_day.isoformat(), by_month=True)

    def _rows(self, version: TableVersion) -> DataFrame:
        commit_by_month = {
            dt.date.fromisoformat(commit.label): commit for commit in version.batches
        }
        df = self._scan(version.snapshot).filter(
            ~col("review_month").isin(*commit_by_month)
        )
        for commit in commit_by_month.values():
            df = df.unionByName(self._scan(commit))
        return df


def _write_by_month(rows: DataFrame, path: str) -> None:
    """Write ``rows`` partitioned by month and sorted by product for better compression."""
    if "review_month" not in rows.columns:
        rows = rows.select("*", review_month())
    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    sorted_df = rows.hint("rebalance", "review_month").sortWithinPartitions(
        "review_month", "asin"
    )
    sorted_df.write.partitionBy("review_month").parquet(path)


def open_table(spark: SparkSession, path: str) -> LakeTable:
    """Open the table at ``path`` from its stored definition, regardless of which job wrote it."""
    definition_file = Location(spark, f"{path}/{_DEFINITION_FILE}")
    if not definition_file.exists():
        raise MissingTableError(f"there is no table at {path}")
    definition = json.loads(definition_file.read_text())
    schema = StructType.fromJson(definition["schema"])
    if definition["kind"] == KeyedTable.kind:
        rule = MergeRule(
            **{policy: tuple(columns) for policy, columns in definition["rule"].items()}
        )
        return KeyedTable(spark, path, schema, rule)
    if definition["kind"] == MonthlyTable.kind:
        return MonthlyTable(spark, path, schema)
    return LakeTable(spark, path, schema)
