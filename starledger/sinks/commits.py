"""A commit log that publishes writes to a Parquet table through marker files."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

from starledger.folders import Location

# Streaming batches are named ``<stream>#<number>``, with increasing numbers.
STREAM_SEPARATOR = "#"

_MARKERS_PER_FOLDER = 1_000


class Commit(NamedTuple):
    """A committed write. Its marker file name consists of its fields joined by dots.

    ``revision`` is 0 for a batch and greater than 0 for a snapshot, which supersedes all earlier
    commits.
    """

    number: int
    revision: int
    folder: str
    label: str


class TableVersion(NamedTuple):
    """A table's state at a point in time: its latest snapshot and all subsequent batches."""

    snapshot: Commit | None
    batches: list[Commit]

    @property
    def commits(self) -> list[Commit]:
        """All commits in this version, oldest first."""
        return [self.snapshot, *self.batches] if self.snapshot else self.batches


class CommitLog:
    """Commit markers grouped into folders of 1,000 and read lazily, newest first."""

    def __init__(self, root: Location):
        self.root = root

    def publish(self, commit: Commit) -> None:
        """Make ``commit`` visible to readers."""
        marker_name = ".".join(
            map(str, commit._replace(label=quote(commit.label, safe="")))
        )
        (
            self.root / f"{commit.number // _MARKERS_PER_FOLDER}/{marker_name}"
        ).make_empty_file()

    def newest_first(self) -> Iterator[Commit]:
        """Yield all commits from newest to oldest, listing each folder lazily."""
        for folder in sorted(self.root.names(), key=int, reverse=True):
            parts = (name.split(".", 3) for name in (self.root / folder).names())
            commits = [
                Commit(int(num), int(rev), data_dir, unquote(label))
                for num, rev, data_dir, label in parts
            ]
            yield from sorted(commits, reverse=True)

    def current(self) -> TableVersion:
        """Return the latest committed table version."""
        batches = []
        for commit in self.newest_first():
            if commit.revision:
                return TableVersion(commit, batches[::-1])
            batches.append(commit)
        return TableVersion(None, batches[::-1])

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch``, or a later batch of the same stream, has been committed."""
        stream, separator, batch_no = batch.rpartition(STREAM_SEPARATOR)
        for commit in self.newest_first():
            if commit.label == batch:
                return True
            commit_stream, _, latest_batch_no = commit.label.rpartition(
                STREAM_SEPARATOR
            )
            if (
                separator
                and commit_stream == stream
                and (batch_no + latest_batch_no).isdigit()
            ):
                return int(batch_no) <= int(latest_batch_no)
        return False
