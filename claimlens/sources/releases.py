"""Atomic publishing of multiple tables as a release.

A job stages its tables in its own directory, which readers ignore, then commits by creating an empty marker file next
to it. This needs no rename or lock, so it is as safe on an object store as on HDFS. A job that fails before committing
leaves only an orphaned directory. Each table is read from the latest committed release that contains it.

A release may also *amend* a partitioned table: it then contains only the changed partitions, and the rest are read
from earlier releases. Published files are never modified or deleted.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from claimlens import storage

_COMMIT_MARKER = ".committed"
_AMENDMENT_MARKER = "_amendment"
_RELEASE_NAME_PATTERN = re.compile(r"(?P<number>\d{8})-[0-9a-f]{12}")


@dataclass(frozen=True)
class ReleaseStore:
    """The releases stored under ``root``. Release names sort in the order the releases were started."""

    spark: SparkSession
    root: str

    def committed(self) -> tuple[str, ...]:
        """Return the committed releases, newest first. A single directory listing gives a point-in-time view."""
        markers = (
            name
            for name in reversed(storage.list_names(self.spark, self.root))
            if name.endswith(_COMMIT_MARKER)
        )
        return tuple(marker.removesuffix(_COMMIT_MARKER) for marker in markers)

    def begin(self) -> str:
        """Generate a new release name. Concurrent jobs may share a sequence number, but never a directory."""
        matches = filter(
            None,
            map(_RELEASE_NAME_PATTERN.match, storage.list_names(self.spark, self.root)),
        )
        return f"{1 + max((int(match['number']) for match in matches), default=0):08d}-{uuid.uuid4().hex[:12]}"

    def commit(self, release: str) -> None:
        """Make all tables in the release visible to readers. This is a no-op for an empty release."""
        if storage.exists(self.spark, f"{self.root}/{release}"):
            storage.touch(self.spark, f"{self.root}/{release}{_COMMIT_MARKER}")

    def path(self, release: str, table: str) -> str:
        """Return the path of a table within a release."""
        return f"{self.root}/{release}/{table}"

    def holder(self, table: str, releases: Sequence[str]) -> str | None:
        """Return the first of ``releases`` that contains the table, or None."""
        return next(
            (
                release
                for release in releases
                if storage.exists(self.spark, self.path(release, table))
            ),
            None,
        )

    def mark_amendment(self, release: str, table: str) -> None:
        """Mark the release as containing only some of the table's partitions. Call this before committing."""
        storage.touch(self.spark, f"{self.path(release, table)}/{_AMENDMENT_MARKER}")

    def lineage(
        self, table: str, releases: Sequence[str]
    ) -> tuple[list[str], str | None]:
        """Return the table's amendment paths, newest first, and the path of their base snapshot, if any."""
        amendments = []
        for table_dir in (self.path(release, table) for release in releases):
            if storage.exists(self.spark, table_dir):
                if not storage.exists(self.spark, f"{table_dir}/{_AMENDMENT_MARKER}"):
                    return amendments, table_dir
                amendments.append(table_dir)
        return amendments, None

    def superseded(self) -> list[str]:
        """Return the committed release directories that no table's current state depends on, oldest first."""
        committed = self.committed()
        release_dirs = [f"{self.root}/{release}" for release in reversed(committed)]
        tables_by_dir = {
            release_dir: storage.list_names(self.spark, release_dir)
            for release_dir in release_dirs
        }
        referenced_dirs = set()
        for table in set().union(*tables_by_dir.values()):
            amendments, base_snapshot = self.lineage(table, committed)
            # Retain the base snapshot even if every partition is amended, since it masks older releases' partitions.
            referenced_dirs |= {
                base_snapshot,
                *resolve_latest_partitions(self.spark, amendments),
            }
        return [
            release_dir
            for release_dir, tables in tables_by_dir.items()
            if tables
            and referenced_dirs.isdisjoint(f"{release_dir}/{table}" for table in tables)
        ]


def resolve_latest_partitions(
    spark: SparkSession, table_dirs: Sequence[str]
) -> dict[str, list[str]]:
    """Map each directory to the partitions whose latest version it contains, omitting directories with none.

    ``table_dirs`` must be ordered newest first.
    """
    partitions_by_dir, seen = {}, set()
    for table_dir in table_dirs:
        if unseen_partitions := [
            name
            for name in storage.list_names(spark, table_dir, "*=*")
            if name not in seen
        ]:
            partitions_by_dir[table_dir] = unseen_partitions
            seen.update(unseen_partitions)
    return partitions_by_dir
