"""Versioned snapshots that keep a streaming result table readable while the next batch is written.

Overwriting the table in place would lose its data if the write failed. Instead, each snapshot is written to a
versioned directory, and readers use the latest committed version.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimlens import storage
from claimlens.sources.formats import Dataset

_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class SnapshotStore:
    """The versioned snapshots of one table under ``root``."""

    spark: SparkSession
    root: str
    dataset: Dataset

    def current_path(self) -> str | None:
        """Return the path of the latest committed snapshot, or None."""
        paths = (self._path(version) for version in reversed(self._versions()))
        return next(
            (path for path in paths if storage.is_write_committed(self.spark, path)),
            None,
        )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
        path = self.current_path()
        return (
            self.dataset.read(self.spark, path)
            if path
            else self.dataset.empty(self.spark)
        )

    def publish(self, df: DataFrame, version: int) -> None:
        """Write a snapshot. Publishing the same ``version`` again overwrites it, so retries are idempotent."""
        self.dataset.write(df, self._path(version))

    def _versions(self) -> list[int]:
        names = storage.list_names(self.spark, self.root)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _path(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version:08d}"
