"""Hash-bucketed Parquet datasets. Two datasets with the same bucketing can be joined without a shuffle.

Spark reads bucketing metadata only from its catalog, so the first session to read a directory registers it as an
external table with a name derived from its path. Dropping that table does not affect the files.
"""

import hashlib
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimlens import storage
from claimlens.functions.sql import text
from claimlens.sources.formats import PARTITIONED_WRITES, Dataset

# Prefix of an empty marker file stored alongside the data. The suffix is the bucket count.
_BUCKET_COUNT_PREFIX = "_buckets-"

_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class BucketedDataset(Dataset):
    """A dataset whose rows are bucketed by the ``bucket_by`` columns."""

    bucket_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str, buckets: int | None = None) -> None:
        """Write the DataFrame to a new directory. ``buckets`` defaults to the session's shuffle partition count.

        If the DataFrame's partitioning already matches the bucketing, it is written without a shuffle or sort.
        """
        spark = df.sparkSession
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Repartition by the bucket hash so each bucket has one file per table partition instead of one per task.
        writer = self.conform(df).repartition(buckets, *self.bucket_by).write
        writer = writer.bucketBy(buckets, *self.bucket_by)
        # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
        writer = writer.option("path", storage.qualify_path(spark, path))
        with PARTITIONED_WRITES.applied(spark):
            writer.saveAsTable(
                _table_name(path),
                self.format,
                partitionBy=list(self.partition_by) or None,
            )
        storage.touch(spark, f"{path}/{_BUCKET_COUNT_PREFIX}{buckets}")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the dataset through the catalog so the planner can use its bucketing."""
        table_name = _table_name(path)
        with _catalog_lock:
            if not spark.catalog.tableExists(table_name):
                self._register(spark, table_name, path)
        return self.conform(spark.table(table_name))

    def _register(self, spark: SparkSession, table_name: str, path: str) -> None:
        (marker,) = storage.list_names(spark, path, f"{_BUCKET_COUNT_PREFIX}*")
        bucket_columns = ", ".join(self.bucket_by)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING {self.format} {partition_clause}
            CLUSTERED BY ({bucket_columns}) INTO {int(marker.removeprefix(_BUCKET_COUNT_PREFIX))} BUCKETS
            LOCATION {text(storage.qualify_path(spark, path))}"""
        )
        if self.partition_by:
            spark.catalog.recoverPartitions(table_name)


def _table_name(path: str) -> str:
    return f"claimlens_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
