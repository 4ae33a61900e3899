"""Intermediate storage that survives executor loss, and file system helpers.

Paths go through the Hadoop FileSystem API, so they may be local, on HDFS or in an object store.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which lies under ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None) or _create_temp_dir(sc.master)
            )
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no configured output location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute the DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame) -> DataFrame:
    """Materialize as Parquet, which provides compression, column pruning and accurate size statistics.

    Use this for large results and in loops. A checkpoint inherits the optimizer's size estimate, which every join
    multiplies; after a dozen iterations, computing the estimate alone takes minutes.
    """
    return _write_and_read_back(
        frame, new_scratch_dir(frame.sparkSession, "table"), frame.sparkSession
    )


class RollingCheckpoint:
    """A checkpoint for iterative jobs. Each write deletes the previous one, so old iterations don't accumulate."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize like :func:`materialize_table`, then delete the previous checkpoint.

        ``frame`` may depend on the previous checkpoint, which is no longer readable after this call.
        """
        spark = frame.sparkSession
        previous_dir = self._own_folder
        self._own_folder = new_scratch_dir(spark, "table")
        materialized_df = _write_and_read_back(frame, self._own_folder, spark)
        if previous_dir:
            _delete_dir(spark, previous_dir)
        return materialized_df


@contextmanager
def temporary_table(frame: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize like :func:`materialize_table`, and delete the scratch directory when the context exits.

    The table is read back in the ``spark`` session. For a micro-batch, this restores adaptive query execution (AQE)
    and its skew handling, which Spark disables in the streaming query's own session.
    """
    scratch_dir = new_scratch_dir(spark, "table")
    try:
        yield _write_and_read_back(frame, scratch_dir, spark)
    finally:
        _delete_dir(spark, scratch_dir)


def materialize_summary(frame: DataFrame) -> DataFrame:
    """Materialize a small result, such as one row per year or reason, and coalesce it to a single partition.

    Downstream sorts, aggregations and windows then avoid a shuffle, which would cost far more than the work itself.
    """
    return materialize(frame).coalesce(1)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path, glob_filter)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it can't be partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _write_and_read_back(frame: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _delete_dir(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="claimlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
