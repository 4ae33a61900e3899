"""Shared streaming utilities: file sources, triggers and idempotent sinks."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimlens.plans.outputs import Outputs
from claimlens.sources.formats import Dataset
from claimlens.sources.snapshots import SnapshotStore
from claimlens.sources.tables import SCHEMAS

SMALL_STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# By default, the file source ignores files more than a week older than the newest one it has seen. Raise maxFileAge
# because a late-arriving filing may keep its original modification time.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession, landing_dir: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subdirectories, using the input table's declared schema.

    ``options`` are passed to the file source; ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` limits the batch size.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**LANDING_OPTIONS | options)
        .parquet(landing_dir)
    )


def build_stream_writer(
    stream_df: DataFrame, outputs: Outputs, name: str, every: str | None
) -> DataStreamWriter:
    """Build a writer checkpointed under ``name``, with trigger interval ``every``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", outputs.path(f"stream_progress/{name}")
    ).trigger(**trigger)


def list_batch_files(
    spark: SparkSession, outputs: Outputs, name: str, batch_id: int
) -> DataFrame:
    """Return the ``path`` of every file in a micro-batch, read from the source log in the job's checkpoint."""
    source_log_glob = outputs.path(
        f"stream_progress/{name}/sources/0/{{{batch_id},{batch_id}.compact}}"
    )
    return (
        spark.read.schema("path string, batchId bigint")
        .json(source_log_glob)
        .filter(f"batchId = {batch_id}")
        .select("path")
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def publish_each_batch(
    aggregated_df: DataFrame,
    outputs: Outputs,
    name: str,
    dataset: Dataset,
    every: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``finalize`` to a streaming aggregation and publish it as a new snapshot after each micro-batch.

    Intended for aggregations of a few hundred rows.
    """

    def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        open_snapshot_store(outputs, name, dataset).publish(
            finalize(batch_df), version=batch_id
        )

    writer = build_stream_writer(
        _with_few_state_partitions(aggregated_df), outputs, name, every
    ).outputMode("complete")
    return writer.foreachBatch(publish_snapshot).start()


def open_snapshot_store(outputs: Outputs, name: str, dataset: Dataset) -> SnapshotStore:
    """Open the snapshot store that :func:`publish_each_batch` writes to under ``name``."""
    return SnapshotStore(outputs.spark, outputs.path(name), dataset)


def append_batch(
    batch_df: DataFrame, batch_id: int, path: str, dataset: Dataset
) -> str:
    """Write a micro-batch to its own table partition and return the partition path.

    The write is idempotent: a retry overwrites the partition instead of duplicating rows.
    """
    partition_path = f"{path}/batch={batch_id}"
    dataset.write(batch_df, partition_path)
    return partition_path


def _with_few_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to a new session with the caller's config but a capped number of shuffle partitions.

    A stream's shuffle partition count is fixed on its first run, and every batch writes state files for each partition.
    For a state of a few hundred rows, the overhead of a cluster's thousands of partitions would dominate the runtime.
    """
    spark = stream_df.sparkSession
    stream_session = stream_df.sparkSession.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    stream_session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), SMALL_STATE_PARTITIONS),
    )
    stream_df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
