"""Change detection for input files using file metadata only."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimlens import storage
from claimlens.functions.sql import aggregate_by, text


def compute_fingerprints(
    spark: SparkSession, inputs: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Return a fingerprint for each named list of files or directories.

    The fingerprint changes when a file is added, removed or modified. It is based on file paths, sizes and modification
    times, so it misses only a rewrite that preserves all three. Missing paths are treated as empty.
    """
    listings = [
        spark.read.load(
            existing_paths, "binaryFile", recursiveFileLookup="true"
        ).selectExpr(
            f"{text(name)} AS input", "xxhash64(path, length, modificationTime) AS file"
        )
        for name, paths in inputs.items()
        if (existing_paths := [path for path in paths if storage.exists(spark, path)])
    ]
    fingerprints = {}
    if listings:
        files = reduce(DataFrame.unionByName, listings).coalesce(
            spark.sparkContext.defaultParallelism
        )
        fingerprints = dict(
            aggregate_by(
                files,
                ["input"],
                state="count(*) || ':' || sum(cast(file AS DECIMAL(28)))",
            ).collect()
        )
    return {name: fingerprints.get(name, "") for name in inputs}
