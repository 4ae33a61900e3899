"""Helpers that increase parallelism when individual actions or inputs are too small to use all cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently in the caller's job group and return their results. Failures are raised after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has too few partitions for the available cores. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, expr(key))
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def repartition_filtered(df: DataFrame, key: str) -> DataFrame:
    """Repartition a filtered scan regardless of its partition count, since the remaining rows may sit in only a few."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.rdd.getNumPartitions()), expr(key))
