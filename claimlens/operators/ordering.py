"""Exact order statistics on tables of any size: dense keys, ranks and medians.

``row_number``, ``rank`` and ``median`` each process an entire group in one task. This module instead range-partitions
the rows, counts within each partition, and offsets the counts by the total size of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.storage import materialize, materialize_table

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def with_dense_key(
    df: DataFrame, key_column: str, sort_columns: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive keys starting at ``after + 1``, ordered by ``sort_columns``, which must uniquely identify a row.

    The result is backed by a materialized table, so Spark plans joins to it using its measured size.
    """
    partitioned = materialize_table(_range_partition(df, sort_columns))
    # Safe to collect: one row per partition, regardless of table size.
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    offset_literals = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned.selectExpr(
        f"array({offset_literals})[_slice] + _place AS {key_column}",
        "* EXCEPT (_slice, _place)",
    )


def rank_values(counts: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Rank each distinct value within its group.

    ``counts`` has one row per group and non-null value, with its frequency in ``ties``; the group columns must not be
    null. Adds ``below``, the total frequency of lower values, and ``peers``, the total frequency of the whole group.
    """
    return _compute_ranks(counts, by, value_column).drop("_slice")


def compute_percentile_ranks(
    counts: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Like :func:`rank_values`, adding the group ``median`` and each value's ``percentile`` (mean rank / ``peers``)."""
    ranked = _compute_ranks(counts, by, value_column)
    group_stats = aggregate_by(
        ranked, by, median=_median_expr(value_column), slices="collect_set(_slice)"
    )
    # Include the partition id in the join key so that a group's values stay distributed across tasks.
    medians = group_stats.selectExpr(*by, "median", "explode(slices) AS _slice")
    joined = ranked.join(medians, [*by, "_slice"], "left")
    return with_columns(joined, percentile="(below + (ties + 1) / 2) / peers").drop(
        "_slice"
    )


def compute_exact_medians(
    df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Return the non-null count (``peers``) and exact ``median`` per group, omitting groups with only nulls."""
    counts = aggregate_by(
        df, [*by, value_column], ties=f"count({value_column})"
    ).filter("ties > 0")
    return aggregate_by(
        _compute_ranks(counts, by, value_column),
        by,
        peers="max(peers)",
        median=_median_expr(value_column),
    )


def _median_expr(value_column: str) -> str:
    """Return a SQL aggregate for the median of ranked values: the middle value, or the mean of the middle two."""
    return f"avg(IF(2 * below <= peers AND peers <= 2 * (below + ties), {value_column}, NULL))"


def _compute_ranks(
    counts: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    partitioned = materialize(_range_partition(counts, [*by, value_column]))
    group_columns_sql = ", ".join(by)
    offsets = aggregate_by(partitioned, [*by, "_slice"], size="sum(ties)").selectExpr(
        *by,
        "_slice",
        f"sum(size) OVER (PARTITION BY {group_columns_sql} ORDER BY _slice) - size AS _earlier",
        f"sum(size) OVER (PARTITION BY {group_columns_sql}) AS peers",
    )
    running_total_expr = f"sum(ties) OVER (PARTITION BY {group_columns_sql}, _slice ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    ranked = with_columns(
        partitioned.join(offsets, [*by, "_slice"], "left"),
        below=f"_earlier + {running_total_expr} - ties",
    )
    return ranked.drop("_place", "_earlier")


def _range_partition(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id (``_slice``) and row index within it (``_place``).

    Range boundaries are sampled, so materialize the result to ensure that every consumer sees the same partitions.
    """
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return with_columns(
        sorted_df, _slice="spark_partition_id()", _place=_ROW_INDEX_IN_PARTITION
    )
