"""Skew-resistant joins and group aggregates that avoid sending a hot key to a single task.

A window partitioned by a key puts all of that key's rows in one task. So does joining an aggregate back on its
grouping key, and adaptive query execution (AQE) can't split that join because it reuses the aggregate's partitioning.
Instead, rows are salted, the aggregate collects each group's salts, and the join runs on key and salt. A small group
needs only one copy of its aggregates, while a group holding a third of the table is spread over the whole cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline

from claimlens.functions.sql import with_columns, aggregate_by, text

SALT, SALTS = "_salt", "_salts"
SALTS_PER_PARTITION = 4

# A key is hot if it accounts for at least this share of all rows. Milder skew is left to AQE.
HOT_KEY_MIN_SHARE = 0.01

# When per-key row counts are known, the top MOST_HEAVY_KEYS keys with more than HOT_ROWS rows are hot.
HOT_ROWS, MOST_HEAVY_KEYS = 10_000, 1000

# Maximum number of 64-bit keys to broadcast when filtering a table (about 100 MB).
MAX_BROADCAST_KEYS = 2_000_000

# Aggregate expression that collects each group's distinct salts.
SALT_SET_AGG = {SALTS: f"collect_set({SALT})"}


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt by hashing an expression that varies within a group. The salt is deterministic across task retries."""
    return df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {_salt_count(df)}) AS {SALT}"
    )


def aggregate_salted(
    salted_df: DataFrame, by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate salted rows to one row per group, collecting the salts for :func:`join_group_aggregates`."""
    return aggregate_by(salted_df, by, **aggregates, **SALT_SET_AGG)


def join_group_aggregates(
    salted_df: DataFrame, groups_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join each salted row to its group's columns. Unmatched rows get nulls.

    A left join never broadcasts the salted rows, which Spark would do in an inner join if they compress well.
    A plain filter on the group's columns turns it into an inner join, so use ``filter_without_pushdown``.
    """
    replicated_df = groups_df.selectExpr(
        f"* EXCEPT ({SALTS})", f"explode({SALTS}) AS {SALT}"
    )
    return salted_df.join(replicated_df, [*by, SALT], "left").drop(SALT)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], spread_by: str, /, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant equivalent of ``aggregate OVER (PARTITION BY by)``."""
    df = with_salt(df, spread_by)
    return join_group_aggregates(df, aggregate_salted(df, by, **aggregates), by)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Return the hashes of each key column's hot values (at most 100 per column) in a single pass."""
    top_k = round(1 / HOT_KEY_MIN_SHARE)
    sketches = (
        f"approx_top_k({_key_hash_expr(key)}, {top_k}, {10 * top_k})" for key in keys
    )
    total_rows, *frequent_items = df.selectExpr("count(*)", *sketches).first()
    return {
        key: [
            entry["item"]
            for entry in entries or ()
            if entry["count"] >= HOT_KEY_MIN_SHARE * total_rows
        ]
        for key, entries in zip(keys, frequent_items)
    }


def find_hot_keys_from_counts(
    counts_df: DataFrame, key: str, count_column: str
) -> list[int]:
    """Return hot key hashes from precomputed row counts, avoiding the scan that :func:`find_hot_keys` needs."""
    top_keys_df = (
        counts_df.filter(f"{count_column} > {HOT_ROWS}")
        .orderBy(count_column, ascending=False)
        .limit(MOST_HEAVY_KEYS)
    )
    return [
        key_hash
        for (key_hash,) in top_keys_df.selectExpr(_key_hash_expr(key)).collect()
    ]


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per key and grows with the data.

    Rows with hot keys are salted, and their lookup row is replicated once per salt. All other keys join as usual.
    Hot keys are detected with :func:`find_hot_keys` unless ``hot_hashes`` is given.
    """
    hot_hashes = find_hot_keys(df, [key])[key] if hot_hashes is None else hot_hashes
    if not hot_hashes:
        return df.join(lookup_df, key, "left")
    num_salts = f"IF({_key_hash_expr(key)} IN ({', '.join(f'{value}L' for value in hot_hashes)}), {_salt_count(df)}, 1)"
    salted_lookup_df = with_columns(
        lookup_df, **{SALTS: f"sequence(0L, {num_salts} - 1)"}
    )
    return join_group_aggregates(
        with_columns(df, **{SALT: f"pmod(xxhash64({spread_by}), {num_salts})"}),
        salted_lookup_df,
        [key],
    )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    how: str = "left_semi",
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter rows with a semi join (or ``left_anti`` join) against a materialized table with one BIGINT key column.

    The keys are counted first. Up to ``limit`` they are broadcast to avoid a shuffle; above it, both sides are shuffled.
    """
    return df.join(
        broadcast(keys_df) if keys_df.count() <= limit else keys_df,
        keys_df.columns,
        how,
    )


def cross_join_small_table(
    df: DataFrame, small_df: DataFrame, at_most: int = 1
) -> DataFrame:
    """Cross-join a small, fixed-size table, such as national totals or the ten denial reasons.

    The table is sent to tasks as a single scalar subquery value, so ``df`` isn't shuffled and the plan stays lazy.
    Each row is repeated once per row of ``small_df``. The query fails if ``small_df`` has more than ``at_most`` rows.
    """
    error_message = text(
        f"Expected at most {at_most} row(s) of {', '.join(small_df.columns)}"
    )
    collect_expr = f"IF(count(*) > {at_most}, raise_error({error_message}), sort_array(collect_list(struct(*))))"
    return df.select(
        "*", inline(small_df.limit(at_most + 1).selectExpr(collect_expr).scalar())
    )


def _key_hash_expr(key: str) -> str:
    return f"xxhash64(string({key}))"


def _salt_count(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
