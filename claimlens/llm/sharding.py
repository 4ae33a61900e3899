"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in pure Spark SQL.

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Adding a shard moves only
the proportional share of rows assigned to the new shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    raise_error,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.llm.rows import nest_columns, unnest_columns, uniform

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 0xFFFFFFFF

# A key needs about ln(num_shards) jumps. Even with 2 ** 31 shards, fewer than one key in 10 ** 50 exceeds this limit.
_MAX_JUMPS = 128
_STRIPES_PER_PARTITION = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. Matches the published algorithm with ANSI mode on or off."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "following": next_shard}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        next_shard = floor(
            (state["following"] + 1) * (float(2**31) / (shiftright(high, 1) + 1))
        )
        return when(
            state["following"] < num_shards,
            make_state(high, low, state["following"], next_shard),
        ).otherwise(state)

    def extract_shard(state: Column) -> Column:
        return when(state["following"] >= num_shards, state["shard"]).otherwise(
            raise_error("A key is still jumping")
        )

    initial_state = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0), lit(0)
    )
    return aggregate(
        array_repeat(lit(0), min(num_shards, _MAX_JUMPS)),
        initial_state,
        jump,
        extract_shard,
    ).cast("int")


def shard_of(key_col: str, num_shards: int) -> Column:
    """Return the shard for a key column of any primitive type. Null keys are hashed like any other value."""
    return jump_hash(xxhash64(key_col), num_shards)


def with_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudorandom order.

    Every row gets its own slot, including duplicates, and empty input gives empty output. Rows are ordered by a hash of
    the key and the ``spread_by`` columns; set these if the key is heavily skewed. Slots are assigned per hash range
    (stripe), so no task holds a whole shard, and the result doesn't depend on the number of stripes.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_stripes = math.ceil(
        _STRIPES_PER_PARTITION * num_partitions / max(num_shards, 1)
    )
    sort_hash = uniform(key_col, *spread_by, lit("slot"))
    striped_df = nest_columns(
        df,
        key=col(key_col),
        shard=shard_of(key_col, num_shards),
        draw=sort_hash,
        stripe=floor(sort_hash * num_stripes),
    )
    offsets_df = aggregate_by(
        striped_df, ["shard", "stripe"], size="count(*)"
    ).selectExpr(
        "shard",
        "stripe",
        "sum(size) OVER (PARTITION BY shard ORDER BY stripe) - size AS start",
    )
    slot_expr = (
        "start + row_number() OVER (PARTITION BY shard, stripe ORDER BY draw, key) - 1"
    )
    return unnest_columns(
        with_columns(
            striped_df.join(offsets_df, ["shard", "stripe"], "left"), slot=slot_expr
        ),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`with_shards` output to a new directory as Parquet, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``key * multiplier + 1`` modulo 2 ** 64 in 32-bit halves, because ANSI mode raises on overflow.

    The multiplier's lower half is treated as a negative number, which keeps each partial product within 63 bits.
    """
    multiplier_high = (_MULTIPLIER >> 32) + 1
    multiplier_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    low_term = low * multiplier_low + 1
    cross_terms = (low * multiplier_high).bitwiseAND(_LOW_32_MASK) + (
        high * multiplier_low
    ).bitwiseAND(_LOW_32_MASK)
    return (shiftright(low_term, 32) + cross_terms).bitwiseAND(
        _LOW_32_MASK
    ), low_term.bitwiseAND(_LOW_32_MASK)
