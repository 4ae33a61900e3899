"""Test jump consistent hashing and slot assignment within shards."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from claimlens.llm import queries, sharding
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm import corpus


def _jump_consistent_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def _assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_jump_hash_matches_published_algorithm(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(n).getrandbits(64) - 2**63 for n in range(300)),
    ]
    shard_counts = (1, 2, 40, 1000, 2**31 - 1)
    keys_df = make_dataframe(spark, "key bigint", [(key,) for key in keys])
    result_df = keys_df.select(
        "key",
        *(sharding.jump_hash(col("key"), num_shards) for num_shards in shard_counts),
    )
    assert_same_rows(
        result_df.collect(),
        [
            (
                key,
                *(
                    _jump_consistent_hash(key % 2**64, num_shards)
                    for num_shards in shard_counts
                ),
            )
            for key in keys
        ],
    )


def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(
    spark, configure
):
    docs_df = spark.range(20_500).selectExpr("id AS doc_id")
    sharded_df = sharding.with_shards(docs_df, 40).withColumn(
        "grown", sharding.shard_of("doc_id", 41)
    )
    rows = sharded_df.collect()
    _assert_contiguous_slots(rows)
    assert {row.grown for row in rows if row.grown != row.shard} == {40}
    assert Counter(row.grown for row in rows) == pytest.approx(
        dict.fromkeys(range(41), 500), rel=0.2
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        sharded_df._jdf.queryExecution().executedPlan().toString(),
    )

    configure({"spark.sql.shuffle.partitions": "37"})
    assert_same_rows(
        sharding.with_shards(docs_df.repartition(5), 40).collect(),
        [row[:3] for row in rows],
    )


def test_hot_key_slot_assignment_is_distributed_across_tasks(spark, like_a_cluster):
    docs_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "string(id) AS text"
    )
    rows = (
        sharding.with_shards(docs_df, 2, spread_by=["text"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    _assert_contiguous_slots(rows)
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    assert max(Counter(row.task for row in rows).values()) < 0.2 * len(rows)


def test_edge_case_rows_get_unique_slots_and_round_trip_through_parquet(
    spark, tmp_path
):
    rows = corpus.make_edge_case_rows()
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, rows), "shard", "Slot", "size"
    )
    sharding.write_shards(
        sharding.with_shards(docs_df, 3), str(tmp_path / "documents.parquet")
    )
    written_df = queries.documents(spark, str(tmp_path))
    assert_same_rows(
        written_df.drop("shard", "slot").collect(),
        [(*row, *corpus.CLASHING_COLUMNS, "size") for row in rows],
    )

    assignments = queries.shard_assignment(spark, str(tmp_path)).collect()
    _assert_contiguous_slots(assignments)
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_same_rows(
        [row[:4] for row in assignments],
        [(n, len(raw) + 16, zlib.crc32(raw), "key") for n, raw in contents],
    )


def test_empty_input_returns_no_rows(spark):
    assert sharding.with_shards(corpus.make_docs_df(spark, []), 40).collect() == []
