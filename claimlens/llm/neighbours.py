"""Nearest-neighbour search by inner product, using one vantage-point tree per shard (Yianilos, 1993).

Each shard holds vectors of similar norm. Its tree scales them by the largest norm, so one large outlier would compress
the distances between the others and make approximate pruning unreliable. Within a norm band, rows are hash-partitioned
by id, so heavily duplicated vectors cause no skew. Each task processes one shard and one block of queries, and emits
``k`` matches per query.

Rows are excluded if the id is null, or if the vector is null, empty, zero, or has a null or non-finite component. Rows
are deduplicated by id, keeping the greatest vector. Only vectors of equal dimensions are compared. Other columns are
ignored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.llm import vantage_tree
from claimlens.storage import materialize_table

SHARD_ROWS = QUERY_BLOCK_ROWS = 1 << 14
RELAXATION = 2.0

# Maximum ratio of the largest to the smallest norm in a band. The full range of doubles spans 7,000 bands.
BAND_RATIO = 1.25

_INDEX_SCHEMA = "dimensions int, shard bigint, vec_id bigint, embedding {vector}, place bigint, radius double"
_VALID_VECTOR_CONDITION = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
             AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Build trees over all valid ``vec_id`` and ``embedding`` rows, as an index table that can be stored and reused."""

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, radii = vantage_tree.build_tree(_to_matrix(shard))
        return (
            shard.take(order)
            .append_column("place", [np.arange(len(order))])
            .append_column("radius", [radii])
        )

    banded = materialize_table(_with_norm_band(_get_valid_vectors(vectors)))
    shard_counts = aggregate_by(
        banded, ["band"], shards=f"ceil(count(*) / {shard_rows})"
    )
    shard_ranges = with_columns(
        shard_counts, first_shard="sum(shards) OVER (ORDER BY band) - shards"
    )
    sharded = banded.join(broadcast(shard_ranges), "band").selectExpr(
        "dimensions",
        "first_shard + pmod(xxhash64(vec_id), shards) AS shard",
        "vec_id",
        "embedding",
    )
    schema = _INDEX_SCHEMA.format(vector=dict(sharded.dtypes)["embedding"])
    return materialize_table(
        sharded.groupBy("dimensions", "shard").applyInArrow(build_shard_tree, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query, excluding self-matches, as ``query_id, rank, vec_id, score``.

    A branch is pruned if the triangle inequality puts it beyond the k-th best distance divided by ``relaxation``. At
    1 the search is exact; higher values trade recall for speed. Scores are always double-precision inner products of
    the input vectors, and ties go to the smaller id. The result is empty if ``queries`` or ``index`` is empty.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be at least 1")

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        results = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if tree.num_rows and query_block.num_rows:
            tree = tree.sort_by("place")
            ids = tree["vec_id"].to_numpy()
            radii = tree["radius"].to_numpy()
            searcher = vantage_tree.TopKSearch(
                ids, _to_matrix(tree), radii, k, relaxation
            )
            results = searcher.run(
                query_block["vec_id"].to_numpy(), _to_matrix(query_block)
            )
        return pa.table(list(results), names=["query_id", "vec_id", "score"])

    last_shard = index.selectExpr("coalesce(max(shard), 0)").first()[0]
    num_blocks = _num_partitions(queries, block_rows)
    replicated_trees = index.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    replicated_queries = _get_valid_vectors(queries).selectExpr(
        "*",
        f"explode(sequence(0L, {last_shard})) AS shard",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
    )
    group_keys = ["dimensions", "shard", "block"]
    cogrouped = replicated_trees.groupBy(group_keys).cogroup(
        replicated_queries.groupBy(group_keys)
    )
    matches = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    ranked = with_columns(
        matches,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact matches found by the approximate search, or 1 if ``exact`` is empty."""
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1D)").first()[0]


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _VALID_VECTOR_CONDITION
    )
    return with_columns(
        aggregate_by(valid_rows, ["vec_id"], embedding="max(embedding)"),
        dimensions="size(embedding)",
    )


def _with_norm_band(vectors: DataFrame) -> DataFrame:
    """Add the norm ``band``, with unit norm mid-band. Components are scaled so squares don't overflow or underflow."""
    with_scale = with_columns(
        vectors, largest="array_max(transform(embedding, x -> abs(double(x))))"
    )
    sum_of_squares = (
        "aggregate(embedding, 0D, (total, x) -> total + (x / largest) * (x / largest))"
    )
    return with_columns(
        with_scale,
        band=f"int(rint((ln(largest) + ln({sum_of_squares}) / 2) / ln({BAND_RATIO})))",
    ).drop("largest")


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(math.ceil(df.count() / rows_per_partition), 1)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
