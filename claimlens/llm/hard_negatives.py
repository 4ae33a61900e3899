"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Vectors are quantized so that scores are exact integers, and indexed with per-segment means and deviations. Each task
compares one index shard with one block of anchors, scoring only the pairs that ``segment_bounds`` cannot prune. Both
sides are hash-partitioned by id, so frequent vectors or labels do not cause skew. Results are exact and ranked by
descending score, with ties broken by the smaller id.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData

from claimlens.functions.sql import with_columns, named_struct, aggregate_by
from claimlens.llm import segment_bounds
from claimlens.storage import materialize_table

SCALE = 256
SEGMENT_LENGTHS = (32, 8, 2)
POSITIVES, NEGATIVES = 5, 3

# Score range for a negative, as percentages of its positive's score. Rows above it are likely mislabelled positives.
MARGIN = (50, 95)

# Target number of vector components per index shard and per anchor block.
VALUES_PER_TASK = 1 << 20

_INT64_MAX = 2**63 - 1

# The dot product of two vectors fits in a BIGINT if both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 9.2e18


@dataclass(frozen=True)
class SummaryIndex:
    """A materialized table of ``vec_id``, ``label``, integer ``codes``, and segment ``means`` and ``deviations``."""

    rows: DataFrame
    segment_lengths: tuple[int, ...]


def build_index(
    vectors: DataFrame,
    scale: int = SCALE,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
) -> SummaryIndex:
    """Index rows of ``vec_id``, integer ``label`` and ``embedding``, quantizing components as ``floor(scale * x)``.

    Rows with a null id, label or vector are dropped. So are vectors with a null or non-finite component, or a norm
    large enough to overflow a score (about ten million at the default scale). Zero and empty vectors score 0. Rows are
    deduplicated by id, keeping the greatest (label, embedding) pair. Other columns are ignored.
    """
    lengths = tuple(segment_lengths)
    if not lengths or min(lengths) < 1:
        raise ValueError("Give at least one segment length, and none below 1")

    def with_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in batch["dimensions"].unique():
                group = batch.filter(pc.equal(batch["dimensions"], dimensions))
                means, deviations = map(
                    _to_list_array,
                    segment_bounds.summarize_segments(
                        _to_matrix(group["codes"]), lengths
                    ),
                )
                yield group.append_column("means", means).append_column(
                    "deviations", deviations
                )

    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + {scale**2}D * x * x)"
    )
    valid_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", "embedding"
    ).filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_LENGTH}"
    )
    quantized = aggregate_by(
        valid_vectors, ["vec_id"], row="max(struct(label, embedding))"
    ).selectExpr(
        "vec_id",
        "row.label",
        "size(row.embedding) AS dimensions",
        f"transform(row.embedding, x -> floor({scale}D * x)) AS codes",
    )
    schema = f"{quantized.schema.toNullable().toDDL()}, means array<float>, deviations array<float>"
    return SummaryIndex(
        materialize_table(quantized.mapInArrow(with_summaries, schema)), lengths
    )


def mine_triplets(
    index: SummaryIndex,
    is_anchor: Column | str,
    num_positives: int = POSITIVES,
    num_negatives: int = NEGATIVES,
    margin: tuple[int, int] = MARGIN,
    task_values: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return triplets as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the indexed rows whose ``vec_id`` and ``label`` satisfy ``is_anchor``. An anchor's positives are the
    top-scoring other rows with the same label. Each positive is paired with the top-scoring rows of other labels within
    ``margin``, given as percentages of the positive's score, so a positive that scores below 0 has no negatives. Only
    vectors of the same dimension are compared. The result is empty if there are no rows or no anchors.
    """
    if min(num_positives, num_negatives) < 1 or not 0 <= margin[0] <= margin[1] <= 100:
        raise ValueError(
            "Ask for at least one positive and negative, and for a margin within 0 to 100 percent"
        )
    anchors = index.rows.filter(is_anchor)
    grid = _num_partitions(index.rows, task_values), _num_partitions(
        anchors, task_values
    )

    unbounded_anchors = with_columns(
        anchors, lows=f"array({-_INT64_MAX}L)", highs=f"array({_INT64_MAX}L)"
    )
    nearest = _top_k_in_ranges(
        index, unbounded_anchors, grid, num_positives, same_label=True
    )
    low, high = (
        f"cast(score AS DECIMAL(20)) * {int(percent)} / 100" for percent in margin
    )
    ranges = named_struct(
        id="match_id",
        score="score",
        low=f"bigint(ceil({low}))",
        high=f"bigint(floor({high}))",
    )
    positives = materialize_table(
        aggregate_by(
            nearest, ["vec_id"], positives=f"sort_array(collect_list({ranges}))"
        )
    )

    # Pad with empty ranges when an anchor has fewer than num_positives positives.
    padding = f"array_repeat({{}}, {num_positives} - size(positives))"
    bounded_anchors = with_columns(
        anchors.join(positives, "vec_id"),
        lows=f"positives.low || {padding.format('1L')}",
        highs=f"positives.high || {padding.format('0L')}",
    )
    negatives = _top_k_in_ranges(
        index, bounded_anchors.drop("positives"), grid, num_negatives, same_label=False
    )
    return negatives.join(positives, "vec_id").selectExpr(
        "vec_id AS anchor_id",
        "positives[range_number].id AS positive_id",
        "rank",
        "match_id AS negative_id",
        "positives[range_number].score AS positive_score",
        "score AS negative_score",
    )


def _top_k_in_ranges(
    index: SummaryIndex,
    anchors: DataFrame,
    grid: tuple[int, int],
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` matches and their ``rank`` for each anchor and score range.

    Matches share the anchor's label if ``same_label`` is true, and have any other label otherwise.
    """
    lengths, (num_shards, num_blocks) = index.segment_lengths, grid

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        result_columns = [np.zeros(0, np.int64)] * 4
        if shard.num_rows and block.num_rows:
            # After sorting by label, most pairs of row and anchor chunks share no label and can be skipped.
            sort_keys = [
                (column, "ascending")
                for column in (("label", "vec_id") if same_label else ("vec_id",))
            ]
            shard = shard.sort_by(sort_keys)
            block = block.sort_by(sort_keys)
            ranges = _to_matrix(block["lows"]), _to_matrix(block["highs"])
            searcher = segment_bounds.RangeSearch(
                _to_vectors(block, lengths), *ranges, k, same_label
            )
            result_columns = searcher.run(_to_vectors(shard, lengths))
        return pa.table(
            list(result_columns), names=["vec_id", "range_number", "match_id", "score"]
        )

    def group_by_task(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> GroupedData:
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {replicas - 1})) AS {replica_col}",
        )
        # Re-alias the columns, since cogroup cannot disambiguate them when both sides read the same table.
        return replicated.toDF(*replicated.columns).groupBy(
            "dimensions", "shard", "block"
        )

    candidates = group_by_task(index.rows, "shard", num_shards, "block", num_blocks)
    tasks = candidates.cogroup(
        group_by_task(anchors, "block", num_blocks, "shard", num_shards)
    )
    matches = tasks.applyInArrow(
        search_shard,
        "vec_id bigint, range_number bigint, match_id bigint, score bigint",
    )
    rank = "row_number() OVER (PARTITION BY vec_id, range_number ORDER BY score DESC, match_id)"
    return with_columns(matches, rank=rank).filter(f"rank <= {k}")


def _num_partitions(df: DataFrame, task_values: int) -> int:
    total_values = df.selectExpr("coalesce(sum(greatest(dimensions, 1)), 1)").first()[0]
    return math.ceil(total_values / task_values)


def _to_vectors(
    table: pa.Table, segment_lengths: Sequence[int]
) -> segment_bounds.Vectors:
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    codes = _to_matrix(table["codes"])
    summaries = _to_matrix(table["means"]), _to_matrix(table["deviations"])
    return segment_bounds.Vectors(ids, labels, codes, summaries, segment_lengths)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
