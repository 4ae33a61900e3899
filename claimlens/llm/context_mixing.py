"""Score texts by how well a context-mixing compression model predicts them.

Texts are normalised by lower-casing A to Z, joining words with single spaces and appending a line feed. Predictions
from :mod:`bit_mixer` depend on only a few bytes, so the corpus is first aggregated into byte n-gram counts, and each
distinct n-gram is expanded into bits once instead of at every occurrence. :mod:`phrases` adds a word-level context,
which lowers the cost of passages that are repeated in the corpus.

The counts are exact and grow with the corpus. N-grams are hash-partitioned by the three bytes preceding their last
byte, so each shard holds the complete counts for its longer contexts. The costs of the most frequent n-grams are
broadcast and summed locally; all other n-grams are shuffled to their shards.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col, lit

from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import with_columns, double, aggregate_by
from claimlens.llm import bit_mixer, phrases
from claimlens.llm.bit_mixer import GRAM_BYTES, MixerState, Mixer
from claimlens.llm.rows import nest_columns, unnest_columns
from claimlens.llm.texts import (
    blocks,
    get_bytes_and_offsets,
    fibonacci_hash,
    apply_text_udf,
    null_to_empty,
)
from claimlens.operators.skew import MAX_BROADCAST_KEYS
from claimlens.storage import materialize_table

GRAMS_PER_STREAM = 1 << 17

# Maximum number of n-gram costs to broadcast (50 MB), and target number of shard lookups per task for the rest.
FREQUENT_GRAMS = 1 << 22
REQUESTS_AT_ONCE = 1 << 18

# Contexts shorter than this many bytes are broadcast. Their number is bounded by the alphabet, not the corpus size.
_SHARD_BYTES = 3

# Costs are fixed-point integers with this scale, so that sums are independent of summation order.
_UNITS_PER_BIT = 1 << 23

# Each text is left-padded with tabs as its initial context. Normalised text has no tabs, so they are never predicted.
_TEXT_PREFIX = "\t"
_LOOKUPS_AT_ONCE = 1 << 17
_MEMO_BITS = 22
_RARE = -1


class CompressionModel(NamedTuple):
    """Short-context ``counts``, all ``grams`` with their frequency (``times``), mixer state and the phrase model."""

    counts: Broadcast
    grams: DataFrame
    shards: int
    experience: MixerState | None
    memory: phrases.PhraseModel


def fit(docs: DataFrame, seed: int = 0) -> CompressionModel:
    """Train the model on every byte of every text. Null texts are treated as empty, and rows are not deduplicated.

    One mixer is trained online per shard, and their weights are then averaged in proportion to usage. The result is
    independent of the input partitioning. For empty input, the model assigns a cost of 8 bits to every byte.
    """

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            unique_grams, counts = np.unique(
                _extract_grams(block["text"])[0], return_counts=True
            )
            yield pa.record_batch({"gram": unique_grams, "times": counts})

    def extract_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text_phrases = phrases.split_phrases(*_extract_grams(block["text"]))
            yield pa.record_batch(
                {"context": text_phrases.contexts, "phrase": text_phrases.hashes}
            )

    texts = docs.select(null_to_empty().alias("text"))
    phrase_model = phrases.fit_phrase_model(
        texts.mapInArrow(extract_phrases, "context bigint, phrase bigint")
    )
    partial_counts = texts.mapInArrow(count_grams, "gram bigint, times bigint")
    grams = materialize_table(
        aggregate_by(
            partial_counts.filter(f"gram & 255 <> {ord(_TEXT_PREFIX)}"),
            ["gram"],
            times="sum(times)",
        )
    )
    suffixes = grams.selectExpr(f"gram & {256**_SHARD_BYTES - 1} AS gram", "times")
    short_counts = _count_contexts(
        aggregate_by(suffixes, ["gram"], times="sum(times)").toArrow(),
        range(_SHARD_BYTES),
    )
    num_shards = math.ceil(grams.count() / GRAMS_PER_STREAM)
    model = CompressionModel(
        docs.sparkSession.sparkContext.broadcast(short_counts),
        grams,
        max(num_shards, 1),
        None,
        phrase_model,
    )
    return model._replace(experience=_train_mixer(model, seed)) if num_shards else model


def with_scores(
    docs: DataFrame, model: CompressionModel, frequent_grams: int = FREQUENT_GRAMS
) -> DataFrame:
    """Add or replace ``score``, the log10 probability of the whole text, and its ``bits_per_byte``.

    Scoring does not update the model, so each score depends only on its own text. A null or empty text is scored as
    just the trailing line feed. The output has one row per input row, and ``frequent_grams`` does not affect the
    result. Long texts are not chunked, and need tens of times their size in memory. Each intermediate row holds 8 bytes
    per rare n-gram, plus about 8 bytes per word for its phrases.
    """
    return finalize_scores(compute_partial_scores(docs, model, frequent_grams), model)


def compute_partial_scores(
    docs: DataFrame, model: CompressionModel, frequent_grams: int = FREQUENT_GRAMS
) -> DataFrame:
    """Run the stage of :func:`with_scores` that reads the text, storing intermediate results in ``score``.

    :func:`finalize_scores` materialises and shuffles the rows, so drop the text first if it is no longer needed.
    """
    cache = _CostCache(
        docs.sparkSession.sparkContext.broadcast(
            _compute_frequent_costs(model, frequent_grams)
        )
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        grams, offsets = _extract_grams(texts)
        costs = np.concatenate(
            [cache.costs(batch) for batch in _split_batches(grams, _LOOKUPS_AT_ONCE)]
        )
        rare_indices = np.flatnonzero(costs == _RARE)
        text_phrases = phrases.split_phrases(grams, offsets)
        costs[rare_indices] = 0
        phrase_columns = {
            "context": text_phrases.contexts,
            "phrase": text_phrases.hashes,
            "cost": np.add.reduceat(costs, text_phrases.starts, dtype=np.int64),
            "rare": _to_list_array(
                pa.array(grams[rare_indices]), rare_indices, text_phrases.starts
            ),
        }
        text_columns = {
            "cost": np.add.reduceat(
                phrase_columns["cost"], text_phrases.starts.searchsorted(offsets)
            ),
            "size": np.diff(offsets, append=len(grams)) - (GRAM_BYTES - 1),
            "parts": _to_list_array(
                pa.record_batch(phrase_columns).to_struct_array(),
                text_phrases.starts,
                offsets,
            ),
        }
        return pa.record_batch(text_columns).to_struct_array()

    part_schema = (
        "struct<context bigint, phrase bigint, cost bigint, rare array<bigint>>"
    )
    return docs.withColumn(
        "score",
        apply_text_udf(
            score_batch,
            f"cost bigint, size bigint, parts array<{part_schema}>",
            null_to_empty(),
        ),
    )


def finalize_scores(partial_scores: DataFrame, model: CompressionModel) -> DataFrame:
    """Apply rare n-gram and phrase costs to :func:`compute_partial_scores` output to get ``score`` and ``bits_per_byte``."""
    nested = nest_columns(partial_scores, seen=col("score")).withColumn(
        "row", col("row").withField("score", lit(0))
    )
    rows = materialize_table(
        nested.selectExpr("row", "seen.*", "monotonically_increasing_id() AS row_id")
    )
    corrections = _compute_cost_corrections(
        rows.selectExpr("row_id", "posexplode(parts) AS (nth, part)"), model
    )
    scored = with_columns(
        rows.drop("parts").join(corrections, "row_id", "left"),
        bits=f"(cost + coalesce(correction, 0)) / {_UNITS_PER_BIT}",
        score=f"bits * {double(-math.log10(2))}",
        bits_per_byte="bits / size",
    )
    return unnest_columns(scored, "score", "bits_per_byte")


class _CostCache:
    """Per-task, direct-mapped cache of n-gram costs. An entry evicted by a hash collision is looked up again."""

    def __init__(self, frequent: Broadcast) -> None:
        self._frequent = frequent

    @cached_property
    def _state(self) -> tuple[np.ndarray, ...]:
        return (
            *self._frequent.value,
            np.full(1 << _MEMO_BITS, -1),
            np.zeros(1 << _MEMO_BITS, np.int32),
        )

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's last byte: 0 for padding, or ``_RARE`` if it needs a shard lookup."""
        frequent_grams, frequent_costs, cached_grams, cached_costs = self._state
        slots = fibonacci_hash(grams, _MEMO_BITS)
        costs = cached_costs.take(slots)
        misses = np.flatnonzero(cached_grams.take(slots) != grams)
        new_grams, inverse = np.unique(grams[misses], return_inverse=True)
        positions = frequent_grams.searchsorted(new_grams)
        new_costs = np.where(
            frequent_grams[positions] == new_grams, frequent_costs[positions], _RARE
        )
        new_costs[new_grams & 0xFF == ord(_TEXT_PREFIX)] = 0
        costs[misses] = new_costs[inverse]
        new_slots, first_indices = np.unique(
            fibonacci_hash(new_grams, _MEMO_BITS), return_index=True
        )
        cached_grams[new_slots], cached_costs[new_slots] = (
            new_grams[first_indices],
            new_costs[first_indices],
        )
        return costs


def _compute_cost_corrections(parts: DataFrame, model: CompressionModel) -> DataFrame:
    """Sum cost corrections per ``row_id`` for rare n-grams and known phrase contexts. Other phrases need none."""
    keys = ["row_id", "nth"]
    rare_costs = _compute_shard_costs(
        parts.selectExpr(*keys, "explode(part.rare) AS gram"), model
    )
    requests = parts.select(
        *keys, "part.context", "part.phrase", col("part.cost").alias("counted")
    )
    affected = phrases.lookup_phrases(
        requests, model.memory, ", ".join(keys)
    ).unionByName(rare_costs, allowMissingColumns=True)
    # Both aggregations share one shuffle. A text's phrases came from a single row, so they fit in one task.
    sum_exprs = {
        name: sum_or_zero(name) for name in ("counted", "cost", "weight", "share")
    }
    phrase_totals = aggregate_by(affected.repartition("row_id"), keys, **sum_exprs)
    bits_expr = phrases.mixed_bits(f"(counted + cost) / {_UNITS_PER_BIT}")
    return aggregate_by(
        phrase_totals,
        ["row_id"],
        correction=f"sum(bigint(rint({bits_expr} * {_UNITS_PER_BIT})) - counted)",
    )


def _to_list_array(
    values: pa.Array, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group values by their sorted ``positions`` into one list per byte range, given the ranges' start ``offsets``."""
    return pa.ListArray.from_arrays(
        np.append(positions.searchsorted(offsets), len(positions)).astype(np.int32),
        values,
    )


def _split_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(values, range(batch_size, len(values), batch_size))


def _extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the normalised, padded texts, and each text's start offset."""
    texts = texts.cast(pa.string())
    normalised = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts))), " "
    )
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            _TEXT_PREFIX * (GRAM_BYTES - 1), normalised, "\n", ""
        )
    )
    byte_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 0)), strides=(1,))
    return byte_windows & (256**GRAM_BYTES - 1), offsets


def _count_contexts(gram_counts: pa.Table, lengths: range) -> np.ndarray:
    return bit_mixer.count_contexts(
        gram_counts["gram"].to_numpy(), gram_counts["times"].to_numpy(), lengths
    )


def _build_shard_mixer(
    short_counts: Broadcast, shard: pa.Table, mixer_state: MixerState | None = None
) -> Mixer:
    return Mixer(
        np.hstack(
            [
                short_counts.value,
                _count_contexts(shard, range(_SHARD_BYTES, GRAM_BYTES)),
            ]
        ),
        mixer_state,
    )


def _with_shard(grams: DataFrame, num_shards: int) -> DataFrame:
    return with_columns(
        grams,
        shard=f"pmod(xxhash64(shiftright(gram, 8) & {256**_SHARD_BYTES - 1}), {num_shards})",
    )


def _compute_shard_costs(requests: DataFrame, model: CompressionModel) -> DataFrame:
    """Look up each ``gram`` in its shard and return partial ``cost`` sums, keyed by the other request columns.

    Requests are salted and shards replicated by request count, to spread a hot context or long text over many tasks.
    """
    short_counts = model.counts
    mixer_state = model.experience
    keys = requests.drop("gram").columns

    def score_requests(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        grams, inverse = np.unique(
            shard_requests["gram"].to_numpy(), return_inverse=True
        )
        costs = np.rint(
            _build_shard_mixer(short_counts, shard, mixer_state).costs(grams)
            * _UNITS_PER_BIT
        ).astype(np.int64)
        request_costs = shard_requests.select(keys).append_column(
            "cost", pa.array(costs[inverse])
        )
        sums = request_costs.group_by(keys, use_threads=False).aggregate(
            [("cost", "sum")]
        )
        return sums.select(keys).append_column("cost", sums["cost_sum"])

    sharded_requests = _with_shard(requests, model.shards)
    replica_counts = materialize_table(
        aggregate_by(
            sharded_requests, ["shard"], copies=f"ceil(count(*) / {REQUESTS_AT_ONCE})"
        )
    )
    num_partitions = replica_counts.selectExpr("coalesce(sum(copies), 1)").first()[0]
    replica_counts = (
        broadcast(replica_counts)
        if model.shards <= MAX_BROADCAST_KEYS
        else replica_counts
    )

    def group_by_replica(df: DataFrame, replica_expr: str) -> GroupedData:
        salted = with_columns(df.join(replica_counts, "shard"), copy=replica_expr).drop(
            "copies"
        )
        return salted.repartition(num_partitions, "shard", "copy").groupBy(
            "shard", "copy"
        )

    replicas = group_by_replica(
        _with_shard(model.grams, model.shards), "explode(sequence(0L, copies - 1))"
    )
    cogrouped = group_by_replica(
        sharded_requests, f"pmod(xxhash64(gram, {', '.join(keys)}), copies)"
    ).cogroup(replicas)
    return cogrouped.applyInArrow(
        score_requests, requests.select(keys).schema.toNullable().add("cost", "long")
    )


def _compute_frequent_costs(
    model: CompressionModel, max_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams of the highest log2 frequency buckets that fit within ``max_grams``, and their costs.

    A sentinel larger than any n-gram is appended to keep binary search results in bounds.
    """
    bucketed = with_columns(model.grams, power="int(log2(times))")
    bucket_sizes = dict(bucketed.groupBy("power").count().collect())
    top_buckets = [
        bucket
        for bucket in bucket_sizes
        if sum(size for other, size in bucket_sizes.items() if other >= bucket)
        <= max_grams
    ]
    requests = bucketed.filter(bucketed.power.isin(top_buckets)).selectExpr(
        "gram AS asker", "gram AS gram"
    )
    gram_costs = _compute_shard_costs(requests, model).toArrow().sort_by("asker")
    grams = gram_costs["asker"].to_numpy()
    costs = gram_costs["cost"].to_numpy()
    return np.append(grams, 256**GRAM_BYTES), np.append(costs, _RARE).astype(np.int32)


def _train_mixer(model: CompressionModel, seed: int) -> MixerState:
    short_counts = model.counts

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("gram")
        counts = shard["times"].to_numpy()
        # Split frequent n-grams across several updates, as in running text, so that they don't dominate any one step.
        num_updates = np.ceil(counts / counts.mean()).astype(np.int64)
        order = np.random.default_rng(seed).permutation(
            np.repeat(np.arange(len(counts)), num_updates)
        )
        state = _build_shard_mixer(short_counts, shard).learn(
            shard["gram"].to_numpy()[order], (counts / num_updates)[order]
        )
        return pa.table({"part": list(MixerState._fields), "amounts": list(state)})

    sharded_grams = _with_shard(model.grams, model.shards).repartition(
        model.shards, "shard"
    )
    shard_states = sharded_grams.groupBy("shard").applyInArrow(
        train_shard, "part string, amounts array<double>"
    )
    elements = shard_states.selectExpr("part", "posexplode(amounts) AS (place, amount)")
    # Sum as decimals so that the result is independent of summation order.
    summed = aggregate_by(
        elements,
        ["part", "place"],
        amount="double(sum(CAST(amount AS decimal(38, 12))))",
    )
    state_fields = aggregate_by(
        summed,
        ["part"],
        amounts="sort_array(collect_list(struct(place, amount))).amount",
    )
    return MixerState(
        **{field: np.array(values) for field, values in state_fields.collect()}
    )
