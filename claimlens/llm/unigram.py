"""A word-level unigram model with add-one smoothing, used as the baseline for a stronger model's scores.

A text's tokens are its ASCII-lowercased words followed by one end token. The vocabulary is exact and grows with the
corpus. The most frequent words are broadcast and scored map-side; only rare words need a shuffle join for their counts.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimlens.functions.sql import with_columns, double, aggregate_by
from claimlens.llm.rows import nest_columns, unnest_columns
from claimlens.llm.texts import blocks, apply_text_udf, split_words, null_to_empty
from claimlens.operators.skew import salted_left_join
from claimlens.storage import materialize_table

# Maximum number of words to broadcast, and maximum length of each in bytes.
FREQUENT_WORDS, _FREQUENT_BYTES = 1 << 20, 32

# The end token is the empty string, so it can't collide with a word.
_END_MARKER = ""


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``token``. Null texts count as empty, and duplicate rows all count."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(pc.ascii_lower(block["text"]))
            tokens = pa.concat_arrays(
                [words.distinct, pa.array([_END_MARKER], words.distinct.type)]
            )
            yield pa.record_batch(
                {
                    "token": tokens,
                    "times": np.append(np.bincount(words.index), block.num_rows),
                }
            )

    partial_counts = docs.select(null_to_empty().alias("text")).mapInArrow(
        count_partition, "token string, times bigint"
    )
    return materialize_table(
        aggregate_by(partial_counts, ["token"], occurrences="sum(times)")
    )


def score(
    docs: DataFrame, vocabulary: DataFrame, max_broadcast_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Score each row, dropping its text and adding ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score sums ``log10((c + 1) / (N + V + 1))`` over the text's tokens, where ``c`` is the token's count, ``N`` the
    total token count and ``V`` the vocabulary size. A null or empty text has only the end token. With an empty
    vocabulary every score is 0. Existing columns with the same names are replaced, and ``max_broadcast_words`` doesn't
    change the result.
    """
    return finish_scores(
        begin_scores(docs, vocabulary, max_broadcast_words), vocabulary
    )


def begin_scores(
    docs: DataFrame, vocabulary: DataFrame, max_broadcast_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Run the first stage of :func:`score`: store partial scores and rare words in ``base_score`` and drop the text."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(vocabulary, max_broadcast_words)
    )

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        frequent_vocab = broadcast_vocab.value
        block_indices = (
            pc.index_in(frequent_vocab["token"], words.distinct)
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.zeros(len(words.distinct))
        counts[block_indices[block_indices >= 0]] = frequent_vocab[
            "occurrences"
        ].to_numpy()[block_indices >= 0]
        is_rare = (counts == 0)[words.index]
        bounds = np.cumsum([0, *words.sums(is_rare)]).astype(np.int32)
        rare_words = pa.ListArray.from_arrays(
            bounds, words.distinct.take(words.index[is_rare])
        )
        fields = (
            words.counts(),
            words.sums(np.log10(counts + 1)[words.index]),
            rare_words,
        )
        return pa.StructArray.from_arrays(fields, ["words", "logs", "rare"])

    partial_score = apply_text_udf(
        score_frequent_words,
        "words bigint, logs double, rare array<string>",
        null_to_empty(),
    )
    return docs.withColumn("base_score", partial_score).drop("text")


def finish_scores(partial_scores: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join the rare words from :func:`begin_scores` to the vocabulary and return the columns of :func:`score`."""
    total_tokens, vocab_size, end_token_count = vocabulary.selectExpr(
        "coalesce(sum(occurrences), 0)",
        "count(*)",
        f"coalesce(sum(occurrences) FILTER (WHERE token = '{_END_MARKER}'), 0)",
    ).first()
    nested = nest_columns(partial_scores, seen=col("base_score")).withColumn(
        "row", col("row").withField("base_score", lit(0))
    )
    rows = materialize_table(
        nested.selectExpr("row", "seen.*", "monotonically_increasing_id() AS row_id")
    )
    rare_counts = salted_left_join(
        rows.selectExpr("row_id", "posexplode(rare) AS (nth, token)"),
        vocabulary,
        "token",
        "row_id, nth",
    )
    rare_scores = aggregate_by(
        rare_counts,
        ["row_id"],
        rare_logs="sum(log10(occurrences + 1))",
        unknown="count_if(occurrences IS NULL)",
    )
    scored = with_columns(
        rows.drop("rare").join(rare_scores, "row_id", "left"),
        n_tokens="words + 1",
        n_known=f"words - coalesce(unknown, 0) + {int(end_token_count > 0)}",
        train_tokens=f"{total_tokens}L",
        base_score=f"""logs + coalesce(rare_logs, 0) + {double(math.log10(end_token_count + 1))}
                       - n_tokens * {double(math.log10(total_tokens + vocab_size + 1))}""",
    )
    return unnest_columns(scored, "n_tokens", "n_known", "train_tokens", "base_score")


def _collect_frequent_tokens(vocabulary: DataFrame, max_tokens: int) -> pa.Table:
    """Collect up to ``max_tokens`` of the most frequent short tokens, taking only whole log2 frequency buckets."""
    short_tokens = with_columns(
        vocabulary.filter(f"octet_length(token) <= {_FREQUENT_BYTES}"),
        power="int(log2(occurrences))",
    )
    sizes = dict(short_tokens.groupBy("power").count().collect())
    top_powers = [
        power
        for power in sizes
        if sum(size for other, size in sizes.items() if other >= power) <= max_tokens
    ]
    return (
        short_tokens.filter(short_tokens.power.isin(top_powers))
        .select("token", "occurrences")
        .toArrow()
        .combine_chunks()
    )
