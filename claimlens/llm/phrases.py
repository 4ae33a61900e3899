"""The compressor's longest-context model: predicts phrases that have followed the previous two words more than once.

A five-byte context can't detect a repeated passage, so each text is also split into *phrases*. A phrase is coded with
a mixture: with probability ``weight`` it comes from the phrases stored under its context hash, and otherwise it falls
back to the bit mixer. The weight is selected by a gate on the context's counts, and learned from the corpus.

Phrase boundaries depend only on the preceding bytes (content-defined chunking), so identical passages split the same
way at any offset and the mixture is a valid probability. Only repeat occurrences count, so no training text predicts
itself, and a low cost means that a text is duplicated elsewhere. The phrase table grows with the corpus.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from xxhash import xxh3_64_intdigest

from claimlens.functions.sql import (
    with_columns,
    explode_rows,
    aggregate_by,
    filter_without_pushdown,
)
from claimlens.llm.texts import fibonacci_hash
from claimlens.operators.skew import find_hot_keys, salted_left_join
from claimlens.storage import materialize_table

WORDS_PER_PHRASE, CONTEXT_WORDS = 12, 2

# Pseudo-count that smooths a gate's hit rate towards the context's repeat rate.
_PRIOR_USES = 16

# Sample one in this many rows to find hot keys to salt. This only affects the query plan; all rows are looked up.
_PROBE_INTERVAL = 31


class Phrases(NamedTuple):
    """The start offset, context hash and context-plus-phrase hash of each phrase in a block."""

    starts: np.ndarray
    contexts: np.ndarray
    hashes: np.ndarray


class PhraseModel(NamedTuple):
    """Lookup tables: ``weight`` and ``repeats`` per ``context``, and the count (``times``) per repeated ``phrase``."""

    contexts: DataFrame
    phrases: DataFrame


def split_phrases(ngrams: np.ndarray, text_starts: np.ndarray) -> Phrases:
    """Split normalised texts into phrases after hash-selected spaces, given the n-gram ending at each byte."""
    data = ngrams.astype(np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    starts = np.union1d(
        text_starts,
        spaces[fibonacci_hash(ngrams[spaces], 32) % WORDS_PER_PHRASE == 0] + 1,
    )
    lookback_starts = np.pad(spaces + 1, (CONTEXT_WORDS + 1, 0))[
        spaces.searchsorted(starts)
    ]
    context_starts = np.maximum(
        lookback_starts, text_starts[text_starts.searchsorted(starts, "right") - 1]
    )
    content = data.tobytes()
    ends = np.append(starts[1:], len(data))
    return Phrases(
        starts,
        _hash_spans(content, context_starts, starts),
        _hash_spans(content, context_starts, ends),
    )


def fit_phrase_model(phrases_df: DataFrame) -> PhraseModel:
    """Fit the model on ``context`` and ``phrase`` rows. Contexts without repeats would have zero weight and are dropped."""
    counts_df = materialize_table(
        aggregate_by(phrases_df, ["context", "phrase"], times="count(*)")
    )
    contexts_df = aggregate_by(
        counts_df,
        ["context"],
        repeats="sum(times - 1)",
        variety="count(*)",
        singles="count_if(times = 1)",
        doubles="count_if(times = 2)",
    )
    contexts_df = materialize_table(contexts_df.filter("repeats > 0"))
    # Safe to broadcast: there are at most 64 * 64 gates.
    gated_df = with_columns(contexts_df, gate=_gate_key("repeats", "variety")).join(
        broadcast(_fit_gates(contexts_df)), "gate", "left"
    )
    prior_hits = f"{_PRIOR_USES} * repeats / (repeats + variety + 1)"
    weight_expr = (
        f"(coalesce(hits, 0) + {prior_hits}) / (coalesce(uses, 0) + {_PRIOR_USES})"
    )
    return PhraseModel(
        materialize_table(
            gated_df.selectExpr("context", "repeats", f"{weight_expr} AS weight")
        ),
        materialize_table(counts_df.filter("times > 1").select("phrase", "times")),
    )


def lookup_phrases(
    phrases_df: DataFrame, model: PhraseModel, salt_by: str
) -> DataFrame:
    """Return rows with a known ``context``, adding its ``weight`` and the phrase's ``share`` of its repeats."""
    hot_keys = find_hot_keys(
        phrases_df.filter(f"xxhash64({salt_by}) % {_PROBE_INTERVAL} = 0"),
        ["context", "phrase"],
    )
    matched_df = filter_without_pushdown(
        salted_left_join(
            phrases_df, model.contexts, "context", salt_by, hot_keys["context"]
        ),
        "weight IS NOT NULL",
    )
    counts_df = salted_left_join(
        matched_df.drop("context"), model.phrases, "phrase", salt_by, hot_keys["phrase"]
    )
    return with_columns(counts_df, share="coalesce(times - 1, 0) / repeats").drop(
        "phrase", "times", "repeats"
    )


def mixed_bits(fallback_bits: str) -> str:
    """Build the SQL for a phrase's cost in bits from its ``weight``, ``share`` and cost under the bit mixer."""
    mixture_bits = f"-log2(weight * share + (1 - weight) * pow(2, -({fallback_bits})))"
    return f"IF(share > 0, {mixture_bits}, {fallback_bits} - log2(1 - weight))"


def _fit_gates(contexts_df: DataFrame) -> DataFrame:
    """Count each gate's ``uses`` and ``hits`` under leave-one-out prediction of every phrase."""
    cases = [
        (_gate_key("repeats", "variety - 1"), "singles", "false"),
        (_gate_key("repeats - 1", "variety"), "2 * doubles", "false"),
        (
            _gate_key("repeats - 1", "variety"),
            "repeats + variety - singles - 2 * doubles",
            "true",
        ),
    ]
    trials_df = contexts_df.selectExpr(
        explode_rows(dict(zip(("gate", "uses", "is_hit"), case)) for case in cases)
    )
    return aggregate_by(
        trials_df, ["gate"], hits="sum(IF(is_hit, uses, 0))", uses="sum(uses)"
    )


def _gate_key(num_repeats: str, num_distinct: str) -> str:
    """Build the SQL for a gate key from the bit lengths of both counts. The key is null if there are no repeats."""
    return f"64 * length(bin(nullif({num_repeats}, 0))) + length(bin({num_distinct}))"


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = (
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
