"""A weakly supervised quality classifier that needs no labelled data.

1. The heuristics in :mod:`labellers` vote on every document.
2. Expectation-maximisation estimates each one's accuracy on good texts and on junk, from their agreement alone (Dawid
   and Skene, 1979). That gives each document a posterior probability of being good.
3. The posteriors are soft labels for a logistic regression on hashed words and word shapes, which generalises to texts
   where the heuristics abstain or are wrong.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlens.functions.sql import explode_rows
from claimlens.llm import labellers
from claimlens.llm.labellers import GOOD, JUNK, LABELLERS, TextBatch
from claimlens.llm.rows import uniform
from claimlens.llm.texts import blocks, fibonacci_hash, apply_text_udf, null_to_empty
from claimlens.storage import materialize_table

TRAINING_DOCS = 10_000
MIN_SCORE = 0.5
FEATURE_BITS = 14

# Prior pseudo-counts of correct and incorrect votes per labeller. They break the symmetry between the two classes.
_RIGHT, _WRONG = 4.0, 1.0
_TOLERANCE, _MAX_PASSES = 1e-7, 100_000
_L2_PENALTY = 1e-5

_TRAINING_SCHEMA = StructType().add("features", VectorUDT()).add("posterior", "double")


class LabelModel(NamedTuple):
    """The prior probability of a good text, and the per-class accuracy of each of ``LABELLERS`` when it votes."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_vote_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == JUNK) @ junk_vote_weights
        )


class Scorer(NamedTuple):
    """A linear model over hashed features, and the label model that produced its training labels."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model to distinct vote patterns and their counts by expectation-maximisation."""
    voted_good = votes == GOOD
    voted_junk = votes == JUNK
    posterior = np.clip(1 - voted_junk.sum(axis=1) / 2, 0, 1)

    def compute_accuracy(
        is_correct: np.ndarray, class_counts: np.ndarray
    ) -> np.ndarray:
        return (class_counts @ is_correct + _RIGHT) / (
            class_counts @ (voted_good | voted_junk) + _RIGHT + _WRONG
        )

    for _ in range(_MAX_PASSES):
        class_prior = (counts @ posterior + 1) / (counts.sum() + 2)
        model = LabelModel(
            class_prior,
            compute_accuracy(voted_good, counts * posterior),
            compute_accuracy(voted_junk, counts * (1 - posterior)),
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            return model
    raise RuntimeError(f"The label model did not settle in {_MAX_PASSES} passes")


def fit_label_model(docs: DataFrame) -> LabelModel:
    """Fit the label model on all documents. Only vote pattern counts (at most 3 ** 10) are collected to the driver."""

    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in labellers.apply_labellers(TextBatch(texts))],
            pa.binary(),
        )

    pattern_counts = sorted(
        docs.select(apply_text_udf(compute_votes, "binary", _text()).alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.frombuffer(
        b"".join(pattern for pattern, _ in pattern_counts), np.int8
    ).reshape(-1, len(LABELLERS))
    return estimate_accuracies(
        votes, np.array([count for _, count in pattern_counts], float)
    )


def fit(docs: DataFrame, sample_size: int = TRAINING_DOCS) -> Scorer:
    """Fit the label model on all rows, and the linear scorer on a hash-based sample of about ``sample_size`` rows.

    Rows are not deduplicated. If no training text has words, the scorer gives 0.5 to every text that does.
    """
    label_model = fit_label_model(docs)
    schema = to_arrow_schema(_TRAINING_SCHEMA)

    def build_examples(batches):
        for block in blocks(batches):
            text_batch = TextBatch(block["text"])
            columns = [
                _build_feature_vectors(text_batch, schema[0].type),
                label_model.posterior(labellers.apply_labellers(text_batch)),
            ]
            yield pa.record_batch(columns, schema=schema).filter(
                text_batch.words.counts() > 0
            )

    sample_df = docs.where(
        uniform("doc_id", "text") * docs.count() < sample_size
    ).select(_text().alias("text"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    training_df = materialize_table(
        sample_df.mapInArrow(build_examples, _TRAINING_SCHEMA)
    ).coalesce(parallelism)
    if training_df.isEmpty():
        return Scorer(np.zeros(2**FEATURE_BITS), 0.0, label_model)

    # Expand each soft label into a positive and a negative example, weighted by the posterior.
    soft_labels_expr = explode_rows(
        [
            {"label": "1D", "weight": "posterior"},
            {"label": "0D", "weight": "1 - posterior"},
        ]
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_L2_PENALTY, standardization=False, tol=1e-4
    )
    model = estimator.fit(training_df.selectExpr("features", soft_labels_expr))
    return Scorer(model.coefficients.toArray(), model.intercept, label_model)


def with_quality(
    docs: DataFrame, scorer: Scorer, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``score``, the probability that the whole text is good, and ``keep`` (``score >= min_score``).

    A text that is null or has no words scores 0. The row count is preserved. Long texts are not chunked, and scoring
    one takes tens of times its size in memory.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        text_batch = TextBatch(texts)
        margins = (
            text_batch.mean(scorer.weights[_hash_features(text_batch)].sum(axis=0))
            + scorer.bias
        )
        return pa.array(_sigmoid(margins) * (text_batch.words.counts() > 0))

    scored_df = docs.withColumn("score", apply_text_udf(score_texts, "double", _text()))
    return scored_df.withColumn("keep", col("score") >= min_score)


def _text() -> Column:
    return make_valid_utf8(null_to_empty())


def _hash_features(text_batch: TextBatch) -> np.ndarray:
    """Return three feature buckets per word: for the word, its shape, and its shape bigram with the previous word."""
    vocabulary = text_batch.words.distinct.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    shape_bigrams = (
        text_batch.preceding(text_batch.shapes) + 2
    ) << 16 | text_batch.shapes
    return fibonacci_hash(
        np.stack(
            [
                checksums[text_batch.words.index] + 2**32,
                text_batch.shapes,
                shape_bigrams,
            ]
        ),
        FEATURE_BITS,
    )


def _build_feature_vectors(
    text_batch: TextBatch, vector_type: pa.StructType
) -> pa.StructArray:
    """Build a sparse vector per text, in ``VectorUDT`` layout, of bucket counts divided by the word count."""
    packed_keys, counts = np.unique(
        text_batch.owners << FEATURE_BITS | _hash_features(text_batch),
        return_counts=True,
    )
    (text_indices, buckets), word_counts = (
        np.divmod(packed_keys, 2**FEATURE_BITS),
        text_batch.words.counts(),
    )
    offsets = np.searchsorted(text_indices, np.arange(len(word_counts) + 1)).astype(
        np.int32
    )
    type_codes = np.zeros(len(word_counts), np.int8)
    sizes = np.full(len(word_counts), 2**FEATURE_BITS, np.int32)
    indices = pa.ListArray.from_arrays(
        offsets, buckets.astype(np.int32), vector_type["indices"].type
    )
    values = pa.ListArray.from_arrays(
        offsets, counts / word_counts[text_indices], vector_type["values"].type
    )
    return pa.StructArray.from_arrays(
        [type_codes, sizes, indices, values], type=vector_type
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
