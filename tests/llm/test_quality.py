"""Test the label model and the quality scorer trained on its posteriors."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import labellers, quality, queries
from claimlens.sources.tables import table_path
from tests.llm import corpus


def _reference_features(text):
    """Count hashed features one word at a time and normalise by the word count."""
    words = text.encode().split()
    counts = np.zeros(2**14)
    prev_shape = -1
    for word, shape in zip(
        words, labellers.TextBatch(pa.array([text])).shapes.tolist(), strict=True
    ):
        for key in (zlib.crc32(word) + 2**32, shape, (prev_shape + 2) * 2**16 + shape):
            counts[key * 0x9E3779B97F4A7C15 % 2**64 >> 50] += 1
        prev_shape = shape
    return counts / len(words)


def test_scorer_matches_reference_logistic_regression_on_posteriors(spark):
    # Synthetic texts, with every third one deliberately corrupted.
    texts = [
        corpus.prose(80, n, "zo").replace(" ", " " if n % 3 else "### | ")
        for n in range(60)
    ]
    docs_df = corpus.make_docs_df(spark, list(enumerate(texts)))
    scorer = quality.fit(docs_df)
    scores = [
        row.score for row in sorted(quality.with_quality(docs_df, scorer).collect())
    ]
    features = np.array([_reference_features(text) for text in texts])
    assert scores == pytest.approx(
        1 / (1 + np.exp(-features @ scorer.weights - scorer.bias))
    )

    # Run Newton's method in the span of the feature vectors. The bias is the last weight and isn't penalised.
    left_vectors, singular_values, _ = np.linalg.svd(features, full_matrices=False)
    design = np.column_stack([left_vectors * singular_values, np.ones(len(texts))])
    posteriors = scorer.label_model.posterior(
        labellers.apply_labellers(labellers.TextBatch(pa.array(texts)))
    )
    ridge = np.diag([1e-5 * len(texts)] * len(texts) + [0])
    weights = np.zeros(len(texts) + 1)
    for _ in range(30):
        expected = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (expected * (1 - expected)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (expected - posteriors) + ridge @ weights
        )
    assert scores == pytest.approx(expected, abs=0.005) and min(
        scores
    ) < 0.1 < 0.9 < max(scores)


def test_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.99])
    accuracy_on_junk = np.array([0.7, 0.9, 0.85, 0.6, 0.4])
    is_good = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_correct == is_good, labellers.GOOD, labellers.JUNK) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = quality.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_junk] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_junk], abs=0.02
    )


def test_label_model_matches_row_wise_expectation_maximisation():
    rng = np.random.default_rng(1)
    is_good_vote = (rng.random((60, 4)) < 0.85) == (rng.random((60, 1)) < 0.7)
    votes = np.where(is_good_vote, labellers.GOOD, labellers.JUNK) * (
        rng.random((60, 4)) < 0.8
    )
    rows = votes.tolist()
    posteriors = [max(1 - row.count(labellers.JUNK) / 2, 0) for row in rows]

    def compute_joint_probs(class_probs, label):
        accuracies = []
        for labeller_votes in zip(*rows):
            weighted_votes = [
                (prob, vote) for prob, vote in zip(class_probs, labeller_votes) if vote
            ]
            accuracies.append(
                (sum(p for p, vote in weighted_votes if vote == label) + 4)
                / (sum(p for p, _ in weighted_votes) + 5)
            )
        prior = (sum(class_probs) + 1) / (len(rows) + 2)
        return [
            prior
            * math.prod(
                a if v == label else 1 - a for a, v in zip(accuracies, row) if v
            )
            for row in rows
        ]

    for _ in range(500):
        joint_probs = compute_joint_probs(
            posteriors, labellers.GOOD
        ), compute_joint_probs([1 - prob for prob in posteriors], labellers.JUNK)
        posteriors = [
            p_good / (p_good + p_junk) for p_good, p_junk in zip(*joint_probs)
        ]
    model = quality.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(votes) == pytest.approx(posteriors, abs=1e-5)


@pytest.mark.parametrize(
    ("spoil", "labeller"),
    # Templates that generate deliberately corrupted synthetic text.
    [
        ("{0}###", "symbols"),
        ("{1}!!", "shouting"),
        ("{0} {0}", "stutter"),
        ("{0} |", "variety"),
    ],
)
def test_corrupted_text_gets_multiple_junk_votes_and_clean_text_gets_none(
    spoil, labeller
):
    clean_text = corpus.prose(200, 1, "zo")
    corrupted_text = " ".join(
        spoil.format(word, word.upper()) for word in clean_text.split()
    )
    clean_votes, empty_votes, corrupted_votes = labellers.apply_labellers(
        labellers.TextBatch(pa.array([clean_text, "", corrupted_text]))
    )
    assert labellers.JUNK not in clean_votes and not empty_votes.any()
    flagged_by = {
        name
        for name, vote in zip(labellers.LABELLERS, corrupted_votes)
        if vote == labellers.JUNK
    }
    assert labeller in flagged_by and len(flagged_by) >= 3


def test_quality_scores_agree_with_held_out_labels(spark, medium_tables):
    scored_pdf = queries.quality_scores(spark, medium_tables).toPandas()
    labels_pdf = spark.read.parquet(table_path(medium_tables, "labels")).toPandas()
    keep_rates = (
        scored_pdf.merge(labels_pdf, on="doc_id").groupby("quality")["keep"].mean()
    )
    assert len(scored_pdf) == queries.documents(spark, medium_tables).count()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_scores_all_edge_case_rows_and_keeps_clean_corpus(spark):
    rows = corpus.make_edge_case_rows() + [
        (100 + n, corpus.prose(80, n, "zo"), None, None) for n in range(50)
    ]
    docs_df = corpus.with_clashing_columns(corpus.make_docs_df(spark, rows), "score")
    scored_rows = quality.with_quality(docs_df, quality.fit(docs_df)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {
        (row.score, row.keep) for row in scored_rows if not (row.text or "").strip()
    } == {(0, False)}
    assert all(row.keep for row in scored_rows if (row.doc_id or 0) >= 20)


def test_fit_on_empty_corpus_returns_neutral_scorer(spark):
    scorer = quality.fit(corpus.make_docs_df(spark, []))
    assert quality.with_quality(corpus.make_docs_df(spark, []), scorer).collect() == []
    scored_df = quality.with_quality(
        corpus.make_docs_df(spark, [(1, "word"), (2, None)]), scorer
    )
    assert dict(scored_df.select("doc_id", "score").collect()) == {1: 0.5, 2: 0}
