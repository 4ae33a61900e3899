"""Tests for hard-negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from claimlens.llm import hard_negatives, segment_bounds
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"
LENGTHS = hard_negatives.SEGMENT_LENGTHS


def reference_triplets(rows, anchor_stride):
    quantized = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    }
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        label, anchor_codes = quantized[anchor]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_codes, codes)),
                vec_id,
                candidate_label == label,
            )
            for vec_id, (candidate_label, codes) in quantized.items()
            if vec_id != anchor and len(codes) == len(anchor_codes)
        )
        for pos_score, positive in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (v, -score)
                for score, v, same_label in ranked
                if not same_label and 50 * pos_score <= -100 * score <= 95 * pos_score
            ]
            yield from (
                (anchor, positive, rank, v, pos_score, score)
                for rank, (v, score) in enumerate(negatives[:3], start=1)
            )


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(600, 21)) * rng.lognormal(sigma=0.5, size=(600, 1))
    embeddings[::3] = embeddings[0]
    rows = [
        (n - 100, vector, int(rng.integers(4)))
        for n, vector in enumerate(embeddings.tolist())
    ]
    rows += [
        (1000 + n, rng.integers(-2, 3, 3).astype(float).tolist(), n % 3)
        for n in range(60)
    ]
    rows += [(2000 + n, [4e6 - n * 1e5, 1 / 3], n % 2) for n in range(12)]
    rows += [(3000 + n, [], n % 2) for n in range(6)]
    invalid_vectors = [None, [None] * 21, [math.nan] * 21, [math.inf] * 21, [1e30] * 21]
    rows += [(4000 + 5 * n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    ones = [1.0] * 21
    return [
        *rows,
        rows[0],
        (5000, [0.0] * 21, 1),
        (5005, ones, None),
        (5010, ones, 9),
        (None, ones, 1),
    ]


def make_summarized_vectors(codes, labels):
    summaries = segment_bounds.summarize_segments(codes, LENGTHS)
    return segment_bounds.Vectors(
        np.arange(len(codes)), labels, codes, summaries, LENGTHS
    )


@pytest.mark.parametrize("task_values", [hard_negatives.VALUES_PER_TASK, 1500])
def test_triplets_match_brute_force_with_single_and_multiple_tasks(spark, task_values):
    rows = make_edge_case_vectors()
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "codes", "x", "total", "dimensions"
    )
    actual_df = hard_negatives.mine_triplets(
        hard_negatives.build_index(vectors_df),
        "vec_id % 5 = 0",
        task_values=task_values,
    )
    assert dict(actual_df.dtypes) == dict.fromkeys(actual_df.columns, "bigint") | {
        "rank": "int"
    }
    assert_same_rows(actual_df.collect(), reference_triplets(rows, 5))


@pytest.mark.parametrize("largest", [3, 200, 10**8])
def test_bounds_hold_at_every_level_and_tighten(largest):
    codes = np.random.default_rng(1).integers(-largest, largest, (80, 45))
    codes[:10] = codes[:10, :1]
    vectors = make_summarized_vectors(codes, np.zeros(80))
    scores = codes @ codes.T
    widths = []
    for centres, spreads in zip(vectors.centres, vectors.spreads):
        assert (np.abs(scores - centres @ centres.T) <= spreads @ spreads.T).all()
        widths.append((spreads @ spreads.T).mean())
    assert widths == sorted(widths, reverse=True)


def test_segment_summaries_prune_most_candidates_for_smooth_vectors():
    rng = np.random.default_rng(2)
    codes = np.cumsum(rng.integers(-20, 21, (8000, 64)), axis=1)
    labels = rng.integers(3, size=8000)
    full_range = np.full((40, 1), -(2**62)), np.full((40, 1), 2**62)
    search = segment_bounds.RangeSearch(
        make_summarized_vectors(codes[:40], labels[:40]),
        *full_range,
        k=3,
        same_label=False
    )
    *_, scores = search.run(make_summarized_vectors(codes, labels))
    masked_scores = np.where(
        labels[:40, np.newaxis] != labels, codes[:40] @ codes.T, -(2**62)
    )
    assert scores.tolist() == (-np.sort(-masked_scores)[:, :3]).ravel().tolist()
    assert search.scored < 0.05 * search.eligible


def test_returns_no_triplets_without_rows_or_anchors(spark):
    for rows in ([], [(1, [1.0], 0), (2, [1.0], 0)]):
        index = hard_negatives.build_index(spark.createDataFrame(rows, SCHEMA))
        assert hard_negatives.mine_triplets(index, "vec_id = 0").count() == 0
