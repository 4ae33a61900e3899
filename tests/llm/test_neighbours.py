"""Test vantage-point tree search against brute-force k-nearest neighbours."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlens.llm import neighbours, queries, vantage_tree
from claimlens.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm import corpus


def _make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.table([[row[0] for row in rows], [row[1] for row in rows]], schema=schema)
    )


def _brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        candidate_ids = (
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        )
        ranked = sorted(
            (-math.sumprod(vectors[query_id], vectors[n]), n) for n in candidate_ids
        )
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(ranked[:k], start=1)
        )


def test_relaxation_one_is_exact_with_varying_norms_and_heavily_duplicated_vector(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1800, 3)) * rng.lognormal(size=(1800, 1))
    points[::3] = [7.1, 5.3, -6.7]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = _make_vectors_df(spark, vectors.items())
    index = neighbours.build_index(vectors_df, shard_rows=700)
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), 20, relaxation=1, block_rows=40
    )
    assert_same_rows(
        result_df.collect(), _brute_force_knn(vectors, range(0, 1800, 20), 20)
    )


@pytest.mark.parametrize(
    ("longest", "shard_rows"),
    [(1.11, 4000), (2, 4000), (10, 500), (1000, 4000), (None, 500)],
)
def test_default_relaxation_reaches_90_percent_recall_across_norms(
    spark, longest, shard_rows
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if longest:
        points[7] *= longest
    else:
        points *= rng.lognormal(sigma=0.25, size=(2000, 1))
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (n, m) for n in range(0, 2000, 20) for m in np.argsort(-scores[n])[:20].tolist()
    }
    vectors_df = _make_vectors_df(spark, list(enumerate(points.tolist())))
    result_df = neighbours.search(
        neighbours.build_index(vectors_df, shard_rows),
        vectors_df.filter("vec_id % 20 = 0"),
        20,
    )
    assert len(
        expected & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) >= 0.9 * len(expected)


def test_higher_relaxation_reduces_comparisons_and_recall():
    points = np.random.default_rng(1).normal(size=(20_000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, radii = vantage_tree.build_tree(points)
    expected = {
        (n, m)
        for n, row in enumerate(np.argsort(-points[:200] @ points.T)[:, 1:11].tolist())
        for m in row
    }
    comparison_rates, recalls = [], []
    for relaxation in (1, neighbours.RELAXATION, 20):
        search = vantage_tree.TopKSearch(order, points[order], radii, 10, relaxation)
        query_ids, neighbour_ids, _ = search.run(np.arange(200), points[:200])
        comparison_rates.append(search.compared / 200 / len(points))
        recalls.append(
            len(expected & set(zip(query_ids.tolist(), neighbour_ids.tolist())))
            / len(expected)
        )
    assert 0.25 > comparison_rates[0] > comparison_rates[1] > comparison_rates[2]
    assert 1 == recalls[0] >= recalls[1] > 0.9 > recalls[2]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 0.0],
        1: [1.0, 1.0],
        2: [1.0, -1.0],
        3: [-1e-30, 0.0],
        4: [1.0, 2.0, 3.0],
        5: [0.0, 0.0, 1e30],
    }
    invalid = [None, [], [0.0, -0.0], [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        *enumerate(invalid, start=10),
        (None, [9.0, 9.0]),
        (1, [1.0, 1.0]),
        (2, [0.5, 0.5]),
    ]
    vectors_df = corpus.with_clashing_columns(
        _make_vectors_df(spark, rows), "shard", "score"
    )
    result_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df, 20)
    assert_same_rows(result_df.collect(), _brute_force_knn(valid, valid, 20))
    assert neighbours.recall(
        result_df.filter("query_id < 2"), result_df
    ) == pytest.approx(6 / 14)


def test_empty_input_returns_no_rows(spark):
    empty_df = _make_vectors_df(spark, [])
    single_row_df = _make_vectors_df(spark, [(0, [1.0])])
    assert (
        neighbours.search(neighbours.build_index(empty_df), single_row_df, 3).collect()
        == []
    )
    assert (
        neighbours.search(neighbours.build_index(single_row_df), empty_df, 3).collect()
        == []
    )


def test_nearest_neighbours_query_reaches_90_percent_recall(spark, medium_tables):
    table = pq.read_table(table_path(medium_tables, "embeddings")).to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    expected = {
        (q, n): score
        for q, _, n, score in _brute_force_knn(
            vectors, [n for n in vectors if n % 20 == 0], 20
        )
    }
    actual = {
        (q, n): score
        for q, _, n, score in queries.nearest_neighbours(spark, medium_tables).collect()
    }
    assert len(actual) == len(expected)
    assert sum(
        actual.get(pair) == pytest.approx(score, abs=1e-14)
        for pair, score in expected.items()
    ) >= 0.9 * len(expected)
