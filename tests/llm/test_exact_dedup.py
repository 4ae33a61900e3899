"""Tests for exact deduplication and Golomb coding."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimlens.llm import exact_dedup, golomb, queries
from claimlens.llm.definitions import EXACT_DUPLICATES
from claimlens.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm import corpus


@given(
    st.integers(1, 2**62).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(0, n - 1), min_size=1))
    )
)
def test_golomb_encoding_round_trips(case):
    span, values = case[0], np.array(sorted(case[1]))
    assert (
        golomb.decode(golomb.encode(values, span), len(values), span).tolist()
        == values.tolist()
    )


def test_encoded_bits_per_fingerprint_stay_close_to_spare_bits():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values, 10_000 << 10)) / len(values) < 11.7


def _group_by_text(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[corpus.ascii_lower_bytes(row[1])].append(row)
    return {
        text: sorted(group, key=lambda row: (row[0] is not None, row[0]))
        for text, group in groups.items()
    }


@pytest.mark.parametrize("spare_bits", [0, exact_dedup.SPARE_BITS])
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, spare_bits
):
    rows = corpus.make_edge_case_rows() + [(None, "no id", None, None)] * 2
    expected = [
        (
            row[0],
            group[-1][0],
            len(group),
            rank == len(group),
            hashlib.sha256(text).hexdigest(),
        )
        for text, group in _group_by_text(rows).items()
        for rank, row in enumerate(group, start=1)
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, rows), "kept", "keep_id"
    )
    assert_same_rows(
        exact_dedup.group_duplicates(docs_df, spare_bits).collect(), expected
    )


def test_drop_duplicates_preserves_all_columns_and_handles_empty_partitions(spark):
    rows = corpus.make_edge_case_rows()
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, rows)
    ).repartition(9, "source")
    deduped_df = exact_dedup.drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.collect(),
        [
            (*group[-1], *corpus.CLASHING_COLUMNS)
            for group in _group_by_text(rows).values()
        ],
    )


def test_flags_duplicate_candidates_with_few_false_positives(spark):
    docs_df = spark.range(6000, numPartitions=5).selectExpr(
        "binary(IF(id % 3 = 0, 'Hot', string(id))) AS text"
    )
    flagged_rows = exact_dedup._flag_duplicate_candidates(
        docs_df, exact_dedup.SPARE_BITS
    ).collect()
    candidate_counts = Counter(
        row.suspect for row in flagged_rows if row.suspect is not None
    )
    assert candidate_counts.pop(b"hot") == 2000
    assert len(candidate_counts) < 20


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus.make_docs_df(spark, [])
    assert (
        exact_dedup.group_duplicates(docs_df).collect()
        == exact_dedup.drop_duplicates(docs_df).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_tables, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES)
        actual_df = queries.exact_duplicates(spark, medium_tables)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())
