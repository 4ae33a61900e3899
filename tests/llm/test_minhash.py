"""Test MinHash near-deduplication against a brute-force pairwise comparison. All texts are synthetic."""

import random
from dataclasses import replace
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import definitions, minhash, queries, shingles
from claimlens.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_docs_df,
    ascii_lower_bytes,
    with_clashing_columns,
)

SETTINGS = queries.NEAR_DUPLICATE_CONFIG


def reference_shingles(text, width=3):
    words = ascii_lower_bytes(text).split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_clusters(rows, settings=SETTINGS):
    shingle_sets = [reference_shingles(row[1], settings.shingle_words) for row in rows]
    groups = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        is_match = overlap and 100 * overlap >= settings.min_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )
        if is_match and groups[i] is not groups[j]:
            groups[i] |= groups[j]
            for member in groups[j]:
                groups[member] = groups[i]
    for row, shingle_set, group in zip(rows, shingle_sets, groups):
        min_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield row[0], len(shingle_set), min_id, min_id is not None and row[0] == min_id


def words(count, rng):
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def apply_random_edits(text, num_edits, rng):
    text = list(text)
    for idx in rng.sample(range(len(text)), num_edits):
        text[idx] = words(1, rng)[0]
    return text


def make_near_duplicate_groups():
    """Build near-threshold groups, a chain, texts sharing a long passage, and pairs on each side of the 85% cutoff."""
    rng, texts = random.Random(5), []
    for length, group_size in ((60, 40), (130, 60), (400, 10)):
        base = words(length, rng)
        texts += [
            apply_random_edits(base, rng.randint(1, length // 30), rng)
            for _ in range(group_size)
        ]
    chain_words = words(160, rng)
    texts += [chain_words[start : start + 100] for start in range(0, 60, 5)]
    passage = words(80, rng)
    texts += [passage + words(rng.randint(5, 30), rng) for _ in range(80)]
    for prefix_length in (87, 86):
        base = words(102, rng)
        texts += [base, base[:prefix_length]]
    rng.shuffle(texts)
    return [(100 + n, " ".join(text), None, None) for n, text in enumerate(texts)]


def test_similar_documents_matches_sql_definition(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{table_path(medium_tables, 'documents')}'"
        )
        expected = connection.sql(definitions.SIMILAR_DOCUMENTS).fetchall()
    assert_same_rows(
        queries.similar_documents(spark, medium_tables).collect(), expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        SETTINGS,
        replace(SETTINGS, tile_rows=8, first_partners=1),
        minhash.DEFAULT_CONFIG,
    ],
)
def test_components_match_brute_force_with_skewed_buckets(spark, settings):
    rows = make_near_duplicate_groups() + make_edge_case_rows()
    result_df = minhash.group_near_duplicates(
        with_clashing_columns(make_docs_df(spark, rows), "name", "size"), settings
    )
    assert_same_rows(result_df.collect(), reference_clusters(rows, settings))


def test_large_group_needs_one_comparison_per_member(spark, monkeypatch):
    pair_counts = []
    original_confirmed = minhash._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(minhash, "_confirmed", count_and_confirm)
    rng = random.Random(6)
    base, passage = words(200, rng), words(100, rng)
    texts = [apply_random_edits(base, 1, rng) for _ in range(1500)] + [
        passage + words(25, rng) for _ in range(1500)
    ]
    docs_df = make_docs_df(
        spark, [(n, " ".join(text), None, None) for n, text in enumerate(texts)]
    )
    deduped_df = minhash.drop_near_duplicates(with_clashing_columns(docs_df), SETTINGS)
    assert deduped_df.columns == with_clashing_columns(docs_df).columns
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == [
        0,
        *range(1500, 3000),
    ]
    assert sum(pair_counts) < len(texts)


def test_shingle_sets_contain_distinct_shingles():
    texts = ["", "a", "A b", "a b", "a b c", "a b c a b c a", " \t", "b a", "É é É é"]
    shingle_sets = shingles.build_shingle_sets(pa.array(texts), 3)
    hash_sets = [set(hashes.tolist()) for hashes in shingle_sets.each()]
    for (left, left_set), (right, right_set) in combinations(zip(texts, hash_sets), 2):
        assert (len(left_set), len(left_set & right_set)) == (
            len(reference_shingles(left)),
            len(reference_shingles(left) & reference_shingles(right)),
        )


def test_half_key_collision_rate_matches_independent_minhashes():
    rng, texts = random.Random(7), []
    for _ in range(2000):
        base = words(102, rng)
        texts += [" ".join(base), " ".join(base[:87])]
    keys = shingles.compute_half_keys(
        shingles.build_shingle_sets(pa.array(texts), 3), 30, 4
    )
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.85**4
    assert collisions.mean() == pytest.approx(30 * collision_prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        30 * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert (
        SETTINGS.miss_chance(0.85) < 1e-4
        and minhash.DEFAULT_CONFIG.miss_chance(0.8) < 1e-4
    )


def test_sketch_filter_has_no_false_negatives_across_sizes():
    values = np.random.default_rng(8).integers(2**63, size=1200, dtype=np.uint64)
    for size in range(1, 1200, 7):
        pair = values[:size], values[: -(-size * 85 // 100)]
        members = [
            dict(
                node=n,
                component=n,
                size=len(hashes),
                asks=True,
                answers=True,
                sketch=shingles.parity_sketch(hashes),
            )
            for n, hashes in enumerate(pair)
        ]
        assert shingles.find_candidate_pairs(pa.array(members), 85, 1)[1].tolist() == [
            1,
            0,
        ]


def test_empty_input_returns_no_rows(spark):
    assert minhash.group_near_duplicates(make_docs_df(spark, [])).count() == 0
