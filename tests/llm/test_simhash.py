"""Test SimHash fingerprints and their connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from claimlens.llm import queries, simhash
from claimlens.operators.components import find_component_roots
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm import corpus


def _reference_simhash(text):
    words = corpus.ascii_lower_bytes(text).split()
    shingles = (
        [b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _connected_components(values, max_distance=3):
    groups = {value: {value} for value in values}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def _reference_clusters(rows):
    fingerprints = [(row[0], _reference_simhash(row[1])) for row in rows]
    groups = _connected_components(bits for _, bits in fingerprints)
    return [
        (
            n,
            f"{bits:016x}",
            min(
                (
                    m
                    for m, other in fingerprints
                    if other in groups[bits] and m is not None
                ),
                default=None,
            ),
        )
        for n, bits in fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_distance(distance):
    mask = 0
    for _ in range(7):
        masks, unset_bits = simhash.build_covering_masks(mask, distance), [
            1 << bit for bit in range(64) if not mask >> bit & 1
        ]
        assert all(
            any(not refined & sum(bits) for refined in masks)
            for bits in combinations(unset_bits, distance)
        )
        assert all(
            refined & mask == mask and (refined != mask or len(unset_bits) <= distance)
            for refined in masks
        )
        mask = min(masks, key=lambda refined: (refined % 2**64).bit_count())


@pytest.mark.parametrize("bucket_rows", [8, simhash.BUCKET_ROWS])
def test_components_match_brute_force_for_dense_clusters_and_chains(spark, bucket_rows):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(44, 64), rng.randint(1, 7)))
        for _ in range(500)
    ]
    for step in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), 4 if step % 20 == 0 else 3))
        )
    values = [
        value - 2**63
        for value in (*cluster, *chain, *(rng.getrandbits(64) for _ in range(200)))
    ]
    edges_df = simhash.find_near_duplicate_edges(
        make_dataframe(spark, "node bigint", [(value,) for value in values]),
        bucket_rows=bucket_rows,
    )
    expected = {
        value: min(group)
        for value, group in _connected_components(values).items()
        if value != min(group)
    }
    assert dict(find_component_roots(edges_df).collect()) == expected


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    original = corpus.prose(3000, 11)
    rows = corpus.make_edge_case_rows() + [
        (100 + n, f"{original} end{n}", None, None) for n in range(4)
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, rows), "fingerprint"
    )
    expected = _reference_clusters(rows)
    assert_same_rows(simhash.group_near_copies(docs_df).collect(), expected)
    assert [row[2] for row in expected[-4:]] == [100] * 4

    deduped_df = simhash.drop_near_duplicates(docs_df.select("text", "doc_id", "node"))
    expected_deduped = [
        (row[1], row[0], "node")
        for row, (n, _, min_id) in zip(rows, expected)
        if n in (min_id, None)
    ]
    assert_same_rows(deduped_df.collect(), expected_deduped)


def test_keeps_one_document_per_group_with_duplicate_or_null_ids(spark, like_a_cluster):
    first, second, third, unrelated = (corpus.prose(50, seed) for seed in range(4))
    rows = [(1, first), (2, f"{first} "), (None, f" {first}"), (2, unrelated)]
    rows += [(None, second), (None, f"{second}\n"), (3, third), (3, f"{third}\t")]
    deduped_rows = simhash.drop_near_duplicates(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    ).collect()
    expected = [(1, first), (2, unrelated), (None, second), (3, third)]
    assert_same_rows([(row.doc_id, row.text.strip()) for row in deduped_rows], expected)


def test_query_matches_brute_force_without_cross_join(spark, small_tables, configure):
    configure({"spark.sql.crossJoin.enabled": "false"})
    rows = queries.documents(spark, small_tables).select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicates(spark, small_tables).collect(),
        _reference_clusters(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(corpus.make_docs_df(spark, [])).collect() == []
