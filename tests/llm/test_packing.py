"""Test tokenization, packing plans and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimlens.llm import packing, packing_plan, queries, tokens
from claimlens.storage import get_checkpoint_dir
from tests.llm import corpus


def _read_tokenizer_file(name=packing.TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


def _assert_dense_and_lossless_packing(pieces, ids_by_doc):
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_lengths[piece.doc_id],
            zlib.crc32(token_ids),
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.97 * 4096 * len(sequence_lengths)


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_str(_read_tokenizer_file())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        packing.END_ID,
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(packing.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_across_cache_evictions(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    encoder = tokens.Encoder(_read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(_read_tokenizer_file(name))
    assert encoder.drops_white_space == by_word
    edge_cases = st.sampled_from(
        [*" \t\n\x0b\x0c\r\x1c\x85\xa0́Σİ.1", "'s", "<|endoftext|>", "word"]
    )

    @settings(deadline=None)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=3)).map("".join), min_size=1)
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            _ids(raw) for raw in encoder.encode(pa.array(texts)).to_pylist()
        ] == expected

    assert_matches_tokenizer()


def test_cache_stays_bounded_and_retains_frequent_words_on_high_cardinality_input(
    monkeypatch,
):
    encoder = tokens.Encoder(_read_tokenizer_file())
    rng = np.random.default_rng(0)
    encode_counts = Counter()
    original_encode = encoder._whole
    baseline_bytes = pa.total_allocated_bytes()

    def count_and_encode(words):
        encode_counts.update(word for word in words.to_pylist() if word == "frequent")
        return original_encode(words)

    monkeypatch.setattr(encoder, "_whole", count_and_encode)
    for batch_idx in range(40):
        # Synthetic digests, all unique. Together with their token IDs they use about 1 MB per batch.
        digests = [rng.bytes(64).hex() for _ in range(2000)]
        encoder.encode(
            pa.array([" ".join(digests), "frequent" if batch_idx > 9 else ""])
        )
        assert pa.total_allocated_bytes() - baseline_bytes < 20 << 20
    assert encode_counts == {"frequent": 1}


def test_encoder_matches_tokenizer_on_punctuation_after_any_letter(tokenize):
    text = " ".join(
        f"a{letter}. {letter},"
        for letter in map(chr, range(0x10000))
        if letter.isalpha()
    )
    (encoded,) = (
        tokens.Encoder(_read_tokenizer_file()).encode(pa.array([text])).to_pylist()
    )
    assert _ids(encoded) == tokenize(text)[:-1]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 40) | st.integers(1, 10**11)),
    st.sampled_from([7, 16, 50]),
)
def test_plan_covers_histogram_exactly(histogram, grid_steps):
    planned_counts = Counter()
    for pieces, repeats in packing_plan.plan(histogram, 50, grid_steps=grid_steps):
        assert (
            repeats > 0
            and sum(length * count for length, count in pieces.items()) <= 50
        )
        planned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert planned_counts == histogram


def test_least_squares_finds_optimal_packing_where_greedy_fails():
    # Greedy longest-first packing pairs the length-4 pieces and ends up needing 1167 sequences.
    assert packing_plan.plan({4: 1000, 3: 2000}, 10) == [
        packing_plan.Pattern({4: 1, 3: 2}, 1000)
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 40) | st.integers(1, 10**11)),
    st.sampled_from([0, 0.1]),
)
def test_splits_bound_padding_for_any_histogram(histogram, max_padding):
    splits, patterns = packing_plan.plan_with_splits(
        histogram, 50, max_padding=max_padding
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    assert all(
        sum(parts) == length and min(parts) > 0 for length, parts in splits.items()
    )
    assert (
        sum(pattern.tokens() * pattern.repeats for pattern in patterns) == total_tokens
    )
    assert (sum(pattern.repeats for pattern in patterns) - 1) * 50 * (
        1 - max_padding
    ) <= total_tokens


def test_splits_only_lengths_that_pack_poorly():
    assert packing_plan.plan_with_splits({2100: 1000, 1990: 1000}, 4096)[0] == {}
    assert packing_plan.plan_with_splits({2100: 1000, 4096: 10}, 4096)[0] == {
        2100: [2048, 52]
    }


def test_solve_repeats_returns_optimal_solution():
    rng = np.random.default_rng(0)
    combinations = rng.integers(0, 12, (9, 3))
    target_counts = rng.integers(0, 1000, 12).astype(float)
    repeats = np.zeros(9)
    for row, repeat_count in packing_plan.solve_repeats(
        combinations, target_counts
    ).items():
        repeats[row] = repeat_count
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=12) for sizes in combinations]
    )
    neg_gradient = packing_matrix @ (
        np.arange(12) * (target_counts - repeats @ packing_matrix)
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


def test_edge_case_documents_round_trip_through_sequences(spark, tokenize):
    rows, window = corpus.make_edge_case_rows(), 64
    pieces_df = packing.tokenize_and_split(
        corpus.with_clashing_columns(corpus.make_docs_df(spark, rows), "ids"),
        window=window,
    )
    packed_df = packing.pack(corpus.with_clashing_columns(pieces_df, "offset"), window)
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, window, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        _ids(row.ids)[sum(row.lengths) :] == [7] * (window - sum(row.lengths))
        for row in sequences.values()
    )

    actual = [
        (p.doc_id, p.start, *_ids(sequences[p.sequence_id].ids)[p.offset :][: p.length])
        for p in packed_df.collect()
    ]
    tokenized = [(row[0], tokenize(row[1])) for row in rows]
    expected = [
        (n, start, *ids[start : start + window])
        for n, ids in tokenized
        for start in range(0, len(ids), window)
    ]
    assert Counter(actual) == Counter(expected)


def test_query_packs_every_token_once_with_low_padding(spark, small_tables, tokenize):
    ids_by_doc = {
        row.doc_id: tokenize(row.text)
        for row in queries.documents(spark, small_tables).collect()
    }
    _assert_dense_and_lossless_packing(
        queries.packed_pieces(spark, small_tables).collect(), ids_by_doc
    )


def test_duplicates_just_over_half_window_pack_with_low_padding(spark, tokenize):
    rows = [
        (n, "one two three " * 700 if n % 10 else None, None, None) for n in range(200)
    ]
    pieces = queries.packing_manifest(corpus.make_docs_df(spark, rows)).collect()
    _assert_dense_and_lossless_packing(
        pieces, {n: tokenize(text) for n, text, *_ in rows}
    )


def test_extra_splits_preserve_duplicate_rows_and_clashing_columns(spark, tokenize):
    text = "one two three " * 12
    pieces_df = packing.tokenize_and_split(
        corpus.make_docs_df(spark, [(None, text, None, None)] * 40), window=64
    )
    packed_rows = packing.pack_with_padding_limit(
        corpus.with_clashing_columns(pieces_df, "whole", "part"), 64
    ).collect()
    assert len(packed_rows) > 40 and {
        (piece.whole, piece.part) for piece in packed_rows
    } == {("whole", "part")}
    actual = Counter(
        indexed_token
        for piece in packed_rows
        for indexed_token in enumerate(_ids(piece.ids), piece.start)
    )
    assert actual == dict.fromkeys(enumerate(tokenize(text)), 40)


def test_pack_assigns_offsets_without_shuffling_or_rewriting_token_ids(
    spark, like_a_cluster
):
    def get_checkpoint_bytes():
        return sum(
            file.stat().st_size
            for file in Path(urlparse(get_checkpoint_dir(spark)).path).rglob(
                "*.parquet"
            )
        )

    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 4097, 600).tolist()
    ids = [rng.bytes(length * tokens.ID_BYTES) for length in lengths]
    table = pa.table(
        {"doc_id": range(600), "start": [0] * 600, "length": lengths, "ids": ids}
    )
    pieces_df = (
        spark.createDataFrame(table)
        .repartition(6)
        .selectExpr("*", "spark_partition_id() AS home", "0 AS line")
    )
    baseline_bytes = get_checkpoint_bytes()
    packed_rows = (
        packing.pack(pieces_df)
        .selectExpr("*", "spark_partition_id() AS partition")
        .collect()
    )

    assert get_checkpoint_bytes() - baseline_bytes < 1.5 * sum(map(len, ids))
    assert len({(piece.home, piece.partition) for piece in packed_rows}) == 6
    assert sorted((piece.doc_id, piece.ids, piece.line) for piece in packed_rows) == [
        (*pair, 0) for pair in enumerate(ids)
    ]
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 4096 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length


def test_packing_is_independent_of_checkpoint_file_splits(spark, configure):
    pieces_df = spark.range(3000, numPartitions=2).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id * 7 % 64 AS length"
    )
    expected = sorted(packing.pack(pieces_df.coalesce(1), 64).collect())
    # Splits are smaller than row groups, so a file has several partitions and some of them are empty.
    configure({"parquet.block.size": "8192", "spark.sql.files.maxPartitionBytes": "4k"})
    packed_df = packing.pack(pieces_df, 64)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert sorted(packed_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_manifest(corpus.make_docs_df(spark, [])).collect() == []
