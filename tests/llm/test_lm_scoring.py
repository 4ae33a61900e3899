"""Tests for the unigram baseline against brute force, and for context mixing against probability invariants."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import batched, product

import numpy as np
import pytest

from claimlens.llm import bit_mixer, context_mixing, queries, unigram
from tests.comparing import assert_same_rows
from tests.llm import corpus

_BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")

# Synthetic random letters, in which nearly every n-gram is unique.
_DIVERSE_TEXTS = [
    "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=150_000)),
    corpus.prose(3000, 1),
]

# One unique text, one that appears twice, many with a shared suffix, and many empty texts.
_REPETITIVE_TEXTS = [
    *(corpus.prose(400, seed) for seed in (1, 2, 2)),
    *(f"{corpus.prose(300, seed)} {corpus.prose(60, 3)}" for seed in range(10, 40)),
    *[""] * 20,
]


def _reference_baseline_scores(rows, train_rows):
    def tokenize(row):
        return [*corpus.ascii_lower_bytes(row[1]).split(), None]

    counts = Counter(token for row in train_rows for token in tokenize(row))
    total = counts.total()
    for row in rows:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokenize(row)
        )
        yield row[0], len(tokenize(row)), sum(
            token in counts for token in tokenize(row)
        ), total, score


def _extract_ngrams(text):
    data = b"\t" * 5 + b" ".join(corpus.ascii_lower_bytes(text).split()) + b"\n"
    return [int.from_bytes(data[start : start + 6]) for start in range(len(data) - 5)]


def _extract_phrases(text):
    """Yield the context, bytes and byte-offset slice of each phrase."""
    ngrams, start = _extract_ngrams(text), 0
    data = bytes(ngram % 256 for ngram in ngrams)
    for end, ngram in enumerate(ngrams, 1):
        if (
            end == len(data)
            or ngram % 256 == 32
            and (ngram * 0x9E3779B97F4A7C15 % 2**64 >> 32) % 12 == 0
        ):
            yield tuple((b"\t" + data[:start]).rsplit(b" ", 3)[-3:]), data[
                start:end
            ], slice(start, end)
            start = end


def _build_reference_phrase_mixer(train_texts):
    """Return a function that computes a text's cost in bits by mixing byte costs with phrase counts, phrase by phrase."""
    phrase_counts = defaultdict(Counter)
    gate_hits = Counter()
    gate_counts = Counter()
    occurrences = [
        (context, phrase)
        for text in train_texts
        for context, phrase, _ in _extract_phrases(text)
    ]
    for context, phrase in occurrences:
        phrase_counts[context][phrase] += 1

    def select_gate(counts):
        return (counts.total() - len(counts)).bit_length(), len(counts).bit_length()

    for context, phrase in occurrences:
        leave_one_out = phrase_counts[context] - Counter([phrase])
        gate_counts[select_gate(leave_one_out)] += 1
        gate_hits[select_gate(leave_one_out)] += leave_one_out[phrase] > 1

    def compute_bits(text, byte_costs):
        total = 0
        for context, phrase, span in _extract_phrases(text):
            counts = phrase_counts[context]
            byte_model_bits = math.fsum(byte_costs[span])
            repeats = counts.total() - len(counts)
            weight = repeats and (
                gate_hits[select_gate(counts)] + 16 * repeats / (counts.total() + 1)
            ) / (gate_counts[select_gate(counts)] + 16)
            if counts[phrase] > 1:
                total -= math.log2(
                    weight * (counts[phrase] - 1) / repeats
                    + (1 - weight) * 2**-byte_model_bits
                )
            else:
                total += byte_model_bits - math.log2(1 - weight)
        return total

    return compute_bits


def _score_texts(spark, model, texts, partitions=3):
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, list(enumerate(texts)), partitions), "score"
    )
    return (
        context_mixing.with_scores(docs_df, model)
        .orderBy("doc_id")
        .select("score", "bits_per_byte")
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.fit(
        corpus.with_clashing_columns(
            corpus.make_docs_df(spark, corpus.make_edge_case_rows())
        )
    )


@pytest.fixture(scope="module")
def wide_model(spark):
    return context_mixing.fit(
        corpus.make_docs_df(spark, list(enumerate(_DIVERSE_TEXTS)))
    )


@pytest.fixture(scope="module")
def repetitive_model(spark):
    return context_mixing.fit(
        corpus.make_docs_df(spark, list(enumerate(_REPETITIVE_TEXTS)))
    )


@pytest.mark.parametrize("frequent_words", [0, 30, unigram.FREQUENT_WORDS])
def test_baseline_matches_brute_force_for_any_broadcast_size(spark, frequent_words):
    rows = corpus.make_edge_case_rows() + [
        (50 + n, "x" * 99 + " unseen" * n, None, None) for n in range(2)
    ]
    vocabulary = unigram.count_tokens(corpus.make_docs_df(spark, rows[:-1:2]))
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, rows), "n_known", "words"
    )
    scored_df = unigram.score(docs_df, vocabulary, frequent_words).select(
        *_BASELINE_COLUMNS
    )
    assert_same_rows(scored_df.collect(), _reference_baseline_scores(rows, rows[:-1:2]))


@pytest.mark.parametrize("context", [b"ka ki", b"\t\t\t\t\t", b"\xff?Q\x00z"])
def test_next_byte_probabilities_sum_to_one(model, context):
    table = bit_mixer.count_contexts(
        *np.array(model.grams.collect()).T, range(bit_mixer.GRAM_BYTES)
    )
    costs = bit_mixer.Mixer(table, model.experience).costs(
        int.from_bytes(context) * 256 + np.arange(256)
    )
    assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_training_lowers_cost_and_out_of_domain_text_costs_more(spark, model):
    in_domain = corpus.prose(500, 77)
    texts = [
        in_domain,
        "".join(random.Random(0).sample(in_domain, len(in_domain))),
        corpus.prose(500, 77, "zo"),
    ]
    in_domain_cost, shuffled_cost, other_lang_cost = (
        row.bits_per_byte for row in _score_texts(spark, model, texts)
    )
    assert (
        in_domain_cost
        < _score_texts(spark, model._replace(experience=None), [in_domain])[
            0
        ].bits_per_byte
    )
    assert 2 * in_domain_cost < min(shuffled_cost, other_lang_cost)


def test_score_depends_only_on_full_normalized_text(spark, model):
    passage = corpus.prose(100, 5) + " "
    texts = [
        None,
        "",
        " \n",
        "Ka  KI\tku",
        " ka ki ku\n",
        passage * 10_000,
        passage * 10_000 + "zzz",
        "ka ki ku",
    ]
    scores = _score_texts(spark, model, texts, partitions=1)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4] == scores[7]
    assert scores[3].score == pytest.approx(
        -math.log10(2) * 9 * scores[3].bits_per_byte
    )
    assert scores[6].score < scores[5].score < scores[3].score < 0


def test_unseen_contexts_do_not_collide_with_known_contexts(spark, wide_model):
    # The training text has no digits, so each of these bytes is predicted from the empty context only.
    rng = random.Random(1)
    texts = ["0" + "".join(rng.sample("0123456789" * 30, 300)) for _ in range(20)]
    scores = [row.score for row in _score_texts(spark, wide_model, texts)]
    assert scores == pytest.approx([scores[0]] * len(texts), rel=1e-9)


@pytest.mark.parametrize("frequent_grams", [0, 5000, 1 << 20])
def test_sharded_scores_match_single_table_for_any_broadcast_size(
    spark, wide_model, frequent_grams
):
    ngram_counts = Counter(
        ngram for text in _DIVERSE_TEXTS for ngram in _extract_ngrams(text)
    )
    table = bit_mixer.count_contexts(
        *np.array(list(ngram_counts.items())).T, range(bit_mixer.GRAM_BYTES)
    )
    mixer = bit_mixer.Mixer(table, wide_model.experience)
    texts = [
        "",
        _DIVERSE_TEXTS[0][:999],
        corpus.prose(300, 2),
        corpus.prose(50, 3, "ру"),
        *["a" * 70_000] * 4,
    ]
    scored_df = context_mixing.with_scores(
        corpus.make_docs_df(spark, list(enumerate(texts))), wide_model, frequent_grams
    )
    expected = [mixer.costs(np.array(_extract_ngrams(text))).mean() for text in texts]
    assert wide_model.shards > 1
    assert [row.bits_per_byte for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-6
    )


def test_score_matches_bit_by_bit_reference(spark, model):
    path_counts = Counter()
    for ngram, count in model.grams.collect():
        for order, bit_pos in product(range(6), range(8)):
            path_counts[f"{ngram:048b}"[40 - 8 * order : 41 + bit_pos]] += count
    weight_sums, gate_counts, knot_ones, knot_counts = (
        param.tolist() for param in model.experience
    )

    def sigmoid(log_odds):
        return 1 / (1 + math.exp(-log_odds))

    def predict_prob_one(prefix):
        counts = [
            [path_counts[prefix[40 - 8 * order :] + bit] for bit in "01"]
            for order in range(6)
        ]
        gate = int(0 in counts[-1])
        for threshold in (1, 6, 48):
            gate = 7 * gate + sum(sum(pair) >= threshold for pair in counts)
        gate_count = gate_counts[gate]
        weights = [
            total / gate_count if gate_count else 1 / 6
            for total in weight_sums[gate :: len(gate_counts)]
        ]
        logit = math.sumprod(
            weights, [math.log((ones + 0.3) / (zeros + 0.3)) for zeros, ones in counts]
        )
        logit = min(max(logit, -12), 12)
        calibrated_prob = 0
        for knot_logit in (math.floor(logit), math.floor(logit) + 1):
            knot = 26 * int("1" + prefix[40:], 2) + knot_logit + 12
            calibrated_prob += (
                (1 - abs(logit - knot_logit))
                * (knot_ones[knot] + 16 * sigmoid(knot_logit))
                / (knot_counts[knot] + 16)
            )
        return (sigmoid(logit) + calibrated_prob) / 2

    text = f"{corpus.prose(30, 3)} {corpus.prose(5, 3, 'zo')} {corpus.prose(30, 77)}"
    paths = [
        f"{ngram:048b}"[: 41 + bit_pos]
        for ngram in _extract_ngrams(text)
        for bit_pos in range(8)
    ]
    bit_costs = (
        -math.log2(abs((path[-1] == "0") - predict_prob_one(path[:-1])))
        for path in paths
    )
    phrase_mixer = _build_reference_phrase_mixer(
        row[1] for row in corpus.make_edge_case_rows()
    )
    expected = -math.log10(2) * phrase_mixer(
        text, [sum(byte) for byte in batched(bit_costs, 8)]
    )
    assert _score_texts(spark, model, [text])[0].score == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("frequent_grams", [0, 1 << 20])
def test_repeated_passages_cost_less_and_match_reference_phrase_mixer(
    spark, repetitive_model, frequent_grams
):
    seen_once = _REPETITIVE_TEXTS[0]
    seen_twice = _REPETITIVE_TEXTS[1]
    unseen = corpus.prose(400, 99)
    texts = [
        seen_once,
        seen_twice,
        unseen,
        f"{corpus.prose(20, 98, 'zo')} {seen_twice[500:]}",
        None,
        *_REPETITIVE_TEXTS[3::7],
    ]
    scored_df = context_mixing.with_scores(
        corpus.make_docs_df(spark, list(enumerate(texts))),
        repetitive_model,
        frequent_grams,
    )
    costs = [row.bits_per_byte for row in sorted(scored_df.collect())]
    # A text that appears only once in the corpus does not benefit from matching its own phrases.
    assert 5 * costs[1] < costs[0] == pytest.approx(costs[2], rel=0.1)

    table = bit_mixer.count_contexts(
        *np.array(repetitive_model.grams.collect()).T, range(bit_mixer.GRAM_BYTES)
    )
    mixer = bit_mixer.Mixer(table, repetitive_model.experience)
    phrase_mixer = _build_reference_phrase_mixer(_REPETITIVE_TEXTS)
    expected = [
        phrase_mixer(text, mixer.costs(np.array(_extract_ngrams(text))))
        / len(_extract_ngrams(text))
        for text in texts
    ]
    assert costs == pytest.approx(expected, rel=1e-6)


def test_bit_counts_match_brute_force():
    def get_bit_paths(ngram, order):
        path = f"{ngram:048b}"[-8 * (order + 1) :]
        return [path[: 8 * order + bit_pos + 1] for bit_pos in range(8)]

    train_ngrams = _extract_ngrams(corpus.prose(200, 1, "zo"))
    query_ngrams = [0, 256**6 - 1, *_extract_ngrams(corpus.prose(20, 2, "zo"))]
    table = bit_mixer.count_contexts(
        np.array(train_ngrams), np.ones(len(train_ngrams)), range(bit_mixer.GRAM_BYTES)
    )
    for order, (counts, index) in enumerate(
        bit_mixer.Mixer(table)._bit_counts(np.array(query_ngrams))
    ):
        path_counts = Counter(
            path for ngram in train_ngrams for path in get_bit_paths(ngram, order)
        )
        expected = [
            [
                [path_counts[path[:-1] + bit] for path in get_bit_paths(ngram, order)]
                for bit in "01"
            ]
            for ngram in query_ngrams
        ]
        assert counts[index].tolist() == expected


def test_fit_is_independent_of_partitioning(spark, model):
    refit_model = context_mixing.fit(
        corpus.make_docs_df(spark, corpus.make_edge_case_rows()[::-1], partitions=5)
    )
    assert np.array_equal(refit_model.counts.value, model.counts.value)
    assert sorted(refit_model.grams.collect()) == sorted(model.grams.collect())
    assert all(map(np.array_equal, refit_model.experience, model.experience))


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_df = corpus.make_docs_df(spark, [])
    assert _score_texts(spark, context_mixing.fit(empty_df), ["any text"])[
        0
    ].bits_per_byte == pytest.approx(8)
    vocabulary = unigram.count_tokens(empty_df)
    assert unigram.score(empty_df, vocabulary).collect() == []
    scored_df = unigram.score(corpus.make_docs_df(spark, [(1, "any text")]), vocabulary)
    assert_same_rows(
        scored_df.select(*_BASELINE_COLUMNS).collect(), [(1, 3, 0, 0, 0.0)]
    )


def test_query_holds_out_one_seventh_and_compresses_it_better_than_deflate(
    spark, small_tables
):
    rows = queries.documents(spark, small_tables).select("doc_id", "text").collect()
    held_out = {
        row.doc_id: row.text
        for row in rows
        if zlib.crc32(str(row.doc_id).encode()) % 7 == 2
    }
    scored_rows = queries.language_model_scores(spark, small_tables).collect()
    expected = _reference_baseline_scores(
        rows, [row for row in rows if row.doc_id not in held_out]
    )
    assert_same_rows(
        [[row[name] for name in _BASELINE_COLUMNS] for row in scored_rows], expected
    )
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out.keys()
    held_out_bits = sum(row.score for row in scored_rows if row.held_out) / -math.log10(
        2
    )
    assert held_out_bits < 8 * len(
        zlib.compress(
            b"\n".join(
                b" ".join(corpus.ascii_lower_bytes(t).split())
                for t in held_out.values()
            ),
            9,
        )
    )
