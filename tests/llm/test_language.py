"""Tests for the GRU network and GRU-based language identification."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import gru, language, queries
from tests.llm import corpus

LANGUAGES = ("ka", "zo", "ру")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, corpus.prose(60, n, LANGUAGES[n % 3]), LANGUAGES[n % 3], None)
        for n in range(100, 160)
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, rows + corpus.make_edge_case_rows()),
        "windows",
        "rate",
    )
    return language.fit(docs_df, windows_per_language=100, steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.init_network(3, 2, rng, np.float64)
    labels = np.array([0, 1, 1])
    network.inputs[:, :, :4] *= 2
    windows = rng.integers(0, 4, (3, 6), np.uint8)
    windows[2, 4:] = gru.PAD

    def compute_loss():
        return -np.log(
            gru.predict_positions(network, windows)[labels, :, range(3)][
                windows != gru.PAD
            ]
        ).mean()

    for param, gradient in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        loss_before = compute_loss()
        perturbation = rng.normal(size=param.shape) * 1e-7
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_position_predictions_match_byte_by_byte_reference():
    network = gru.init_network(3, 2, np.random.default_rng(1), np.float64)
    window = b"kaki zo"
    inputs, recurrent, outputs, bias = (param.tolist() for param in network)

    def iter_hidden_states(direction, text):
        state = [0.0] * 3
        for byte in text:
            input_proj = [gate[byte] for gate in inputs[direction]]
            hidden_proj = [
                [math.sumprod(state, column) for column in zip(*gate)]
                for gate in recurrent[direction]
            ]
            update, reset = (
                [
                    min(max(x + h, 0), 1)
                    for x, h in zip(input_proj[gate], hidden_proj[gate])
                ]
                for gate in (0, 1)
            )
            pre_activation = [
                x + r * h for x, r, h in zip(input_proj[2], reset, hidden_proj[2])
            ]
            state = [
                (1 - z) * prev + z * x / (1 + abs(x))
                for z, prev, x in zip(update, state, pre_activation)
            ]
            yield state

    expected = []
    for forward, backward in zip(
        iter_hidden_states(0, window),
        reversed(list(iter_hidden_states(1, window[::-1]))),
    ):
        exp_logits = [
            math.exp(
                math.sumprod(outputs[0][n] + outputs[1][n], forward + backward)
                + bias[n][0]
            )
            for n in (0, 1)
        ]
        expected.append(exp_logits[0] / sum(exp_logits))
    assert gru.predict_positions(network, np.array([list(window)], np.uint8))[
        0, :, 0
    ] == pytest.approx(expected)


def test_unseen_script_or_language_is_not_recognized(model):
    known_texts = [corpus.prose(40, 1, lang) for lang in LANGUAGES]
    # Synthetic sentences in Greek and Latin scripts.
    unseen_texts = [
        "Αλφα βήτα γάμμα δέλτα έψιλον ζήτα.",
        "Yxpra dwefq jubby glypse wrdth offhq.",
    ]
    recognized = model.recognizes(
        pa.array(
            [*known_texts, known_texts[0] + known_texts[1], *unseen_texts, "12 34"]
        )
    )
    assert recognized.to_pylist() == [True] * 4 + [False] * 3


def test_training_sample_stays_bounded_with_hundreds_of_labels(spark, monkeypatch):
    sample_sizes, original_train = [], gru.train
    monkeypatch.setattr(
        gru,
        "train",
        lambda windows, *args: sample_sizes.append(len(windows))
        or original_train(windows, *args),
    )
    docs_df = corpus.make_docs_df(
        spark, [(n, corpus.prose(60, n), f"l{n}", None) for n in range(600)]
    )
    fitted_model = language.fit(docs_df, steps=2, training_windows=1300)
    assert (len(fitted_model.languages), sample_sizes) == (600, [1200])
    assert (
        fitted_model.predict(pa.array([corpus.prose(900, 1)]))[0]["lang_pred"].as_py()
        in fitted_model.languages
    )


def test_padding_does_not_affect_predictions():
    network = gru.init_network(4, 3, np.random.default_rng(0))
    unpadded = np.array([[1, 2, 3]], np.uint8)
    padded = np.array([[1, 2, 3, gru.PAD, gru.PAD]], np.uint8)
    assert gru.predict_positions(network, padded).sum(axis=1) == pytest.approx(
        gru.predict_positions(network, unpadded).sum(1)
    )


def test_prediction_uses_full_text(model):
    head = corpus.prose(2000, 1, "ka")
    tail = corpus.prose(3000, 2, "zo")
    tail_fraction = len(tail.encode()) / len((head + tail).encode())
    assert model.predict(pa.array([head + tail]))[0].as_py() == {
        "lang_pred": "zo",
        "score": pytest.approx(tail_fraction, 0.05),
    }


def test_labels_edge_case_rows_and_rejects_text_without_letters(spark, model):
    rows = corpus.make_edge_case_rows() + [
        (200 + n, corpus.prose(9, n, lang), "ka", None)
        for n, lang in enumerate(LANGUAGES)
    ]
    docs_df = corpus.with_clashing_columns(corpus.make_docs_df(spark, rows), "score")
    predictions = language.with_language(docs_df, model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {0, 1, 2, 8}
    assert {
        row.doc_id - 200: row.lang_pred
        for row in predictions
        if (row.doc_id or 0) >= 200
    } == dict(enumerate(LANGUAGES))

    identified_rows = language.filter_identified(docs_df, model).collect()
    # Rows 9 and 10 have normal scores, but consist of unusual characters not seen in training.
    confident_ids = {
        row.doc_id for row in predictions if row.score >= language.MIN_SCORE
    }
    assert {row.doc_id for row in identified_rows} == confident_ids - {9, 10}
    assert set(map(tuple, identified_rows)) <= {
        (*row, *corpus.CLASHING_COLUMNS, "score") for row in rows
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label", None, None), (2, None, "ka", None)]]
)
def test_learns_no_languages_without_labelled_text(spark, rows):
    docs_df = corpus.make_docs_df(spark, rows)
    assert [
        row.lang_pred
        for row in language.with_language(docs_df, language.fit(docs_df)).collect()
    ] == ["und"] * len(rows)
    assert [
        tuple(row)
        for row in language.filter_identified(docs_df, language.fit(docs_df)).collect()
    ] == rows[:1]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs_pdf = queries.documents(spark, medium_tables).toPandas().set_index("doc_id")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs_pdf.index]
    )
    docs_pdf.assign(
        lang=docs_pdf.lang.mask(held_out, "hidden")
    ).reset_index().to_parquet(tmp_path / "documents.parquet")
    predictions_pdf = (
        queries.predicted_languages(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .loc[docs_pdf.index]
    )
    assert (predictions_pdf.held_out == held_out).all() and "hidden" not in set(
        predictions_pdf.lang_pred
    )
    assert (predictions_pdf.lang_pred == docs_pdf.lang)[held_out].mean() > 0.98
