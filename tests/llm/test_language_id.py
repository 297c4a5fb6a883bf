"""Tests for GRU gradients and language identification on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from duebook.llm.gru import (
    PADDING,
    Network,
    compute_gradients,
    label_probabilities,
    init_network,
)
from duebook.llm.language_id import (
    fit_language_model,
    identify_languages,
    language_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_checked_rows,
    documents,
    prose,
)


def make_labelled_rows(seed, rows_per_lang):
    rng = random.Random(seed)
    return [
        (n, prose(rng, 30, lang), lang)
        for lang in SYLLABLES
        for n in range(rows_per_lang)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (None, "words", None)]
    training_docs = documents(
        spark, make_labelled_rows(1, 40) + invalid_rows, "lang string"
    )
    return fit_language_model(training_docs, lessons=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(param.astype(float) for param in init_network(3, 2, rng)))
    windows = rng.integers(3, size=(6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 0] = PADDING

    def compute_loss():
        true_label_probs = label_probabilities(network, windows)[
            labels, :, np.arange(4)
        ]
        return -np.log(true_label_probs[windows.T != PADDING]).mean()

    for weights, gradient in zip(network, compute_gradients(network, windows, labels)):
        for _ in range(3):
            perturbation = 1e-7 * rng.normal(size=weights.shape)
            loss_before = compute_loss()
            weights += perturbation
            assert compute_loss() - loss_before == pytest.approx(
                (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
            )


def test_network_ignores_padding_and_is_bidirectional():
    network = init_network(4, 2, np.random.default_rng(1))
    baseline, padded, modified = (
        label_probabilities(network, np.array(symbols)[:, None])[:, :3, 0]
        for symbols in ([1, 2, 3], [1, 2, 3, PADDING, PADDING], [1, 9, 3])
    )
    assert np.allclose(baseline, padded) and (baseline != modified).all()


def test_identifies_language_of_held_out_texts(spark, model):
    rows = collect_checked_rows(
        identify_languages(
            documents(spark, make_labelled_rows(2, 50), "lang string"), model
        )
    )
    assert model.languages == ("en", "fr", "ru") and len(rows) == 150
    assert all(row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in rows)


def test_prediction_and_spans_cover_entire_long_text(spark, model):
    rng = random.Random(3)
    english_text = prose(rng, 20_000, "en")
    russian_text = prose(rng, 30_000, "ru")
    docs = documents(
        spark,
        [(1, None), (2, f"{english_text} {russian_text}"), (3, prose(rng, 5, "ru"))],
    )
    predictions = language_spans(identify_languages(docs, model), model)
    null_row, mixed_row, short_row = collect_checked_rows(predictions.sort("doc_id"))
    total_bytes = len(mixed_row.text.encode())
    assert mixed_row.lang_pred == "ru" and mixed_row.score == pytest.approx(
        1 - len(english_text) / total_bytes, abs=0.03
    )
    starts, ends, _ = zip(*mixed_row.lang_spans)
    assert (*starts, total_bytes) == (0, *ends)
    english_bytes = sum(
        span.end - span.start for span in mixed_row.lang_spans if span.lang == "en"
    )
    assert english_bytes == pytest.approx(len(english_text), rel=0.02)
    assert null_row.lang_spans == [] and short_row.lang_spans == [
        (0, len(short_row.text.encode()), "ru")
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [(None, text, "old") for text in EDGE_CASE_TEXTS * 2], "score string"
    )
    rows = collect_checked_rows(identify_languages(docs, model))
    assert len(rows) == 2 * len(set(rows))
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (row.score > 0)


def test_training_is_independent_of_row_order(spark):
    rows = make_labelled_rows(4, 30) + [(0, "one text copied many times", "xx")] * 100
    model_a, model_b = (
        fit_language_model(
            documents(spark, training_rows, "lang string"), max_examples=20, lessons=2
        )
        for training_rows in (rows, rows[::-1])
    )
    assert len(model_a.languages) == 4 and all(
        map(np.array_equal, model_a.network, model_b.network)
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_docs = documents(spark, [], "lang string")
    empty_model = fit_language_model(empty_docs)
    [row] = identify_languages(documents(spark, [(1, "text")]), empty_model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(empty_docs, empty_model).isEmpty()
