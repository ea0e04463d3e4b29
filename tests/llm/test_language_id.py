"""Test language identification on held-out texts."""

import zlib

import numpy as np
import pytest

from orderloom.llm.byte_network import WINDOW_BYTES, ByteNetwork, train_network
from orderloom.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from orderloom.llm.queries import language_predictions
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, make_documents, generate_text
from tests.support import assert_rows

LABELLED = [
    (generate_text(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_literal_df(spark, LABELLED, "text string, lang string")
    )


def test_held_out_predictions_match_sample_labels(spark, sample, sample_docs):
    rows = language_predictions(spark, sample).join(sample_docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_predicts_dominant_language_with_proportional_score(spark, model):
    mixed_text = generate_text(50, 2_000, "aa") + " " + generate_text(51, 6_000, "bb")
    [row] = identify_languages(make_documents(spark, [mixed_text]), model).collect()
    assert row.lang_pred == "bb" and row.score == pytest.approx(0.77, abs=0.05)


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in identify_languages(
        make_documents(spark, [*EDGE_CASE_TEXTS, "\U0001f600 €"]), model
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_keeps_confident_predictions_in_allowed_languages(spark, model):
    mixed_text = " ".join(
        [
            generate_text(1, 300, "aa"),
            generate_text(2, 300, "bb"),
            generate_text(3, 180, "cc"),
        ]
    )
    docs = make_documents(
        spark,
        [
            generate_text(60, 30, "aa"),
            generate_text(61, 30, "cc"),
            mixed_text,
            "123",
            None,
        ],
    )
    assert_rows(filter_by_language(docs, model), docs.filter("doc_id < 2"))
    assert_rows(filter_by_language(docs, model, ("cc",)), docs.filter("doc_id = 1"))


def test_training_ignores_row_order_duplicates_and_unlabelled_rows(spark, model):
    rows = [
        *LABELLED[::-1],
        *[LABELLED[0]] * 40,
        ("no label", None),
        (None, "dd"),
        ("42", "ee"),
    ]
    retrained = train_language_model(
        create_literal_df(spark, rows, "text string, lang string").repartition(3)
    )
    assert retrained.languages == model.languages
    assert all(map(np.array_equal, retrained.network, model.network))


def test_untrained_model_predicts_undetermined(spark):
    docs = make_documents(spark, ["some words"])
    untrained = train_language_model(docs.limit(0))
    assert_rows(
        identify_languages(docs, untrained).select("lang_pred", "score"), [("und", 0.0)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    # Use distinct bytes within each window because max is not differentiable at ties.
    windows = np.array(
        [rng.permutation(256)[:WINDOW_BYTES] for _ in range(6)], np.uint8
    )
    labels = np.arange(6) % 3
    trained = train_network(windows, labels, (1, 3), 4, steps=3, seed=0)
    network = ByteNetwork(*(weights.astype(np.float64) for weights in trained))
    assert not network.filters[8:, :4].any()

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        )
