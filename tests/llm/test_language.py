"""Tests for language identification, using synthetic languages."""

import random

import numpy as np
import pytest

from kithgraph.llm.language import (
    ByteNetwork,
    identify_language,
    train_language_network,
)
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    filters = [rng.normal(size=(width, 256, 2)) for width in (1, 3)]
    network = ByteNetwork(
        "abc", 9, filters, *(rng.normal(size=s) for s in (4, (4, 3), 3))
    )
    windows = rng.integers(5, size=(9, 6))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -network.forward(windows)[2][np.arange(6), labels].mean()

    gradients = network.gradients(windows, labels)
    for weights, gradient in zip(network.parameters, gradients, strict=True):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.side_by_side
def test_unseen_documents_are_classified_using_full_text(spark):
    rng = random.Random(1)

    def generate_rows(num_rows: int) -> list[tuple]:
        languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=num_rows)
        return [
            (n, generate_text(rng, rng.randint(3, 60), lang), lang, "web")
            for n, lang in enumerate(languages)
        ]

    network = train_language_network(
        create_documents_df(spark, generate_rows(200) + make_edge_case_rows()),
        steps=150,
    )
    mixed_language_text = (
        f"{generate_text(rng, 3_000, 'north')} {generate_text(rng, 20_000, 'south')}"
    )
    holdout_rows = [*generate_rows(100), (100, mixed_language_text, "south", None)]
    predictions = identify_language(
        create_documents_df(spark, holdout_rows), network
    ).collect()
    assert len(predictions) == 101
    assert all(
        row.lang_pred == row.lang and 1 / 3 <= row.score <= 1 for row in predictions
    )

    edge_case_predictions = identify_language(
        create_documents_df(spark, make_edge_case_rows()), network
    ).collect()
    undetermined_ids = [
        row.doc_id
        for row in edge_case_predictions
        if (row.lang_pred, row.score) == ("und", 0)
    ]
    assert len(edge_case_predictions) == len(make_edge_case_rows()) and sorted(
        undetermined_ids, key=str
    ) == [-4, -5, -6, -7, None]


@pytest.mark.side_by_side
def test_predicts_undetermined_without_labeled_training_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "some words", None, "web"), (2, None, "north", "web")]
    )
    predictions_df = identify_language(docs_df, train_language_network(docs_df))
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0)] * 2
