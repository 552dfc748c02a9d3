"""Test weakly supervised toxicity classification. The abusive text is synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm.label_model import LabelModel
from kithgraph.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from kithgraph.llm.voters import HIGH_DENSITY_FLAG, lexicon_voter, extract_signals
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def test_label_model_learns_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.10], [0.8, 0.6, 0.4, 0.7, 0.5]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.01)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]), axis=0, return_counts=True
    )
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(6, int)
    )

    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.rates[:, :5] == pytest.approx(rates, abs=0.02)
    assert model.precisions[0] == pytest.approx(
        true_labels[votes[:, 0]].mean(), abs=0.02
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert (model.correlations[:, 4, 5] > 0.9).all() and abs(
        model.correlations[0, 0, 1]
    ) < 0.05
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 0, 1, 0, 0]], bool)
    )
    assert p_correlated < 0.1 and p_independent > 0.9


@pytest.mark.side_by_side
def test_learns_toxicity_in_unknown_language_from_labels(spark):
    rng = random.Random(1)

    def make_text(num_insults: int) -> str:
        insults = [f"zorg{suffix}" for suffix in generate_words(rng, num_insults)]
        return " ".join([generate_text(rng, 60), *insults])

    # A non-toxic text may contain a single occurrence of the stem.
    labels = [n % 6 == 0 for n in range(400)]
    rows = make_document_rows(
        make_text(3 if is_toxic else rng.choice([0, 0, 1])) for is_toxic in labels
    )
    label_rows = [
        *enumerate(map(int, labels[:200])),
        (0, 0),
        (None, 1),
        (1, None),
        (9999, 1),
    ]
    training_df = create_documents_df(spark, rows[:300] + make_edge_case_rows())
    model = train_toxicity_model(training_df, frame(spark, label_rows, LABELS_SCHEMA))
    scored_rows = sorted(
        score_toxicity(create_documents_df(spark, rows[300:]), model).collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == labels[300:]

    before = generate_text(rng, 15_000)
    after = generate_text(rng, 15_000)
    long_texts = [
        f"{before} {make_text(3)} {after}",
        f"{make_text(1)} {before} {make_text(1)} {after}",
    ]
    scored_rows = sorted(
        score_toxicity(
            create_documents_df(spark, make_document_rows(long_texts)), model
        ).collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == [True, False]


def test_flags_high_density_when_term_occurs_twice_in_any_window():
    cases = [(0, 198), (150, 198), (30_000, 0), (0, 199), (30_000, 199)]
    texts = [f"{'la ' * offset}zorg {'la ' * gap}zorg" for offset, gap in cases]
    doc_indices, signals = extract_signals(pa.array([*texts, "zorg", None, "zorg"]))
    assert doc_indices[
        signals == lexicon_voter("term", "zorg").signs[0] | HIGH_DENSITY_FLAG
    ].tolist() == [0, 1, 2]


@pytest.mark.side_by_side
def test_default_voters_train_model_without_labels(spark):
    rng = random.Random(2)
    insults = ["you stupid idiot", "shut up, worthless scum", "what a pathetic loser"]
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(insults) * (n % 7 == 0)}"
        for n in range(300)
    ]
    model = train_toxicity_model(
        create_documents_df(spark, make_document_rows(texts)),
        frame(spark, [], LABELS_SCHEMA),
    )
    trailing_insult_row = (
        1,
        f"{generate_text(rng, 30_000)} YOU STUPID IDIOT",
        None,
        None,
    )
    filtered_df = drop_toxic(
        create_documents_df(spark, [*make_edge_case_rows(), trailing_insult_row]), model
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        create_documents_df(spark, make_edge_case_rows()).collect()
    )
