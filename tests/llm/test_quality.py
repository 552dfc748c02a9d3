"""Test text statistics against brute force, and robust estimates against injected outliers."""

import random

import numpy as np
import pytest

from kithgraph.llm import robust
from kithgraph.llm.quality import drop_low_quality, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.side_by_side


def test_statistics_and_base_rules(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "A\t", "b\n", "b\n", "\r\n", "#😀 ", "\xa0", "\v"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(200)]
    rows = (
        make_document_rows([*texts, "x " * 5, "x " * 6, "again and " * 20_000])
        + make_edge_case_rows()
    )
    expected_stats = [brute_force.text_statistics(row[1]) for row in rows]
    expected_failures = [
        words < 10 or 100 * repeated > 20 * words
        for words, *_, repeated in expected_stats
    ]
    result_df = evaluate_quality(create_documents_df(spark, rows), least_group=1000)
    assert sort_rows(result_df.collect()) == sort_rows(
        (row[0], *stats, fails, not fails, None)
        for row, stats, fails in zip(
            rows, expected_stats, expected_failures, strict=True
        )
    )


def test_mcd_estimate_is_robust_to_one_third_outliers(large):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.5], [1.5, 1]])
    points = [
        *rng.multivariate_normal([1, -2], covariance, 3000),
        *rng.normal(9, 0.3, (1500, 2)),
    ]
    rows = [(7, *map(float, point)) for point in points]
    rows += [(8, *map(float, point)) for point in points[:3000]]
    vectors_df = large.createDataFrame(rows, "group long, x0 double, x1 double")
    contaminated, clean = sorted(
        robust.fit_mcd(vectors_df, [0.01, 0.01], support=0.6).frame.collect()
    )
    for model in (contaminated, clean):
        assert (model.m0, model.m1) == pytest.approx((1, -2), abs=0.2)
        assert model.l1_0 / model.l0_0 == pytest.approx(1.5 / 4, abs=0.06)
    cholesky = np.array([[clean.l0_0, 0], [clean.l1_0, clean.l1_1]])
    assert cholesky @ cholesky.T == pytest.approx(covariance, rel=0.2)
    assert robust.chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(2)

    def generate_table_text() -> str:
        return " | ".join(generate_words(rng, 60))

    inliers = [
        *[(generate_text(rng, 80), "north", "web") for _ in range(90)],
        *[(generate_table_text(), "north", None) for _ in range(30)],
        *[(generate_text(rng, 80), "north", "web")] * 150,
        (generate_text(rng, 80), None, "rare"),
    ]
    outliers = [
        (generate_table_text(), "north", "web"),
        (generate_text(rng, 80).upper(), "north", "web"),
        (generate_text(rng, 80), "north", None),
        (generate_table_text(), None, "rare"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    filtered_df = drop_low_quality(create_documents_df(spark, rows), least_group=25)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        create_documents_df(spark, rows[: len(inliers)]).collect()
    )
