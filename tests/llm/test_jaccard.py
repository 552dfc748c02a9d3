"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kithgraph.llm.jaccard import (
    drop_near_duplicates,
    filtered_overlap,
    near_duplicates,
    similar_pairs,
)
from kithgraph.llm.linking import linked_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_rows


def expected_components(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [brute_force.shingles(row[1], width) for row in rows]
    labels = brute_force.jaccard_components(shingle_sets, percent)
    return sort_rows(
        (rows[n][0], len(shingle_sets[n]), rows[label][0])
        for n, label in enumerate(labels)
    )


def generate_near_duplicates() -> list[str]:
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    return [
        *[apply_random_edits(rng, original, rng.randrange(9)) for _ in range(70)],
        *rng.sample(chain, len(chain)),
        *[f"{generate_text(rng, rng.randrange(1, 40))} {passage}" for _ in range(25)],
        "a b c d e f g",
        "A\tB  c d e f g\nH",
        "s t u v w x",
        "s t u v w x y",
        "two words",
        "TWO words",
        "words two",
        "É",
        "é",
    ]


@pytest.mark.side_by_side
def test_components_match_brute_force(large):
    rows = make_document_rows(generate_near_duplicates()) + make_edge_case_rows()
    assert sort_rows(
        near_duplicates(create_documents_df(large, rows)).collect()
    ) == expected_components(rows)


@pytest.mark.side_by_side
def test_components_are_exact_when_all_shingles_are_frequent(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(3, 9)))
        for _ in range(220)
    ]
    result_df = near_duplicates(
        create_documents_df(spark, make_document_rows(texts)),
        shingle_words=1,
        percent=60,
    )
    assert sort_rows(result_df.collect()) == expected_components(
        make_document_rows(texts), 1, 60
    )


@pytest.mark.side_by_side
def test_pairs_and_link_counts_match_brute_force(large):
    def is_similar(left: frozenset, right: frozenset) -> bool:
        return bool(left) and 100 * len(left & right) >= 75 * len(left | right)

    rows = make_document_rows(generate_near_duplicates()) + make_edge_case_rows()
    doc_shingles = [(row[0], frozenset(brute_force.shingles(row[1]))) for row in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(valid_docs, key=lambda row: -row[0])
    }
    expected_pairs = [
        (
            *sorted([canonical_ids[a], canonical_ids[b]]),
            len(a & b),
            len(a | b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(canonical_ids, 2)
        if is_similar(a, b)
    ]
    expected_members = [
        (
            doc_id,
            canonical_ids.get(shingles, doc_id),
            sum(is_similar(shingles, other) for _, other in doc_shingles)
            - bool(shingles),
        )
        for doc_id, shingles in doc_shingles
    ]
    result = similar_pairs(create_documents_df(large, rows))
    assert expected_pairs and sort_rows(result.pairs.collect()) == sort_rows(
        expected_pairs
    )
    assert sort_rows(result.members.collect()) == sort_rows(expected_members)


@pytest.mark.side_by_side
def test_empty_input_returns_empty_results(spark):
    assert [df.collect() for df in similar_pairs(create_documents_df(spark, []))] == [
        [],
        [],
    ]


@pytest.mark.side_by_side
def test_keeps_one_unchanged_row_per_component(spark):
    rows = make_edge_case_rows(long_words=50)
    deduped_df = drop_near_duplicates(create_documents_df(spark, rows))
    expected = {row for row in rows if row[0] is not None or row[1] is None}
    assert sort_rows(deduped_df.collect()) == sort_rows(
        create_documents_df(spark, expected).collect()
    )


@pytest.mark.side_by_side
def test_large_component_is_connected_without_verifying_all_pairs(spark):
    verified_pairs = []

    def verify(pairs_df):
        verified_pairs.extend(to_sorted_rows(pairs_df.select("low", "high")))
        return pairs_df

    postings_df = spark.range(3000).selectExpr(
        "explode(array(0L, 1 + id % 7)) AS block",
        "struct(id % 10 AS typical, id AS node) AS member",
    )
    groups_df = linked_groups(postings_df, lambda *_: lit(True), verify)
    assert to_sorted_rows(groups_df.groupBy("group").count()) == [(2999, 2999)]
    assert len(verified_pairs) == len(set(verified_pairs)) < 2 * 3000


@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)), st.integers(0, 20))
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    token_arrays = [np.array(sorted(tokens), np.int64) for tokens in (left, right)]
    overlap = len(left & right)
    assert filtered_overlap(*token_arrays, min_overlap) == (
        overlap if overlap >= min_overlap else 0
    )
