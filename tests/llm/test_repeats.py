"""Test the suffix array against sorting, and repeated substring removal against brute force."""

import random
from itertools import pairwise

import pytest

from kithgraph.llm.repeats import remove_repeats
from kithgraph.llm.suffix_array import suffix_ranks
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.side_by_side


def assert_removal_matches_brute_force(
    spark, rows: list[tuple], min_length: int
) -> None:
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in remove_repeats(
            create_documents_df(spark, rows), length=min_length
        ).collect()
    ]
    expected = brute_force.remove_repeated_substrings(
        [row[1] for row in rows], min_length
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], len((row[1] or "").encode()), *removal)
        for row, removal in zip(rows, expected, strict=True)
    )


def test_suffix_ranks_are_ordered_across_chunks_and_batches(large):
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(1)
    strings = [
        rng.choices([1, 1, 2], k=size) for size in [*range(1, 12), 60, 61, 62]
    ] + [[1] * 90]
    strings_df = large.createDataFrame(
        enumerate(strings), "key long, symbols array<long>"
    )
    ranked_prefixes = sorted(
        (rank, strings[key][offset : offset + 9])
        for key, ranks in suffix_ranks(strings_df, depth=9).frame.collect()
        for offset, rank in enumerate(ranks)
    )
    assert len(ranked_prefixes) == sum(map(len, strings))
    for (rank, prefix), (next_rank, next_prefix) in pairwise(ranked_prefixes):
        assert prefix == next_prefix or (prefix < next_prefix and rank < next_rank)


def test_removes_400_byte_repeats_at_exact_byte_boundaries(spark):
    rng = random.Random(2)

    def make_texts_sharing_passage(size: int) -> list[str]:
        passage = generate_text(rng, 200)[:size]
        return [
            f"{generate_text(rng, 30)}{delimiter}{passage}{delimiter}{generate_text(rng, 30)}"
            for delimiter in "<>"
        ]

    original = generate_text(rng, 400, "south")
    split_text = generate_text(rng, 100)
    repeated_text = generate_text(rng, 80)
    texts = [
        *[
            text
            for size in (399, 400, 400, 401, 450, 600)
            for text in make_texts_sharing_passage(size)
        ],
        *[apply_random_edits(rng, original, 6) for _ in range(12)],
        split_text,
        split_text[:300],
        split_text[300:],
        f"{repeated_text} and once more {repeated_text}",
        generate_text(rng, 12) * 9,
    ]
    assert_removal_matches_brute_force(
        spark, make_document_rows(texts) + make_edge_case_rows(), 400
    )


def test_removes_short_repeats_from_small_alphabet_texts(large):
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    rng = random.Random(3)
    texts = ["".join(rng.choices("aaab", k=rng.randrange(150))) for _ in range(80)]
    runs = [
        "x" * 24,
        "y" * 25,
        "z" * 23,
        "z" * 23,
        "éè" * 300,
        "éè" * 6,
        f"<{'-' * 200_000}>",
    ]
    assert_removal_matches_brute_force(large, make_document_rows(texts + runs), 24)
