"""Test the positional index against a brute-force scan of every text for every n-gram."""

import random

import pyarrow as pa
import pytest

from kithgraph.llm.decontamination import contamination, drop_contaminated
from kithgraph.llm.phrase_index import PhraseIndex
from kithgraph.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame, to_sorted_rows

pytestmark = pytest.mark.side_by_side


def assert_hits_match(spark, rows, items, width: int, slop: int) -> None:
    benchmark_df = frame(spark, items, "item_id bigint, text string")
    result_df = contamination(
        create_documents_df(spark, rows), benchmark_df, window_words=width, slop=slop
    )
    expected = [
        (row[0], *brute_force.measure_contamination(row[1], items, width, slop))
        for row in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert 0 < sum(hits > 0 for _, _, hits, _ in expected) < len(rows)


def test_ten_word_windows_match_brute_force(large):
    rng = random.Random(1)
    edge_case_rows = make_edge_case_rows(long_words=5_000)
    question = generate_text(rng, 30, "east")
    items = [
        *[(10, question)] * 2,
        (9, " ".join(question.split()[5:20])),
        (9, "Only, FOUR short words"),
        (None, edge_case_rows[-1][1][-200:]),
        (1, None),
        (2, "?!"),
    ]
    texts = [
        *[
            f"{generate_text(rng, 20)} {apply_random_edits(rng, question, num_edits)}"
            for num_edits in range(8)
        ],
        " ".join(question.split()[:9]),
        " ".join(question.split()[9:18]),
        "only four\nshort_words, only four short",
    ]
    assert_hits_match(
        large, make_document_rows(texts) + edge_case_rows, items, width=10, slop=0
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_exact_and_near_matches_with_small_vocabulary(spark, slop):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("aabcde", k=rng.randrange(25))) for _ in range(120)]
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(3, 7)))) for n in range(12)
    ]
    assert_hits_match(spark, make_document_rows(texts), items, width=4, slop=slop)


def test_persisted_index_is_searched_in_blocks(spark, tmp_path):
    texts = ["the red fox", "fox red", "a red and quick fox", "red", "fox"]
    texts_df = frame(spark, enumerate(texts), "key bigint, text string")
    PhraseIndex.build(texts_df, str(tmp_path / "index"), segment_bytes=24)
    red, fox, quick = (
        TokenizedTexts.of(pa.array(["red fox quick"]), ALPHANUMERIC_MASK)
        .hashes()
        .view(int)
    )
    rows = [(7, [int(red), int(fox)]), (8, [int(quick)])]
    phrases_df = spark.createDataFrame(rows, "phrase_id long, terms array<long>")
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        phrases_df, slop=2, block_words=1
    )
    assert to_sorted_rows(matches_df) == [
        (0, 7, 1, 3, True),
        (2, 7, 1, 5, False),
        (2, 8, 3, 4, True),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    benchmark_df = frame(spark, [(1, "12 34")], "item_id bigint, text string")
    result_df = drop_contaminated(
        create_documents_df(spark, make_edge_case_rows()), benchmark_df
    )
    expected_df = create_documents_df(
        spark, [row for row in make_edge_case_rows() if row[0] != -4]
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected_df.collect())
