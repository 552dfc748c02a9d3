"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithgraph import settings
from kithgraph.llm import arrays, line_links, neighbourhoods
from kithgraph.llm.edits import (
    edit_distance,
    pairs_within_edit_distance,
    within_edit_distance,
)
from kithgraph.llm.lines import LineMatch, dedup_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    generate_lines_with_passage,
)
from tests.support import new_session
from tests.watching import bytes_shuffled, watching


def expected_texts(rows: list[tuple]) -> list[tuple]:
    """Return each document's id, remaining text and removed line count at the default threshold."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    lines_per_doc = [(row[1] or "").split("\n") for row in rows]
    lines = [line for doc_lines in lines_per_doc for line in doc_lines]
    line_tokens = [
        brute_force.tokenize(line, brute_force.ALPHANUMERIC_TOKEN_PATTERN)
        for line in lines
    ]

    def is_similar(i: int, j: int) -> bool:
        min_len, max_len = sorted([len(line_tokens[i]), len(line_tokens[j])])
        passes_length_filter = max_len > 0 and 5 * (max_len - min_len) <= max_len
        return (
            passes_length_filter
            and 5 * brute_force.edit_distance(line_tokens[i], line_tokens[j]) <= max_len
        )

    keep_flags = (
        n == label
        for n, label in enumerate(
            brute_force.connected_components(len(lines), is_similar)
        )
    )
    remaining_per_doc = [
        [line for line in doc_lines if next(keep_flags)] for doc_lines in lines_per_doc
    ]
    return sort_rows(
        (row[0], row[1] and "\n".join(remaining), len(doc_lines) - len(remaining))
        for row, doc_lines, remaining in zip(
            rows, lines_per_doc, remaining_per_doc, strict=True
        )
    )


@pytest.mark.side_by_side
def test_keeps_one_line_per_connected_component(large):
    rng = random.Random(1)
    templates = [generate_text(rng, size) for size in (6, 25, 40, 70)]

    def generate_line() -> str:
        template = rng.choice(templates)
        shuffled = " ".join(rng.sample(template.split(), len(template.split())))
        return rng.choice(
            [
                generate_text(rng, 12),
                "",
                shuffled,
                *[apply_random_edits(rng, template, 3)] * 3,
            ]
        )

    rows = (
        make_document_rows(
            "\n".join(generate_line() for _ in range(5)) for _ in range(50)
        )
        + make_edge_case_rows()
    )
    result_df = dedup_lines(create_documents_df(large, rows)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert sort_rows(result_df.collect()) == expected_texts(rows)


@pytest.mark.side_by_side
def test_removes_duplicates_differing_in_case_punctuation_or_one_word(spark):
    boilerplate = generate_text(random.Random(2), 400)
    texts = [
        f"Buy now!\n---\n{boilerplate}\nbuy, NOW",
        f"news\n\n---\n{boilerplate} today\n",
        "BUY NOW",
    ]
    docs_df = create_documents_df(spark, make_document_rows(texts))
    result_df = dedup_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(
        result_df.select("doc_id", "text", "n_removed_lines", "key").collect()
    ) == [
        (0, f"Buy now!\n---\n{boilerplate}", 1, "extra"),
        (1, "news\n\n---\n", 1, "extra"),
        (2, "", 1, "extra"),
    ]


@pytest.mark.side_by_side
def test_removes_lines_at_edit_threshold_and_keeps_lines_beyond_it(spark):
    rng, texts = random.Random(4), []
    # The lines and their edited copies are synthetic.
    for size in [*range(4, 60), 100, 400]:
        for edit_type in ("replaced", "dropped", "added", "too many"):
            words = [f"w{rng.getrandbits(40)}" for _ in range(size)]
            num_edits = {"added": size // 4, "too many": size // 5 + 1}.get(
                edit_type, size // 5
            )
            edited = words.copy()
            for pos in rng.sample(range(size), num_edits):
                edited[pos] = {"dropped": "", "added": f"{words[pos]} new"}.get(
                    edit_type, "new"
                )
            texts.append(f"{' '.join(words)}\n{' '.join(edited)}")
    result_rows = sorted(
        dedup_lines(create_documents_df(spark, make_document_rows(texts))).collect()
    )
    assert [row.n_removed_lines for row in result_rows] == [1, 1, 1, 0] * (
        len(texts) // 4
    )


@pytest.mark.parametrize("percent", [30, 50, 66, 67, 80, 85])
def test_similar_lines_share_a_prefix_ngram_for_any_rarity_order(percent):
    rng = random.Random(percent)
    lines = sorted(
        {tuple(rng.choices("abc", k=rng.randint(1, 10))) for _ in range(300)}
    )
    rarities = np.random.default_rng(percent).integers(256, size=2**22, dtype=np.uint8)
    line_indices, tokens = LineMatch(percent).prefixes(
        pa.array(map(" ".join, lines)), rarities
    )
    ngrams = {line: set(tokens[line_indices == i]) for i, line in enumerate(lines)}
    for left, right in combinations(lines, 2):
        max_edits = (100 - percent) * max(len(left), len(right)) // 100
        assert (
            ngrams[left] & ngrams[right]
            or brute_force.edit_distance(left, right) > max_edits
        )


@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_bounded_edit_distance_is_exact(left, right):
    distance = brute_force.edit_distance(left, right)
    assert edit_distance(left, right, block_bits=4) == distance
    assert [
        within_edit_distance(left, right, max_edits) for max_edits in range(10)
    ] == [distance <= max_edits for max_edits in range(10)]


def test_long_lines_with_many_edits_are_compared_exactly():
    line = random.Random(3).choices(range(10), k=20_000)
    edited = [-1 if i % 20 == 0 else word for i, word in enumerate(line)]
    assert within_edit_distance(line, edited, 1000) and not within_edit_distance(
        line, edited, 999
    )


def generate_line_variants(rng: random.Random, num_lines: int) -> list[str]:
    """Generate edited copies of a passage and lines that embed it, on both sides of the threshold."""
    passage = generate_text(rng, 20)
    copies = [
        apply_random_edits(rng, passage, rng.randint(1, 12))
        for _ in range(num_lines // 2)
    ]
    return copies + generate_lines_with_passage(
        rng, passage, num_lines // 2, own_words=(2, 12)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("slice_rows", [50_000, 40], ids=["in one task", "crowded"])
def test_lines_sharing_a_passage_match_brute_force(spark, slice_rows):
    rows = make_document_rows(generate_line_variants(random.Random(7), 200))
    docs_df = create_documents_df(
        new_session(spark, {settings.SALT_BUCKET_ROWS_KEY: slice_rows}), rows
    )
    result_df = dedup_lines(docs_df).select("doc_id", "text", "n_removed_lines")
    assert sort_rows(result_df.collect()) == expected_texts(rows)


def test_two_stage_ngram_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "_HASHES_PER_BUCKET", 100)
    monkeypatch.setattr(neighbourhoods, "_MOST_IN_ONE_HOP", 4)
    rows = make_document_rows(generate_line_variants(random.Random(8), 60))
    result_df = dedup_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert sort_rows(result_df.collect()) == expected_texts(rows)


@pytest.mark.side_by_side
def test_near_duplicate_shuffle_size_is_bounded_by_input_size(spark):
    rng = random.Random(9)
    spark = new_session(spark, {"spark.sql.adaptive.enabled": False})
    originals = [generate_text(rng, 80) for _ in range(60)]
    texts = [
        apply_random_edits(rng, line, 8) for line in originals for _ in range(10)
    ] + [" ".join(originals)]
    with watching(spark, bytes_shuffled) as shuffle_bytes:
        result_df = dedup_lines(
            create_documents_df(spark, make_document_rows(texts))
            .select("doc_id", "text")
            .cache()
        )
    assert result_df.where("n_removed_lines = 0").count() == len(originals) + 1
    assert sum(shuffle_bytes) < 10 * sum(map(len, texts))


@pytest.mark.parametrize("percent", [30, 50, 67, 80, 90])
def test_bucket_links_match_all_pairs_within_each_hub(percent):
    rng = random.Random(percent)
    lines = generate_line_variants(rng, 80) + [
        " ".join(rng.choices("abcde", k=n // 6)) for n in range(6, 86)
    ]
    hubs = rng.choices([1, 2, 3], [5, 4, 1], k=len(lines))
    line_tokens = [line.split() for line in lines]

    def has_edge(i: int, j: int) -> bool:
        max_edits = (
            (100 - percent) * max(len(line_tokens[i]), len(line_tokens[j])) // 100
        )
        return (
            hubs[i] == hubs[j]
            and edit_distance(line_tokens[i], line_tokens[j]) <= max_edits
        )

    members = pa.table({"hub": hubs, "node": -np.arange(len(lines)), "line": lines})
    links = line_links._bucket_links(percent, members).to_pylist()
    node_labels = enumerate(brute_force.connected_components(len(lines), has_edge))
    assert links == [
        {"low": -n, "high": -label} for n, label in node_labels if n != label
    ]


@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_edit_distance_bounds_do_not_change_results(left, right):
    hashes = arrays.mix64(np.array([*map(ord, left + right)], np.uint64))
    offsets = arrays.lengths_to_offsets(np.array([len(left), len(right)]))
    max_edits = np.arange(10)
    actual = pairs_within_edit_distance(
        hashes, offsets, np.tile([[0], [1]], 10), max_edits
    )
    assert (
        actual.tolist()
        == (brute_force.edit_distance(left, right) <= max_edits).tolist()
    )
