"""Test sequence packing against a token-by-token deficit round-robin and direct tokenizer output."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithgraph.llm.packing import RoundRobin, assemble_sequences, pack_mixture
from kithgraph.llm.tokens import TextEncoder, WordEncoder, tokenizer_file
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [*"aΣ'é\u0301s1. \n\v\xa0😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def by_word(vocabulary) -> WordEncoder:
    return WordEncoder(Tokenizer.from_file(vocabulary), np.uint16)


def generate_mixed_source_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "code", None], [5, 2, 2, 1], k=150)
    return [
        (n, generate_text(rng, rng.randrange(80)), None, source)
        for n, source in enumerate(sources)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 16)), min_size=1, max_size=5)
)
def test_schedule_can_resume_from_any_sequence(queues):
    totals, quanta = map(list, zip(*queues, strict=True))
    remaining = totals.copy()
    deficits = [0] * len(queues)
    served = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            if remaining[queue] and deficits[queue] >= 16:
                deficits[queue] -= 16
                remaining[queue] -= 1
                served.append(queue)
    sequence_ids = np.arange(len(served) // 7 + 2)
    actual = RoundRobin(np.array(totals), np.array(quanta) / 16, 7).served_before(
        sequence_ids
    )
    expected = [
        [served[: 7 * n].count(queue) for queue in range(len(queues))]
        for n in sequence_ids
    ]
    assert actual.tolist() == expected


@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)))
def test_cached_word_encoding_matches_full_text_encoding(by_word, texts):
    ids, offsets = by_word.encode(pa.array(texts, pa.string()))
    expected = [
        by_word.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_whitespace_sensitive_tokenizer_requires_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert not TextEncoder(tokenizer, np.uint16).ignores_blanks()


@pytest.mark.side_by_side
def test_sequences_are_full_and_documents_round_trip(large, vocabulary, by_word):
    rows = generate_mixed_source_rows() + make_edge_case_rows()
    packed_df = pack_mixture(
        create_documents_df(large, rows), vocabulary, end_id=2, sequence_tokens=256
    )
    sequences = sorted(assemble_sequences(packed_df, sequence_tokens=256).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert (
        {row.n_tokens for row in sequences[:-1]}
        == {len(sequences[-1].ids) // 4}
        == {256}
    )

    actual = Counter()
    for chunk in packed_df.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        assert ids.tobytes() == chunk.ids
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    expected = Counter()
    for doc_id, text, _, _ in rows:
        ids = [*by_word.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected


@pytest.mark.side_by_side
def test_sequences_follow_mixture_weights_regardless_of_partitioning(
    spark, large, vocabulary
):
    weights = {"web": 3, "books": 3, None: 1}
    options = {"end_id": 2, "sequence_tokens": 100, "weights": weights}
    large.conf.set("spark.sql.shuffle.partitions", "5")
    default_chunks, large_scale_chunks = (
        pack_mixture(
            create_documents_df(session, generate_mixed_source_rows()),
            vocabulary,
            **options,
        ).collect()
        for session in (spark, large)
    )
    assert sort_rows(default_chunks) == sort_rows(large_scale_chunks)

    token_counts = np.zeros((max(chunk.sequence_id for chunk in default_chunks) + 1, 3))
    for chunk in default_chunks:
        token_counts[
            chunk.sequence_id, {"web": 0, "books": 1}.get(chunk.source, 2)
        ] += chunk.length
    last_books_sequence = np.flatnonzero(token_counts[:, 1])[-1]
    deficits = (
        100 * np.array([3, 3, 1]) / 7 - token_counts[:last_books_sequence]
    ).cumsum(axis=0)
    assert last_books_sequence > 20 and abs(deficits).max() < 2
    assert token_counts[last_books_sequence + 1] == pytest.approx([75, 0, 25], abs=1)


@pytest.mark.side_by_side
def test_sources_sharing_a_queue_keep_their_proportions(large, vocabulary):
    sources = [
        f"site {n}" if n else None for n in range(160) for _ in range(30 + n // 8)
    ]
    rows = [(n, "ka ku rik", None, source) for n, source in enumerate(sources)]
    packed_df = pack_mixture(
        create_documents_df(large, rows), vocabulary, end_id=2, sequence_tokens=512
    )
    chunks_pdf = packed_df.toArrow().to_pandas()
    token_counts = chunks_pdf.pivot_table(
        "length", "sequence_id", chunks_pdf["source"].fillna(""), "sum", 0
    )
    cumulative = token_counts.to_numpy().cumsum(axis=0)
    tokens_per_doc = chunks_pdf["doc_tokens"].max()
    assert cumulative[-1].sum() == len(rows) * tokens_per_doc and set(
        token_counts.sum(axis=1).iloc[:-1]
    ) == {512}
    targets = np.outer(cumulative.sum(axis=1), cumulative[-1] / cumulative[-1].sum())
    assert abs(cumulative - targets).max() <= tokens_per_doc + 1
