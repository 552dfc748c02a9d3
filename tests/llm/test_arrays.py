"""Tests for the ragged-array and tokenization helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from kithgraph.llm import arrays
from kithgraph.llm.words import ALPHANUMERIC_MASK, NON_WHITESPACE_MASK, TokenizedTexts
from tests.llm import brute_force


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_delta_encoding_round_trips(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, lists)), np.int64))
    decoded, decoded_offsets = arrays.delta_decode(arrays.delta_encode(values, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@given(st.lists(st.none() | st.text("aA É\0\t\n\v\x1c\xa0_9😀")))
def test_tokenization_matches_reference_regex(texts):
    patterns = {
        NON_WHITESPACE_MASK: brute_force.WHITESPACE_TOKEN_PATTERN,
        ALPHANUMERIC_MASK: brute_force.ALPHANUMERIC_TOKEN_PATTERN,
    }
    for mask, pattern in patterns.items():
        tokenized = TokenizedTexts.of(
            pa.array(["skipped", *texts], pa.string())[1:], mask
        )
        expected = [brute_force.tokenize(text, pattern) for text in texts]
        assert tokenized.counts.tolist() == list(map(len, expected))
        assert tokenized.spelled(np.arange(len(tokenized.starts))) == sum(expected, [])


def test_every_byte_of_a_word_affects_its_hash():
    sizes = [1, 7, 8, 9, 16, 17, 128, 129, 300]
    words = [
        "a" * pos + "b" + "a" * (size - pos - 1)
        for size in sizes
        for pos in range(size)
    ]
    hashes = (
        TokenizedTexts.of(pa.array([" ".join(words)] * 2), NON_WHITESPACE_MASK)
        .hashes()
        .reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(words)
