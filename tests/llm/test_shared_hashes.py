"""Test the shuffle of packed hashes against an in-memory count."""

import random
from collections import Counter

import numpy as np
import pytest

from kithgraph.llm import arrays
from kithgraph.llm.shared_hashes import HOT_HASH_COUNT, Occurrences, shared_hashes


@pytest.mark.side_by_side
@pytest.mark.parametrize("expected", [1_000, 10**13], ids=["one_hop", "two_hops"])
def test_returns_shared_hashes_per_key_in_ascending_frequency(large, expected):
    def extract_occurrences(batch):
        hashes, offsets = arrays.from_list_array(batch["own"])
        return Occurrences(
            np.repeat(batch["key"], np.diff(offsets)), hashes.view(np.uint64)
        )

    rng = random.Random(1)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(80)]
    hashes_by_key = {key: [0, *rng.sample(range(1, 400), 9)] for key in keys}
    counts = Counter(
        value for key_hashes in hashes_by_key.values() for value in key_hashes
    )
    tag_by_hash = {
        value: count if count <= 6 else HOT_HASH_COUNT
        for value, count in counts.items()
    }
    hashes_df = large.createDataFrame(
        hashes_by_key.items(), "key long, own array<long>"
    )
    actual = shared_hashes(
        hashes_df, extract_occurrences, expected, sized_by=None
    ).collect()
    assert {
        row.key: list(zip(row.tags, row.hashes, strict=True)) for row in actual
    } == {
        key: sorted(
            (tag_by_hash[value], value)
            for value in key_hashes
            if tag_by_hash[value] > 1
        )
        for key, key_hashes in hashes_by_key.items()
    }
