"""Levenshtein edit distance between sequences: insertions, deletions and substitutions."""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from kithgraph.llm import arrays

# Ukkonen's algorithm is quadratic in the number of edits. Myers's algorithm is cheaper once the
# squared edit count is well above the sequence length, or beyond this many edits in any case.
_DIAGONAL_MAX_EDITS = 500


def pairs_within_edit_distance(
    hashes: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Apply `within_edit_distance` to hash lists. Each column of `pairs` holds two list indices.

    Upper and lower bounds resolve most pairs without computing the edit distance.
    """
    starts = offsets[pairs]
    lengths = offsets[pairs + 1] - offsets[pairs]
    is_within = _distance_upper_bounds(hashes, starts, lengths) <= max_edits
    unresolved = np.flatnonzero(~is_within)
    for pair_idx in unresolved[
        _distance_lower_bounds(hashes, starts[:, unresolved], lengths[:, unresolved])
        <= max_edits[unresolved]
    ]:
        left, right = (
            hashes[offsets[i] : offsets[i + 1]].tolist() for i in pairs[:, pair_idx]
        )
        is_within[pair_idx] = within_edit_distance(
            left, right, int(max_edits[pair_idx])
        )
    return is_within


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`."""
    ukkonen_limit = min(16 + math.isqrt(len(left)), _DIAGONAL_MAX_EDITS)
    if _within_distance_ukkonen(left, right, min(max_edits, ukkonen_limit)):
        return True
    return max_edits > ukkonen_limit and edit_distance(left, right) <= max_edits


def edit_distance(left: Sequence, right: Sequence, block_bits: int = 8192) -> int:
    """Compute the distance with Myers's bit-vector algorithm (1999), processing `left` in blocks."""
    carries = [1] * len(right)
    for block_start in range(0, len(left), block_bits):
        block = left[block_start : block_start + block_bits]
        match_masks = defaultdict(int)
        for bit, item in enumerate(block):
            match_masks[item] |= 1 << bit
        high_bit = len(block) - 1
        block_mask = (1 << len(block)) - 1
        v_pos, v_neg = block_mask, 0
        for column, (item, carry) in enumerate(zip(right, carries, strict=True)):
            matches = match_masks.get(item, 0)
            vertical = matches | v_neg
            matches = matches | (carry < 0)
            horizontal = ((matches & v_pos) + v_pos ^ v_pos) | matches
            h_pos = v_neg | block_mask ^ (horizontal | v_pos)
            h_neg = v_pos & horizontal
            carries[column] = (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
            h_pos = h_pos << 1 | (carry > 0)
            h_neg = h_neg << 1 | (carry < 0)
            v_pos = (h_neg | block_mask ^ (vertical | h_pos)) & block_mask
            v_neg = h_pos & vertical
    return len(left) + sum(carries)


def _distance_upper_bounds(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an upper bound per pair: the number of positions at which the lists differ."""
    min_lengths = lengths.min(axis=0)
    left, right = (hashes[arrays.concat_ranges(start, min_lengths)] for start in starts)
    return lengths.max(axis=0) - arrays.segment_sums(
        left == right, arrays.lengths_to_offsets(min_lengths)
    )


def _distance_lower_bounds(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a lower bound per pair, counting items of the longer list missing from the shorter."""
    num_buckets = 2 * lengths.sum(axis=0) + 1
    bucket_offsets = arrays.lengths_to_offsets(num_buckets)

    def build_histogram(start: np.ndarray, length: np.ndarray) -> np.ndarray:
        items = hashes[arrays.concat_ranges(start, length)].view(np.int64)
        buckets = np.repeat(bucket_offsets[:-1], length) + items % np.repeat(
            num_buckets, length
        )
        return np.bincount(buckets, minlength=bucket_offsets[-1])

    left, right = map(build_histogram, starts, lengths)
    return (
        arrays.segment_sums(abs(left - right), bucket_offsets)
        + abs(lengths[0] - lengths[1])
    ) // 2


def _within_distance_ukkonen(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check that the distance is at most `max_edits` with Ukkonen's diagonal algorithm (1985).

    For each edit count, it tracks the furthest position in `left` reached on each diagonal, so
    nearly identical sequences take close to linear time.
    """
    target_diagonal = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        remaining, previous = max_edits - edits, furthest
        furthest = {}
        for diagonal in range(
            max(-edits, target_diagonal - remaining),
            min(edits, target_diagonal + remaining) + 1,
        ):
            end = min(len(left), len(right) - diagonal)
            substitution = previous.get(diagonal, -2) + 1
            deletion = previous.get(diagonal + 1, -2) + 1
            pos = min(end, max(substitution, deletion, previous.get(diagonal - 1, -2)))
            if pos >= max(0, -diagonal):
                while pos < end and left[pos] == right[pos + diagonal]:
                    pos += 1
                furthest[diagonal] = pos
        if furthest.get(target_diagonal) == len(left):
            return True
    return False
