"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kithgraph.llm.arrays import from_binary, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_VECTORIZED_HASH_BYTES = 128


def build_byte_mask(byte_class: bytes) -> bytes:
    """Build a lookup table that flags word bytes, given as a regex character class."""
    return bytes(bool(re.fullmatch(byte_class, bytes([byte]))) for byte in range(256))


NON_WHITESPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_MASK = build_byte_mask(rb"[0-9a-z\x80-\xFF]")


def sliding_uint64_view(padded: bytes) -> np.ndarray:
    """Return a view of the uint64 at each byte offset. `padded` must end in 8 padding bytes."""
    return np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))


def hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. `padded` must end in 8 padding bytes."""
    chunks = sliding_uint64_view(padded)
    first_chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending) and offset < _MAX_VECTORIZED_HASH_BYTES:
        remaining = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
        offset = offset + 8
    for span, start, length in zip(
        pending, starts[pending], lengths[pending], strict=True
    ):
        hashes[span] = xxhash.xxh3_64_intdigest(padded[start : start + length])
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """The word spans of a batch of texts, with A-Z lowercased by default.

    The words of text `i` are at indices `offsets[i]:offsets[i + 1]`.
    """

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_mask: bytes, lower: bool = True
    ) -> TokenizedTexts:
        """Tokenize into maximal runs of the bytes in `byte_mask`, which must exclude line feed."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        values, text_offsets = from_binary(terminated, np.uint8)
        content = b"".join([b"\n", values, b"\n" * 8])
        content = content.lower() if lower else content
        is_word_byte = np.frombuffer(content.translate(byte_mask), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        offsets = np.searchsorted(starts, text_offsets + 1)
        return cls(content, starts, boundaries[1::2] - boundaries[::2], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.content, self.starts, self.lengths)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at `indices` to strings."""
        spans = zip(
            self.starts[indices].tolist(), self.lengths[indices].tolist(), strict=True
        )
        return [
            self.content[start : start + length].decode() for start, length in spans
        ]
