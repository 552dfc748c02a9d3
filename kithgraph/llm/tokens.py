"""Encode batches of text as token IDs using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kithgraph.llm.arrays import lengths_to_offsets, concat_ranges
from kithgraph.llm.words import NON_WHITESPACE_MASK, TokenizedTexts
from kithgraph.storage.folders import Folder

_CACHE_SLOTS = 2**22
_CACHE_IDS = 2**23
_STRINGS_PER_CALL = 2_048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{folder.rstrip('/')}/{name}"


@dataclass
class Vocabulary:
    """A serialized tokenizer definition that lazily builds its encoder once per process."""

    definition: str
    dtype: type
    _encoder: TextEncoder | None = None

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
        """Read a vocabulary file (a few megabytes) and broadcast it to the executors."""
        folder, name = os.path.split(
            path if ":" in path else f"file:{os.path.abspath(path)}"
        )
        definition = Folder(spark, folder).read_note(name)
        if not definition:
            raise FileNotFoundError(path)
        max_token_id = max(Tokenizer.from_str(definition).get_vocab().values())
        dtype = np.uint16 if max_token_id < 2**16 else np.uint32
        return spark.sparkContext.broadcast(cls(definition, dtype))

    @property
    def encoder(self) -> TextEncoder:
        if self._encoder is None:
            text_encoder = TextEncoder(Tokenizer.from_str(self.definition), self.dtype)
            end_of_word_suffix = json.loads(self.definition)["model"].get(
                "end_of_word_suffix"
            )
            can_cache_words = end_of_word_suffix and text_encoder.ignores_blanks()
            self._encoder = (
                WordEncoder(text_encoder.tokenizer, self.dtype)
                if can_cache_words
                else text_encoder
            )
        return self._encoder


class TextEncoder:
    """Tokenizes each text in full, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer, dtype: type):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.dtype = dtype

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        return self._tokenize(texts.fill_null("").to_pylist())

    def ignores_blanks(self) -> bool:
        """Check whether words get the same token IDs regardless of surrounding whitespace."""
        words = ["It's", "(1,", "'s", "é", "x)."]
        joined = " {}\t{}\n{}\v\f{}\r\n {}\n".format(*words)
        return np.array_equal(self._tokenize(words)[0], self._tokenize([joined])[0])

    def _tokenize(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for start in range(0, len(strings), _STRINGS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), self.dtype, offsets[-1]),
            offsets,
        )


class WordEncoder(TextEncoder):
    """Keeps a bounded per-word cache of token IDs and tokenizes only the cache misses.

    Requires a tokenizer that ignores whitespace. The IDs match `TextEncoder` at a fraction of the cost.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: type):
        super().__init__(tokenizer, dtype)
        self._hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self._spans = np.zeros((_CACHE_SLOTS, 2), np.int32)
        self._ids = np.zeros(0, dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _CACHE_IDS:
            self._hashes[:], self._ids = 0, self._ids[:0]
        words = TokenizedTexts.of(texts, NON_WHITESPACE_MASK, lower=False)
        hashes = words.hashes()
        slots = (hashes % np.uint64(_CACHE_SLOTS)).view(np.int64)
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_idx]
        ids, offsets = self._tokenize(words.spelled(unique_misses))
        spans[misses] = np.column_stack(
            [len(self._ids) + offsets[:-1], np.diff(offsets)]
        )[inverse]
        self._ids = np.concatenate([self._ids, ids])
        to_cache = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self._hashes[slots[to_cache]], self._spans[slots[to_cache]] = (
            hashes[to_cache],
            spans[to_cache],
        )
        starts, lengths = spans.T.astype(np.int64, order="C")
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )
