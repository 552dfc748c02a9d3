"""Positional inverted index over a corpus, with exact and proximity phrase search.

As in a search engine, the index is partitioned by document into segments. This keeps posting lists
short even for the most frequent terms, and lets each segment be searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, pmod, size, xxhash64

from kithgraph.llm import arrays
from kithgraph.llm.tasks import map_batches, map_groups
from kithgraph.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from kithgraph.storage.scratch import materialize, save_scratch_table

# Each segment has one row per `term`, plus a directory row with a null term. That row lists the
# segment's `documents`, and its `positions` hold each document's start and the last one's end.
_POSTINGS_SCHEMA = "segment long, term long, positions binary, documents array<long>"
_MATCHES_SCHEMA = "key long, phrase_id long, start long, end long, exact boolean"

_SEGMENT_BYTES = 4 * 2**20
# Phrases are searched in blocks of about this many words to limit the broadcast size.
_BLOCK_WORDS = 2_000_000
_CANDIDATES_PER_BATCH = 2**19


@dataclass(frozen=True)
class PhraseIndex:
    """Index backed by a postings table. Words are alphanumeric runs, with A-Z lowercased."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        path: str | None = None,
        segment_bytes: int = _SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index `text` by its unique `key`, writing to a new `path` or to scratch storage."""
        texts = texts.select("key", "text")
        postings = map_batches(
            texts, _build_postings, _POSTINGS_SCHEMA, "text", segment_bytes
        )
        if path is None:
            return cls(materialize(postings))
        postings.write.parquet(path)
        return cls.open(texts.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def word_counts(self) -> DataFrame:
        """Return the `key` and `n_words` of every indexed document."""

        def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            bounds, offsets = arrays.delta_decode(batch["positions"])
            n_words = np.delete(np.diff(bounds), offsets[1:-1] - 1)
            yield pa.record_batch(
                {"key": batch["documents"].flatten(), "n_words": n_words}
            )

        return map_batches(
            self.postings.where("term IS NULL"), count_words, "key long, n_words long"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_words: int = _BLOCK_WORDS
    ) -> DataFrame:
        """Search for phrases, given as rows of `phrase_id` and `terms` (one or more word hashes).

        A phrase matches where its words occur in order with at most `slop` intervening words. The
        result has the document `key`, the `phrase_id`, the word range `start:end`, and whether the
        match is `exact`. Phrases may share an id, in which case their spans are merged, separately
        for exact and inexact matches.
        """
        saved = save_scratch_table(phrases, words=F.sum(size("terms")))
        num_blocks = max(1, -(-(saved.figures["words"] or 0) // block_words))
        block_id = pmod(xxhash64("phrase_id", "terms"), num_blocks)
        matches = [
            self._search_block(saved.frame.where(block_id == i), slop)
            for i in range(num_blocks)
        ]
        return reduce(DataFrame.union, matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        table = phrases.toArrow()
        broadcast_block = phrases.sparkSession.sparkContext.broadcast(
            _PhraseBlock.of(table)
        )
        terms = broadcast(phrases.select(explode("terms").alias("term")).distinct())
        posting_lists = self.postings.join(terms, "term", "left_semi")
        return map_groups(
            posting_lists.unionByName(self.postings.where("term IS NULL")),
            "segment",
            lambda postings: broadcast_block.value.matches(_Segment.of(postings), slop),
            _MATCHES_SCHEMA,
        )


def _build_postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Build the postings for one segment, using its first document's key as the segment id."""
    words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_MASK)
    codes, terms = pd.factorize(words.hashes().view(np.int64))
    positions = np.r_[
        words.offsets, np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    ]
    lengths = np.r_[len(words.offsets), np.bincount(codes)]
    documents = arrays.to_list_array(batch["key"], np.array([0, len(batch)]))
    yield pa.record_batch(
        {
            "segment": pa.repeat(batch["key"][0], len(lengths)),
            "term": pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(terms)]),
            "positions": arrays.delta_encode(
                positions, arrays.lengths_to_offsets(lengths)
            ),
            "documents": pa.concat_arrays(
                [documents, pa.nulls(len(terms), documents.type)]
            ),
        }
    )


@dataclass(frozen=True)
class _Segment:
    """A subset of a segment's posting lists, packed in sorted `entries` as `list_id << 32 | pos`."""

    terms: pd.Index
    entries: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table) -> _Segment:
        posting_lists = postings.filter(postings["term"].is_valid())
        directory = postings.filter(postings["term"].is_null())
        positions, offsets = arrays.delta_decode(posting_lists["positions"])
        entries = arrays.parent_indices(np.diff(offsets)) << 32 | positions
        return cls(
            pd.Index(posting_lists["term"].to_numpy()),
            np.r_[entries, (len(offsets) + 1) << 32],
            offsets,
            arrays.from_list_array(directory["documents"])[0],
            arrays.delta_decode(directory["positions"])[0],
        )

    def next_position(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position >= `positions`, or one far past the segment if none."""
        base = list_ids << 32
        return self.entries[np.searchsorted(self.entries, base + positions)] - base

    def find(self, list_ids: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, start and end of matches, for phrases given as rows of posting list ids."""
        frequencies = np.diff(self.offsets)[list_ids]
        rarest_first = np.argsort(frequencies, axis=1)
        min_frequencies = frequencies.min(axis=1)
        for batch_slice in arrays.slices_by_weight(
            min_frequencies * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            rows = np.arange(batch_slice.start, batch_slice.stop)
            list_starts = self.offsets[list_ids[rows, rarest_first[rows, 0]]]
            anchors = (
                self.entries[
                    arrays.concat_ranges(list_starts, min_frequencies[batch_slice])
                ]
                & 0xFFFFFFFF
            )
            rows = np.repeat(rows, min_frequencies[batch_slice])
            starts = (anchors - rarest_first[rows, 0])[:, None] - np.arange(slop + 1)
            rows, starts = np.divmod(
                np.unique((rows[:, None] << 32 | starts)[starts >= 0]), 2**32
            )
            for rank in range(1, list_ids.shape[1]):
                word_indices = rarest_first[rows, rank]
                expected = starts + word_indices
                within_slop = (
                    self.next_position(list_ids[rows, word_indices], expected)
                    <= expected + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            yield self._in_order(list_ids, rows, starts, slop)

    def _in_order(
        self, list_ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Keep the candidates whose words occur in order, within `slop`, in a single document."""
        length = list_ids.shape[1]
        ends, is_match = starts + length, True
        if slop:
            ends = starts
            for word_index in range(length):
                ends = self.next_position(list_ids[rows, word_index], ends) + 1
                ends = np.minimum(ends, starts + length + slop + 1)
            first_word_matches = self.next_position(list_ids[rows, 0], starts) == starts
            is_match = first_word_matches & (ends - starts <= length + slop)
        is_match &= ends <= self.bounds[np.searchsorted(self.bounds, starts, "right")]
        return rows[is_match], starts[is_match], ends[is_match]


@dataclass(frozen=True)
class _PhraseBlock:
    """Phrases grouped by length, each stored as an id and its words' indices into `terms`."""

    terms: np.ndarray
    by_length: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, phrases: pa.Table) -> _PhraseBlock:
        hashes, offsets = arrays.from_list_array(phrases["terms"])
        codes, terms = pd.factorize(hashes)
        phrase_ids = phrases["phrase_id"].to_numpy()
        lengths = np.diff(offsets)
        by_length = [
            (
                phrase_ids[lengths == length],
                codes[offsets[:-1][lengths == length, None] + range(length)],
            )
            for length in np.unique(lengths)
        ]
        return cls(terms, by_length)

    def matches(self, segment: _Segment, slop: int) -> pa.RecordBatch:
        term_to_list_id = segment.terms.get_indexer(self.terms)
        spans = [np.zeros((5, 0), np.int64)]
        for phrase_ids, codes in self.by_length:
            list_ids = term_to_list_id[codes]
            has_all_terms = (list_ids >= 0).all(axis=1)
            for rows, starts, ends in segment.find(list_ids[has_all_terms], slop):
                doc_indices = np.searchsorted(segment.bounds, starts, "right") - 1
                exact = ends - starts == list_ids.shape[1]
                spans.append(
                    _merge_match_spans(
                        doc_indices,
                        phrase_ids[has_all_terms][rows],
                        exact,
                        starts,
                        ends,
                    )
                )
        doc_indices, phrase_ids, exact, starts, ends = _merge_match_spans(
            *np.hstack(spans)
        )
        return pa.record_batch(
            {
                "key": segment.keys[doc_indices],
                "phrase_id": phrase_ids,
                "start": starts - segment.bounds[doc_indices],
                "end": ends - segment.bounds[doc_indices],
                "exact": exact.astype(bool),
            }
        )


def _merge_match_spans(
    doc_indices: np.ndarray,
    phrase_ids: np.ndarray,
    exact: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Merge spans within each (document, phrase id, exact) group; return the same five columns."""
    group_keys, group_ids = np.unique(
        [doc_indices, phrase_ids, exact], axis=1, return_inverse=True
    )
    starts, ends = arrays.merge_spans(group_ids << 32 | starts, group_ids << 32 | ends)
    return np.vstack(
        [group_keys[:, starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
    )
