"""Exact substring deduplication: remove long repeated substrings using a suffix array.

The task is described in Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022). A byte-level suffix array would be many times the size of the corpus, so this one is built
over phrases. Texts are split by content-defined chunking at minimizers, so every occurrence of a
repeated substring gets the same phrase boundaries, except near its two ends.

1. Encode each phrase as a symbol. Drop unique symbols, which cannot be part of a repeat.
2. Sort the suffixes of the remaining symbols with the difference cover (DC3) algorithm.
3. Compare each suffix with its neighbours in sorted order to get its longest common prefix (LCP)
   with any other suffix. An LCP of at least `length` bytes is a repeat.
4. A repeat may begin and end inside a phrase, so check the windows around its boundaries at every
   byte offset, against the suffixes sorted next to it. The result is exact to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    octet_length,
    size,
    sort_array,
    struct,
)

from kithgraph.llm import arrays
from kithgraph.llm.corpus import Corpus, hint_hash_join
from kithgraph.llm.shared_hashes import Occurrences, shared_hashes
from kithgraph.llm.suffix_array import scan_sorted, suffix_ranks
from kithgraph.llm.tasks import map_batches, slices_by_bytes
from kithgraph.llm.words import sliding_uint64_view, hash_spans
from kithgraph.operators.skew import lookup_join
from kithgraph.storage.scratch import (
    ScratchTable,
    materialize,
    save_scratch_table,
    compute_and_save,
)

# Size of the byte n-grams that are hashed to choose phrase boundaries.
_GRAM_BYTES = 8
# A symbol's low byte stores its phrase length. The gap symbol between phrase runs has length 0.
_LENGTH_MASK = 0xFF
_GAP_SYMBOL = 0x100
_BATCH_SIZE = 2**16
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_SHARED_PREFIX_SCHEMA = (
    "key long, start long, shared long, core long, rank long, edge binary"
)


def remove_repeats(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, `end`) and the `kept` UTF-8
    bytes, which may be split mid-character. All occurrences are removed, including those that
    overlap or are in the same document. Matches never cross document boundaries. Null text is
    treated as empty. Duplicate input rows each get an output row and count as repeats of each other.
    """
    corpus = Corpus.of(docs)
    chunker = PhraseChunker(length)
    texts = corpus.texts
    sequences = _encode_shared_phrases(texts, chunker)
    suffixes = compute_and_save(
        docs.sparkSession, lambda: _shared_prefixes(sequences, chunker)
    ).frame
    confirmed_spans = suffixes.where(col("shared") >= length).selectExpr(
        "key", "start", "start + shared"
    )
    boundary_spans = _find_boundary_repeats(texts, suffixes, chunker)
    spans = (
        boundary_spans.union(confirmed_spans)
        .union(sequences.frame.select("key", inline("periodic")))
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .select(
            "key", col("spans.start").alias("starts"), col("spans.end").alias("ends")
        )
    )
    return map_batches(
        texts.join(hint_hash_join(materialize(spans)), "key", "left"),
        _remove_spans,
        f"doc_id long, n_bytes long, removed {_SPANS_SCHEMA}, kept binary",
        sized_by="text",
    )


@dataclass(frozen=True)
class PhraseChunker:
    """Splits text before each minimizer, the lowest-hashing 8-gram in `reach` consecutive offsets."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2 * _GRAM_BYTES:
            raise ValueError(f"a repeat must have at least {2 * _GRAM_BYTES} bytes")

    @property
    def reach(self) -> int:
        """Maximum phrase length. A substring's anchor (first boundary) is within this many bytes."""
        return min(self.length // 4, _LENGTH_MASK)

    @property
    def core(self) -> int:
        """Minimum bytes of complete phrases shared by two equal substrings of `length` bytes."""
        return self.length - 2 * (self.reach - 1) - _GRAM_BYTES

    def anchors(self, padded: bytes) -> np.ndarray:
        """Return the anchor for each byte offset. `padded` must end in `reach + 8` padding bytes."""
        grams = sliding_uint64_view(padded)
        anchors = np.empty(len(grams) - self.reach + 1, np.int32)
        for start in range(0, len(anchors), _BATCH_SIZE):
            hashes = arrays.mix64(
                grams[start : start + _BATCH_SIZE + self.reach - 1]
            ).view(np.int64)
            minima = hashes & -(2**32) | np.arange(start, start + len(hashes))
            width = 1
            while width < self.reach:
                step = min(width, self.reach - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            anchors[start : start + _BATCH_SIZE] = minima
        return anchors

    def phrases(self, batch: pa.RecordBatch) -> Occurrences:
        """Return the symbol and start offset of each phrase with both boundaries in the same text."""
        padded, offsets = self._joined(batch["text"])
        anchors = self.anchors(padded)
        boundaries = anchors[arrays.run_offsets(anchors)[:-1]].astype(np.int64)
        boundaries = boundaries[boundaries < offsets[-1]]
        text_idx = np.searchsorted(offsets, boundaries, "right") - 1
        complete = np.flatnonzero(text_idx[1:] == text_idx[:-1])
        starts = boundaries[complete]
        lengths = np.diff(boundaries)[complete]
        text_idx = text_idx[complete]
        hashes = hash_spans(padded, starts, lengths) >> np.uint64(9) << np.uint64(8)
        symbols = hashes | lengths.view(np.uint64)
        return Occurrences(
            batch["key"].to_numpy()[text_idx], symbols, starts - offsets[text_idx]
        )

    def strings(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Concatenate each text's shared-phrase runs of at least `core` bytes, with a gap after each.

        A long run of one repeated phrase is already a repeat and is reported in `periodic`. Its
        middle is dropped, because its ends contain the same substrings.
        """
        symbols, offsets = arrays.from_list_array(batch["hashes"])
        starts, _ = arrays.from_list_array(batch["tags"])
        text_idx = arrays.parent_indices(np.diff(offsets))
        symbol_runs = arrays.run_offsets(
            text_idx, starts - _byte_offsets(symbols)[:-1], symbols
        )
        run_starts = starts[symbol_runs[:-1]]
        run_ends = starts[symbol_runs[1:] - 1]
        run_sizes = np.diff(symbol_runs)
        is_periodic = run_ends - run_starts > 4 * self.length
        periodic = pa.StructArray.from_arrays(
            [run_starts[is_periodic], run_ends[is_periodic]], ["start", "end"]
        )
        periodic_text_idx = text_idx[symbol_runs[:-1]][is_periodic]
        edge_distance = np.minimum(
            starts - np.repeat(run_starts, run_sizes),
            np.repeat(run_ends, run_sizes) - starts,
        )
        symbols, starts, text_idx = np.array([symbols, starts, text_idx])[
            :, edge_distance <= 2 * self.length
        ]

        phrase_runs = arrays.run_offsets(text_idx, starts - _byte_offsets(symbols)[:-1])
        is_long_enough = (
            arrays.segment_sums(symbols & _LENGTH_MASK, phrase_runs) >= self.core
        )
        mask = np.repeat(is_long_enough, np.diff(phrase_runs))
        gaps = np.diff(phrase_runs)[is_long_enough].cumsum()
        text_idx = np.insert(text_idx[mask], gaps, text_idx[mask][gaps - 1])
        symbols = np.insert(symbols[mask], gaps, _GAP_SYMBOL)
        starts = np.insert(starts[mask], gaps, 0)
        offsets = arrays.run_offsets(text_idx)
        periodic_offsets = np.searchsorted(
            periodic_text_idx, np.r_[text_idx[offsets[:-1]], len(batch)]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[offsets[:-1]]),
                "symbols": arrays.to_list_array(symbols, offsets),
                "starts": arrays.to_list_array(starts, offsets),
                "depth": np.maximum.reduceat(
                    _min_covering_phrases(symbols, self.length), offsets[:-1]
                ),
                "periodic": arrays.to_list_array(periodic, periodic_offsets),
            }
        )

    def prefixes(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each ranked suffix of at least `core` bytes, with its leading symbols as `prefix`."""
        symbols, offsets = arrays.from_list_array(batch["symbols"])
        keys = np.repeat(batch["key"].to_numpy(), np.diff(offsets))
        starts, ranks = (
            arrays.from_list_array(batch[name])[0] for name in ("starts", "ranks")
        )
        counts = _min_covering_phrases(symbols, self.length)
        byte_offsets = _byte_offsets(symbols)
        prefix_bytes = (
            byte_offsets[np.arange(len(symbols)) + counts] - byte_offsets[:-1]
        )
        positions = np.flatnonzero(prefix_bytes >= self.core)
        for chunk in arrays.slices_by_weight(counts[positions], 4 * _BATCH_SIZE):
            idx = positions[chunk]
            prefix_symbols = symbols[arrays.concat_ranges(idx, counts[idx])]
            columns = {"key": keys[idx], "start": starts[idx], "rank": ranks[idx]}
            prefixes = arrays.to_binary(
                prefix_symbols, arrays.lengths_to_offsets(counts[idx])
            )
            yield pa.record_batch({**columns, "prefix": prefixes})

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each sorted suffix's LCP with a neighbour as `shared`, if it is at least `core` bytes.

        A suffix may produce two rows. The first and last suffixes keep their prefix in `edge`.
        """
        last_row = None
        for batch in batches:
            for chunk in slices_by_bytes(batch["prefix"]):
                rows = (
                    batch[chunk]
                    if last_row is None
                    else pa.concat_batches([last_row, batch[chunk]])
                )
                if last_row is None:
                    yield self._compared(rows[:1], as_edge=True)
                yield self._compared(rows)
                last_row = rows[-1:]
        if last_row is not None:
            yield self._compared(last_row, as_edge=True)

    def windows(self, batch: pa.RecordBatch) -> Occurrences:
        """Return the hash and start of each `length`-byte window whose phrases a candidate shares."""
        padded, offsets = self._joined(batch["text"])
        anchors = self.anchors(padded)
        starts, list_offsets = arrays.from_list_array(batch["starts"])
        lcp, _ = arrays.from_list_array(batch["shared"])
        text_idx = arrays.parent_indices(np.diff(list_offsets))
        starts = (starts + offsets[text_idx]).astype(np.int32)
        last_anchor_offset = self.length - self.reach - _GRAM_BYTES + 1
        range_stops = np.minimum.reduce(
            [
                np.searchsorted(anchors, starts, "right"),
                np.searchsorted(anchors, starts + lcp.astype(np.int32), "right")
                - last_anchor_offset,
                offsets[text_idx + 1] - self.length + 1,
            ]
        )
        range_starts = np.maximum(np.searchsorted(anchors, starts), offsets[text_idx])
        counts = np.maximum(range_stops - range_starts, 0)
        positions = arrays.concat_ranges(range_starts, counts)
        text_idx = np.repeat(text_idx, counts)
        hashes = _rolling_hashes(
            np.frombuffer(padded, np.uint8), positions, self.length
        )
        return Occurrences(
            batch["key"].to_numpy()[text_idx], hashes, positions - offsets[text_idx]
        )

    def covered(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Merge repeated windows with consecutive start offsets into spans."""
        for chunk in arrays.slices_by_weight(
            batch["tags"].value_lengths().to_numpy(), 8 * _BATCH_SIZE
        ):
            starts, offsets = arrays.from_list_array(batch["tags"][chunk])
            keys = np.repeat(batch["key"][chunk].to_numpy(), np.diff(offsets))
            runs = arrays.run_offsets(keys, starts - np.arange(len(starts)))
            ends = starts[runs[1:] - 1] + self.length
            yield pa.record_batch(
                {"key": keys[runs[:-1]], "start": starts[runs[:-1]], "end": ends}
            )

    def _joined(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        content, offsets = arrays.from_binary(texts, np.uint8)
        return b"".join([content, bytes(self.reach + _GRAM_BYTES)]), offsets

    def _compared(self, rows: pa.RecordBatch, as_edge: bool = False) -> pa.RecordBatch:
        symbols, offsets = arrays.from_binary(rows["prefix"], np.int64)
        starts = offsets[:-1]
        counts = np.diff(offsets)
        byte_offsets = _byte_offsets(symbols)
        min_counts = np.minimum(counts[:-1], counts[1:])
        left = arrays.concat_ranges(starts[:-1], min_counts)
        right = arrays.concat_ranges(starts[1:], min_counts)
        mismatches = np.r_[left[symbols[left] != symbols[right]], len(symbols)]
        first_mismatch = mismatches[np.searchsorted(mismatches, starts[:-1])]
        pair_lcp = (
            byte_offsets[np.minimum(first_mismatch, starts[:-1] + min_counts)]
            - byte_offsets[starts[:-1]]
        )
        lcp = np.maximum(np.r_[0, pair_lcp], np.r_[pair_lcp, 0])
        rel_offsets = byte_offsets[:-1] - np.repeat(byte_offsets[starts], counts)
        core_hashes = arrays.mix64((symbols ^ rel_offsets << 8).view(np.uint64)) * (
            rel_offsets < self.core
        )
        result = pa.record_batch(
            {
                "key": rows["key"],
                "start": rows["start"],
                "shared": lcp,
                "core": arrays.segment_sums(core_hashes, offsets).view(np.int64),
                "rank": rows["rank"],
                "edge": rows["prefix"] if as_edge else pa.nulls(len(rows), pa.binary()),
            }
        )
        return result if as_edge else result.filter(lcp >= self.core)


def _encode_shared_phrases(texts: DataFrame, chunker: PhraseChunker) -> ScratchTable:
    """Save the symbol sequences to sort, and the maximum symbols (`depth`) covering `length` bytes."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    phrases = shared_hashes(texts, chunker.phrases, 2 * total_bytes // chunker.reach)
    schema = f"key long, symbols array<long>, starts array<long>, depth long, periodic {_SPANS_SCHEMA}"
    return save_scratch_table(
        map_batches(phrases, chunker.strings, schema), depth=F.max("depth")
    )


def _shared_prefixes(sequences: ScratchTable, chunker: PhraseChunker) -> DataFrame:
    """Return suffixes with an LCP of at least `core` bytes: `key`, `start`, `shared`, `core` hash."""
    ranks = suffix_ranks(sequences.frame, sequences.figures["depth"] or 0)

    sort_cols = ["rank", "key", "start"]
    schema = "key long, start long, rank long, prefix binary"
    prefixes = map_batches(
        sequences.frame.join(ranks.frame, "key"), chunker.prefixes, schema
    )
    local_lcp = scan_sorted(
        prefixes, sort_cols, chunker.compare, _SHARED_PREFIX_SCHEMA
    ).frame
    # A partition's first and last suffixes have neighbours in other partitions. Compare them in one small task.
    edges = (
        local_lcp.where("edge IS NOT NULL")
        .selectExpr(*sort_cols, "edge AS prefix")
        .distinct()
    )
    edge_lcp = (
        edges.repartition(1)
        .sortWithinPartitions(sort_cols)
        .mapInArrow(chunker.compare, _SHARED_PREFIX_SCHEMA)
    )
    return (
        local_lcp.union(edge_lcp)
        .where(col("shared") >= chunker.core)
        .drop("rank", "edge")
    )


def _find_boundary_repeats(
    texts: DataFrame, suffixes: DataFrame, chunker: PhraseChunker
) -> DataFrame:
    """Return repeat spans (`key`, `start`, `end`) that phrase-level matching may have missed.

    A suffix is `settled` if confirmed repeats cover every window anchored at it. Windows are hashed
    for all unsettled suffixes and for their candidate matches, which have the same `core` hash.
    """
    is_confirmed = col("shared") >= chunker.length
    doc_window = Window.partitionBy("key").orderBy("start")
    has_prior_repeat = F.max(is_confirmed).over(
        doc_window.rangeBetween(-chunker.length, 1 - chunker.reach)
    )
    unsettled = suffixes.withColumn("settled", is_confirmed & has_prior_repeat).where(
        "settled IS NOT TRUE"
    )
    candidates = (
        lookup_join(
            suffixes, unsettled.select("core").distinct(), ["core"], "left_semi"
        )
        .repartition("key")
        .groupBy("key", "start")
        .agg(F.max("shared").alias("shared"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "shared"))).alias("at"))
    )
    candidate_texts = save_scratch_table(
        texts.join(hint_hash_join(candidates), "key").selectExpr(
            "key", "text", "at.start AS starts", "at.shared AS shared"
        ),
        anchors=F.sum(size("starts")),
    )
    expected_hashes = (candidate_texts.figures["anchors"] or 0) * chunker.reach // 2
    repeated_windows = shared_hashes(
        candidate_texts.frame, chunker.windows, expected_hashes
    ).select("key", "tags")
    return map_batches(
        repeated_windows, chunker.covered, "key long, start long, end long"
    )


def _byte_offsets(symbols: np.ndarray) -> np.ndarray:
    return arrays.lengths_to_offsets(symbols & _LENGTH_MASK)


def _min_covering_phrases(symbols: np.ndarray, n_bytes: int) -> np.ndarray:
    """Count the phrases needed from each position to cover `n_bytes`, stopping at the next gap."""
    byte_offsets = _byte_offsets(symbols)
    positions = np.arange(len(symbols))
    gaps = np.flatnonzero(symbols == _GAP_SYMBOL)
    stops = np.searchsorted(byte_offsets, byte_offsets[:-1] + n_bytes)
    return np.minimum(stops, gaps[np.searchsorted(gaps, positions)]) - positions


def _rolling_hashes(content: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of the `length` bytes at each of `starts`, which must be ascending."""
    base = 0x9E3779B97F4A7C15
    powers, inverse_powers = (
        np.full(_BATCH_SIZE + length, factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    byte_hashes = arrays.mix64(np.arange(1, 257, dtype=np.uint64))
    hashes = np.empty(len(starts), np.uint64)
    for first, stop in pairwise(arrays.run_offsets(starts // _BATCH_SIZE)):
        rel_starts = starts[first:stop] - starts[first]
        terms = byte_hashes[content[starts[first] : starts[stop - 1] + length]]
        prefix_sums = np.r_[np.uint64(0), (terms * powers[: len(terms)]).cumsum()]
        hashes[first:stop] = (
            prefix_sums[rel_starts + length] - prefix_sums[rel_starts]
        ) * inverse_powers[rel_starts]
    return hashes


def _remove_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    content, offsets = arrays.from_binary(batch["text"], np.uint8)
    starts, list_offsets = arrays.from_list_array(batch["starts"])
    ends, _ = arrays.from_list_array(batch["ends"])
    text_idx = arrays.parent_indices(np.diff(list_offsets)) << 32
    starts, ends = arrays.merge_spans(text_idx | starts, text_idx | ends)
    text_idx = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    list_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
    boundaries = np.column_stack([starts, ends]) + offsets[text_idx, None]
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(content))
    kept_bytes = content[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_list_array(removed_spans, list_offsets),
            "kept": arrays.to_binary(
                kept_bytes,
                offsets - arrays.lengths_to_offsets(ends - starts)[list_offsets],
            ),
        }
    )
