"""Remove exact and near-duplicate lines across a corpus.

Each line is normalized to its words: runs of letters and digits, with A-Z lowercased. One edit
changes at most three of a line's word trigrams. By the pigeonhole principle, two lines within k
edits therefore share one of their first 3k + 1 n-grams under any global ordering (Xiao, Wang and
Lin, "Ed-Join", 2008). Distinct normalized lines are grouped into neighbourhoods by their rarest
n-grams, which never separates a similar pair. `line_links` then searches each neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    first,
    get,
    isnull,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from kithgraph.functions.ids import uniform_hash
from kithgraph.llm import arrays
from kithgraph.llm.corpus import (
    Corpus,
    hint_hash_join,
    dedup_priority,
    unique_column_name,
)
from kithgraph.llm.line_links import similar_lines
from kithgraph.llm.linking import groups_from_links
from kithgraph.llm.neighbourhoods import neighbourhoods
from kithgraph.llm.tasks import map_batches, map_groups
from kithgraph.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from kithgraph.operators.skew import HotKeys, lookup_join, with_group_aggregates
from kithgraph.storage.scratch import (
    ScratchTable,
    materialize,
    save_scratch_table,
    compute_and_save,
)

_LINES_SCHEMA = "key long, doc_id long, line_no long, node long, words long"
_MAX_NGRAM_LENGTH = 3
# Rarity only affects n-gram order. A poor estimate adds candidates but never loses a link.
_FREQUENCY_SAMPLE_WORDS = 1_000_000
_RARITY_SLOTS, _SLOTS_PER_ROW = 2**22, 2**18
_RAREST_WORD, _RAREST_GRAM = 85, 255


@dataclass(frozen=True)
class LineMatch:
    """Similarity threshold for treating two lines as duplicates.

    Two lines match if word insertions, deletions and substitutions turn one into the other while
    preserving at least `percent` of the longer line. Every matching pair is linked.
    """

    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def gram_words(self) -> int:
        """The n-gram length, short enough that the allowed edits cannot change every n-gram."""
        return min(_MAX_NGRAM_LENGTH, 100 // max(100 - self.percent, 1))

    @property
    def least_shared(self) -> int:
        """The minimum number of n-grams that survive the allowed edits, for any line length."""
        return _MAX_NGRAM_LENGTH if self.gram_words == _MAX_NGRAM_LENGTH else 1

    def grams(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes, zero-padded around each line, and the n-gram hashes."""
        padding = self.gram_words - 1
        offsets = arrays.lengths_to_offsets(counts + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[arrays.concat_ranges(offsets[:-1] + padding, counts)] = hashes
        rolling_hashes = padded[: offsets[-1]].copy()
        for shift in range(1, self.gram_words):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        return padded, arrays.mix64(rolling_hashes)

    def most_spoiled(self, word_counts: np.ndarray) -> np.ndarray:
        """Return an upper bound on a line's n-grams missing from a similar line of any length."""
        return self.gram_words * (100 - self.percent) * word_counts // 100

    def prefixes(
        self, lines: pa.Array, rarities: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (line index, n-gram) pairs for each line's rarest n-grams. Similar lines share one."""
        words = TokenizedTexts.of(lines, ALPHANUMERIC_MASK)
        return self.rarest_grams(words.hashes(), words.counts, rarities)

    def rarest_grams(
        self, hashes: np.ndarray, counts: np.ndarray, rarities: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute `prefixes` from word hashes. Similar lines share at least `least_shared` n-grams."""
        padded, ngrams = self.grams(hashes, counts)
        word_rarity = np.minimum(rarities.take(_slots(padded)), _RAREST_WORD)
        summed_rarity = sum(
            word_rarity[shift : shift + len(ngrams)] for shift in range(self.gram_words)
        )
        frequency_score = _RAREST_GRAM - np.minimum(
            summed_rarity, rarities.take(_slots(ngrams))
        )
        tokens = frequency_score.astype(np.uint64) << np.uint64(
            56
        ) | ngrams >> np.uint64(8)
        offsets = arrays.lengths_to_offsets(counts + self.gram_words - 1)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        # A line too short to allow even one insertion can only match its exact duplicates.
        allows_edits = (100 - self.percent) * (counts + 1) >= 100
        prefix_lengths = np.where(
            allows_edits, self.most_spoiled(counts) + self.least_shared, 0
        )
        line_indices = arrays.parent_indices(prefix_lengths)
        tokens = tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
        # Treat each repeat of an n-gram within a line as a distinct token.
        return line_indices, tokens + arrays.positions_in_runs(
            line_indices, tokens
        ).view(np.uint64)


def dedup_lines(
    docs: DataFrame,
    match: LineMatch = LineMatch(),
    *,
    count_as: str = "n_removed_lines",
) -> DataFrame:
    """Deduplicate lines in `text`, keeping one per connected group and counting those removed.

    The first occurrence in the document with the lowest `doc_id` is kept. Lines are split on line
    feeds. Lines without words are always kept, and null or empty texts are unchanged. A repeated
    row is treated as a duplicate and loses its lines. A text that loses every line becomes empty.
    """
    corpus = Corpus.of(docs)
    removed_col = unique_column_name(corpus.rows, "removed")
    duplicates = compute_and_save(
        docs.sparkSession, lambda: repeated_lines(corpus, match)
    ).frame
    removed_lines = (
        duplicates.groupBy("key")
        .agg(collect_list("line_no"))
        .toDF(corpus.key, removed_col)
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        kept_line_nos = array_except(
            sequence(lit(0).cast("long"), size(lines) - 1), removed_col
        )
        return array_join(
            transform(kept_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    deduped_text = transform(array(split("text", "\n")), drop_duplicate_lines)[0]
    return (
        corpus.rows.join(hint_hash_join(removed_lines), corpus.key, "left")
        .withColumn(
            "text", when(isnull(removed_col), col("text")).otherwise(deduped_text)
        )
        .withColumn(count_as, coalesce(array_size(removed_col), lit(0)).cast("long"))
        .drop(corpus.key, removed_col)
    )


def repeated_lines(corpus: Corpus, match: LineMatch) -> DataFrame:
    """Return the `key` and zero-based `line_no` of every line except the first in each group."""
    spark = corpus.rows.sparkSession
    lines = save_scratch_table(
        map_batches(corpus.texts, _hash_lines, _LINES_SCHEMA, "text"),
        words=F.sum("words"),
    )

    def find_links() -> DataFrame:
        members = _neighbourhoods(corpus, lines, match).repartition("node").distinct()
        # Any occurrence of a normalized line works. These aggregates all read the same row.
        location_aggs = [
            first(name).alias(name) for name in ("words", "key", "line_no")
        ]
        distinct_lines = lines.frame.groupBy("node").agg(*location_aggs)
        located_members = materialize(
            distinct_lines.join(members.hint("shuffle_hash"), "node")
        )
        return similar_lines(located_members, corpus.texts, match.percent)

    groups = groups_from_links(compute_and_save(spark, find_links).frame)
    duplicate_counts = save_scratch_table(
        lines.frame.groupBy("node").count().where("count > 1"), most=F.max("count")
    )
    roots = (
        groups.select("group").union(duplicate_counts.frame.select("node")).toDF("node")
    )
    node_groups = (
        groups.unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(coalesce(F.max("group"), "node").alias("group"))
    )
    hot_keys = HotKeys.from_saved_counts(duplicate_counts, ["node"], "count")
    grouped = lookup_join(
        lines.frame, node_groups.hint("shuffle_hash"), ["node"], hot=hot_keys
    )
    grouped = materialize(grouped.select("key", "doc_id", "line_no", "group"))
    return (
        with_group_aggregates(
            grouped, ["group"], first=F.min(dedup_priority("line_no"))
        )
        .where("key != first.key OR line_no != first.line_no")
        .select("key", "line_no")
    )


def _neighbourhoods(corpus: Corpus, lines: ScratchTable, match: LineMatch) -> DataFrame:
    """Return (`hub`, `node`) rows such that any two similar normalized lines share a hub."""
    texts = corpus.texts.drop("doc_id")
    total_words = lines.figures["words"] or 0
    rarities = texts.sparkSession.sparkContext.broadcast(
        _estimate_rarities(texts, total_words, match)
    )

    def extract_prefixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nodes, hashes, counts = _distinct_normalized_lines(batch["text"])
        line_indices, tokens = match.rarest_grams(hashes, counts, rarities.value)
        return nodes[line_indices], tokens

    expected_hashes = match.most_spoiled(total_words) + match.least_shared * lines.rows
    return neighbourhoods(texts, extract_prefixes, expected_hashes, match.least_shared)


def _estimate_rarities(
    texts: DataFrame, total_words: int, match: LineMatch
) -> np.ndarray:
    """Estimate the rarity of the words and n-grams in each hash slot, in quarter bits."""

    def count_slots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, hashes, counts = _distinct_normalized_lines(batch["text"])
        slots = _slots(np.concatenate(match.grams(hashes, counts)))
        slots, frequencies = np.unique(slots, return_counts=True)
        offsets = arrays.run_offsets(slots // _SLOTS_PER_ROW)
        yield pa.record_batch(
            {
                "range": slots[offsets[:-1]] // _SLOTS_PER_ROW,
                "slots": arrays.delta_encode(slots, offsets),
                "uses": arrays.delta_encode(frequencies, offsets),
            }
        )

    def merge_counts(partial_counts: pa.Table) -> pa.RecordBatch:
        slots, codes = np.unique(
            arrays.delta_decode(partial_counts["slots"])[0], return_inverse=True
        )
        frequencies = np.bincount(codes, arrays.delta_decode(partial_counts["uses"])[0])
        return pa.record_batch({"slot": slots, "uses": frequencies}).filter(
            frequencies > 2
        )

    sample = texts.where(uniform_hash("key") * total_words < _FREQUENCY_SAMPLE_WORDS)
    partial_counts = map_batches(
        sample, count_slots, "range long, slots binary, uses binary", "text"
    )
    frequent_slots = map_groups(
        partial_counts, "range", merge_counts, "slot long, uses double"
    ).toArrow()
    quarter_bits = 4 * np.log2(
        min(max(total_words, 1), _FREQUENCY_SAMPLE_WORDS)
        / frequent_slots["uses"].to_numpy()
    )
    rarities = np.full(_RARITY_SLOTS, _RAREST_GRAM, np.uint8)
    rarities[frequent_slots["slot"].to_numpy()] = quarter_bits.clip(0)
    # Padding maps to slot 0 and carries no information about a line.
    rarities[0] = 0
    return rarities


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _RARITY_SLOTS - 1


def _normalized_line_hashes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Combine word hashes into one order-sensitive hash per normalized line."""
    positional_hashes = arrays.mix64(
        hashes + arrays.concat_ranges(1, words.counts).view(np.uint64)
    )
    return arrays.segment_sums(positional_hashes, words.offsets).view(np.int64)


def _distinct_normalized_lines(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node IDs, word hashes and word counts of the distinct normalized lines."""
    words = TokenizedTexts.of(
        pc.split_pattern(texts, "\n").flatten(), ALPHANUMERIC_MASK
    )
    hashes = words.hashes()
    nodes = _normalized_line_hashes(words, hashes)
    is_first = ~pd.Index(nodes).duplicated()
    return (
        nodes[is_first],
        hashes[np.repeat(is_first, words.counts)],
        words.counts[is_first],
    )


def _hash_lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the location, normalized hash and word count of each line with at least one word."""
    doc_lines = pc.split_pattern(batch["text"], "\n")
    line_counts = doc_lines.value_lengths().to_numpy()
    words = TokenizedTexts.of(doc_lines.flatten(), ALPHANUMERIC_MASK)
    doc_indices = arrays.parent_indices(line_counts)
    lines = {
        "key": batch["key"].take(doc_indices),
        "doc_id": batch["doc_id"].take(doc_indices),
        "line_no": arrays.concat_ranges(0, line_counts),
        "node": _normalized_line_hashes(words, words.hashes()),
        "words": words.counts,
    }
    yield pa.record_batch(lines).filter(words.counts > 0)
