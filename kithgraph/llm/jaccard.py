"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each set is sorted by corpus frequency, rarest shingles first. Two similar sets must then share a
shingle within short prefixes, so only prefixes are joined. Length, positional and suffix filters
prune most candidate pairs before their sets are intersected.

A shingle that occurs in only one document sorts first and cannot match anything. It counts toward
the prefix length, but is neither stored nor joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from kithgraph.llm import arrays
from kithgraph.llm.corpus import Corpus, dedup_priority
from kithgraph.llm.linking import (
    LINK_COLUMNS,
    LINK_SCHEMA,
    PAIR_COLUMNS,
    candidate_pairs,
    linked_groups,
    join_node_details,
)
from kithgraph.llm.shared_hashes import Occurrences, shared_hashes
from kithgraph.llm.tasks import map_batches
from kithgraph.llm.words import NON_WHITESPACE_MASK, TokenizedTexts
from kithgraph.operators.skew import HotKeys, lookup_join, with_group_aggregates
from kithgraph.storage.scratch import ScratchTable, materialize, save_scratch_table

_SUFFIX_FILTER_DEPTH = 2
_SKETCH_WORDS = 4
# A token is a shingle hash with its frequency in the high byte, so tokens sort rarest first.
_FREQUENCY_SHIFT = 56


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return each `doc_id`, `n_shingles` and `component_id`, the lowest id in its component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. Two documents are
    linked if their Jaccard similarity is at least `percent` percent, and links form connected
    components. A null or empty text has no shingles and no links. Duplicate rows are treated as
    copies and each produce an output row. A component with only null ids has a null `component_id`.
    """
    members = _component_members(Corpus.of(docs), JaccardJoin(shingle_words, percent))
    return members.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per `near_duplicates` component: the one with the lowest `doc_id`."""
    corpus = Corpus.of(docs)
    join = JaccardJoin(shingle_words, percent)
    return corpus.without(
        lambda: _component_members(corpus, join).where("key != first.key")
    )


class SimilarPairs(NamedTuple):
    """The result of `similar_pairs`."""

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 75
) -> SimilarPairs:
    """Return every link defined by `near_duplicates`, grouping identical sets into one class.

    `members` has each document's `doc_id`, `class_id` (the lowest id in its class) and `n_links`
    (the number of other documents linked to it). `pairs` has one row per pair of linked classes:
    `class_a` and `class_b` in sorted order, the shingle counts `n_shared` and `n_union`, and their
    ratio `similarity`.

    Edge cases are handled as in `near_duplicates`. A text without words forms its own class, and a
    class with only null ids has a null id, which sorts last. Unlike the components, the pairs grow
    quadratically with a group of distinct near duplicates, so they are generated in tiles.
    """
    join = JaccardJoin(shingle_words, percent)
    doc_nodes, nodes, sets = _shingle_sets(Corpus.of(docs), join)
    links = materialize(
        join.overlaps(candidate_pairs(join.prefixes(sets), join.may_link), sets)
    )
    classes = materialize(
        doc_nodes.groupBy("node").agg(
            F.min("doc_id").alias("id"), count("*").alias("n")
        )
    )
    class_links = join_node_details(links, classes)
    ids = array_sort(array("low_id", "high_id"))
    pairs = class_links.select(
        ids[0].alias("class_a"), ids[1].alias("class_b"), "n_shared", "n_union"
    )
    neighbor_counts = (
        class_links.selectExpr("stack(2, low, high_n, high, low_n) AS (node, n)")
        .groupBy("node")
        .agg(F.sum("n").alias("partners"))
    )
    hot_nodes = HotKeys.from_saved_counts(nodes, ["node"], "n")
    members = lookup_join(
        doc_nodes,
        classes.join(neighbor_counts, "node", "left"),
        ["node"],
        hot=hot_nodes,
    )
    return SimilarPairs(
        pairs.selectExpr("*", "n_shared / n_union AS similarity"),
        members.selectExpr(
            "doc_id",
            "if(size > 0, id, doc_id) AS class_id",
            "if(size > 0, n - 1 + ifnull(partners, 0), 0) AS n_links",
        ),
    )


def _shingle_sets(
    corpus: Corpus, join: JaccardJoin
) -> tuple[DataFrame, ScratchTable, DataFrame]:
    """Return the document-to-`node` mapping, the nodes, and the `tokens` of candidate nodes."""
    schema = "key long, doc_id long, size long, node long"
    doc_nodes = save_scratch_table(
        map_batches(corpus.texts, join.measure, schema, "text"), shingles=F.sum("size")
    )
    # Collapse all documents with identical shingle sets into a single node.
    nodes = save_scratch_table(
        doc_nodes.frame.groupBy("node", "size").agg(
            F.min("key").alias("key"), count("*").alias("n")
        ),
        most=F.max("n"),
    )
    shared_shingles = shared_hashes(
        corpus.texts, join.shingles, doc_nodes.figures["shingles"] or 0
    )
    sets = materialize(
        map_batches(
            shared_shingles.join(nodes.frame.drop("n"), "key").where(
                100 * size("hashes").cast("long") >= join.percent * col("size")
            ),
            _sort_tokens_by_frequency,
            "node long, size long, tokens array<long>, sketch array<long>",
        )
    )
    return doc_nodes.frame, nodes, sets


def _component_members(corpus: Corpus, join: JaccardJoin) -> DataFrame:
    """Return each `key` with its `doc_id`, set `size` and component representative, `first`."""
    doc_nodes, nodes, sets = _shingle_sets(corpus, join)
    components = linked_groups(
        join.prefixes(sets), join.may_link, lambda pairs: join.verify(pairs, sets)
    )
    hot_nodes = HotKeys.from_saved_counts(nodes, ["node"], "n")
    members = lookup_join(doc_nodes, components, ["node"], "left", hot_nodes)
    members = materialize(members.withColumn("group", coalesce("group", "node")))
    members = with_group_aggregates(members, ["group"], first=F.min(dedup_priority()))
    representative = when(col("size") > 0, col("first")).otherwise(dedup_priority())
    return members.withColumn("first", representative)


@dataclass(frozen=True)
class JaccardJoin:
    """Join stages for a given shingle length and threshold. All bounds use integer arithmetic."""

    shingle_words: int
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def shingles(self, batch: pa.RecordBatch) -> Occurrences:
        hashes, offsets = self._sets(batch["text"])
        return Occurrences(np.repeat(batch["key"].to_numpy(), np.diff(offsets)), hashes)

    def measure(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compute each set's `size` and a hash of the whole set, used as its `node` id."""
        hashes, offsets = self._sets(batch["text"])
        with_size = batch.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets))
        )
        yield with_size.append_column(
            "node", pa.array(arrays.segment_sums(hashes, offsets).view(np.int64))
        )

    def prefixes(self, sets: DataFrame) -> DataFrame:
        """Emit a posting per stored prefix token, with `left` counting the tokens from there on.

        A block's pivot is the set with the fewest rare tokens, typically the original from which
        the near duplicates derive.
        """
        stored_count = size("tokens")
        min_overlap = expr(f"({self.percent} * size + 99) DIV 100")
        prefix = F.slice("tokens", 1, (stored_count - min_overlap + 1).cast("int"))
        frequency_sum = aggregate(
            prefix,
            lit(0.0),
            lambda acc, token: acc + shiftright(token, _FREQUENCY_SHIFT),
        )
        prefix_df = sets.select(
            (frequency_sum / (col("size") - min_overlap + 1))
            .cast("float")
            .alias("typical"),
            "node",
            "size",
            "sketch",
            stored_count.alias("stored"),
            prefix.alias("prefix"),
        )
        remaining = (col("stored") - col("place")).cast("long").alias("left")
        return prefix_df.select(
            "*", posexplode("prefix").alias("place", "block")
        ).select(
            "block",
            struct("typical", "node", "size", remaining, "sketch").alias("member"),
        )

    def may_link(self, one: Column, other: Column) -> Column:
        """Apply the length, positional and sketch filters to two postings.

        A true match always passes at its rarest shared token.
        """
        total_size = one["size"] + other["size"]

        def meets_threshold(overlap: Column) -> Column:
            return (100 + self.percent) * overlap >= self.percent * total_size

        length_filter = meets_threshold(least(one["size"], other["size"]))
        positional_filter = meets_threshold(least(one["left"], other["left"]))
        # Each token flips one sketch bit, so sets differ at least as much as their sketches.
        hamming_distance = sum(
            bit_count(one["sketch"][word].bitwiseXOR(other["sketch"][word]))
            for word in range(_SKETCH_WORDS)
        )
        return (
            length_filter
            & positional_filter
            & meets_threshold(shiftright(total_size - hamming_distance, 1))
        )

    def verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold."""
        return self.overlaps(pairs, sets).select(LINK_COLUMNS)

    def overlaps(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their intersection and union sizes."""

        def compute_overlaps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            total_size = batch["low_size"].to_numpy() + batch["high_size"].to_numpy()
            min_overlap = -(-self.percent * total_size // (100 + self.percent))
            low_tokens, high_tokens = (
                batch[f"{side}_tokens"].to_numpy(zero_copy_only=False)
                for side in PAIR_COLUMNS
            )
            overlap = np.fromiter(
                map(filtered_overlap, low_tokens, high_tokens, min_overlap.tolist()),
                np.int64,
            )
            with_overlap = batch.select(LINK_COLUMNS).append_column(
                "n_shared", pa.array(overlap)
            )
            yield with_overlap.append_column(
                "n_union", pa.array(total_size - overlap)
            ).filter(overlap > 0)

        pairs_with_tokens = join_node_details(
            pairs, sets.select("node", "size", "tokens")
        )
        return map_batches(
            pairs_with_tokens,
            compute_overlaps,
            f"{LINK_SCHEMA}, n_shared long, n_union long",
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
        words = TokenizedTexts.of(texts, NON_WHITESPACE_MASK)
        width = self.shingle_words
        # Zero-pad short texts to the length of one shingle.
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        starts = arrays.lengths_to_offsets(padded_counts)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes()
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(padded_counts - width + 1, 0)
        hashes = arrays.mix64(rolling_hashes[arrays.concat_ranges(starts[:-1], counts)])
        is_first = ~pd.Index(
            hashes + arrays.parent_indices(counts).view(np.uint64)
        ).duplicated()
        return hashes[is_first], arrays.lengths_to_offsets(
            arrays.segment_sums(is_first, arrays.lengths_to_offsets(counts))
        )


def filtered_overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if it is less than `needed`."""
    max_difference = len(one) + len(other) - 2 * needed
    if _difference_lower_bound(one, other, _SUFFIX_FILTER_DEPTH) > max_difference:
        return 0
    overlap = len(np.intersect1d(one, other, assume_unique=True))
    return overlap if overlap >= needed else 0


def _difference_lower_bound(one: np.ndarray, other: np.ndarray, depth: int) -> int:
    """Compute the suffix filter bound: split both sets at a middle token and compare part sizes."""
    if not (depth and len(one) and len(other)):
        return abs(len(one) - len(other))
    middle = len(one) // 2
    split_idx = int(other.searchsorted(one[middle]))
    found = int(split_idx < len(other) and other[split_idx] == one[middle])
    left_bound = _difference_lower_bound(one[:middle], other[:split_idx], depth - 1)
    right_bound = _difference_lower_bound(
        one[middle + 1 :], other[split_idx + found :], depth - 1
    )
    return left_bound + right_bound + 1 - found


def _sort_tokens_by_frequency(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Convert shared hashes and their counts into sorted tokens and a parity sketch per set."""
    for chunk in arrays.slices_by_weight(
        batch["hashes"].value_lengths().to_numpy(), 2**18
    ):
        hashes, offsets = arrays.from_list_array(batch["hashes"][chunk])
        counts, _ = arrays.from_list_array(batch["tags"][chunk])
        frequency = np.minimum(4 * np.log2(counts), 127).astype(np.int64)
        tokens = frequency << _FREQUENCY_SHIFT | hashes & (1 << _FREQUENCY_SHIFT) - 1
        for set_tokens in np.split(tokens, offsets[1:-1]):
            set_tokens.sort()
        num_sets = len(offsets) - 1
        sketch_bits = 64 * _SKETCH_WORDS
        bit_indices = (
            arrays.parent_indices(np.diff(offsets)) * sketch_bits + tokens % sketch_bits
        )
        sketches = np.packbits(
            np.bincount(bit_indices, minlength=num_sets * sketch_bits) % 2
        ).view(np.int64)
        yield pa.record_batch(
            {
                "node": batch["node"][chunk],
                "size": batch["size"][chunk],
                "tokens": arrays.to_list_array(tokens, offsets),
                "sketch": arrays.to_list_array(
                    sketches, _SKETCH_WORDS * np.arange(num_sets + 1)
                ),
            }
        )
