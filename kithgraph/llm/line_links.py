"""Link similar lines within each neighbourhood without an all-pairs comparison.

Lines that quote the same passage are neighbours even if the rest of their text differs, so
candidates are narrowed with prefix filtering. A similar line lacks at most a fixed fraction of a
line's words, so two similar lines must share one of their rarest words, ranked by frequency within
the neighbourhood. The quoted passage's words sort last, and lines are joined on the prefix only.

As in `linking`, lines that are already connected are not compared. Unconnected lines that share a
prefix word are still checked pairwise, mostly with a sketch alone. Small neighbourhoods are
bucketed so that one task handles many. Oversized ones are searched with distributed joins.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from kithgraph import settings
from kithgraph.llm import arrays
from kithgraph.llm.corpus import hint_hash_join
from kithgraph.llm.edits import pairs_within_edit_distance
from kithgraph.llm.linking import (
    LINK_COLUMNS,
    LINK_SCHEMA,
    PAIR_COLUMNS,
    linked_groups,
    join_node_details,
)
from kithgraph.llm.shared_hashes import Occurrences, shared_hashes
from kithgraph.llm.tasks import map_batches, map_groups
from kithgraph.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from kithgraph.operators.skew import HotKeys, lookup_join, with_group_aggregates
from kithgraph.storage.scratch import ScratchTable, materialize, save_scratch_table

# A neighbourhood fits in a single task if it has at most this many words per salt bucket row.
_WORDS_PER_ROW = 20
_WORDS_PER_BUCKET = 300_000
_SMALL_BLOCK = 32
_PAIRS_PER_BATCH = 2**16
_WORDS_PER_BATCH = 2**16
_SKETCH_WORDS = 8
_LINE_SHIFT = 36


def similar_lines(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Return links (`low` < `high`) with the same connected components as all similar neighbours.

    `members` must be materialized and unique on `hub` and `node`. Each row also has the node's word
    count, `words`, and a `key` and `line_no` that locate the line in `texts`.
    """
    spark = members.sparkSession
    max_task_words = _WORDS_PER_ROW * settings.slice_rows(spark)
    hubs, members = _filter_by_length(members, percent)
    is_oversized = (col("hub_words") > max_task_words).alias("crowded")
    locations = collect_list(struct("hub", "node", "words", is_oversized, "line_no"))
    member_lines = (
        texts.join(
            hint_hash_join(members.groupBy("key").agg(locations.alias("at"))), "key"
        )
        .select("at", explode(array(split("text", "\n"))).alias("lines"))
        .select("lines", inline("at"))
        .select(
            "hub", "node", "words", "crowded", get("lines", "line_no").alias("line")
        )
    )
    min_buckets = math.ceil((hubs.figures["words"] or 0) / _WORDS_PER_BUCKET)
    bucket = pmod(
        xxhash64("hub"), max(min_buckets, settings.get_shuffle_partitions(spark))
    )

    def link_by_bucket(df: DataFrame) -> DataFrame:
        bucketed = df.select(bucket.alias("bucket"), "hub", "node", "line")
        return map_groups(
            bucketed, "bucket", partial(_bucket_links, percent), "low long, high long"
        )

    if (hubs.figures["most_words"] or 0) <= max_task_words:
        return link_by_bucket(member_lines)
    member_lines = materialize(
        member_lines.withColumn("key", monotonically_increasing_id())
    )
    oversized_links = _links_by_joins(member_lines.where("crowded"), percent)
    return link_by_bucket(member_lines.where("NOT crowded")).union(oversized_links)


def _filter_by_length(
    members: DataFrame, percent: int
) -> tuple[ScratchTable, DataFrame]:
    """Return hub statistics and the members that pass the length filter, with `hub_words` added.

    This avoids copying a long line to the hub of every short line it quotes. Similar lines fall in
    the same or adjacent length bands, which are tracked in a bitmask with one bit per band.
    """
    band_width = math.log(100 / percent) + 0.001
    members = members.withColumn("band", floor(log("words") / band_width).cast("int"))
    prev_bit, band_bit, next_bit = (
        expr(f"shiftleft(1L, pmod(band + {step}, 64))") for step in (-1, 0, 1)
    )
    hubs = save_scratch_table(
        members.groupBy("hub", "band")
        .agg(count("*").alias("n"), F.sum("words").alias("words"))
        .groupBy("hub")
        .agg(
            bit_or(band_bit).alias("taken"),
            bit_or(
                prev_bit + next_bit + when(col("n") > 1, band_bit).otherwise(0)
            ).alias("open"),
            F.sum("n").alias("n"),
            F.sum("words").alias("hub_words"),
        )
        .where("(taken & open) != 0"),
        most=F.max("n"),
        most_words=F.max("hub_words"),
        words=F.sum("hub_words"),
    )
    hot_keys = HotKeys.from_saved_counts(hubs, ["hub"], "n")
    members = lookup_join(
        members, hubs.frame.hint("shuffle_hash"), ["hub"], hot=hot_keys
    )
    return hubs, members.where(col("open").bitwiseAND(band_bit) != 0)


def _links_by_joins(members: DataFrame, percent: int) -> DataFrame:
    """Search neighbourhoods of any size with distributed joins. Each member needs a unique `key`."""
    member_table = save_scratch_table(members, words=F.sum("words"))
    node_lines = materialize(
        member_table.frame.select("node", "line").dropDuplicates(["node"])
    )

    def extract_occurrences(batch: pa.RecordBatch) -> Occurrences:
        words = TokenizedTexts.of(batch["line"], ALPHANUMERIC_MASK)
        tokens = _word_occurrence_hashes(
            words.hashes(), words.counts, batch["hub"].to_numpy()
        )
        return Occurrences(np.repeat(batch["key"].to_numpy(), words.counts), tokens)

    def compute_sketches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = TokenizedTexts.of(batch["line"], ALPHANUMERIC_MASK)
        flat_sketches = (
            _parity_sketches(words.hashes(), words.counts).ravel().view(np.int64)
        )
        sketches = arrays.to_list_array(
            flat_sketches, _SKETCH_WORDS * np.arange(len(batch) + 1)
        )
        yield batch.select(["key", "node", "words"]).append_column("sketch", sketches)

    def is_candidate_pair(a: Column, b: Column) -> Column:
        hamming_distance = sum(
            bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i]))
            for i in range(_SKETCH_WORDS)
        )
        length_diff = F.abs(a["words"] - b["words"])
        max_length = greatest(a["words"], b["words"])
        min_unmatched = max_length - least(a["left"], b["left"])
        min_edits = greatest(
            min_unmatched, shiftright(hamming_distance + length_diff + 1, 1)
        )
        return 100 * min_edits <= (100 - percent) * max_length

    def filter_by_edit_distance(pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lines = pa.concat_arrays([pairs[f"{side}_line"] for side in PAIR_COLUMNS])
        words = TokenizedTexts.of(lines, ALPHANUMERIC_MASK)
        pair_indices = np.arange(len(lines)).reshape(2, -1)
        max_edits = (100 - percent) * words.counts[pair_indices].max(axis=0) // 100
        is_similar = pairs_within_edit_distance(
            words.hashes(), words.offsets, pair_indices, max_edits
        )
        yield pairs.select(LINK_COLUMNS).filter(is_similar)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return map_batches(
            join_node_details(pairs, node_lines),
            filter_by_edit_distance,
            LINK_SCHEMA,
            "low_line",
        )

    shared_tokens = shared_hashes(
        member_table.frame, extract_occurrences, member_table.figures["words"], "line"
    )
    schema = "key long, node long, words long, sketch array<long>"
    # Words unique to a line sort first. They count towards the prefix length but never join.
    prefix_length = expr(
        f"int(greatest(size(hashes) - ({percent} * words + 99) DIV 100 + 1, 0))"
    )
    # The original of many variants has all their common words and no others, so it is the pivot.
    total_frequency = aggregate(
        "tags", lit(0.0), lambda acc, frequency: acc + frequency
    )
    features = materialize(
        map_batches(member_table.frame, compute_sketches, schema, "line")
        .join(shared_tokens, "key")
        .select(
            (2 * total_frequency - col("words") * array_max("tags")).alias("typical"),
            "node",
            "words",
            "sketch",
            size("hashes").alias("shared"),
            F.slice("hashes", 1, prefix_length).alias("prefix"),
        )
        # Pivot scores must be consistent across neighbourhoods, or the links could form a cycle.
        .withColumn("typical", F.max("typical").over(Window.partitionBy("node")))
    )
    member = struct(
        "typical", "node", "words", expr("shared - place AS left"), "sketch"
    )
    previous_block = coalesce(get("prefix", col("place") - 1), "node")
    postings = features.select(
        "*", posexplode("prefix").alias("place", "block")
    ).select("block", member.alias("member"), previous_block.alias("previous"))
    # Near-duplicates share many blocks. A block adds no pairs if its members all share the previous one.
    flagged = with_group_aggregates(
        postings, ["block"], new=F.min("previous") < F.max("previous")
    )
    pruned_postings = materialize(flagged.where("new").select("block", "member"))
    groups = linked_groups(pruned_postings, is_candidate_pair, verify_pairs)
    return groups.select(least("node", "group"), greatest("node", "group"))


def _bucket_links(percent: int, members: pa.Table) -> pa.RecordBatch:
    """Search a bucket of complete neighbourhoods and link each node to the highest in its group."""
    words = TokenizedTexts.of(members["line"].combine_chunks(), ALPHANUMERIC_MASK)
    nodes = members["node"].to_numpy()
    search = _SimilarLineSearch(words, percent)
    search.run(members["hub"].to_numpy())
    max_nodes = nodes.copy()
    np.maximum.at(max_nodes, search.groups, nodes)
    roots = max_nodes[search.groups]
    return pa.record_batch({"low": nodes, "high": roots}).filter(nodes != roots)


class _SimilarLineSearch:
    """Clusters similar lines in one task. `groups` maps each line to its group's lowest index."""

    def __init__(self, words: TokenizedTexts, percent: int):
        self.percent = percent
        self.counts = words.counts
        self.offsets = words.offsets
        self.hashes = words.hashes()
        self.sketches = _parity_sketches(self.hashes, self.counts)
        self.groups = np.arange(len(self.counts))

    def run(self, hubs: np.ndarray) -> None:
        """Search each small neighbourhood as one block, and block larger ones by rarest words."""
        _, blocks, sizes = np.unique(hubs, return_inverse=True, return_counts=True)
        in_large_block = sizes[blocks] > _SMALL_BLOCK
        small_block_lines = np.flatnonzero(~in_large_block)
        counts = self.counts * in_large_block
        self._search(
            blocks[small_block_lines],
            small_block_lines,
            self.counts[small_block_lines],
            self.counts,
        )

        hashes = self.hashes[np.repeat(in_large_block, self.counts)]
        offsets = arrays.lengths_to_offsets(counts)
        ranks, frequencies = _rank_by_frequency(
            _word_occurrence_hashes(hashes, counts, hubs), counts
        )
        pivot_scores = (
            2 * arrays.segment_sums(frequencies[ranks], offsets)
            - counts * sizes[blocks]
        )
        prefix_lengths = ((100 - self.percent) * counts // 100 + 1) * in_large_block
        lines = arrays.parent_indices(prefix_lengths)
        positions = arrays.concat_ranges(0, prefix_lengths)
        indices = offsets[lines] + positions
        is_new = _has_new_pairs(
            ranks[indices], np.where(positions > 0, ranks[indices - 1], -1 - lines)
        )
        self._search(
            ranks[indices[is_new]],
            lines[is_new],
            (counts[lines] - positions)[is_new],
            pivot_scores,
        )

    def _search(
        self,
        blocks: np.ndarray,
        lines: np.ndarray,
        max_overlap: np.ndarray,
        pivot_scores: np.ndarray,
    ) -> None:
        """Compare each block's lines with its highest-scoring pivot, then across its groups.

        `max_overlap` bounds the words a line shares with any line first paired with it in this block.
        """
        order = np.lexsort((-pivot_scores[lines], blocks))
        offsets = arrays.run_offsets(blocks[order])
        blocks = arrays.parent_indices(np.diff(offsets))
        lines = lines[order]
        max_overlap = max_overlap[order]
        self._try_ranges(lines, max_overlap, offsets[blocks], offsets[blocks] + 1)

        _, groups, sizes = np.unique(
            blocks << 32 | self.groups[lines], return_inverse=True, return_counts=True
        )
        order = np.lexsort((self.counts[lines], groups, sizes[groups], blocks))
        lines = lines[order]
        max_overlap = max_overlap[order]
        group_offsets = arrays.run_offsets(groups[order])
        group_ids = arrays.parent_indices(np.diff(group_offsets))
        counts = self.counts[lines]
        largest_group = group_ids[offsets[blocks + 1] - 1]
        # In the block's largest group, only compare against lines that pass the length filter.
        length_bounds = np.stack(
            [-(-self.percent * counts // 100), 100 * max_overlap // self.percent + 1]
        )
        starts, ends = np.searchsorted(
            group_ids << 32 | counts,
            largest_group << 32 | length_bounds.clip(max=2**31),
        )
        self._try_ranges(
            lines,
            max_overlap,
            starts,
            np.where(group_ids == largest_group, starts, ends),
        )
        self._try_ranges(
            lines,
            max_overlap,
            group_offsets[group_ids + 1],
            group_offsets[largest_group],
        )

    def _try_ranges(
        self,
        lines: np.ndarray,
        max_overlap: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Compare each line with its range of candidate lines, in batches of bounded size."""
        for chunk in arrays.slices_by_weight(
            sizes := np.maximum(ends - starts, 0), _PAIRS_PER_BATCH
        ):
            source_indices = arrays.parent_indices(sizes[chunk]) + chunk.start
            pair_indices = np.stack(
                [source_indices, arrays.concat_ranges(starts[chunk], sizes[chunk])]
            )
            self._try(lines[pair_indices], max_overlap[pair_indices])

    def _try(self, pairs: np.ndarray, max_overlap: np.ndarray) -> None:
        """Verify candidate pairs and merge the groups of those that are similar.

        A similar pair always passes the filters at its rarest shared word. A substitution flips at
        most two bits of a sketch, and an insertion or deletion flips one.
        """
        max_length = self.counts[pairs].max(axis=0)
        pairs = self._apart(
            pairs[:, 100 * max_overlap.min(axis=0) >= self.percent * max_length]
        )
        pair_keys = pd.unique(pairs.min(axis=0) * len(self.groups) + pairs.max(axis=0))
        pairs = np.stack(np.divmod(pair_keys, len(self.groups)))
        counts = self.counts[pairs]
        hamming_distance = np.bitwise_count(np.bitwise_xor(*self.sketches[pairs])).sum(
            axis=1, dtype=np.int64
        )
        slack = (
            self._allowed(pairs)
            - (hamming_distance + abs(counts[0] - counts[1]) + 1) // 2
        )
        # Verify the likeliest pairs first, since their links make many other comparisons redundant.
        pairs = pairs[
            :, np.argsort(-slack, kind="stable")[: np.count_nonzero(slack >= 0)]
        ]
        for chunk in arrays.slices_by_weight(
            self.counts[pairs].sum(axis=0), _WORDS_PER_BATCH
        ):
            if (unconnected := self._apart(pairs[:, chunk])).size:
                max_edits = self._allowed(unconnected)
                is_similar = pairs_within_edit_distance(
                    self.hashes, self.offsets, unconnected, max_edits
                )
                self._connect(unconnected[:, is_similar])

    def _allowed(self, pairs: np.ndarray) -> np.ndarray:
        return (100 - self.percent) * self.counts[pairs].max(axis=0) // 100

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        return pairs[:, np.not_equal(*self.groups[pairs])]

    def _connect(self, links: np.ndarray) -> None:
        while (links := self.groups[self._apart(links)]).size:
            np.minimum.at(self.groups, links.max(axis=0), links.min(axis=0))
            while not np.array_equal(
                self.groups, grandparents := self.groups[self.groups]
            ):
                self.groups = grandparents


def _word_occurrence_hashes(
    hashes: np.ndarray, counts: np.ndarray, hubs: np.ndarray
) -> np.ndarray:
    """Hash each word with its hub and its occurrence number within the line, grouped by line.

    Words are identified by a truncated hash here. A collision can only add a candidate.
    """
    line_indices = arrays.parent_indices(counts)
    mask = (1 << _LINE_SHIFT) - 1
    sorted_keys = np.sort(line_indices << _LINE_SHIFT | hashes.view(np.int64) & mask)
    occurrence_keys = (
        arrays.positions_in_runs(sorted_keys) << _LINE_SHIFT | sorted_keys & mask
    )
    return (
        arrays.mix64(occurrence_keys.view(np.uint64))
        + hubs.view(np.uint64)[line_indices]
    )


def _rank_by_frequency(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rank hashes rarest first. Return each line's sorted ranks and the frequency of each rank."""
    codes, _ = pd.factorize(hashes)
    frequencies = np.bincount(codes)
    order = np.argsort(frequencies, kind="stable")
    ranks = np.empty_like(frequencies)
    ranks[order] = np.arange(len(ranks))
    sorted_keys = np.sort(arrays.parent_indices(counts) << _LINE_SHIFT | ranks[codes])
    return sorted_keys & (1 << _LINE_SHIFT) - 1, frequencies[order]


def _has_new_pairs(blocks: np.ndarray, previous_blocks: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose block has members from more than one previous block."""
    representatives = np.empty(blocks.max(initial=0) + 1, np.int64)
    representatives[blocks] = previous_blocks
    return np.bincount(blocks, previous_blocks != representatives[blocks])[blocks] > 0


def _parity_sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a bit vector per line, in which each word toggles the bit selected by its hash."""
    num_bits = 64 * _SKETCH_WORDS
    bit_indices = arrays.parent_indices(counts) * num_bits + (
        hashes.view(np.int64) & num_bits - 1
    )
    toggle_counts = np.zeros(len(counts) * num_bits, np.uint8)
    np.add.at(toggle_counts, bit_indices, np.uint8(1))
    return np.packbits(toggle_counts & 1).view(np.uint64).reshape(-1, _SKETCH_WORDS)
