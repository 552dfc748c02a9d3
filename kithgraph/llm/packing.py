"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a token queue scheduled with deficit round-robin (Shreedhar and Varghese, 1996): in
every round a queue is credited its quantum, emits a whole number of tokens, and carries the
remainder as its deficit. Emitted tokens fill consecutive sequences, and deficits are never reset.
A queue's token count and deficit depend only on the round number, so each task can independently
resume the global schedule at its own sequences, including all previously accumulated deficits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kithgraph import settings
from kithgraph.functions.ids import uniform_hash
from kithgraph.llm.arrays import (
    to_binary,
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from kithgraph.llm.tasks import map_batches
from kithgraph.llm.tokens import Vocabulary
from kithgraph.storage.scratch import materialize

_ENCODED_SCHEMA = "doc_id long, source string, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)
_SEQUENCES_PER_BATCH = 2_048


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_tokens: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 128,
) -> DataFrame:
    """Split documents into pieces and assign each a `sequence_id` and an `offset` in that sequence.

    Each document is encoded as its token ids followed by `end_id`; null or empty text yields only
    `end_id`. A piece has `doc_id`, `source`, `doc_tokens`, its `start` in the document, its
    `length`, and its `ids` as little-endian uint32. Every token belongs to exactly one piece, and
    only the last sequence can be short. Duplicate rows are packed separately, and a long document
    spans multiple sequences.

    `weights` are the target proportions by source. Null and unlisted sources share one queue, which
    uses the weight for the None key, or the minimum weight if that key is absent. When a queue is
    exhausted, its share is redistributed proportionally. By default the `max_queues` largest
    sources each get a queue, and all queues are weighted by token count so they finish together.
    Sources in the shared queue are interleaved by document in proportion to their token counts, so
    they also finish together. Within a source, documents are ordered by a hash of `doc_id`.
    """
    if sequence_tokens < 1 or (weights and min(weights.values()) <= 0):
        raise ValueError("sequence_tokens and all weights must be positive")
    vocabulary = Vocabulary.broadcast(docs.sparkSession, tokenizer_path)
    dtype = np.promote_types(vocabulary.value.dtype, np.min_scalar_type(end_id))

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, offsets = vocabulary.value.encoder.encode(batch["text"])
        ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        with_counts = batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("ids", to_binary(ids, offsets))

    texts = docs.selectExpr("bigint(doc_id)", "string(source)", "string(text)")
    encoded = materialize(map_batches(texts, encode, _ENCODED_SCHEMA, sized_by="text"))
    queue, schedule = _plan_queues(encoded, weights, max_queues, sequence_tokens)
    queued = encoded.withColumns(
        {"queue": queue, "turn": uniform_hash("doc_id", "doc_tokens")}
    )
    if schedule.totals[0]:
        queued = queued.where("queue > 0").unionByName(
            _apply_fair_queueing(queued.where("queue = 0"))
        )

    def split_into_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, offsets = from_binary(batch["ids"], dtype)
        doc_indices, columns = schedule.pieces(
            batch["queue"].to_numpy(), batch["ahead"].to_numpy(), np.diff(offsets)
        )
        metadata = {
            name: batch[name].take(doc_indices)
            for name in ("doc_id", "source", "doc_tokens")
        }
        piece_tokens = to_binary(
            ids.astype("<u4"), lengths_to_offsets(columns["length"])
        )
        yield pa.record_batch({**metadata, **columns, "ids": piece_tokens})

    return map_batches(
        _with_queue_offsets(queued), split_into_pieces, _PIECES_SCHEMA, sized_by="ids"
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_tokens: int = 4096, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and padded `ids`.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_tokens)
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(padding_id.to_bytes(4, "little"))
    padded = rpad(concatenated, (4 * padded_length).cast("int"), padding)
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            n_tokens,
            col("pieces.offset").alias("offsets"),
            padded.alias("ids"),
        )
    )


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin schedule for queues of `totals` tokens, credited `quanta` per round."""

    totals: np.ndarray
    quanta: np.ndarray
    sequence_tokens: int

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after `rounds`, excluding deficits."""
        return np.minimum(np.floor(rounds[:, None] * self.quanta), self.totals).astype(
            np.int64
        )

    def served_before(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each given sequence."""
        token_counts = np.minimum(
            sequence_ids * self.sequence_tokens, self.totals.sum()
        )
        low, high = self._rounds_around(token_counts)
        while (high - low > 1).any():
            middle = (low + high) // 2
            fits = self.sent(middle).sum(axis=1) <= token_counts
            low = np.where(fits, middle, low)
            high = np.where(fits, high, middle)
        # A sequence may end mid-round. Queues not yet served in that round start the next sequence.
        sent = self.sent(low)
        pending = self.sent(low + 1) - sent
        capacity = (token_counts - sent.sum(axis=1))[:, None] - (
            pending.cumsum(axis=1) - pending
        )
        return sent + np.clip(capacity, 0, pending)

    def pieces(
        self, queues: np.ndarray, queue_offsets: np.ndarray, doc_tokens: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Split documents at sequence boundaries; return pieces' document indices and columns."""
        min_round = np.maximum(np.floor(queue_offsets / self.quanta[queues]) - 1, 0)
        max_round = np.ceil((queue_offsets + doc_tokens) / self.quanta[queues]) + 1
        first, last = (
            self.sent(r).sum(axis=1) // self.sequence_tokens
            for r in (min_round, max_round)
        )
        doc_indices = parent_indices(last - first + 1)
        sequence_ids = concat_ranges(first, last - first + 1)
        slot_start, slot_end, slot_offset = slots = np.empty(
            (3, len(doc_indices)), np.int64
        )
        for batch_start in range(0, len(doc_indices), _SEQUENCES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _SEQUENCES_PER_BATCH)
            slots[:, batch_slice] = self._slots(
                queues[doc_indices[batch_slice]], sequence_ids[batch_slice]
            )
        start = np.maximum(slot_start, queue_offsets[doc_indices])
        length = np.minimum(slot_end, (queue_offsets + doc_tokens)[doc_indices]) - start
        columns = {
            "start": start - queue_offsets[doc_indices],
            "length": length,
            "sequence_id": sequence_ids,
            "offset": slot_offset + start - slot_start,
        }
        return doc_indices[length > 0], {
            name: values[length > 0] for name, values in columns.items()
        }

    def _slots(
        self, queues: np.ndarray, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the range of queue tokens stored contiguously in each sequence, and its offset."""
        bounds, inverse = np.unique(
            [sequence_ids, sequence_ids + 1], return_inverse=True
        )
        starts, ends = self.served_before(bounds)[inverse.reshape(2, -1)]
        lengths = ends - starts
        queue_index = (np.arange(len(queues)), queues)
        return (
            starts[queue_index],
            ends[queue_index],
            (lengths.cumsum(axis=1) - lengths)[queue_index],
        )

    def _rounds_around(self, token_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bound the round that reaches each token count, given that every deficit is below one."""
        exhaustion_rounds = np.r_[0, np.sort(self.totals / self.quanta)]
        total_credit = np.minimum(
            exhaustion_rounds[:, None] * self.quanta, self.totals
        ).sum(axis=1)
        low = np.interp(token_counts - 1, total_credit, exhaustion_rounds)
        high = np.interp(
            token_counts + len(self.totals) + 1, total_credit, exhaustion_rounds
        )
        return low.astype(np.int64), high.astype(np.int64) + 2


def _plan_queues(
    encoded: DataFrame,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
    sequence_tokens: int,
) -> tuple[Column, RoundRobin]:
    """Return a column with each document's queue id (0 for the shared queue) and the schedule."""
    if weights:
        sources = sorted(source for source in weights if source is not None)
    else:
        source_sizes = (
            encoded.where("source IS NOT NULL").groupBy("source").sum("doc_tokens")
        )
        largest = source_sizes.orderBy(desc("sum(doc_tokens)"), "source").take(
            max_queues
        )
        sources = sorted(row.source for row in largest)
    source_position = array_position(lit(sources).cast("array<string>"), col("source"))
    queue = coalesce(source_position, lit(0))
    totals = np.zeros(len(sources) + 1, np.int64)
    for queue_id, n_tokens in encoded.groupBy(queue).sum("doc_tokens").collect():
        totals[queue_id] = n_tokens
    if weights:
        queue_weights = np.array(
            [weights.get(source, min(weights.values())) for source in [None, *sources]]
        )
    else:
        queue_weights = np.maximum(totals, 1)
    return queue, RoundRobin(
        totals, queue_weights / queue_weights.max(), sequence_tokens
    )


def _apply_fair_queueing(shared_docs: DataFrame) -> DataFrame:
    """Set each document's `turn` to the fraction of its source's tokens sent when it is scheduled.

    This is weighted fair queueing: no source deviates from its proportional share by more than one
    of its documents. The scheduling point within a document is jittered by a hash of the source;
    otherwise all single-document sources would be scheduled at the same time.
    """
    by_source = shared_docs.withColumn("queue", xxhash64("source"))
    totals = by_source.groupBy("queue").agg(F.sum("doc_tokens").alias("source_tokens"))
    jittered_offset = col("ahead") + uniform_hash("source") * col("doc_tokens")
    return materialize(
        _with_queue_offsets(by_source, totals)
        .withColumns(
            {
                "queue": lit(0).cast("long"),
                "turn": jittered_offset / col("source_tokens"),
            }
        )
        .select(shared_docs.columns)
    )


def _with_queue_offsets(
    queued: DataFrame, queue_stats: DataFrame | None = None
) -> DataFrame:
    """Add `ahead`, each document's token offset in its `queue`, and the columns of `queue_stats`.

    Each queue is range-bucketed on `turn`, which runs from 0 to 1. The prefix sum is computed per
    bucket in parallel, so a source that dominates the corpus does not cause skew.
    """
    num_buckets = 8 * settings.get_shuffle_partitions(queued.sparkSession)
    bucketed = queued.withColumn("stretch", floor(col("turn") * num_buckets))
    bucket_keys = ["queue", "stretch"]
    frame = (Window.unboundedPreceding, Window.currentRow)
    queue_window = Window.partitionBy("queue").orderBy("stretch").rowsBetween(*frame)
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("turn", "source", "ids")
        .rowsBetween(*frame)
    )
    bucket_offsets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            *bucket_keys,
            (F.sum("tokens").over(queue_window) - col("tokens")).alias("carried"),
        )
    )
    if queue_stats is not None:
        bucket_offsets = bucket_offsets.join(queue_stats, "queue")
    queue_offset = (
        col("carried") + F.sum("doc_tokens").over(bucket_window) - col("doc_tokens")
    )
    return bucketed.join(bucket_offsets.hint("shuffle_hash"), bucket_keys).withColumn(
        "ahead", queue_offset
    )
