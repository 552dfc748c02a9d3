"""Group items into overlapping neighbourhoods so that items with shared hashes appear together.

Blocking on individual hashes would work, but near-duplicates and lines with a common passage share
dozens of hashes and would be paired once for each. Instead, each hash is assigned to its lowest
item, its hub, and all hashes of a hub form one neighbourhood. Any assignment keeps the items that
share a hash together, so the choice of hubs only affects the amount of work.

Hashes are shuffled as in `shared_hashes`: packed into buckets of bounded size, with hot hashes
salted by item, and in two stages when there are many buckets.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, spark_partition_id

from kithgraph import settings
from kithgraph.functions.ids import uniform_hash
from kithgraph.llm import arrays
from kithgraph.llm.tasks import map_batches, map_groups
from kithgraph.storage.scratch import materialize

_HASHES_PER_BUCKET = 600_000
_MOST_IN_ONE_HOP = 2**15
_PROBES = 32
# Caps the broadcast at 32 MB. A hash that is not listed is assigned a hub within its own bucket.
_MAX_HOT_HASHES = 2**21
_PACKED_SCHEMA = "bucket long, nodes binary, values binary"

HashExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
Partitioner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def neighbourhoods(
    texts: DataFrame, extract_hashes: HashExtractor, expected: int, least: int
) -> DataFrame:
    """Return (`hub`, `node`) rows such that nodes with `least` hashes in common share a hub.

    `extract_hashes` maps a batch of `key` and `text` to two equal-length arrays: long node IDs and
    unsigned 64-bit hashes. Duplicate pairs count once. `expected` is the approximate total number
    of hashes. The result may contain duplicate rows.
    """
    spark = texts.sparkSession
    num_buckets = max(
        math.ceil(expected / _HASHES_PER_BUCKET), settings.get_shuffle_partitions(spark)
    )
    first_stage_buckets = (
        num_buckets if num_buckets <= _MOST_IN_ONE_HOP else math.isqrt(num_buckets)
    )
    # 32 bits identify a hash within its final bucket. A collision only adds a neighbour.
    fingerprint_dtype = np.uint32 if first_stage_buckets == num_buckets else np.uint64
    hot_hubs = spark.sparkContext.broadcast(
        _hot_hubs(texts, extract_hashes, expected, fingerprint_dtype)
    )

    def partition_by_hash(nodes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        is_hot = hot_hubs.value.index.get_indexer(hashes.astype(fingerprint_dtype)) >= 0
        return hashes + nodes.view(np.uint64) * is_hot

    def partition_by_node(nodes: np.ndarray, _: np.ndarray) -> np.ndarray:
        return nodes.view(np.uint64)

    def route_to_final_buckets(
        packed: DataFrame, partitioner: Partitioner
    ) -> DataFrame:
        def rebucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            nodes, values = _unpack_bucket(batch, np.uint64)
            if partitioner is partition_by_hash:
                nodes, values, _ = _count_distinct_pairs(nodes, values)
            yield _pack_buckets(nodes, values, partitioner(nodes, values), num_buckets)

        if first_stage_buckets == num_buckets:
            return packed
        salted = packed.withColumn(
            "lane", spark_partition_id() % (num_buckets // first_stage_buckets)
        )
        repartitioned = salted.repartition("bucket", "lane").sortWithinPartitions(
            "bucket"
        )
        return map_batches(repartitioned, rebucket, _PACKED_SCHEMA, "values")

    def pack_hashes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes, hashes = extract_hashes(batch)
        yield _pack_buckets(
            nodes,
            hashes.astype(fingerprint_dtype),
            partition_by_hash(nodes, hashes),
            first_stage_buckets,
        )

    def assign_hubs(bucket: pa.Table) -> pa.RecordBatch:
        nodes, fingerprints = _unpack_bucket(bucket, fingerprint_dtype)
        is_candidate = pd.Index(fingerprints).duplicated(keep=False) | (
            hot_hubs.value.index.get_indexer(fingerprints) >= 0
        )
        fingerprints, nodes, _ = _count_distinct_pairs(
            fingerprints[is_candidate], nodes[is_candidate]
        )
        offsets = arrays.run_offsets(fingerprints)
        hot_indices = hot_hubs.value.index.get_indexer(fingerprints)
        sizes, is_hot = np.diff(offsets), hot_indices >= 0
        hubs = np.repeat(nodes[offsets[:-1]], sizes)
        hubs[is_hot] = hot_hubs.value.to_numpy()[hot_indices[is_hot]]
        is_shared = np.repeat(sizes > 1, sizes) | is_hot
        nodes, hubs = nodes[is_shared], hubs[is_shared]
        return _pack_buckets(
            nodes, hubs, partition_by_node(nodes, hubs), first_stage_buckets
        )

    def aggregate_memberships(bucket: pa.Table) -> pa.RecordBatch:
        nodes, hubs, hash_counts = _count_distinct_pairs(
            *_unpack_bucket(bucket, np.int64)
        )
        offsets = arrays.run_offsets(nodes)
        is_primary_hub = np.zeros(len(nodes), bool)
        is_primary_hub[np.lexsort((-hash_counts, nodes))[offsets[:-1]]] = True
        meets_threshold = np.repeat(
            arrays.segment_sums(hash_counts, offsets) >= least, np.diff(offsets)
        )
        return pa.record_batch(
            {"hub": hubs, "node": nodes, "home": is_primary_hub}
        ).filter(meets_threshold)

    packed_hashes = map_batches(texts, pack_hashes, _PACKED_SCHEMA, "text")
    packed_hubs = map_groups(
        route_to_final_buckets(packed_hashes, partition_by_hash),
        "bucket",
        assign_hubs,
        _PACKED_SCHEMA,
    )
    schema = "hub long, node long, home boolean"
    members = materialize(
        map_groups(
            route_to_final_buckets(packed_hubs, partition_by_node),
            "bucket",
            aggregate_memberships,
            schema,
        )
    )
    # Merge each hub into the hub that holds most of its hashes, since their neighbours largely overlap.
    merge_targets = members.where("home AND hub != node").selectExpr(
        "node AS hub", "hub AS merged"
    )
    merged = members.join(merge_targets.hint("shuffle_hash"), "hub", "left")
    return merged.select(coalesce("merged", "hub").alias("hub"), "node")


def _hot_hubs(
    texts: DataFrame, extract_hashes: HashExtractor, expected: int, mark: type
) -> pd.Series:
    """Return a hub for each hash with too many nodes for one task, estimated from a sample.

    The result is indexed by fingerprint: the hash cast to the dtype `mark`.
    """
    salt_bucket_rows = settings.slice_rows(texts.sparkSession)
    if expected <= salt_bucket_rows:
        return pd.Series(np.zeros(0, np.int64), np.zeros(0, mark))

    def extract_fingerprints(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes, hashes = extract_hashes(batch)
        yield pa.record_batch(
            {"node": nodes, "mark": hashes.astype(mark).astype(np.int64)}
        )

    sample_fraction = min(1.0, _PROBES / salt_bucket_rows)
    sample = texts.where(uniform_hash("key") < sample_fraction)
    hot_hashes = (
        map_batches(sample, extract_fingerprints, "node long, mark long", "text")
        .groupBy("mark")
        .agg(count("*").alias("owners"), F.min("node").alias("hub"))
        .where(col("owners") > max(1, sample_fraction * salt_bucket_rows))
        .orderBy(desc("owners"))
        .limit(min(_MAX_HOT_HASHES, 2 * expected // salt_bucket_rows))
        .toArrow()
    )
    return pd.Series(
        hot_hashes["hub"].to_numpy(), hot_hashes["mark"].to_numpy().astype(mark)
    )


def _count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two columns and the count of each."""
    first_encoded, second_encoded = (
        np.unique(column, return_inverse=True) for column in (first, second)
    )
    pair_keys, counts = np.unique(
        first_encoded[1] << 32 | second_encoded[1], return_counts=True
    )
    return (
        first_encoded[0][pair_keys >> 32],
        second_encoded[0][pair_keys & 2**32 - 1],
        counts,
    )


def _pack_buckets(
    nodes: np.ndarray, values: np.ndarray, partition_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack into one row per bucket. Buckets are hash ranges, so a coarse one spans adjacent fine ones."""
    bucket_width = np.uint64((2**64 - 1) // num_buckets)
    bucket_ids = (arrays.mix64(partition_keys) // bucket_width).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
            "nodes": arrays.to_binary(nodes[order], offsets),
            "values": arrays.to_binary(values[order], offsets),
        }
    )


def _unpack_bucket(
    bucket: pa.Table | pa.RecordBatch, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    nodes, _ = arrays.from_binary(bucket["nodes"], np.int64)
    return nodes, arrays.from_binary(bucket["values"], dtype)[0]
