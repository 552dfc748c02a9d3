"""Find duplicate hashes in a corpus that produces several hashes per word.

One Spark row per hash would be several times the size of the text, so each task packs its hashes
into one row per bucket before the shuffle. The bucket count scales to keep each bucket small. A hot
hash, one with too many owners (source row keys) for a single bucket, is salted by owner.
Partitioning depends only on the hash and its owner, so task retries are deterministic.

A terabyte-scale corpus has more buckets than a batch has hashes, which would leave one hash per
row. In that case the shuffle has two stages: hashes are sent to a range of buckets, then repacked
and sent to their final bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from kithgraph import settings
from kithgraph.functions.ids import uniform_hash
from kithgraph.llm import arrays
from kithgraph.llm.tasks import map_batches, map_groups

# Sentinel count for hot hashes, which are too frequent to count in a single bucket.
HOT_HASH_COUNT = 2**31

_HASHES_PER_BUCKET = 600_000
# Bucket limit for a single-stage shuffle. At this limit a batch has about ten hashes per bucket.
_MOST_IN_ONE_HOP = 2**15
# Owners are sampled so that a hash at the hot threshold is expected to appear this many times.
_PROBES = 32
# Caps the broadcast at 32 MB. A hot hash left off the list is still counted, in a single bucket.
_MAX_HOT_HASHES = 2**22
_PACKED_SCHEMA = "bucket long, owners binary, hashes binary, tags binary"


class Occurrences(NamedTuple):
    """Parallel arrays of each occurrence's owner `key`, uint64 hash and optional integer tag."""

    owners: np.ndarray
    hashes: np.ndarray
    tags: np.ndarray | None = None


Partitioner = Callable[[Occurrences], np.ndarray]


def shared_hashes(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    expected_hashes: int,
    sized_by: str | None = "text",
) -> DataFrame:
    """Return each `key`'s `hashes` that occur at least twice in `df`, omitting keys with none.

    Hashes are sorted by their `tags`, then by value. If `extract` returns no tags, the tag is the
    hash's occurrence count, or `HOT_HASH_COUNT` for a hot hash. `expected_hashes` is an estimate of
    the total number of hashes.
    """
    spark = df.sparkSession
    n_buckets = max(
        math.ceil(expected_hashes / _HASHES_PER_BUCKET),
        settings.get_shuffle_partitions(spark),
    )
    hot_hashes = spark.sparkContext.broadcast(
        _hot_hashes(df, extract, expected_hashes, sized_by)
    )
    n_coarse_buckets = (
        n_buckets if n_buckets <= _MOST_IN_ONE_HOP else math.isqrt(n_buckets)
    )

    def partition_by_hash(occurrences: Occurrences) -> np.ndarray:
        partition_keys = occurrences.hashes.copy()
        is_hot = _isin_sorted(occurrences.hashes, hot_hashes.value)
        partition_keys[is_hot] += occurrences.owners[is_hot].view(np.uint64)
        return partition_keys

    def partition_by_owner(occurrences: Occurrences) -> np.ndarray:
        return occurrences.owners.view(np.uint64)

    def rebucket(packed: DataFrame, partitioner: Partitioner) -> DataFrame:
        if n_coarse_buckets == n_buckets:
            return packed
        salted = packed.withColumn(
            "lane", spark_partition_id() % (n_buckets // n_coarse_buckets)
        )
        shuffled = salted.repartition("bucket", "lane").sortWithinPartitions("bucket")
        return map_batches(
            shuffled,
            lambda b: [_pack_buckets(_unpack_bucket(b), partitioner, n_buckets)],
            _PACKED_SCHEMA,
            "hashes",
        )

    def find_duplicates(bucket: pa.Table) -> pa.RecordBatch:
        owners, hashes, tags = _unpack_bucket(bucket)
        codes, uniques = pd.factorize(hashes)
        counts = np.where(
            _isin_sorted(uniques, hot_hashes.value), HOT_HASH_COUNT, np.bincount(codes)
        )[codes]
        dup_idx = np.flatnonzero(counts > 1)
        occurrences = Occurrences(
            owners[dup_idx],
            hashes[dup_idx],
            (counts if tags is None else tags)[dup_idx],
        )
        return _pack_buckets(occurrences, partition_by_owner, n_coarse_buckets)

    def group_by_owner(bucket: pa.Table) -> pa.RecordBatch:
        owners, hashes, tags = _unpack_bucket(bucket)
        order = np.lexsort((hashes, tags, owners))
        offsets = arrays.run_offsets(owners[order])
        return pa.record_batch(
            {
                "key": owners[order[offsets[:-1]]],
                "hashes": arrays.to_list_array(hashes[order].view(np.int64), offsets),
                "tags": arrays.to_list_array(tags[order], offsets),
            }
        )

    bucketed = map_batches(
        df,
        lambda b: [_pack_buckets(extract(b), partition_by_hash, n_coarse_buckets)],
        _PACKED_SCHEMA,
        sized_by,
    )
    duplicates = map_groups(
        rebucket(bucketed, partition_by_hash), "bucket", find_duplicates, _PACKED_SCHEMA
    )
    schema = "key long, hashes array<long>, tags array<long>"
    return map_groups(
        rebucket(duplicates, partition_by_owner), "bucket", group_by_owner, schema
    )


def _hot_hashes(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    expected_hashes: int,
    sized_by: str | None,
) -> np.ndarray:
    """Return the sorted hashes estimated to have too many owners for one task. All are duplicates."""
    salt_bucket_rows = settings.slice_rows(df.sparkSession)
    if expected_hashes <= salt_bucket_rows:
        return np.zeros(0, np.uint64)

    def count_owners(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        owners, hashes, _ = extract(batch)
        pairs = pd.DataFrame(
            {"owner": owners, "hash": hashes.view(np.int64)}
        ).drop_duplicates()
        yield pa.RecordBatch.from_pandas(pairs["hash"].value_counts().reset_index())

    sample_fraction = min(1.0, _PROBES / salt_bucket_rows)
    sample = df.where(uniform_hash("key") < sample_fraction)
    top_hashes = (
        map_batches(sample, count_owners, "hash long, count long", sized_by)
        .groupBy("hash")
        .agg(F.sum("count").alias("owners"))
        .where(col("owners") > max(1, sample_fraction * salt_bucket_rows))
        .orderBy(desc("owners"))
        .limit(min(_MAX_HOT_HASHES, 2 * expected_hashes // salt_bucket_rows))
    )
    return np.sort(
        top_hashes.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    )


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )


def _pack_buckets(
    occurrences: Occurrences, partitioner: Partitioner, n_buckets: int
) -> pa.RecordBatch:
    """Pack one row per bucket. Buckets are hash ranges, so a coarse bucket spans adjacent fine ones."""
    bucket_width = np.uint64((2**64 - 1) // n_buckets)
    bucket_ids = (arrays.mix64(partitioner(occurrences)) // bucket_width).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.run_offsets(bucket_ids[order])
    null_tags = pa.nulls(len(offsets) - 1, pa.binary())
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
            "owners": arrays.delta_encode(occurrences.owners[order], offsets),
            "hashes": arrays.to_binary(occurrences.hashes[order], offsets),
            "tags": (
                null_tags
                if occurrences.tags is None
                else arrays.delta_encode(occurrences.tags[order], offsets)
            ),
        }
    )


def _unpack_bucket(bucket: pa.Table | pa.RecordBatch) -> Occurrences:
    return Occurrences(
        arrays.delta_decode(bucket["owners"])[0],
        arrays.from_binary(bucket["hashes"], np.uint64)[0],
        None if bucket["tags"].null_count else arrays.delta_decode(bucket["tags"])[0],
    )
