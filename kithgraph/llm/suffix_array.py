"""Distributed suffix sorting over many strings with the DC3 (difference cover modulo 3) algorithm.

The algorithm is from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006). Suffixes at positions 1 and 2 modulo 3 form the sample. Their leading triples are sorted and
replaced by ranks (lexicographic names), and the reduced strings are ranked recursively. Any other
suffix is then one or two symbols followed by a ranked suffix, which is enough to merge it with
either half of the sample.

Each step is a range-partitioned sort whose key ends with the suffix's position, so equal triples do
not cause skew. Each task computes ranks local to its partition, and the totals, one row per
partition, convert them to global ranks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from kithgraph.llm.arrays import parent_indices, run_offsets
from kithgraph.llm.tasks import ship_package
from kithgraph.storage.scratch import ScratchTable, save_scratch_table

_TRIPLE_COLUMNS = ["one", "two", "three"]
_SUFFIX_KEYS = ["key", "place"]

PartitionScan = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def suffix_ranks(strings: DataFrame, depth: int) -> ScratchTable:
    """Compute suffix `ranks` for materialized rows with a unique `key` and positive `symbols`.

    Ranks start at 1 and order suffixes by their first `depth` symbols. Suffixes that match up to
    that depth get adjacent or equal ranks, in unspecified order. End of string sorts first.
    """
    sample_ranks = _sample_ranks(strings, depth)
    ranks = _merge_suffix_ranks(
        strings.select("key", "symbols").join(sample_ranks.frame, "key")
    )
    sample_ranks.discard()
    return ranks


def scan_sorted(
    df: DataFrame,
    sort_cols: Sequence[str],
    scan: PartitionScan,
    schema: str,
    **metrics: Column,
) -> ScratchTable:
    """Sort globally, apply `scan` to each range partition (ID in `piece`) and save the result."""
    ship_package(df.sparkSession)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    scanned = sorted_df.withColumn("piece", spark_partition_id()).mapInArrow(
        scan, schema
    )
    return save_scratch_table(scanned, **metrics)


def _sample_ranks(strings: DataFrame, depth: int) -> ScratchTable:
    """Compute the `ranks` of each string's suffixes at 1, 4, 7, ..., followed by 2, 5, 8, ...

    Each half is padded until a triple contains the end of the string, so comparisons never run
    past the end of a half.
    """
    half_size = "(size(symbols) + 1) DIV 3 + 1"
    triples = (
        strings.selectExpr("key", "symbols", f"int({half_size}) AS half")
        .selectExpr("*", "explode(sequence(0, 2 * half - 1)) AS place")
        .withColumn("at", expr("3 * (place % half) + 1 + int(place >= half)"))
        .select(
            *_SUFFIX_KEYS,
            *[
                _symbol_at(f"at + {n}").alias(name)
                for n, name in enumerate(_TRIPLE_COLUMNS)
            ],
        )
    )
    schema = "piece int, key long, place int, name long, totals array<long>"
    sort_cols = [*_TRIPLE_COLUMNS, *_SUFFIX_KEYS]
    local_ranks = scan_sorted(
        triples, sort_cols, _rank_triples, schema, totals=_collect_totals()
    )
    triple_ranks = _collect_ranks_by_key(
        local_ranks.frame,
        _global_triple_rank(json.loads(local_ranks.figures["totals"])),
    )
    local_ranks.discard()
    if depth <= 3:
        return triple_ranks
    ranks = suffix_ranks(triple_ranks.frame.toDF("key", "symbols"), -(-depth // 3))
    triple_ranks.discard()
    return ranks


def _rank_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank a partition's triples from 1. Totals are the top rank and first and last triples."""
    first_triple = None
    last_triple = None
    last_rank = 0
    for batch, next_batch in pairwise(chain(batches, [None])):
        triples = np.column_stack([batch[name] for name in _TRIPLE_COLUMNS])
        offsets = run_offsets(*triples.T)
        first_rank = last_rank + (triples[0].tolist() != last_triple)
        ranks = first_rank + parent_indices(np.diff(offsets))
        first_triple = first_triple or triples[0].tolist()
        last_triple = triples[-1].tolist()
        last_rank = ranks[-1]
        ranked = batch.select(["piece", *_SUFFIX_KEYS]).append_column(
            "name", pa.array(ranks)
        )
        yield _with_totals(
            ranked, [last_rank, *first_triple, *last_triple], next_batch is None
        )


def _global_triple_rank(totals: list[list[int]]) -> Column:
    """Convert local triple ranks to global ones. A triple that spans partitions keeps one rank."""
    rank_offsets, max_rank, last_triple = {}, 0, None
    for partition_id, n_distinct, *boundary_triples in sorted(totals):
        rank_offsets[partition_id] = max_rank - (boundary_triples[:3] == last_triple)
        max_rank = rank_offsets[partition_id] + n_distinct
        last_triple = boundary_triples[3:]
    return col("name") + _lookup_by_partition(rank_offsets)


def _merge_suffix_ranks(sampled: DataFrame) -> ScratchTable:
    """Rank all suffixes, given the `ranks` of the sample.

    Three lists are sorted in one pass, each holding two of the three residue classes, so every
    suffix is in two lists. Its rank is its position in one list plus the number of suffixes of the
    third class that precede it in the other.
    """

    def rank_at(position: str) -> Column:
        half_offset = f"if(({position}) % 3 = 1, 0, size(ranks) DIV 2)"
        return expr(
            f"if({position} < size(symbols), get(ranks, int(({position}) DIV 3 + {half_offset})), 0L)"
        )

    def choose_by_list(*values: Column) -> Column:
        case_expr = when(col("list") == 0, values[0]).when(col("list") == 1, values[1])
        return case_expr.otherwise(values[2])

    # List n holds residues n and n + 1 (mod 3). Suffixes with residue n are its primary entries.
    entries = (
        sampled.selectExpr("*", "explode(sequence(0, size(symbols) - 1)) AS place")
        .selectExpr("*", "explode(array(place % 3, (place + 2) % 3)) AS list")
        .select(
            *_SUFFIX_KEYS,
            "list",
            choose_by_list(
                _symbol_at("place"), rank_at("place"), _symbol_at("place")
            ).alias("one"),
            choose_by_list(rank_at("place + 1"), lit(0), _symbol_at("place + 1")).alias(
                "two"
            ),
            choose_by_list(lit(0), lit(0), rank_at("place + 2")).alias("three"),
        )
    )
    schema = "piece int, key long, place int, list int, before long, totals array<long>"
    sort_cols = ["list", *_TRIPLE_COLUMNS, *_SUFFIX_KEYS]
    local_counts = scan_sorted(
        entries, sort_cols, _count_preceding, schema, totals=_collect_totals()
    )
    preceding_count = _global_preceding_count(
        json.loads(local_counts.figures["totals"])
    )
    list_counts = local_counts.frame.select(
        *_SUFFIX_KEYS, preceding_count.alias("before")
    )
    total_counts = (
        list_counts.repartition("key")
        .groupBy(_SUFFIX_KEYS)
        .agg(F.sum("before").alias("before"))
    )
    ranks = _collect_ranks_by_key(total_counts, col("before") + 1)
    local_counts.discard()
    return ranks


def _count_preceding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count preceding entries per partition and list. Non-primary entries count only primary ones."""
    entry_counts, primary_counts = np.zeros((2, 3), np.int64)
    for batch, next_batch in pairwise(chain(batches, [None])):
        list_ids = batch["list"].to_numpy()
        is_primary = batch["place"].to_numpy() % 3 == list_ids
        preceding = np.empty(len(batch), np.int64)
        for list_id in np.unique(list_ids):
            primary_mask = is_primary[list_ids == list_id]
            positions = entry_counts[list_id] + np.arange(len(primary_mask))
            preceding[list_ids == list_id] = np.where(
                primary_mask, positions, primary_counts[list_id] + primary_mask.cumsum()
            )
            entry_counts[list_id] += len(primary_mask)
            primary_counts[list_id] += primary_mask.sum()
        result = batch.select(["piece", *_SUFFIX_KEYS, "list"]).append_column(
            "before", pa.array(preceding)
        )
        yield _with_totals(result, [*entry_counts, *primary_counts], next_batch is None)


def _global_preceding_count(totals: list[list[int]]) -> Column:
    """Return `before` plus the same list's counts from all earlier partitions."""
    partition_ids, *counts = np.array(sorted(totals), np.int64).reshape(-1, 7).T
    offsets = [
        _lookup_by_partition(
            dict(zip(partition_ids, count.cumsum() - count, strict=True))
        )
        for count in counts
    ]
    return col("before") + array(offsets)[expr("if(place % 3 = list, list, list + 3)")]


def _with_totals(
    batch: pa.RecordBatch, totals: list[int], is_last: bool
) -> pa.RecordBatch:
    """Add a `totals` column: `[partition ID, *totals]` on a partition's last row, otherwise null."""
    list_type = pa.list_(pa.int64())
    last_value = pa.array(
        [[batch["piece"][0].as_py(), *totals] if is_last else None], list_type
    )
    return batch.append_column(
        "totals", pa.concat_arrays([pa.nulls(len(batch) - 1, list_type), last_value])
    )


def _collect_totals() -> Column:
    """Return an aggregate that collects the per-partition totals as JSON during the write."""
    return to_json(collect_set("totals"))


def _symbol_at(position: str) -> Column:
    return expr(f"ifnull(get(symbols, {position}), 0L)")


def _lookup_by_partition(values: dict[int, int]) -> Column:
    literals = ", ".join(
        f"{values.get(partition_id, 0)}L"
        for partition_id in range(max(values, default=0) + 1)
    )
    return expr(f"get(array({literals}), piece)")


def _collect_ranks_by_key(suffixes: DataFrame, rank: Column) -> ScratchTable:
    ranked = suffixes.select("key", struct("place", rank.alias("rank")).alias("ranked"))
    ranks_by_position = sort_array(collect_list("ranked"))["rank"]
    return save_scratch_table(
        ranked.groupBy("key").agg(ranks_by_position.alias("ranks"))
    )
