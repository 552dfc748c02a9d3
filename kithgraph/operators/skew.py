"""Skew-tolerant joins based on key salting.

The rows of a hot key are split into salt buckets, and the matching rows on the other side are
replicated to every bucket. The salt is a hash of the row, never a random number, so a task retried
after executor loss sends each row to the same partition. The choice of hot keys affects only the
partitioning, never the result. Exact duplicates share a bucket, so callers should deduplicate
first or keep the `line_no` column that distinguishes them.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from kithgraph import settings
from kithgraph.functions.ids import uniform_hash
from kithgraph.storage.scratch import ScratchTable, save_scratch_table

log = logging.getLogger(__name__)

# Maximum number of hot keys listed explicitly. The rest are tracked in a table of hash slots.
_MAX_LISTED_HOT_KEYS = 1_000
_SLOTS_PER_KEY = 16
_MAX_SLOTS = 2**24

# In a self-join, a task's output is quadratic in the bucket size.
SELF_JOIN_BUCKET_ROWS = 1_000

# Hot key detection samples about this many rows per full salt bucket.
_PROBES_PER_BUCKET = 400


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, stored as hashes grouped by salt bucket count.

    If there are too many to list, `doublings` holds the log2 bucket count for each hash slot. Its
    size is bounded and it has no false negatives; a few cold keys that collide with a hot key are
    salted unnecessarily.
    """

    hashes: Mapping[int, Sequence[int]] = field(default_factory=dict)
    doublings: bytes = field(default=b"", repr=False)

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], slice_rows: int | None = None
    ) -> HotKeys:
        """Detect hot keys in a single scan that parses and shuffles only a sample of the rows."""
        slice_rows = min(slice_rows or math.inf, settings.slice_rows(df.sparkSession))
        fraction = min(1.0, _PROBES_PER_BUCKET / slice_rows)
        sample = df.where(uniform_hash(*_get_salt_columns(df, keys)) < fraction)
        counts = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_rows"))
        return cls.from_counts(counts, keys, "_rows", slice_rows)

    @classmethod
    def find_in_saved(cls, table: ScratchTable, keys: Sequence[str]) -> HotKeys:
        """Like `find`, but skip the scan if the whole table fits in one salt bucket."""
        if table.rows <= settings.slice_rows(table.frame.sparkSession):
            return cls()
        return cls.find(table.frame, keys)

    @classmethod
    def from_saved_counts(
        cls, counts: ScratchTable, keys: Sequence[str], count_column: str
    ) -> HotKeys:
        """Like `from_counts`, but skip the scan if the `most` metric shows that no key is hot."""
        if (counts.figures["most"] or 0) <= settings.slice_rows(
            counts.frame.sparkSession
        ):
            return cls()
        return cls.from_counts(counts.frame, keys, count_column)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        count_column: str,
        slice_rows: int | None = None,
    ) -> HotKeys:
        """Identify hot keys from a table of row counts per key."""
        spark = counts.sparkSession
        slice_rows = slice_rows or settings.slice_rows(spark)
        max_buckets = 4 * settings.get_shuffle_partitions(spark)
        log2_buckets = ceil(
            log2(least(col(count_column) / slice_rows, lit(max_buckets)))
        )
        hot = counts.where(col(count_column) > slice_rows).select(
            xxhash64(*keys).alias("hash"),
            log2_buckets.alias("doublings"),
            col(count_column).alias("rows"),
        )
        top_keys = hot.orderBy(desc("rows")).take(_MAX_LISTED_HOT_KEYS)
        if top_keys:
            log.info(
                "%d hot keys in %s, up to %d rows each",
                len(top_keys),
                keys,
                top_keys[0].rows,
            )
        hashes = defaultdict(list)
        for key in top_keys:
            hashes[2**key.doublings].append(key.hash)
        if len(top_keys) < _MAX_LISTED_HOT_KEYS:
            return cls(dict(hashes))
        return cls(
            dict(hashes), _build_slot_table(hot.where(col("rows") <= top_keys[-1].rows))
        )

    def __bool__(self) -> bool:
        return bool(self.hashes or self.doublings)

    def without(self, other: HotKeys) -> HotKeys:
        """Return a copy without the keys that are also explicitly listed in `other`."""
        excluded = {value for values in other.hashes.values() for value in values}
        remaining = {
            num_buckets: sorted(set(values) - excluded)
            for num_buckets, values in self.hashes.items()
        }
        return replace(
            self,
            hashes={
                num_buckets: values
                for num_buckets, values in remaining.items()
                if values
            },
        )

    def slices(self, *keys: str) -> Column:
        """Return the salt bucket count for the key in these columns: 1 unless the key is hot."""
        num_buckets = lit(1)
        if self.doublings:
            slot = pmod(xxhash64(*keys), len(self.doublings)).cast("int")
            log2_buckets = F.ascii(
                substring(lit(self.doublings), slot + 1, 1).cast("string")
            )
            num_buckets = F.pow(2, log2_buckets).cast("int")
        for count, hashes in self.hashes.items():
            # Use a SQL string because `isin` makes a JVM call for every value.
            is_listed = expr(
                f"xxhash64({', '.join(keys)}) IN ({'L, '.join(map(str, hashes))}L)"
            )
            num_buckets = when(is_listed, count).otherwise(num_buckets)
        return num_buckets

    def is_hot(self, *keys: str) -> Column | None:
        """Return a predicate for whether the key in these columns is hot, or None if no key is."""
        return self.slices(*keys) > 1 if self else None


def _build_slot_table(hot: DataFrame) -> bytes:
    """Build a byte table with the maximum `doublings` of the keys that hash to each slot."""
    table = np.zeros(min(_SLOTS_PER_KEY * max(hot.count(), 1), _MAX_SLOTS), np.uint8)
    slots, log2_buckets = (
        hot.groupBy(pmod("hash", len(table))).max("doublings").toArrow().columns
    )
    table[slots.to_numpy()] = log2_buckets.to_numpy()
    return table.tobytes()


def _get_salt_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns that distinguish rows within a key. Prefer `line_no` to avoid parsing."""
    non_key_columns = [name for name in df.columns if name not in keys]
    return ["line_no"] if "line_no" in non_key_columns else non_key_columns


def assign_salt(num_buckets: Column, spread: Sequence[str]) -> Column:
    """Assign each row a salt by hashing its `spread` columns."""
    return when(num_buckets > 1, pmod(F.hash(*spread), num_buckets)).otherwise(0)


def explode_salts(num_buckets: Column) -> Column:
    """Return a generator expression that replicates a row to every salt bucket of its key."""
    return explode(sequence(lit(0), num_buckets - 1))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    num_buckets: Column,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each key's left rows into `num_buckets`."""
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in on):
        raise TypeError(
            f"{on} must have the same types on both sides, or their hashes differ"
        )
    left = left.withColumn(
        "_slice", assign_salt(num_buckets, spread or _get_salt_columns(left, on))
    )
    right = right.withColumn("_slice", explode_salts(num_buckets))
    return left.join(right, [*on, "_slice"], how).drop("_slice")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed, to a lookup table with few rows per key.

    If `hot` is not given, detecting the hot keys costs an extra scan of `df`.
    """
    if hot is None:
        hot = HotKeys.find(df, on)
    if not hot:
        return df.join(lookup_df, list(on), how)
    return salted_join(df, lookup_df, on, how, hot.slices(*on), spread)


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the size of one row in a broadcast hash table, excluding string data."""
    return 16 * (len(df.columns) + 1)


def lookup_join_ids(
    df: DataFrame,
    ids: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `lookup_join` against an id table that is often smaller than Spark's plan suggests.

    The ids are materialized and counted. If they are few, they are broadcast to avoid a shuffle.
    """
    return lookup_join_saved(df, save_scratch_table(ids), on, how, hot)


def lookup_join_saved(
    df: DataFrame,
    lookup_table: ScratchTable,
    on: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `lookup_join` against a numeric scratch table, broadcasting it if its row count allows."""
    return lookup_join_bounded(df, lookup_table.frame, lookup_table.rows, on, how, hot)


def lookup_join_bounded(
    df: DataFrame,
    lookup_df: DataFrame,
    max_rows: int,
    on: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `lookup_join` against a numeric table of at most `max_rows`, broadcasting it if it fits."""
    if max_rows * estimate_row_bytes(lookup_df) <= settings.get_broadcast_bytes(
        df.sparkSession
    ):
        return df.join(broadcast(lookup_df), list(on), how)
    return lookup_join(df, lookup_df, on, how, hot)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to a materialized `df`, like a window function but salting hot keys."""
    agg_columns = [column.alias(name) for name, column in aggregates.items()]
    groups = save_scratch_table(
        df.groupBy(*keys).agg(*agg_columns, F.count("*").alias("_rows")),
        most=F.max("_rows"),
    )
    hot = HotKeys.from_saved_counts(groups, keys, "_rows")
    return lookup_join(df, groups.frame.drop("_rows"), keys, hot=hot)


def self_join(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Self-join a materialized `df`, returning each pair of distinct rows that share a key once.

    The non-key columns are returned as structs with `a < b`. Hot keys are salted, and each
    unordered pair of buckets is joined in a single task.
    """
    value_columns = [name for name in df.columns if name not in on]
    num_buckets = HotKeys.find(df, on, SELF_JOIN_BUCKET_ROWS).slices(*on)
    salt = assign_salt(num_buckets, value_columns)
    row = struct(*value_columns)
    lower_salts, upper_salts = (
        explode(sequence(*bounds))
        for bounds in [(lit(0), salt), (salt, num_buckets - 1)]
    )
    left = df.select(
        *on, salt.alias("_low"), upper_salts.alias("_high"), row.alias("_one")
    )
    right = df.select(
        *on, lower_salts.alias("_low"), salt.alias("_high"), row.alias("_other")
    )
    joined = left.join(right, [*on, "_low", "_high"]).where(
        "_low < _high OR _one < _other"
    )
    return joined.selectExpr("least(_one, _other) AS a", "greatest(_one, _other) AS b")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner join where either side may be skewed. Each task gets a salt bucket of each side."""
    if left_hot is None:
        left_hot = HotKeys.find(left, on)
    if right_hot is None:
        right_hot = HotKeys.find(right, on)
    if not right_hot:
        return lookup_join(left, right, on, hot=left_hot)
    num_right_buckets = right_hot.slices(*on)
    return salted_join(
        left.withColumn("_right_slice", explode_salts(num_right_buckets)),
        right.withColumn(
            "_right_slice", assign_salt(num_right_buckets, _get_salt_columns(right, on))
        ),
        [*on, "_right_slice"],
        "inner",
        left_hot.slices(*on),
    ).drop("_right_slice")
