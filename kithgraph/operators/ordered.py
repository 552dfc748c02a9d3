"""Skew-tolerant window operations for groups that may be too large for one task.

A hot group is range-partitioned into consecutive chunks. Each chunk is processed independently,
and only a per-chunk aggregate is propagated to the other chunks of the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from kithgraph.operators.skew import HotKeys, lookup_join_saved
from kithgraph.storage.scratch import materialize, save_scratch_table

# The chunk id. It increases with the sort order within a hot group and is null in unsplit groups.
CHUNK_COLUMN = "piece"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted by `order`, ascending with nulls first."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_pieces: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_hot: Column | None,
    ) -> OrderedGroups:
        """Split any groups matching `is_hot` into chunks. Splitting requires extra scans of `df`."""
        unchunked_df = df.withColumn(CHUNK_COLUMN, lit(None).cast("int"))
        if is_hot is None:
            return cls(unchunked_df, keys, order, has_pieces=False)
        hot_groups = cls.in_pieces(df.where(is_hot), keys, order)
        return replace(
            hot_groups, rows=unchunked_df.where(~is_hot).unionByName(hot_groups.rows)
        )

    @classmethod
    def store(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Materialize `df`, detect hot groups and split them into chunks."""
        table = save_scratch_table(df)
        return cls.of(
            table.frame, keys, order, HotKeys.find_in_saved(table, keys).is_hot(*keys)
        )

    @classmethod
    def in_pieces(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Split every group into chunks, materialized so that all readers see the same boundaries."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        chunked_df = materialize(
            partitioned_df.withColumn(CHUNK_COLUMN, spark_partition_id())
        )
        return cls(chunked_df, keys, order, has_pieces=True)

    @classmethod
    def whole_table(cls, df: DataFrame, order: Sequence[str]) -> OrderedGroups:
        """Treat the table as one hot group, to rank or sum it without a single-partition window."""
        return cls.in_pieces(df.withColumn("_table", lit(0)), ["_table"], order)

    def where(self, condition: Column | str) -> OrderedGroups:
        return replace(self, rows=self.rows.where(condition))

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of `value` up to and including the current row."""
        preceding_chunks = self._across.rowsBetween(Window.unboundedPreceding, -1)
        chunk_running_sum = F.sum(value).over(
            self._within.rowsBetween(Window.unboundedPreceding, 0)
        )
        running_sum = chunk_running_sum + coalesce("_carried", lit(0))
        return self._with(
            name, running_sum, F.sum(value), F.sum("_summary").over(preceding_chunks)
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.with_running_sum(name, lit(1))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's `value` (lag), or null for the first row. `value` must be non-null."""
        previous_value = coalesce(lag(value).over(self._within), "_carried")
        last_in_chunk = max_by(value, struct(*self.order))
        return self._with(
            name, previous_value, last_in_chunk, lag("_summary").over(self._across)
        )

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's `value` (lead), or null for the last row. `value` must be non-null."""
        next_value = coalesce(lead(value).over(self._within), "_carried")
        first_in_chunk = min_by(value, struct(*self.order))
        return self._with(
            name, next_value, first_in_chunk, lead("_summary").over(self._across)
        )

    def frame(self) -> DataFrame:
        return self.rows.drop(CHUNK_COLUMN, "_table")

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, CHUNK_COLUMN).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)

    def _with(
        self, name: str, result: Column, chunk_agg: Column, carry: Column
    ) -> OrderedGroups:
        """Add `result` as column `name`.

        `result` may reference `_carried`, which is `carry` evaluated over the per-chunk aggregates
        that `chunk_agg` computes as `_summary`.
        """
        chunk_keys = [*self.keys, CHUNK_COLUMN]
        if self.has_pieces:
            carry_df = (
                self.rows.where(col(CHUNK_COLUMN).isNotNull())
                .groupBy(*chunk_keys)
                .agg(chunk_agg.alias("_summary"))
                .select(*chunk_keys, carry.alias("_carried"))
                .where("_carried IS NOT NULL")
            )
            # Safe to broadcast: at most one group spans each partition boundary, so there are
            # fewer rows than shuffle partitions.
            df = self.rows.join(broadcast(carry_df), chunk_keys, "left")
        else:
            df = self.rows.withColumn("_carried", lit(None))
        return replace(self, rows=df.withColumn(name, result).drop("_carried"))


def split_into_parts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], part_size: int
) -> DataFrame:
    """Add each row's 0-based `part` within its group, and the group's `n_parts`.

    Every part except the last has `part_size` rows. Only groups with multiple parts are sorted.
    """
    if part_size < 1:
        raise ValueError("a part needs room for a row")
    part_counts = df.groupBy(*keys).agg(
        ceil(count("*") / part_size).cast("int").alias("n_parts")
    )
    multipart_keys = save_scratch_table(part_counts.where("n_parts > 1"))
    single_part_df = df.withColumns({"part": lit(0), "n_parts": lit(1)})
    if not multipart_keys.rows:
        return single_part_df
    chunked_groups = OrderedGroups.in_pieces(
        lookup_join_saved(df, multipart_keys, keys, "inner"), keys, order
    )
    numbered_df = chunked_groups.with_position("part").frame()
    multipart_df = numbered_df.withColumn(
        "part", expr(f"int((part - 1) DIV {part_size})")
    )
    return lookup_join_saved(
        single_part_df, multipart_keys, keys, "left_anti"
    ).unionByName(multipart_df)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their `rank_no`.

    Spark keeps only `k` rows per group in each task before the shuffle (a partial window group
    limit), so hot groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= k)
