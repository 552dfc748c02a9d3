"""Shared helpers for reading text tables and assigning each document a unique key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    isnull,
    lit,
    monotonically_increasing_id,
)

from kithgraph.operators.skew import HotKeys, lookup_join_bounded
from kithgraph.storage.scratch import materialize, compute_and_save


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id`, as a string, maps to `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def dedup_priority(*extra_cols: str) -> Column:
    """Return a sort key whose minimum is the document to keep: lowest `doc_id`, nulls last."""
    return F.struct(isnull("doc_id").alias("nameless"), "doc_id", "key", *extra_cols)


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique long key, for operators that compare them with one another."""

    rows: DataFrame
    key: str
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Key by `doc_id`, or materialize a surrogate key if any id is null or duplicated."""
        row_count, distinct_id_count = docs.agg(
            F.count("*"), count_distinct("doc_id")
        ).first()
        key = unique_column_name(docs, "key")
        if row_count == distinct_id_count:
            return cls(docs.withColumn(key, col("doc_id").cast("long")), key, row_count)
        return cls(
            materialize(docs.withColumn(key, monotonically_increasing_id())),
            key,
            row_count,
        )

    @property
    def texts(self) -> DataFrame:
        """The `key`, `doc_id` and `text` columns, with null text replaced by an empty string."""
        text = coalesce(col("text").cast("string"), lit(""))
        return self.rows.select(
            col(self.key).alias("key"), col("doc_id").cast("long"), text.alias("text")
        )

    def without(self, find_keys: Callable[[], DataFrame]) -> DataFrame:
        """Drop documents whose `key` is returned by `find_keys`, keeping the original columns."""
        keys = compute_and_save(
            self.rows.sparkSession, lambda: find_keys().select("key").toDF(self.key)
        )
        keys_df = hint_hash_join(keys.frame)
        remaining_df = lookup_join_bounded(
            self.rows, keys_df, keys.rows, [self.key], "left_anti", HotKeys()
        )
        return remaining_df.drop(self.key)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a narrow per-document table as the hash join build side, to avoid sorting the texts."""
    return df.hint("shuffle_hash")
