"""Readers for text input, stored as text files or as a Parquet table with one row per line."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from kithgraph.operators.ordered import OrderedGroups
from kithgraph.storage.scratch import materialize

LINES_SCHEMA = "line_no bigint, line string"


def is_line_table(path: str) -> bool:
    """Return whether `path` is a `.parquet` table of lines. Any other path is treated as text."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line` of a file, folder or glob in a single scan.

    `line_no` distinguishes duplicate lines, but does not reflect line order for text input.
    """
    if is_line_table(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    text_df = spark.read.text(path)
    return text_df.selectExpr(
        "monotonically_increasing_id() AS line_no", "value AS line"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read lines, optionally filtered by `predicate`, with `line_no` increasing in input order."""
    if is_line_table(path):
        return read_lines(spark, path).where(
            lit(True) if predicate is None else predicate
        )
    return read_numbered_texts(spark, {"input": path}, predicate).drop("source")


def read_numbered_texts(
    spark: SparkSession, paths: Mapping[str, str], predicate: Column | None = None
) -> DataFrame:
    """Read named text inputs as `(source, line_no, line)`, each numbered from 1 in file name order.

    Spark reads file blocks in no particular order, so lines are counted per block and a running
    sum gives each block's last line number. The selected lines are materialized first, because
    a second scan might split the files differently after executors are added or removed.
    """
    raw_lines_df = reduce(
        DataFrame.union,
        [_read_lines_with_position(spark, *named_path) for named_path in paths.items()],
    )
    if predicate is not None:
        raw_lines_df = raw_lines_df.withColumn("line", when(predicate, col("line")))
    lines_df = materialize(raw_lines_df)
    block_keys = ["file", "file_block_start"]
    block_sizes_df = lines_df.groupBy("source", *block_keys).agg(
        count("*").alias("lines"), F.max("counter").alias("last_counter")
    )
    offsets_df = materialize(
        OrderedGroups.in_pieces(block_sizes_df, ["source"], block_keys)
        .with_running_sum("last_line_no", col("lines"))
        .frame()
        .selectExpr("source", *block_keys, "last_line_no - last_counter AS offset")
    )
    joined_df = lines_df.where("line IS NOT NULL").join(
        offsets_df, ["source", *block_keys], "left"
    )
    return joined_df.selectExpr("source", "counter + offset AS line_no", "line")


def _read_lines_with_position(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read each line with its file, block offset and a `counter` that is consecutive per block."""
    return spark.read.text(path).select(
        lit(source).alias("source"),
        # Spark pads part numbers to five digits; pad to six so reports with more parts sort correctly.
        regexp_replace("_metadata.file_path", r"/part-(?=\d{5}-)", "/part-0").alias(
            "file"
        ),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("counter"),
        col("value").alias("line"),
    )
