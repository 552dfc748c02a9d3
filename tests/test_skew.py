"""Tests that skew handling changes how rows are partitioned without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id

from kithgraph import settings
from kithgraph.operators.ordered import CHUNK_COLUMN, OrderedGroups
from kithgraph.operators.skew import HotKeys, grid_join, lookup_join, self_join
from tests.support import frame, to_sorted_rows


@pytest.fixture
def lopsided(large):
    """Return a skewed DataFrame with a third of its rows on key 0, duplicates and null keys."""
    rng = random.Random(7)
    keys = [0] * 60 + [1] * 15 + [None] * 10 + rng.choices(range(2, 50), k=95)
    return frame(
        large, [(key, rng.randrange(100)) for key in keys], "key bigint, value bigint"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(large, lopsided, how):
    lookup_df = frame(
        large, [(key, key) for key in [0, 0, 2, 3, None]], "key bigint, other bigint"
    )
    actual_df = lookup_join(lopsided, lookup_df, ["key"], how)
    assert to_sorted_rows(actual_df) == to_sorted_rows(
        lopsided.join(lookup_df, "key", how)
    )


def test_grid_join_matches_plain_join(lopsided):
    right_df = lopsided.toDF("key", "other")
    assert to_sorted_rows(grid_join(lopsided, right_df, ["key"])) == to_sorted_rows(
        lopsided.join(right_df, "key")
    )


def test_self_join_emits_each_pair_once_per_key(lopsided):
    df = lopsided.distinct()
    expected_df = (
        df.join(df.toDF("key", "other"), "key").where("value < other").drop("key")
    )
    actual_df = self_join(df, ["key"]).selectExpr("a.value", "b.value AS other")
    assert to_sorted_rows(actual_df) == to_sorted_rows(expected_df)


def test_rejects_mismatched_join_key_types(lopsided):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            lopsided, lopsided.selectExpr("int(key) AS key").distinct(), ["key"]
        )


def test_hot_key_is_detected_and_spread_across_partitions(large):
    large.conf.set(settings.SALT_BUCKET_ROWS_KEY, "1000")
    large.conf.set("spark.sql.shuffle.partitions", "16")
    large.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = large.range(90_000).selectExpr("id", "if(id < 30000, 0, id) AS key")
    assert sum(map(len, HotKeys.find(skewed_df, ["key"]).hashes.values())) == 1

    joined_df = lookup_join(skewed_df, large.range(90_000).toDF("key"), ["key"])
    partition_sizes = [
        count
        for _, count in to_sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 12_000


def test_salts_every_key_in_large_hot_key_set(spark):
    counts_df = spark.range(100_000).selectExpr(
        "id AS key", "if(id < 30000, 101 + id % 500, 1) AS n"
    )
    hot_keys = HotKeys.from_counts(counts_df, ["key"], "n", slice_rows=100)
    buckets_df = counts_df.withColumn("slices", hot_keys.slices("key"))
    assert buckets_df.where("n > 100 * slices").count() == 0
    assert buckets_df.where("n = 1 AND slices > 1").count() < 7_000


def test_chunked_windows_match_plain_windows(lopsided):
    df = lopsided.dropna().distinct()
    value_col = col("value")
    groups = OrderedGroups.store(df, ["key"], ["value"])
    assert groups.rows.where("key = 0").select(CHUNK_COLUMN).distinct().count() > 1

    windowed_groups = (
        groups.where("value NOT BETWEEN 25 AND 75")
        .with_position("position")
        .with_running_sum("total", value_col)
        .with_previous("before", value_col)
        .with_next("after", value_col)
    )
    window = Window.partitionBy("key").orderBy("value")
    window_exprs = [row_number(), F.sum(value_col), lag(value_col), lead(value_col)]
    expected_df = df.where("value NOT BETWEEN 25 AND 75").select(
        "*", *[expr.over(window) for expr in window_exprs]
    )
    assert to_sorted_rows(windowed_groups.frame()) == to_sorted_rows(expected_df)
