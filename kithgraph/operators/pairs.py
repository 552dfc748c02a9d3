"""Convert between friend list entries (directed edges) and unordered pairs (undirected edges)."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit, when

from kithgraph.functions.ids import ordered_pair

ENTRY_KEYS = ["user_id", "friend_id"]
PAIR_KEYS = ["user_a", "user_b"]

# Flags for a pair's `listers` bitmask, which records whose friend list contains the other user.
A_LISTS = 1
B_LISTS = 2
MUTUALLY_LISTED = A_LISTS | B_LISTS

Pairs = Sequence[tuple[int, int]]


class PairOrder(StrEnum):
    """How the two user ids of a pair are ordered in the output."""

    NUMERIC = "numeric"
    # The legacy rule compares ids as strings, so 10 sorts before 9.
    LEXICAL = "lexical"


def get_distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the distinct unordered pairs from two id columns, excluding nulls and self-pairs."""
    return (
        df.where(col(left_col) != col(right_col))
        .select(ordered_pair(left_col, right_col))
        .distinct()
    )


def create_pairs_df(spark: SparkSession, pairs: Pairs) -> DataFrame:
    """Create a DataFrame of pairs passed as job arguments, without reordering or deduplicating."""
    pairs_literal = lit([list(pair) for pair in pairs]).cast("array<array<bigint>>")
    df = spark.tvf.explode(pairs_literal).toDF("pair")
    return df.selectExpr("pair[0] AS user_a", "pair[1] AS user_b")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair into one entry per direction in a single scan, preserving other columns."""
    return pairs.withColumn("_forward", expr("explode(array(true, false))")).selectExpr(
        "if(_forward, user_a, user_b) AS user_id",
        "if(_forward, user_b, user_a) AS friend_id",
        *[name for name in pairs.columns if name not in PAIR_KEYS],
    )


def entries_to_pairs(entries: DataFrame) -> DataFrame:
    """Aggregate entries, which may contain duplicates, into pairs with a `listers` bitmask.

    A self-loop produces the pair `(u, u)`, marked as mutually listed.
    """
    user_id = col("user_id")
    friend_id = col("friend_id")
    lister_flag = (
        when(user_id < friend_id, A_LISTS)
        .when(user_id > friend_id, B_LISTS)
        .otherwise(MUTUALLY_LISTED)
    )
    return entries.groupBy(ordered_pair(*ENTRY_KEYS)).agg(
        bit_or(lister_flag.cast("tinyint")).alias("listers")
    )


def has_listed(user_col: str, other_col: str, listers_col: str) -> Column:
    """Return whether `user_col` lists `other_col`, according to the bitmask in `listers_col`."""
    bit = when(col(user_col) < col(other_col), A_LISTS).otherwise(B_LISTS)
    return col(listers_col).bitwiseAND(bit) != 0


def apply_pair_order(pairs: DataFrame, order: PairOrder) -> DataFrame:
    """Swap `user_a` and `user_b` where needed to match `order`."""
    if PairOrder(order) is PairOrder.NUMERIC:
        return pairs
    needs_swap = "string(user_b) < string(user_a)"
    return pairs.withColumns(
        {
            "user_a": expr(f"if({needs_swap}, user_b, user_a)"),
            "user_b": expr(f"if({needs_swap}, user_a, user_b)"),
        }
    )


def build_friend_pairs(
    entries: DataFrame, order: PairOrder = PairOrder.NUMERIC
) -> DataFrame:
    """Return one row per friendship, with `listed_by` set to `a`, `b`, `both` or `self`."""
    listed_by = (
        when(col("user_a") == col("user_b"), "self")
        .when(col("listers") == MUTUALLY_LISTED, "both")
        .when(has_listed("user_a", "user_b", "listers"), "a")
        .otherwise("b")
    )
    return apply_pair_order(entries_to_pairs(entries), order).select(
        *PAIR_KEYS, listed_by.alias("listed_by")
    )


def select_pairs(pairs: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Return the rows of `pairs` that have a match in `requested_pairs`."""
    return pairs.join(requested_pairs, PAIR_KEYS, "left_semi")


def get_friend_ids(entries: DataFrame, user_id: int) -> DataFrame:
    """Return one user's `friend_id` values, without splitting other users' lines."""
    return entries.where(col("user_id") == user_id).select("friend_id")
