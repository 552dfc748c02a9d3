"""Materialized friend lists and friendships that track hubs (high-degree users) to avoid join skew."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kithgraph.operators.pairs import PAIR_KEYS, symmetrize_pairs
from kithgraph.operators.skew import HotKeys, lookup_join
from kithgraph.storage.scratch import materialize, save_scratch_table


class FriendLists:
    """Distinct, directed entries with precomputed degree statistics.

    `friend_counts` holds `(user_id, friend_count)` for every user with at least one friend. `hubs`
    holds the users whose lists are too large for one task.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries
        self.spark = entries.sparkSession
        counts_table = save_scratch_table(
            entries.groupBy("user_id").agg(count("*").alias("friend_count")),
            entries=F.sum("friend_count"),
            most=F.max("friend_count"),
        )
        self.friend_counts = counts_table.frame
        self.user_count: int = counts_table.rows
        self.entry_count: int = counts_table.figures["entries"] or 0
        self.hubs = HotKeys.from_saved_counts(counts_table, ["user_id"], "friend_count")

    @classmethod
    def store(cls, df: DataFrame) -> Self:
        """Materialize `df` and wrap it. Use the constructor if it is already materialized."""
        return cls(materialize(df))

    @cached_property
    def widely_listed(self) -> HotKeys:
        """The hot `friend_id` keys: users who appear in too many lists for one task."""
        return HotKeys.find(self.entries, ["friend_id"])


class Network(FriendLists):
    """An undirected graph of distinct friendships, stored with `user_a < user_b`."""

    def __init__(self, friendships: DataFrame):
        super().__init__(symmetrize_pairs(friendships.select(PAIR_KEYS)))
        self.friendships = friendships

    @property
    def friendship_count(self) -> int:
        return self.entry_count // 2

    @property
    def widely_listed(self) -> HotKeys:
        return self.hubs

    def attach(
        self, df: DataFrame, users: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join a table keyed by `user_id` to column `on` of a DataFrame derived from this network."""
        return lookup_join(
            df, users.withColumnRenamed("user_id", on), [on], how, self.hubs
        )

    def with_friend_counts(self, pairs: DataFrame) -> DataFrame:
        """Add `friend_count_a` and `friend_count_b` to pairs derived from this network."""
        return join_both_users(pairs, self.friend_counts, self.hubs)


def find_hot_users(pairs: DataFrame) -> HotKeys:
    """Find the users who appear in too many of `pairs` for one task."""
    return HotKeys.find(symmetrize_pairs(pairs.select(PAIR_KEYS)), ["user_id"])


def join_both_users(
    pairs: DataFrame, users: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by `user_id` to both users of each pair, with column suffixes `_a` and `_b`."""
    for side in "ab":
        suffixed_columns = [
            f"{'user' if name == 'user_id' else name}_{side}" for name in users.columns
        ]
        pairs = lookup_join(
            pairs,
            users.toDF(*suffixed_columns),
            [f"user_{side}"],
            how,
            hot_keys,
            spread=PAIR_KEYS,
        )
    return pairs
