"""Key lookups on persisted tables, whose cost scales with the request rather than the table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithgraph.operators.mutual import orient_by_list_size
from kithgraph.operators.network import find_hot_users
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, symmetrize_pairs
from kithgraph.operators.skew import HotKeys, grid_join, lookup_join_saved
from kithgraph.storage.folders import Folder
from kithgraph.storage.keyed import REVISION_COLUMN, KeyedTable
from kithgraph.storage.scratch import materialize, save_scratch_table

# Up to this many ids are also pushed down as a predicate, so the scan can skip unrelated pages.
_MAX_PUSHDOWN_KEYS = 256


def lookup_rows_by_key(table: KeyedTable, lookup_keys: DataFrame) -> DataFrame:
    """Return the current rows whose leading key columns, which must be ids, match `lookup_keys`.

    Non-matching rows are not shuffled unless there are too many keys to broadcast.
    """
    ids = save_scratch_table(lookup_keys.distinct())
    leading_key = table.keys[0]
    hot = HotKeys() if lookup_keys.columns == table.keys else None

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if ids.rows <= _MAX_PUSHDOWN_KEYS:
            df = df.where(
                col(leading_key).isin({row[leading_key] for row in ids.frame.collect()})
            )
        return lookup_join_saved(df, ids, lookup_keys.columns, "left_semi", hot)

    return table.read(filter_by_keys).drop(REVISION_COLUMN)


class StoredFriendLists:
    """Append-only friend lists, sorted by user and persisted with their lengths.

    The lengths only determine which of two lists is scanned, so it is harmless that a pair added
    again, for example after a restart, is counted twice.
    """

    def __init__(self, folder: Folder):
        self._entries = KeyedTable(
            folder / "entries", "user_id bigint, friend_id bigint", ENTRY_KEYS
        )
        lengths_schema = "user_id bigint, friend_count bigint"
        self._lengths = KeyedTable(folder / "lengths", lengths_schema, ["user_id"])

    def exists(self) -> bool:
        return self._lengths.exists()

    def add(self, pairs: DataFrame) -> None:
        """Upsert materialized, distinct friendships into both users' lists and update the lengths."""
        entries = symmetrize_pairs(pairs.select(PAIR_KEYS))
        self._entries.merge(entries)
        counts = entries.selectExpr("user_id", "1L AS friend_count")
        if self.exists():
            counts = counts.unionByName(
                lookup_rows_by_key(self._lengths, entries.select("user_id"))
            )
        total = F.sum("friend_count").alias("friend_count")
        self._lengths.merge(counts.groupBy("user_id").agg(total))

    def holding(self, entries: DataFrame) -> DataFrame:
        """Return the given entries that exist in the persisted lists, deduplicated."""
        return lookup_rows_by_key(self._entries, entries.toDF(*ENTRY_KEYS))

    def walk(self, pairs: DataFrame) -> DataFrame:
        """Expand materialized pairs to the entries of the shorter list, with the other user as `longer`.

        The result includes every mutual friend. A hub's list is only read when the hub is paired
        with a larger one.
        """
        hot_users = find_hot_users(pairs)
        lengths = lookup_rows_by_key(
            self._lengths, symmetrize_pairs(pairs).select("user_id")
        )
        oriented_pairs = materialize(orient_by_list_size(pairs, lengths, hot_users))
        entries = save_scratch_table(
            lookup_rows_by_key(self._entries, oriented_pairs.select("user_id"))
        )
        hot_entry_keys = HotKeys.find_in_saved(entries, ["user_id"])
        hot_pair_keys = None if hot_users else HotKeys()
        return grid_join(
            oriented_pairs, entries.frame, ["user_id"], hot_pair_keys, hot_entry_keys
        )
