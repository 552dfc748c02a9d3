"""Compute mutual friends: the intersection of two users' friend lists.

The core operators return one row per pair and mutual friend, `(user_a, user_b, friend_id)`. Choose
one based on the number of pairs:

* `ListedNetwork.mutual_friends`: all pairs of friends, using triangle enumeration.
* `intersect_friend_lists`: a table of arbitrary pairs, by scanning the shorter list.
* `find_mutual_friends_for_literal_pairs`: pairs passed as job arguments, by filtering the lists.
"""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    when,
)

from kithgraph.functions.ids import literal_pair, ordered_pair
from kithgraph.operators import triangles
from kithgraph.operators.lists import concat_sorted_ids
from kithgraph.operators.network import (
    FriendLists,
    Network,
    join_both_users,
    find_hot_users,
)
from kithgraph.operators.pairs import (
    A_LISTS,
    B_LISTS,
    ENTRY_KEYS,
    PAIR_KEYS,
    Pairs,
    symmetrize_pairs,
    get_friend_ids,
    entries_to_pairs,
    has_listed,
    create_pairs_df,
)
from kithgraph.operators.skew import (
    HotKeys,
    grid_join,
    lookup_join,
    lookup_join_ids,
    salted_join,
)
from kithgraph.storage.scratch import materialize


class OneSidedPolicy(StrEnum):
    """How to handle a pair in which only one user lists the other."""

    INTERSECT = "intersect"
    # The legacy rule has no second list to intersect with, so it reports the lister's entire list.
    PASSTHROUGH = "passthrough"


class ListedNetwork(Network):
    """A network built from friend lists that may have one-sided entries, duplicates or self-loops."""

    def __init__(self, raw_entries: DataFrame):
        self.pairs = materialize(entries_to_pairs(raw_entries))
        super().__init__(self.pairs.where("user_a < user_b"))

    def listed_entries(self) -> DataFrame:
        """Return the deduplicated entries in their original directions."""
        non_self_entries = (
            symmetrize_pairs(self.friendships)
            .where(has_listed(*ENTRY_KEYS, "listers"))
            .select(ENTRY_KEYS)
        )
        return non_self_entries.union(self._self_listers().select("user_id", "user_id"))

    def mutual_friends(self) -> DataFrame:
        """Return the mutual friends of every pair in `pairs`."""
        triangle_edges = triangles.explode_triangle_edges(
            triangles.triangles(self, "listers")
        ).where(
            has_listed("user_a", "friend_id", "tag_a")
            & has_listed("user_b", "friend_id", "tag_b")
        )
        return triangle_edges.select(*PAIR_KEYS, "friend_id").union(
            self._due_to_self_listing()
        )

    def mutual_lists(self) -> DataFrame:
        """Return the `collect_mutual_friends` output for all `pairs`.

        Only hub-to-hub pairs can have too many mutual friends for one task. They are intersected
        separately, so all other pairs are aggregated directly without materializing their rows.
        """
        if not self.hubs:
            return collect_mutual_friends(self.mutual_friends(), may_be_hot=False)
        is_hub_pair = self.hubs.is_hot("user_a") & self.hubs.is_hot("user_b")
        hub_lists = FriendLists.store(
            self.listed_entries().where(self.hubs.is_hot("user_id"))
        )
        hub_results = collect_mutual_friends(
            intersect_friend_lists(hub_lists, self.pairs.where(is_hub_pair))
        )
        other_results = collect_mutual_friends(
            self.mutual_friends().where(~is_hub_pair), may_be_hot=False
        )
        return other_results.unionByName(hub_results)

    def _self_listers(self) -> DataFrame:
        return self.pairs.where("user_a = user_b").selectExpr("user_a AS user_id")

    def _due_to_self_listing(self) -> DataFrame:
        """Return the mutual friend rows that result from self-loops.

        If u lists u, then u is a mutual friend of u and anyone who lists u, and the mutual friends
        of the pair (u, u) are u's entire list.
        """
        self_listers = self._self_listers()
        incident_edges = lookup_join_ids(
            symmetrize_pairs(self.friendships),
            self_listers,
            ["user_id"],
            "left_semi",
            self.hubs,
        )
        incoming = incident_edges.where(has_listed("friend_id", "user_id", "listers"))
        outgoing = incident_edges.where(has_listed("user_id", "friend_id", "listers"))
        return (
            incoming.select(*ordered_pair(*ENTRY_KEYS), "user_id")
            .union(outgoing.select("user_id", "user_id", "friend_id"))
            .union(self_listers.select("user_id", "user_id", "user_id"))
        )


def orient_by_list_size(
    pairs: DataFrame, friend_counts: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Orient pairs as `(user_id, longer)`, shorter list first. Drop pairs in which a user has no list."""
    a_is_shorter = "friend_count_a <= friend_count_b"
    return join_both_users(
        pairs.select(PAIR_KEYS), friend_counts, hot_users
    ).selectExpr(
        f"if({a_is_shorter}, user_a, user_b) AS user_id",
        f"if({a_is_shorter}, user_b, user_a) AS longer",
    )


def intersect_friend_lists(
    friend_lists: FriendLists, pairs: DataFrame, add_up: str | None = None
) -> DataFrame:
    """Return the mutual friends of materialized, distinct pairs, which need not be friends.

    Each id in the shorter list is looked up in the longer one, so the cost of a pair with a hub
    depends only on the other user's list. `add_up` names an entry column to return as the sum of
    its values in the two matching entries.
    """
    hot_users = find_hot_users(pairs)
    oriented_pairs = orient_by_list_size(pairs, friend_lists.friend_counts, hot_users)
    # A hub has the shorter list only when paired with another hub, so its list is never replicated.
    hubs = friend_lists.hubs
    candidates = grid_join(
        oriented_pairs, friend_lists.entries, ["user_id"], hot_users.without(hubs), hubs
    )
    lookup_entries = friend_lists.entries.selectExpr(
        "user_id AS longer", "friend_id", f"{add_up or 0} AS _addend"
    )
    # A join key is hot only if its user is in many pairs and its friend is in many lists.
    salt_buckets = least(
        hot_users.slices("longer"), friend_lists.widely_listed.slices("friend_id")
    )
    matches = salted_join(
        candidates,
        lookup_entries,
        ["longer", "friend_id"],
        "inner",
        salt_buckets,
        ["user_id"],
    )
    sum_columns = [(col(add_up) + col("_addend")).alias(add_up)] if add_up else []
    return matches.select(*ordered_pair("user_id", "longer"), "friend_id", *sum_columns)


def intersect_friend_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the `friend_id` values present in both inputs, deduplicating before the shuffle."""
    left, right = (ids.select("friend_id").distinct() for ids in (left, right))
    return left.join(right, "friend_id")


def mutual_friends_of_two(
    raw_entries: DataFrame, user_a: int, user_b: int
) -> DataFrame:
    """Return the mutual friends of any two users, keeping the pair in the order given."""
    mutual_ids = intersect_friend_ids(
        get_friend_ids(raw_entries, user_a), get_friend_ids(raw_entries, user_b)
    )
    return mutual_ids.select(*literal_pair(user_a, user_b), "friend_id")


def get_entries_for_pairs(raw_entries: DataFrame, pairs: Pairs) -> DataFrame:
    """Return the distinct entries of the users in `pairs`, without splitting other users' lines."""
    user_ids = sorted({user_id for pair in pairs for user_id in pair})
    return raw_entries.where(col("user_id").isin(user_ids)).distinct()


def find_mutual_friends_for_literal_pairs(
    entries: DataFrame, pairs: Pairs
) -> DataFrame:
    """Return the mutual friends of pairs passed as job arguments (distinct, lower id first)."""
    pair_members = create_pairs_df(entries.sparkSession, pairs).withColumn(
        "user_id", explode(array(*PAIR_KEYS))
    )
    match_counts = (
        entries.join(broadcast(pair_members), "user_id")
        .groupBy(*PAIR_KEYS, "friend_id")
        .count()
    )
    return match_counts.where("count = 2").drop("count")


def count_mutual_friends(mutual_friends: DataFrame) -> DataFrame:
    """Return `mutual_count` for each pair with at least one mutual friend."""
    return mutual_friends.groupBy(PAIR_KEYS).agg(count("*").alias("mutual_count"))


def collect_mutual_friends(
    mutual_friends: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Return `mutual_count` and comma-separated `mutual_friends` for each pair that has any."""
    concatenated = concat_sorted_ids(mutual_friends, PAIR_KEYS, may_be_hot)
    return concatenated.withColumnsRenamed(
        {"item_count": "mutual_count", "text": "mutual_friends"}
    )


def fill_missing_pairs(pairs: DataFrame, pair_results: DataFrame) -> DataFrame:
    """Left join counts or lists to `pairs`, filling missing values with 0 or an empty string."""
    value_columns = [name for name in pair_results.columns if name not in PAIR_KEYS]
    return (
        pairs.join(pair_results, PAIR_KEYS, "left")
        .fillna(0, value_columns)
        .fillna("", value_columns)
    )


def filter_pairs_with_mutual_friends(mutual_lists: DataFrame) -> DataFrame:
    """Drop pairs whose `mutual_friends` is empty."""
    return mutual_lists.where(col("mutual_friends") != "")


def with_friendship_flag(pairs: DataFrame, friendships: DataFrame) -> DataFrame:
    """Add an `are_friends` flag to distinct pairs."""
    flags = friendships.select(*PAIR_KEYS, lit(True).alias("are_friends"))
    return pairs.join(flags, PAIR_KEYS, "left").fillna(False, ["are_friends"])


def with_sole_lister(pairs: DataFrame) -> DataFrame:
    """Add `sole_lister` to `entries_to_pairs` output: the user who lists the other, null if both do."""
    listers = col("listers")
    sole_lister = when(listers == A_LISTS, col("user_a")).when(
        listers == B_LISTS, col("user_b")
    )
    return pairs.withColumn("sole_lister", sole_lister)


def intersect_by_pair(pairs: DataFrame, mutual_lists: DataFrame) -> DataFrame:
    """Apply the legacy rule to `entries_to_pairs` output: intersect only mutually listed pairs.

    Each pair has either `mutual_friends` or a `sole_lister` whose entire list is used instead.
    """
    mutual_friends = when(isnull("sole_lister"), col("mutual_friends"))
    return fill_missing_pairs(with_sole_lister(pairs), mutual_lists).select(
        *PAIR_KEYS, mutual_friends.alias("mutual_friends"), "sole_lister"
    )


def get_sole_lister_entries(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `(sole_lister, friend_id)` entries of each distinct `sole_lister` in `pairs`."""
    sole_listers = pairs.select("sole_lister").distinct()
    return lookup_join(
        entries.toDF("sole_lister", "friend_id"),
        sole_listers,
        ["sole_lister"],
        "left_semi",
    )


def fill_one_sided_pairs(intersected: DataFrame, entries: DataFrame) -> DataFrame:
    """Fill `mutual_friends` for one-sided pairs with the `sole_lister`'s entire friend list.

    Each list is formatted once, but a hub's list is duplicated for each of its one-sided pairs.
    """
    intersected = materialize(intersected)
    one_sided = intersected.where("sole_lister IS NOT NULL").drop("mutual_friends")
    lister_entries = get_sole_lister_entries(one_sided, entries)
    filled_one_sided = lookup_join(
        one_sided, concat_sorted_ids(lister_entries, ["sole_lister"]), ["sole_lister"]
    )
    two_sided = intersected.where("sole_lister IS NULL").drop("sole_lister")
    return two_sided.union(filled_one_sided.select(*PAIR_KEYS, "text"))
