"""Batch queries on user pairs: friendship status, mutual friends and degrees of separation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    greatest,
    least,
    lit,
    nullif,
    size,
)

from kithgraph import settings
from kithgraph.functions.ids import ordered_pair
from kithgraph.operators import mutual
from kithgraph.operators.network import FriendLists, Network, find_hot_users
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, get_distinct_pairs
from kithgraph.operators.skew import HotKeys, grid_join, lookup_join, salted_join
from kithgraph.operators.stored_lists import StoredFriendLists
from kithgraph.operators.triangles import orient_edges_by_degree
from kithgraph.storage.scratch import materialize, save_scratch_table

_SALT_BUCKETS_PER_TASK = 40


def mutual_friends_for_requests(
    friend_lists: FriendLists, pairs: DataFrame
) -> DataFrame:
    """Compute `are_friends`, `mutual_count` and `mutual_friends` for materialized, distinct pairs."""
    flagged_pairs = mutual.with_friendship_flag(
        pairs, get_distinct_pairs(friend_lists.entries, *ENTRY_KEYS)
    )
    mutual_friends = mutual.intersect_friend_lists(friend_lists, pairs)
    return mutual.fill_missing_pairs(
        flagged_pairs,
        mutual.collect_mutual_friends(mutual_friends, bool(friend_lists.hubs)),
    )


def enrich_requests(friend_lists: StoredFriendLists, requests: DataFrame) -> DataFrame:
    """Add `are_friends` and `mutual_count` to materialized requests about two different users.

    Pairs are normalized and deduplicated, so each is computed once. The ids in the shorter friend
    list are looked up in the longer one, which keeps requests involving a hub cheap.
    """
    pairs = materialize(get_distinct_pairs(requests, *PAIR_KEYS))
    candidates = materialize(friend_lists.walk(pairs))
    probe_keys = ["longer", "friend_id"]
    mutual_friends = lookup_join(
        candidates,
        friend_lists.holding(candidates.select(probe_keys)).toDF(*probe_keys),
        probe_keys,
        "left_semi",
    )
    counts = mutual.count_mutual_friends(
        mutual_friends.select(ordered_pair("user_id", "longer"))
    )
    friendships = candidates.where("friend_id = longer").select(
        ordered_pair(*ENTRY_KEYS)
    )
    pair_results = mutual.fill_missing_pairs(
        mutual.with_friendship_flag(pairs, friendships), counts
    )
    keyed_requests = requests.withColumns(
        {"lower": least(*PAIR_KEYS), "higher": greatest(*PAIR_KEYS)}
    )
    join_keys = ["lower", "higher"]
    return lookup_join(
        keyed_requests,
        pair_results.toDF(*join_keys, "are_friends", "mutual_count"),
        join_keys,
    ).drop(*join_keys)


def compute_connection_degrees(network: Network, pairs: DataFrame) -> DataFrame:
    """Compute the shortest path length `hops` (1, 2, 3 or null) for materialized, distinct pairs."""
    beyond_one_hop = materialize(
        pairs.join(network.friendships, PAIR_KEYS, "left_anti")
    )
    two_hop_pairs = (
        mutual.intersect_friend_lists(network, beyond_one_hop)
        .select(PAIR_KEYS)
        .distinct()
    )
    beyond_two_hops = materialize(
        beyond_one_hop.join(two_hop_pairs, PAIR_KEYS, "left_anti")
    )
    three_hop_pairs = _find_three_hop_pairs(network, beyond_two_hops)
    # The nth input holds the pairs at least n hops apart, so the row count per pair gives `hops`.
    hop_levels = (
        pairs.union(beyond_one_hop)
        .union(beyond_two_hops)
        .union(beyond_two_hops.join(three_hop_pairs, PAIR_KEYS, "left_anti"))
    )
    return hop_levels.groupBy(PAIR_KEYS).agg(
        nullif(count("*").cast("int"), lit(4)).alias("hops")
    )


def _find_three_hop_pairs(network: Network, pairs: DataFrame) -> DataFrame:
    """Find the pairs connected by a three-edge path, without enumerating all friends of friends.

    The middle edge of such a path is oriented toward its higher-degree endpoint (see `triangles`).
    That endpoint is a friend of one user and an out-neighbor of a friend of the other. Out-degrees
    are small: the largest hub has no outgoing edges.

    Path endpoints are shuffled as arrays, partitioned by the user with the `longer` list, and only
    exploded afterwards. For hubs and users in many pairs, they are instead distributed across
    tasks with a salted join on the endpoint.
    """
    hot_users = find_hot_users(pairs)
    hubs = network.hubs
    oriented_pairs = materialize(
        mutual.orient_by_list_size(pairs, network.friend_counts, hot_users)
    )
    sources = oriented_pairs.union(
        oriented_pairs.selectExpr("longer AS user_id", "longer").distinct()
    )
    first_hop = save_scratch_table(
        grid_join(sources, network.entries, ["user_id"], hot_users.without(hubs), hubs)
    )
    out_neighbors = (
        orient_edges_by_degree(network)
        .groupBy("user_id")
        .agg(collect_list("friend_id"))
    )
    hot_friends = HotKeys.find_in_saved(first_hop, ["friend_id"])
    second_hop = lookup_join(
        first_hop.frame,
        out_neighbors.toDF("friend_id", "above"),
        ["friend_id"],
        "left",
        hot_friends,
    )
    endpoints_sql = "concat(array(friend_id), ifnull(above, array())) AS ends"
    paths = save_scratch_table(
        second_hop.selectExpr("longer", "user_id", endpoints_sql),
        steps=F.sum(size("ends")),
    )
    first_hop.discard()

    rows_per_task = _SALT_BUCKETS_PER_TASK * settings.slice_rows(network.spark)
    parallelism = network.spark.sparkContext.defaultParallelism
    num_partitions = max((paths.figures["steps"] or 0) // rows_per_task, parallelism)
    is_skewed = greatest(hot_users.slices("longer"), hubs.slices("longer")) > 1
    own_hops_sql = "min(if(user_id = longer, hops, NULL)) OVER (PARTITION BY longer, met) AS own_hops"
    unskewed_paths = paths.frame.where(~is_skewed).repartition(num_partitions, "longer")
    reached = _steps(unskewed_paths).selectExpr("*", own_hops_sql)
    if hot_users or hubs:
        skewed_endpoints = _steps(paths.frame.where(is_skewed))
        longer_side = skewed_endpoints.where("user_id = longer").groupBy(
            "longer", "met"
        )
        longer_side = longer_side.agg(F.min("hops").alias("own_hops"))
        # A join key is hot only if its user is in many pairs and its endpoint is in many lists.
        num_buckets = least(hot_users.slices("longer"), hubs.slices("met"))
        # Spark underestimates the size of exploded rows and might broadcast them.
        shorter_side = skewed_endpoints.where("user_id != longer").hint("merge")
        reached = reached.unionByName(
            salted_join(
                shorter_side, longer_side, ["longer", "met"], "inner", num_buckets
            )
        )
    connecting_paths = reached.where("user_id != longer AND hops + own_hops <= 3")
    connected_pairs = materialize(
        connecting_paths.select(ordered_pair("user_id", "longer")).distinct()
    )
    paths.discard()
    return connected_pairs


def _steps(paths: DataFrame) -> DataFrame:
    """Explode `ends` into one row per endpoint (`met`), with the path length in `hops`."""
    exploded = paths.selectExpr("longer", "user_id", "posexplode(ends) AS (place, met)")
    return exploded.selectExpr(
        "longer", "user_id", "met", "if(place = 0, 1, 2) AS hops"
    )
