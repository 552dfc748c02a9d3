"""Connected components of the whole graph and of each user's ego network."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from kithgraph.functions.ids import ordered_pair
from kithgraph.operators import triangles
from kithgraph.operators.network import Network
from kithgraph.operators.packets import Post, rows_per_block
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, symmetrize_pairs
from kithgraph.operators.skew import HotKeys, lookup_join
from kithgraph.storage.scratch import save_scratch_table, compute_and_save

# Memory required per ego-network edge when computing friend circles.
_LINK_BYTES = 64


def connected_components(pairs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each `user_id` with its `component_id` (lowest member id) and `component_size`.

    `pairs` must be materialized. The `within` columns identify independent graphs, which are all
    processed together.

    Uses randomized contraction: each iteration replaces every user with a leader chosen from the
    user and their friends by a reseeded hash (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The graph shrinks by a constant factor per iteration, so even a
    long path converges quickly.
    """
    members = compute_and_save(
        pairs.sparkSession, lambda: _find_final_leaders(pairs, within)
    )
    return with_group_sizes(members.frame, "leader", within).selectExpr(
        *within, "user_id", "lowest_id AS component_id", "group_size AS component_size"
    )


def _find_final_leaders(pairs: DataFrame, within: Sequence[str]) -> DataFrame:
    """Contract the graph until no edges remain and return each user's final `leader`."""
    user_keys = [*within, "user_id"]
    iterations: list[tuple[DataFrame, HotKeys]] = []
    contracted = None
    while contracted is None or contracted.rows:
        leaders, hot_keys = _choose_leaders(pairs, user_keys, len(iterations))
        iterations.append((leaders, hot_keys))
        previous = contracted
        contracted = save_scratch_table(
            _contract_edges(pairs, within, leaders, hot_keys)
        )
        pairs = contracted.frame
        if previous:
            previous.discard()

    final_leaders, _ = iterations.pop()
    for leaders, hot_keys in reversed(iterations):
        next_leaders = final_leaders.toDF(*within, "leader", "later")
        final_leaders = lookup_join(
            leaders, next_leaders, [*within, "leader"], "left", hot_keys
        ).select(*user_keys, coalesce("later", "leader").alias("leader"))
    return final_leaders


def with_group_sizes(
    members: DataFrame, label_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the `group_size` and `lowest_id` of each `label_col` group to materialized `members`."""
    group_keys = [*within, label_col]
    sizes = members.groupBy(group_keys).agg(
        count("*").alias("group_size"), F.min("user_id").alias("lowest_id")
    )
    return lookup_join(members, sizes, group_keys)


def _choose_leaders(
    pairs: DataFrame, user_keys: list[str], iteration: int
) -> tuple[DataFrame, HotKeys]:
    def priority(column: str) -> str:
        return f"xxhash64({iteration}, {column})"

    # On even iterations, leaves merge into their only neighbour, so a star collapses in one step.
    # Doing this on every iteration would make the endpoints of an isolated edge swap forever.
    leaf_condition = "friend_count = 1" if iteration % 2 == 0 else "false"
    merge_condition = (
        f"{priority('friend')} < {priority('user_id')} OR {leaf_condition}"
    )
    leaders = save_scratch_table(
        symmetrize_pairs(pairs)
        .groupBy(user_keys)
        .agg(
            expr(f"min_by(friend_id, {priority('friend_id')}) AS friend"),
            expr("count(*) AS friend_count"),
        )
        .selectExpr(
            *user_keys,
            f"if({merge_condition}, friend, user_id) AS leader",
            "friend_count",
        ),
        most=F.max("friend_count"),
    )
    hot_keys = HotKeys.from_saved_counts(leaders, user_keys, "friend_count")
    return leaders.frame.drop("friend_count"), hot_keys


def _contract_edges(
    pairs: DataFrame, within: Sequence[str], leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for side in PAIR_KEYS:
        side_leaders = leaders.toDF(*within, side, f"leader_of_{side}")
        pairs = lookup_join(
            pairs, side_leaders, [*within, side], hot=hot_keys, spread=PAIR_KEYS
        )
    leader_cols = [f"leader_of_{side}" for side in PAIR_KEYS]
    return (
        pairs.where(" != ".join(leader_cols))
        .select(*within, *ordered_pair(*leader_cols))
        .distinct()
    )


def friend_circles(network: Network) -> DataFrame:
    """Return each friend-list entry with its `circle_id` and `circle_size`.

    A circle is a connected component of a user's ego network, whose edges are the ones opposite
    the user in each of their triangles. The edges are shuffled once, so a single task finds all of
    a user's circles. Only ego networks too large for one task fall back to the iterative
    `connected_components`.
    """
    return compute_and_save(network.spark, lambda: _ego_components(network)).frame


def _ego_components(network: Network) -> DataFrame:
    triangle_table = triangles.materialize_triangles(network)
    ego_edges = triangles.explode_triangle_edges(triangle_table.frame).toDF(
        *PAIR_KEYS, "host"
    )
    # Add a self-loop per friend so that those with no mutual friends still get a row.
    edges = ego_edges.union(network.entries.select("friend_id", "friend_id", "user_id"))
    hot_hosts = HotKeys.find(edges, ["host"])
    exchange = Post(
        network.spark, (3 * triangle_table.rows + network.entry_count) * _LINK_BYTES
    )
    partitioned = exchange.deal(
        edges.where(hot_hosts.slices("host") == 1), exchange.block_of("host")
    )
    schema = "user_id bigint, friend_id bigint, circle_id bigint, circle_size bigint"
    local_circles = rows_per_block(partitioned, _ego_components_in_block, schema)
    if not hot_hosts:
        return local_circles
    hot_edges = save_scratch_table(ego_edges.where(hot_hosts.is_hot("host"))).frame
    hot_circles = connected_components(hot_edges, within=["host"]).toDF(
        *ENTRY_KEYS, "circle", "size"
    )
    hot_entries = network.entries.where(hot_hosts.is_hot("user_id")).join(
        hot_circles, ENTRY_KEYS, "left"
    )
    return local_circles.union(
        hot_entries.selectExpr(
            *ENTRY_KEYS, "ifnull(circle, friend_id)", "ifnull(size, 1)"
        )
    )


def _ego_components_in_block(
    user_a: np.ndarray, user_b: np.ndarray, hosts: np.ndarray
) -> tuple:
    """Find each host's circles by vectorized union-find, with the lowest friend id as the root."""
    ids, codes = np.unique(np.concatenate([user_a, user_b]), return_inverse=True)
    endpoints = np.tile(np.unique(hosts, return_inverse=True)[1], 2) * len(ids) + codes
    vertices, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    host_ids = np.empty(len(vertices), np.int64)
    parents = np.arange(len(vertices))
    host_ids[endpoints[0]] = hosts
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, np.maximum(*endpoints), np.minimum(*endpoints))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    friend_ids = ids[vertices % len(ids)]
    return host_ids, friend_ids, friend_ids[parents], np.bincount(parents)[parents]
