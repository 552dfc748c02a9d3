"""Community detection by label propagation and by Louvain modularity optimization."""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from kithgraph.functions.arrays import concatenated, runs, tally, xxhash64
from kithgraph.graph.blocks import Step
from kithgraph.graph.components import with_group_sizes
from kithgraph.graph.neighbours import Block, open_blocks
from kithgraph.operators.network import FriendLists, Network
from kithgraph.operators.packets import Mail, blocks_of, by_block, columns_of
from kithgraph.operators.pairs import ENTRY_KEYS
from kithgraph.operators.skew import HotKeys, lookup_join
from kithgraph.storage.scratch import (
    AppendableTable,
    materialize,
    save_scratch_table,
    temporary_tables,
)

# Parallel moves can cancel out, so modularity may drop for a few sweeps before it improves again.
_MAX_STALLED_SWEEPS = 5
_LEVELS_SCHEMA = "user_id bigint, level int, community_id bigint, community_size bigint, modularity double"


def label_communities(network: Network, steps: int) -> DataFrame:
    """Return `community_id` and `community_size` after `steps` synchronous label propagation steps.

    Each user adopts the most frequent label among themselves and their neighbours. The highest
    label wins ties.
    """

    def send_labels(block: Block, labels: np.ndarray) -> Mail:
        unique_labels, codes = np.unique(labels, return_inverse=True)
        return block.tell_cells(
            np.arange(len(codes)), codes, unique_labels, np.ones(len(codes), np.int32)
        )

    def update_labels(block: Block, labels: np.ndarray, mail: Mail) -> np.ndarray:
        self_votes = np.arange(len(labels)), labels, np.ones(len(labels), np.int64)
        users, candidate_labels, votes = concatenated(
            [self_votes, *block.hear_cells(mail)]
        )
        unique_labels, codes = np.unique(candidate_labels, return_inverse=True)
        users, codes, votes = tally(users, codes, votes)
        return unique_labels[
            np.maximum.reduceat(votes * len(unique_labels) + codes, runs(users)[0])
            % len(unique_labels)
        ]

    with open_blocks(network, entry_bytes=64) as blocks:
        state = blocks.repeat(
            blocks.start(lambda block: block.ids),
            Step(send_labels, update_labels),
            steps,
        )
        schema = "user_id bigint, label bigint"
        labels = materialize(
            blocks.rows(state, lambda block, own: (block.ids, own), schema)
        )
    state.discard()
    return with_group_sizes(labels, "label").selectExpr(
        "user_id", "label AS community_id", "group_size AS community_size"
    )


def modularity_communities(network: Network, min_gain: float) -> DataFrame:
    """Detect hierarchical communities with a parallel Louvain method (Blondel et al., 2008).

    Users move between communities until the total potential gain is below `min_gain`, or the
    measured modularity stops improving. The communities are then aggregated into the nodes of a
    smaller graph, and this repeats while each level gains more than `min_gain`. Returns one row per
    user and `level` (1 is the finest), with `community_id` (the lowest member id), `community_size`
    and the level's `modularity`.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    levels = AppendableTable(network.spark, _LEVELS_SCHEMA)
    with temporary_tables():
        _add_levels(levels, network, min_gain)
    return levels.read()


def _add_levels(levels: AppendableTable, network: Network, min_gain: float) -> None:
    """Alternate local moving and aggregation, appending each level that improves modularity."""
    total = max(network.entry_count, 1)
    graph = FriendLists(network.entries.withColumn("weight", lit(1)))
    nodes = network.friend_counts.selectExpr(
        "user_id", "double(friend_count) AS volume", "1L AS size"
    )
    members = network.friend_counts.selectExpr("user_id", "user_id AS community_id")
    best_modularity = float("-inf")
    for level in count(1):
        assignments = _assign_community_ids(
            nodes, _move_nodes(graph, nodes, total, min_gain)
        )
        merged_nodes = save_scratch_table(
            assignments.where("user_id = community_id").drop("community_id"),
            expected=expr(f"sum(pow(volume / {total}, 2))"),
        )
        merged_edges = save_scratch_table(
            _aggregate_community_edges(graph, assignments), crossing=F.sum("weight")
        )
        internal_fraction = 1 - (merged_edges.figures["crossing"] or 0) / total
        modularity = internal_fraction - (merged_nodes.figures["expected"] or 0)
        if modularity > best_modularity:
            node_communities = assignments.selectExpr(
                "user_id AS node", "community_id", "size AS community_size"
            )
            user_nodes = members.selectExpr("user_id", "community_id AS node")
            level_df = lookup_join(user_nodes, node_communities, ["node"]).selectExpr(
                "user_id",
                f"{level} AS level",
                "community_id",
                "community_size",
                f"{modularity}D AS modularity",
            )
            members = levels.add(level_df).frame
        if modularity <= best_modularity + min_gain or not merged_edges.rows:
            return
        graph = FriendLists(merged_edges.frame)
        nodes = merged_nodes.frame
        best_modularity = modularity


def _move_nodes(
    graph: FriendLists, nodes: DataFrame, total: int, min_gain: float
) -> DataFrame:
    """Run the local moving phase and return the best `community` assignment of non-isolated nodes.

    All nodes move in parallel in each sweep. A node may always join a larger community, but may
    join a smaller one only with probability 1/2, which stops two nodes from swapping indefinitely.

    A sweep has three supersteps: aggregate each community's volume in the block of the node whose
    id labels it, send the volumes from members to their neighbours, and choose each node's move.
    """
    metrics = {
        "fit": (F.sum, lambda _, moves: moves.fit),
        "promise": (F.sum, lambda _, moves: moves.promise),
    }
    connected_nodes = nodes.join(graph.friend_counts, "user_id", "left_semi")
    connected_nodes = connected_nodes.selectExpr("user_id", "bigint(volume)")
    best_state = None
    best_score = float("-inf")
    best_sweep = 0
    with open_blocks(graph, entry_bytes=64) as blocks:
        post = blocks.post
        volumes = post.deal(connected_nodes, post.block_of("user_id"))
        previous_state = blocks.after_turns(
            volumes, [partial(_init_singleton_communities, post.count)]
        )
        for sweep in count():
            choose_community = partial(_choose_best_community, post.count, total, sweep)
            supersteps = [
                _aggregate_volumes,
                partial(_send_communities, post.count),
                choose_community,
            ]
            state = blocks.after_turns(previous_state.frame, supersteps, **metrics)
            score, potential_gain = (
                (state.figures[name] or 0) / total for name in metrics
            )
            if previous_state is not best_state:
                previous_state.discard()
            if score > best_score + min_gain / 100:
                if best_state:
                    best_state.discard()
                best_state, best_score, best_sweep = state, score, sweep
            if (
                2 * potential_gain < min_gain
                or sweep - best_sweep >= _MAX_STALLED_SWEEPS
            ):
                return materialize(
                    blocks.rows(
                        best_state,
                        _community_assignments,
                        "user_id bigint, community bigint",
                    )
                )
            previous_state = state


class _Moves(NamedTuple):
    """A block's node state after a sweep, in which nodes moved from `home` to `community`.

    Summed over all blocks, `fit` is the modularity before the moves, times the total volume, plus a
    constant. `promise` is the potential gain of the nodes' best moves, including disallowed ones.
    """

    volume: np.ndarray
    community: np.ndarray
    home: np.ndarray | None = None
    fit: float = 0
    promise: float = 0

    def reported(self, block_count: int) -> tuple["_Moves", Mail]:
        """Return this state, and messages with the block's partial volume for each community."""
        community_ids, codes = np.unique(self.community, return_inverse=True)
        volumes = np.bincount(codes, self.volume).astype(np.int64)
        return self, by_block(
            blocks_of(community_ids, block_count), community_ids, volumes
        )


def _init_singleton_communities(
    block_count: int, block: Block, _: None, mail: Mail
) -> tuple[_Moves, Mail]:
    ids, volumes = columns_of(mail)
    return _Moves(volumes[np.argsort(ids)], block.ids).reported(block_count)


def _community_assignments(block: Block, moves: _Moves) -> tuple:
    return block.ids, moves.home


def _aggregate_volumes(_: Block, moves: _Moves, mail: Mail) -> tuple[_Moves, Mail]:
    """Sum partial volumes per community, and reply to each sender with totals in request order."""
    messages = list(mail)
    moves = _Moves(moves.volume, moves.community)
    if not messages:
        return moves, ()
    community_ids, volumes = columns_of(messages)
    codes = np.unique(community_ids, return_inverse=True)[1]
    total_volumes = np.bincount(codes, volumes).astype(np.int64)[codes]
    replies = np.split(
        total_volumes,
        np.cumsum([len(requested_ids) for _, (requested_ids, _) in messages])[:-1],
    )
    return moves, zip([sender for sender, _ in messages], replies, strict=True)


def _send_communities(
    block_count: int, block: Block, moves: _Moves, mail: Mail
) -> tuple:
    """Send each node's community id and community volume to its neighbours."""
    community_ids, codes = np.unique(moves.community, return_inverse=True)
    volumes = np.empty(len(community_ids), np.int64)
    request_order = np.argsort(blocks_of(community_ids, block_count), kind="stable")
    volumes[request_order] = np.concatenate([reply for _, reply in mail])
    nodes = np.arange(len(codes))
    ones = np.ones(len(codes), np.int64)
    messages = block.tell_cells(
        nodes, codes, np.stack([community_ids, volumes], axis=1), ones
    )
    return (moves.volume, moves.community, volumes[codes]), messages


def _choose_best_community(
    block_count: int, total: int, sweep: int, block: Block, own: tuple, mail: Mail
) -> tuple[_Moves, Mail]:
    """Move each node to the allowed community with the highest modularity gain.

    Ties favour the node's current community, and are otherwise broken by hash.
    """
    volume, current, current_volume = own
    stay_candidates = (
        np.arange(len(current)),
        np.stack([current, current_volume], axis=1),
        np.zeros_like(volume),
    )
    nodes, candidates, weights = concatenated(
        [stay_candidates, *block.hear_cells(mail)]
    )
    community_ids, codes = np.unique(candidates[:, 0], return_inverse=True)
    volumes = np.empty(len(community_ids), np.int64)
    volumes[codes] = candidates[:, 1]
    nodes, codes, weights = tally(nodes, codes, weights)
    starts, _ = runs(nodes)

    seed = np.array([sweep], np.int32)
    priority = xxhash64(seed, community_ids)[codes]
    target_volume = volumes[codes]
    is_current = community_ids[codes] == current[nodes]
    gain = (
        weights
        - volume[nodes].astype(float)
        * (target_volume - is_current * volume[nodes])
        / total
    )
    volume_diff = target_volume - current_volume[nodes]
    allowed = (volume_diff > 0) | (
        (volume_diff == 0) & (priority >= priority[is_current][nodes])
    )
    if sweep:
        allowed |= (xxhash64(block.ids, seed) > 0)[nodes]
    best_gain = np.maximum.reduceat(np.where(allowed, gain, -np.inf), starts)
    is_best = allowed & (gain == best_gain[nodes])
    best_priority = np.maximum.reduceat(
        np.where(is_best, priority, priority.min()), starts
    )
    chosen = np.where(
        is_best[is_current],
        current,
        community_ids[codes[priority == best_priority[nodes]]],
    )
    potential_gain = (np.maximum.reduceat(gain, starts) - gain[is_current]).sum()
    return _Moves(
        volume, chosen, current, gain[is_current].sum(), potential_gain
    ).reported(block_count)


def _assign_community_ids(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each node with the `community_id`, `volume` and `size` of its assigned community."""
    assigned_nodes = nodes.join(assignments, "user_id", "left").withColumn(
        "community", coalesce("community", "user_id")
    )
    communities = assigned_nodes.groupBy("community").agg(
        F.min("user_id").alias("community_id"),
        F.sum("volume").alias("volume"),
        F.sum("size").alias("size"),
    )
    hot_keys = HotKeys.find(assignments, ["community"])
    joined = lookup_join(
        assigned_nodes.select("user_id", "community"),
        communities,
        ["community"],
        hot=hot_keys,
    )
    return materialize(joined.drop("community"))


def _aggregate_community_edges(graph: FriendLists, assignments: DataFrame) -> DataFrame:
    """Sum the edge weights between each pair of distinct communities."""
    edges = graph.entries
    for endpoint in ENTRY_KEYS:
        communities = assignments.selectExpr(
            f"user_id AS {endpoint}", f"community_id AS home_of_{endpoint}"
        )
        edges = lookup_join(edges, communities, [endpoint], hot=graph.hubs)
    community_edges = edges.selectExpr(
        *[f"home_of_{endpoint} AS {endpoint}" for endpoint in ENTRY_KEYS], "weight"
    )
    return (
        community_edges.where("user_id != friend_id")
        .groupBy(ENTRY_KEYS)
        .agg(F.sum("weight").alias("weight"))
    )
