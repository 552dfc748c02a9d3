"""Dense subgraphs: k-core decomposition and k-trusses."""

import math
from contextlib import closing
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from kithgraph.functions.arrays import runs, spans, starts_of
from kithgraph.graph.blocks import Blocks, Step
from kithgraph.graph.components import connected_components
from kithgraph.graph.neighbours import Block, open_blocks
from kithgraph.graph.steps import STRIDE, open_routes
from kithgraph.operators import triangles
from kithgraph.operators.network import Network, join_both_users
from kithgraph.operators.packets import Mail, Post, by_block, columns_of
from kithgraph.operators.pairs import PAIR_KEYS
from kithgraph.operators.skew import HotKeys, lookup_join_bounded, lookup_join_ids
from kithgraph.storage.scratch import (
    AppendableTable,
    ScratchTable,
    materialize,
    save_scratch_table,
)

_LEVEL_DECREASED = "is_top AND level < was"
# Decreases still propagating after this many rounds of `STRIDE` supersteps are cascaded along
# entire chains at once. The threshold doubles after each cascade.
_FIRST_SHORTCUT_STEP = 1
_LEVEL_COUNTS_SCHEMA = (
    "user_id bigint, level bigint, friends bigint, is_top boolean, was bigint"
)
# Memory needed per triangle edge when building a block.
_TRIANGLE_EDGE_BYTES = 48


def core_numbers(network: Network) -> DataFrame:
    """Compute each user's `core_number`.

    A user's estimate starts at their degree and decreases to the largest k for which k neighbours
    have estimates of at least k (Montresor, De Pellegrini and Miorandi, "Distributed k-Core
    Decomposition", 2013). Each user keeps a histogram of `friends` per estimate `level`, so a hub's
    state is small and only users whose estimate decreased send messages. `is_top` marks the row at
    the user's own estimate, and `was` is the estimate from the previous superstep.

    Supersteps run on blocks of users. Decreases that continue for more supersteps than the cube
    root of the user count are propagating along chains, so they are finished on DataFrame rows,
    where `_cascade_level_decreases` can shortcut them.
    """
    # A k-core has more than k users, each with degree at least k.
    max_core = math.isqrt(network.entry_count)

    def init_estimates(block: Block) -> _CoreEstimates:
        levels = np.minimum(block.friend_counts, max_core).astype(np.int32)
        counts = np.zeros(levels.sum(), np.int32)
        counts[np.cumsum(levels) - 1] = block.friend_counts
        return _CoreEstimates(levels, np.full_like(levels, max_core), counts)

    steps = [Step(_send_level_updates, _apply_level_updates)] * (2 * STRIDE)
    decrease_metric = (F.sum, lambda _, own: np.count_nonzero(own.levels < own.was))
    with open_blocks(network) as blocks:
        state = blocks.start(init_estimates)
        for _ in range(1 + int(network.user_count ** (1 / 3) / STRIDE)):
            state = blocks.advance(state, steps, falls=decrease_metric)
            if not state.figures["falls"]:
                break
        if pending_decreases := state.figures["falls"]:
            df = blocks.rows(state, _level_counts_to_rows, _LEVEL_COUNTS_SCHEMA)
        else:
            schema = "user_id bigint, core_number int"
            df = blocks.rows(state, lambda block, own: (block.ids, own.levels), schema)
        df = materialize(df)
    state.discard()
    return _converge_core_numbers(network, df) if pending_decreases else df


class _CoreEstimates(NamedTuple):
    """A block's core estimates. `tallies` holds a histogram per user, from 1 to their estimate."""

    levels: np.ndarray
    was: np.ndarray
    tallies: np.ndarray


def _send_level_updates(block: Block, own: _CoreEstimates) -> Mail:
    decreased = np.flatnonzero(own.levels < own.was)
    levels = np.stack([own.levels[decreased], own.was[decreased]], axis=1).ravel()
    level_values = np.arange(levels.max(initial=0) + 1, dtype=np.int32)
    deltas = np.tile(np.int32([1, -1]), len(decreased))
    return block.tell_cells(np.repeat(decreased, 2), levels, level_values, deltas)


def _apply_level_updates(
    block: Block, own: _CoreEstimates, mail: Mail
) -> _CoreEstimates:
    old_levels = own.levels
    counts = own.tallies
    offsets = starts_of(own.levels)
    for users, levels, deltas in block.hear_cells(mail):
        np.add.at(
            counts, offsets[users] + np.minimum(levels, old_levels[users]) - 1, deltas
        )

    to_lower = np.flatnonzero(counts[offsets + old_levels - 1] < old_levels)
    bins = spans(offsets[to_lower], old_levels[to_lower])
    starts = starts_of(old_levels[to_lower])
    prefix_sums = starts_of(counts[bins])
    at_least = (
        np.repeat(
            block.friend_counts[to_lower] + prefix_sums[starts], old_levels[to_lower]
        )
        - prefix_sums
    )
    is_supported = at_least > bins - np.repeat(offsets[to_lower], old_levels[to_lower])
    levels = old_levels.copy()
    levels[to_lower] = np.add.reduceat(is_supported, starts)
    counts[offsets[to_lower] + levels[to_lower] - 1] = at_least[
        starts + levels[to_lower] - 1
    ]
    return _CoreEstimates(levels, old_levels, np.delete(counts, bins[~is_supported]))


def _level_counts_to_rows(block: Block, own: _CoreEstimates) -> tuple:
    bins = np.flatnonzero(own.tallies)
    users = np.repeat(np.arange(len(block.ids)), own.levels)[bins]
    levels = bins - starts_of(own.levels)[users] + 1
    return (
        block.ids[users],
        levels,
        own.tallies[bins],
        levels == own.levels[users],
        own.was[users],
    )


def _converge_core_numbers(network: Network, level_counts: DataFrame) -> DataFrame:
    """Iterate on `level_counts` until all estimates converge, and return the core numbers."""
    results = AppendableTable(network.spark, "user_id bigint, core_number int")
    previous, shortcut_at = None, _FIRST_SHORTCUT_STEP
    with open_routes(network) as routes:
        for round_number in count(1):
            for _ in range(STRIDE):
                level_counts = _update_level_counts(
                    routes.send(level_counts, _LEVEL_DECREASED)
                )
            checkpoint = save_scratch_table(
                level_counts,
                users=count_if("is_top"),
                lowest=expr(f"ifnull(min(if({_LEVEL_DECREASED}, level, NULL)), 0)"),
                highest=expr(f"ifnull(max(if({_LEVEL_DECREASED}, was, NULL)), 0)"),
            )
            if previous:
                previous.discard()
            # A decrease only affects estimates in the range it crossed, so all others are final.
            is_active = "was > {lowest} AND was <= {highest}".format_map(
                checkpoint.figures
            )
            converged = checkpoint.frame.where(f"is_top AND NOT ({is_active})")
            results.add(converged.selectExpr("user_id", "int(level) AS core_number"))
            if not checkpoint.figures["highest"]:
                return results.read()
            level_counts, previous = checkpoint.frame.where(is_active), checkpoint
            routes.narrow(
                level_counts.where("is_top"), about=checkpoint.figures["users"]
            )
            if round_number == shortcut_at:
                level_counts, shortcut_at = (
                    _cascade_level_decreases(network, level_counts),
                    2 * shortcut_at,
                )


def _cascade_level_decreases(network: Network, level_counts: DataFrame) -> DataFrame:
    """Propagate decreases along entire chains at once, instead of one hop per superstep.

    A user with exactly as many supporting neighbours as their estimate decreases as soon as one of
    those neighbours does. A connected component of such users with the same estimate therefore
    decreases together, which takes a number of passes only logarithmic in the chain length.
    """
    candidates = level_counts.where(
        f"({_LEVEL_DECREASED}) OR (is_top AND friends = level AND level > 1)"
    )
    candidates = candidates.select("user_id", "level", "was")
    edges = materialize(
        join_both_users(network.friendships.select(PAIR_KEYS), candidates, network.hubs)
    )
    loses_support = (
        "level_{0} = was_{0} AND level_{1} < level_{0} AND level_{0} <= was_{1}"
    )
    seeds = edges.selectExpr(
        f"CASE WHEN {loses_support.format(*'ab')} THEN user_a WHEN {loses_support.format(*'ba')} THEN user_b END"
    )
    seeds = seeds.toDF("user_id").dropna().distinct()
    chain_edges = edges.where(
        "level_a = was_a AND level_b = was_b AND level_a = level_b"
    )
    components = connected_components(chain_edges.select(PAIR_KEYS))
    affected = components.join(seeds, "user_id").select("component_id").distinct()
    to_lower = (
        lookup_join_ids(components, affected, ["component_id"], "left_semi")
        .select("user_id")
        .union(seeds)
    )
    to_lower = materialize(to_lower.distinct()).withColumn("falls", lit(True))
    new_level = expr("if(is_top AND falls, level - 1, level)")
    return (
        level_counts.join(to_lower, "user_id", "left")
        .withColumn("level", new_level)
        .drop("falls")
    )


def _update_level_counts(messages: DataFrame) -> DataFrame:
    """Apply neighbours' level decreases, and truncate each histogram at the user's new estimate."""
    deltas = messages.selectExpr(
        "user_id",
        "if(own AND is_top, level, NULL) AS estimate",
        "stack(2, level, if(own, friends, 1L), if(own, NULL, was), -1L) AS (level, friends)",
    )
    window = "OVER (PARTITION BY user_id ORDER BY level DESC)"
    is_top = "at_least - friends <= level"
    return (
        deltas.where("level IS NOT NULL")
        .groupBy("user_id", "level")
        .agg(expr("sum(friends) AS friends"), expr("max(estimate) AS estimate"))
        .selectExpr(
            "*",
            f"sum(friends) {window} AS at_least",
            f"max(estimate) {window} AS was",
            f"lead(level, 1, 0) {window} AS next_level",
        )
        .where(f"at_least > next_level AND ({is_top} OR friends > 0)")
        .selectExpr(
            "user_id",
            "least(level, at_least) AS level",
            f"if({is_top}, at_least, friends) AS friends",
            f"{is_top} AS is_top",
            "was",
        )
    )


def cohesive_friendships(network: Network, min_support: int) -> DataFrame:
    """Return the k-truss: the largest subgraph with every edge in at least `min_support` triangles.

    Triangles are enumerated and counted once. Each pass drops the edges with too little support,
    and subtracts only their triangles from the support of the remaining edges. `_peel_weak_edges`
    removes nearly all of them; the loop here handles weak edges between two hubs, and the removals
    that cascade from those.
    """
    if min_support < 1:
        raise ValueError("a friendship needs the support of at least one mutual friend")
    triangle_table = triangles.materialize_triangles(
        network, least_friends=min_support + 1
    )
    triangle_edges = triangles.explode_triangle_edges(triangle_table.frame)
    is_weak = col("support") < min_support
    peeled = _peel_weak_edges(network, triangle_table, min_support)
    is_hub_edge = _is_hub_pair(network, *PAIR_KEYS)
    hub_support = (
        peeled.frame.where(is_hub_edge).groupBy(PAIR_KEYS).agg(F.sum("support"))
    )
    remaining = save_scratch_table(
        peeled.frame.where(~is_hub_edge).union(hub_support), weak=count_if(is_weak)
    )
    peeled.discard()
    while remaining.figures["weak"]:
        weak_edges = remaining.frame.where(is_weak).select(PAIR_KEYS)
        affected = lookup_join_bounded(
            triangle_edges,
            weak_edges,
            remaining.figures["weak"],
            PAIR_KEYS,
            "left_semi",
        )
        sorted_ids = sort_array(array(*PAIR_KEYS, "friend_id"))
        vertices = [
            sorted_ids[index].alias(name)
            for index, name in enumerate(triangles.VERTEX_COLUMNS)
        ]
        removed_triangles = save_scratch_table(affected.select(vertices).distinct())
        max_edges = 3 * removed_triangles.rows
        lost_support = _count_lost_support(
            remaining.frame, removed_triangles.frame, max_edges
        )
        strong_edges = lookup_join_bounded(
            remaining.frame.where(~is_weak),
            lost_support,
            max_edges,
            PAIR_KEYS,
            "left",
            HotKeys(),
        )
        updated = strong_edges.selectExpr(
            *PAIR_KEYS, "support - ifnull(lost, 0) AS support"
        )
        previous = remaining
        remaining = save_scratch_table(updated, weak=count_if(is_weak))
        previous.discard()
        removed_triangles.discard()
    triangle_table.discard()
    return remaining.frame


class _TriangleEdges(NamedTuple):
    """A block's distinct edges, and their occurrences in triangles, sorted by triangle id."""

    user_a: np.ndarray
    user_b: np.ndarray
    joins_hubs: np.ndarray
    triangles: np.ndarray
    pairs: np.ndarray
    other_blocks: list[np.ndarray]

    def support(self, active: np.ndarray) -> np.ndarray:
        return np.bincount(self.pairs[active], minlength=len(self.user_a))


def _is_hub_pair(network: Network, left_col: str, right_col: str) -> Column:
    return least(network.hubs.slices(left_col), network.hubs.slices(right_col)) > 1


def _build_triangle_edges(_: int, mail: Mail) -> tuple[_TriangleEdges, Mail]:
    triangle_ids, user_a, user_b, is_hub_edge, *other_blocks = columns_of(mail)
    codes_a, codes_b = (
        np.unique(ids, return_inverse=True)[1] for ids in (user_a, user_b)
    )
    edge_keys = codes_a * len(triangle_ids) + codes_b
    edge_order = np.argsort(edge_keys)
    triangle_order = np.argsort(triangle_ids)
    starts, sizes = runs(edge_keys[edge_order])
    edge_indices = np.empty(len(edge_keys), np.int32)
    first_rows = edge_order[starts]
    edge_indices[edge_order] = np.repeat(np.arange(len(starts)), sizes)
    occurrences = (
        triangle_ids[triangle_order],
        edge_indices[triangle_order],
        [blocks[triangle_order] for blocks in other_blocks],
    )
    return (
        _TriangleEdges(
            user_a[first_rows],
            user_b[first_rows],
            is_hub_edge[first_rows],
            *occurrences,
        ),
        (),
    )


def _peel_weak_edges(
    network: Network, triangle_table: ScratchTable, min_support: int
) -> ScratchTable:
    """Iteratively remove edges below `min_support`, and return the rest with their `support`.

    Triangle edges are shuffled once, partitioned into blocks by user pair. After that, a block only
    sends the ids of the triangles it removes. An edge between two hubs may be in too many triangles
    for one block, so it is salted across all blocks, is never removed here, and yields one row of
    partial support per block.
    """
    post = Post(network.spark, 3 * triangle_table.rows * _TRIANGLE_EDGE_BYTES)
    # Materialize the ids so that a retried task cannot assign different ones.
    indexed = save_scratch_table(
        triangle_table.frame.withColumn("number", monotonically_increasing_id())
    )

    def get_edge_block(left_col: str, right_col: str) -> Column:
        salt = when(_is_hub_pair(network, left_col, right_col), col("number"))
        return post.block_of(
            least(left_col, right_col), greatest(left_col, right_col), salt
        ).cast("int")

    triangle_edges = triangles.explode_triangle_edges(indexed.frame, "number").select(
        "number",
        *PAIR_KEYS,
        _is_hub_pair(network, *PAIR_KEYS).alias("joins_hubs"),
        get_edge_block("user_a", "friend_id").alias("block_a"),
        get_edge_block("user_b", "friend_id").alias("block_b"),
    )

    def find_weak_edges(own: _TriangleEdges, active: np.ndarray) -> np.ndarray:
        is_weak = (own.support(active) < min_support) & ~own.joins_hubs
        return np.flatnonzero(active & is_weak[own.pairs])

    def send_removals(own: _TriangleEdges, state: tuple) -> Mail:
        _, removed = state
        target_blocks = np.concatenate([blocks[removed] for blocks in own.other_blocks])
        return by_block(target_blocks, np.tile(own.triangles[removed], 2))

    def remove_weak_edges(own: _TriangleEdges, active: np.ndarray) -> tuple:
        removed = find_weak_edges(own, active)
        active[removed] = False
        return np.packbits(active), removed

    def unpack_active_mask(own: _TriangleEdges, state: tuple) -> np.ndarray:
        return np.unpackbits(state[0], count=len(own.pairs)).view(bool)

    def apply_removals(own: _TriangleEdges, state: tuple, mail: Mail) -> tuple:
        active = unpack_active_mask(own, state)
        for _, (triangle_ids,) in mail:
            start, end = (
                np.searchsorted(own.triangles, triangle_ids, side)
                for side in ("left", "right")
            )
            active[spans(start, end - start)] = False
        return remove_weak_edges(own, active)

    def get_supported_edges(own: _TriangleEdges, state: tuple) -> tuple:
        support = own.support(unpack_active_mask(own, state))
        return own.user_a[support > 0], own.user_b[support > 0], support[support > 0]

    partitioned = post.deal(triangle_edges, get_edge_block(*PAIR_KEYS))
    with closing(
        Blocks(post, post.relay(partitioned, _build_triangle_edges))
    ) as blocks:
        state = blocks.start(
            lambda own: remove_weak_edges(own, np.ones(len(own.pairs), bool))
        )
        steps = [Step(send_removals, apply_removals)] * STRIDE
        pending_metric = (F.sum, lambda _, block_state: len(block_state[1]))
        while (state := blocks.advance(state, steps, untold=pending_metric)).figures[
            "untold"
        ]:
            pass
        remaining = save_scratch_table(
            blocks.rows(
                state,
                get_supported_edges,
                "user_a bigint, user_b bigint, support bigint",
            )
        )
    state.discard()
    indexed.discard()
    return remaining


def _count_lost_support(
    friendships: DataFrame, removed_triangles: DataFrame, max_edges: int
) -> DataFrame:
    """Count the removed triangles per edge as `lost`.

    Triangles that are already missing an edge were subtracted earlier, so they are skipped.
    """
    triangle_edges = triangles.explode_triangle_edges(
        removed_triangles, *triangles.VERTEX_COLUMNS
    )
    edge_keys = triangle_edges.select(PAIR_KEYS).distinct()
    active_edges = lookup_join_bounded(
        friendships, edge_keys, max_edges, PAIR_KEYS, "left_semi", HotKeys()
    )
    intact_triangles = (
        lookup_join_bounded(
            triangle_edges, active_edges, max_edges, PAIR_KEYS, "left_semi"
        )
        .groupBy(triangles.VERTEX_COLUMNS)
        .count()
        .where("count = 3")
    )
    return (
        triangles.explode_triangle_edges(intact_triangles)
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("lost"))
    )
