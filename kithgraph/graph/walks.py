"""Random-walk scores on the friendship graph: PageRank and personalized PageRank."""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.blocks import Step
from kithgraph.graph.neighbours import Block, open_blocks
from kithgraph.graph.steps import STRIDE
from kithgraph.operators.network import Network
from kithgraph.operators.packets import Mail
from kithgraph.storage.scratch import materialize

# Probability that the walk follows an edge instead of restarting.
DAMPING = 0.85


def influence_rank(
    network: Network, tolerance: float, damping: float = DAMPING
) -> DataFrame:
    """Compute each user's PageRank `score`, with relative error bounded by `tolerance`.

    The state is each user's contribution, the portion of their score sent to each friend. One
    power iteration shrinks the maximum error of the contributions by a factor of `damping`, so its
    largest change bounds the remaining error. The graph is undirected, which lets Chebyshev
    acceleration cut the number of iterations to about a third.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    restart_prob = (1 - damping) / max(network.user_count, 1)
    weights = [1.0, 2 / (2 - damping**2)]

    def send_messages(block: Block, state: tuple) -> Mail:
        return block.tell(state[0])

    def update_state(
        weight: float, is_last: bool, block: Block, state: tuple, messages: Mail
    ) -> tuple:
        contribs, previous, _ = state
        unaccelerated = (
            restart_prob + damping * block.hear(messages, np.zeros_like(contribs))
        ) / block.friend_counts
        return (
            previous + weight * (unaccelerated - previous),
            contribs,
            unaccelerated if is_last else None,
        )

    def build_step(iteration: int) -> Step:
        weights.append(1 / (1 - damping**2 * weights[-1] / 4))
        return Step(
            send_messages,
            partial(update_state, weights[iteration - 1], iteration % STRIDE == 0),
        )

    def get_scores(block: Block, state: tuple) -> tuple:
        return block.ids, state[2] * block.friend_counts

    def has_converged(metrics: dict) -> bool:
        error_bound = metrics["change"] * damping / (1 - damping)
        return error_bound <= tolerance * (metrics["least"] - error_bound)

    initial_contrib = 1 / max(network.entry_count, 1)
    max_change = (F.max, lambda _, state: np.abs(state[2] - state[1]).max())
    min_contrib = (F.min, lambda _, state: state[2].min())
    with open_blocks(network) as blocks:
        checkpoint = blocks.start(
            lambda block: (*np.full((2, len(block.ids)), initial_contrib), None)
        )
        for start in count(1, STRIDE):
            steps = [
                build_step(iteration) for iteration in range(start, start + STRIDE)
            ]
            checkpoint = blocks.advance(
                checkpoint, steps, change=max_change, least=min_contrib
            )
            if not checkpoint.rows or has_converged(checkpoint.figures):
                break
        ranks = materialize(
            blocks.rows(checkpoint, get_scores, "user_id bigint, score double")
        )
    checkpoint.discard()
    return ranks


def proximity_to_user(
    network: Network, source: int, steps: int, damping: float = DAMPING
) -> DataFrame:
    """Compute each user's personalized PageRank `score` after `steps` iterations.

    The score is the probability that a random walk restarting at `source` ends at the user. Only
    users reachable within `steps` hops are returned.
    """

    def init_state(block: Block) -> tuple:
        is_source = block.ids == source
        return is_source.astype(float), is_source.astype(np.uint8)

    def send_messages(block: Block, state: tuple) -> Mail:
        scores, reached = state
        reached_flags = dict(block.tell(reached, np.maximum))
        for dst_block, contribs in block.tell(scores / block.friend_counts):
            yield dst_block, (contribs, reached_flags[dst_block])

    def update_state(block: Block, state: tuple, messages: Mail) -> tuple:
        incoming = np.zeros(len(block.ids))
        reached = state[1]
        for src_block, (contribs, reached_flags) in messages:
            block.hear([(src_block, contribs)], incoming)
            block.hear([(src_block, reached_flags)], reached, np.maximum)
        return damping * incoming + (1 - damping) * (block.ids == source), reached

    def get_reachable_scores(block: Block, state: tuple) -> tuple:
        scores, reached = state
        return block.ids[reached > 0], scores[reached > 0]

    with open_blocks(network) as blocks:
        checkpoint = blocks.repeat(
            blocks.start(init_state), Step(send_messages, update_state), steps
        )
        ranks = materialize(
            blocks.rows(
                checkpoint, get_reachable_scores, "user_id bigint, score double"
            )
        )
    checkpoint.discard()
    return ranks
