"""Low-cost estimates of triangle counts, audience sizes and the most requested users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    size,
)

from kithgraph.functions.ids import uniform_hash
from kithgraph.operators import triangles
from kithgraph.operators.network import FriendLists, Network
from kithgraph.operators.skew import lookup_join
from kithgraph.storage.scratch import materialize, save_scratch_table

# 2^14 HyperLogLog registers give a standard error of 0.8% and use 16 KB per state.
AUDIENCE_SKETCH_BITS = 14


def estimate_triangles(network: Network, relative_error: float) -> int:
    """Estimate the triangle count with a relative standard error of at most `relative_error`.

    Each sampled edge counts the triangles in which it is the lowest edge. Edges are sampled by
    hash, with probability `1 / inverse_rate` per candidate triangle, so a small dense core cannot
    be missed. For any graph, the variance is then at most `inverse_rate` times the triangle count.
    The sampling rate is increased until that bound is low enough.
    """
    adjacency = triangles.build_oriented_adjacency(network)
    max_triangles = (
        adjacency.selectExpr("sum(size(above) * (size(above) - 1D) / 2)").first()[0]
        or 0
    )
    inverse_rate = relative_error**2 * max_triangles
    while True:
        probability = least(size("low_above") / max(inverse_rate, 1), lit(1.0))
        sampled = triangles.find_triangle_fans(
            network, adjacency, keep=uniform_hash("low", "middle") < probability
        )
        weighted_count = (array_size("highs") / probability).cast("decimal(28, 4)")
        estimate = round(sampled.agg(F.sum(weighted_count)).first()[0] or 0)
        max_inverse_rate = relative_error**2 * estimate
        if inverse_rate <= max(max_inverse_rate, 1):
            return estimate
        inverse_rate = max(0.8 * max_inverse_rate, inverse_rate / 64)


def build_audience_sketches(
    friend_lists: FriendLists, current_profiles: DataFrame
) -> DataFrame:
    """Return each state's `listers` count, HLL `sketch` of their friend ids and estimated `audience`."""
    residents = current_profiles.where("state IS NOT NULL").select("user_id", "state")
    listers = materialize(
        residents.join(friend_lists.friend_counts, "user_id", "left_semi")
    )
    sketches = (
        lookup_join(friend_lists.entries, listers, ["user_id"], hot=friend_lists.hubs)
        .groupBy("state")
        .agg(hll_sketch_agg("friend_id", AUDIENCE_SKETCH_BITS).alias("sketch"))
        .withColumn("audience", hll_sketch_estimate("sketch"))
    )
    return (
        listers.groupBy("state")
        .agg(count("*").alias("listers"))
        .join(sketches, "state")
    )


def estimate_combined_audience(sketches: DataFrame, states: Sequence[str]) -> DataFrame:
    """Return a single row with the estimated distinct `audience` across `states`."""
    selected_sketches = sketches.where(col("state").isin(list(states)))
    return selected_sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("audience")
    )


def find_most_requested_users(requests: DataFrame, threshold_divisor: int) -> DataFrame:
    """Return the users targeted by at least `1 / threshold_divisor` of requests, with their counts.

    Deduplication already shuffles all requests, so exact counts cost little more than a sketch
    would.
    """
    distinct_requests = (
        requests.where("user_b IS NOT NULL").select("request_id", "user_b").distinct()
    )
    counts = distinct_requests.groupBy(col("user_b").alias("user_id")).agg(
        count("*").alias("requests")
    )
    counts_table = save_scratch_table(counts, total=F.sum("requests"))
    return counts_table.frame.where(
        col("requests") >= -(-(counts_table.figures["total"] or 0) // threshold_divisor)
    )
