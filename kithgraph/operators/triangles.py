"""Triangle enumeration. Two friends and any of their mutual friends form a triangle.

Each edge is oriented toward the user with the higher degree (Suri and Vassilvitskii,
"Counting Triangles and the Curse of the Last Reducer", 2011), so an adjacency list holds only
higher-ranked neighbors. With m edges that is at most sqrt(2m) ids, in practice only a few, and
none for the largest hub. Each triangle is found once, by intersecting two of these short lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode_outer,
    sort_array,
    struct,
)

from kithgraph.operators.network import Network
from kithgraph.operators.pairs import PAIR_KEYS
from kithgraph.operators.skew import lookup_join
from kithgraph.storage.scratch import ScratchTable, materialize, compute_and_save

# The vertices of a triangle, in ascending order of degree.
VERTEX_COLUMNS = ["low", "middle", "high"]


def orient_edges_by_degree(network: Network, tag_col: str | None = None) -> DataFrame:
    """Return one directed edge per friendship, from the lower-degree user (ties: the lower id).

    `height` is the degree of `friend_id`, and `tag` is a copy of the friendship column `tag_col`.
    """
    a_is_lower = "friend_count_a <= friend_count_b"
    return network.with_friend_counts(network.friendships).selectExpr(
        f"if({a_is_lower}, user_a, user_b) AS user_id",
        f"if({a_is_lower}, user_b, user_a) AS friend_id",
        "greatest(friend_count_a, friend_count_b) AS height",
        f"{tag_col or 'true'} AS tag",
    )


def build_oriented_adjacency(network: Network, tag_col: str | None = None) -> DataFrame:
    """Return each user's higher-ranked neighbors (`above`) by ascending rank, with edge `tags`."""
    sorted_neighbors = sort_array(collect_list(struct("height", "friend_id", "tag")))
    adjacency_df = (
        orient_edges_by_degree(network, tag_col)
        .groupBy("user_id")
        .agg(sorted_neighbors.alias("rising"))
    )
    return materialize(
        adjacency_df.selectExpr(
            "user_id", "rising.friend_id AS above", "rising.tag AS tags"
        )
    )


def find_triangle_fans(
    network: Network, adjacency_df: DataFrame, keep: Column | None = None
) -> DataFrame:
    """Return edges `(low, middle)` with `highs`, the common neighbors that rank above both users.

    `keep` is an optional predicate that filters edges before any adjacency list is shuffled.
    """
    # Only neighbors after `middle` in the sorted list can outrank it, so shuffle only that suffix.
    candidates_df = (
        adjacency_df.selectExpr(
            "user_id AS low", "above", "tags", "posexplode(above) AS (place, middle)"
        )
        .where("place + 1 < size(above)")
        .selectExpr(
            "low",
            "middle",
            "tags[place] AS low_middle",
            "slice(above, place + 2, size(above)) AS low_above",
            "slice(tags, place + 2, size(above)) AS low_tags",
        )
    )
    if keep is not None:
        candidates_df = candidates_df.where(keep)
    middle_adjacency_df = adjacency_df.toDF("middle", "middle_above", "middle_tags")
    # Spark underestimates the size of exploded rows; a left join keeps them from being broadcast.
    joined_df = lookup_join(
        candidates_df,
        middle_adjacency_df,
        ["middle"],
        "left",
        network.hubs,
        spread=["low"],
    )
    return joined_df.withColumn("highs", array_intersect("middle_above", "low_above"))


def triangles(
    network: Network, tag_col: str | None = None, least_friends: int = 2
) -> DataFrame:
    """Return one row per triangle whose users all have at least `least_friends` friends.

    The vertices are `low`, `middle` and `high`. If `tag_col` names a friendship column, its value
    is returned for each of the three edges as `low_middle`, `low_high` and `middle_high`.
    """
    adjacency_df = build_oriented_adjacency(network, tag_col)
    if least_friends > 2:
        eligible_users_df = network.friend_counts.where(
            col("friend_count") >= least_friends
        )
        adjacency_df = adjacency_df.join(eligible_users_df, "user_id", "left_semi")
    # With a plain explode, the optimizer would repeat the intersection in an emptiness filter.
    triangles_df = find_triangle_fans(network, adjacency_df).withColumn(
        "high", explode_outer("highs")
    )
    tag_exprs = [
        "low_middle",
        "low_tags[array_position(low_above, high) - 1] AS low_high",
        "middle_tags[array_position(middle_above, high) - 1] AS middle_high",
    ]
    return triangles_df.where("high IS NOT NULL").selectExpr(
        *VERTEX_COLUMNS, *(tag_exprs if tag_col else [])
    )


def materialize_triangles(network: Network, least_friends: int = 2) -> ScratchTable:
    """Save `triangles` to a scratch table without retaining the intermediate adjacency lists."""
    return compute_and_save(
        network.spark, lambda: triangles(network, least_friends=least_friends)
    )


def explode_triangle_edges(triangles_df: DataFrame, *keep: str) -> DataFrame:
    """Explode each triangle into three rows: an edge `(user_a, user_b)` and its mutual `friend_id`.

    Tagged triangles also return the edge's own `tag`, plus `tag_a` and `tag_b` for the edges
    between each of the two users and the mutual friend. The `keep` columns are passed through.
    """

    def get_tag_col(u: str, v: str) -> str:
        return "_".join(sorted([u, v], key=VERTEX_COLUMNS.index))

    def build_edge_struct(u: str, v: str, w: str) -> str:
        fields = [
            f"least({u}, {v}) AS user_a",
            f"greatest({u}, {v}) AS user_b",
            f"{w} AS friend_id",
        ]
        if "low_middle" in triangles_df.columns:
            fields += [
                f"{get_tag_col(u, v)} AS tag",
                f"if({u} < {v}, {get_tag_col(u, w)}, {get_tag_col(v, w)}) AS tag_a",
                f"if({u} < {v}, {get_tag_col(v, w)}, {get_tag_col(u, w)}) AS tag_b",
            ]
        return f"struct({', '.join(fields)})"

    low, middle, high = VERTEX_COLUMNS
    edge_structs = [
        build_edge_struct(low, middle, high),
        build_edge_struct(low, high, middle),
        build_edge_struct(middle, high, low),
    ]
    return triangles_df.selectExpr(f"inline(array({', '.join(edge_structs)}))", *keep)


def compute_mutual_counts(network: Network) -> DataFrame:
    """Return `mutual_count` for every friendship with at least one mutual friend."""
    return (
        explode_triangle_edges(triangles(network))
        .groupBy(PAIR_KEYS)
        .agg(count("*").alias("mutual_count"))
    )
