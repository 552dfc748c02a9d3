"""Graph metrics for individual friendships, users and the whole network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, explode, expr, lit, log

from kithgraph.functions.dates import utc_month
from kithgraph.functions.ids import ordered_pair
from kithgraph.operators import triangles
from kithgraph.operators.mutual import count_mutual_friends, fill_missing_pairs
from kithgraph.operators.network import Network
from kithgraph.operators.ordered import OrderedGroups, top_k_per_group
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, symmetrize_pairs

# Computed as a double, because a hub's squared degree may overflow a bigint.
_FRIEND_PAIR_COUNT_SQL = "(friend_count / 2 * (friend_count - 1))"


def score_mutual_friends(network: Network, mutual_friends: DataFrame) -> DataFrame:
    """Compute each pair's `mutual_count` and `rarity_score`, which favors low-degree mutual friends.

    The score is the Adamic-Adar index (Adamic and Adar, "Friends and neighbors on the Web", 2003).
    """
    weight = 1 / log("friend_count")
    return (
        network.attach(mutual_friends, network.friend_counts, "friend_id")
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("mutual_count"), F.sum(weight).alias("rarity_score"))
    )


def compute_tie_strength(network: Network) -> DataFrame:
    """Compute each friendship's mutual friend count, neighborhood overlap and Adamic-Adar score."""
    scores = score_mutual_friends(
        network, triangles.explode_triangle_edges(triangles.triangles(network))
    )
    union_size_sql = "friend_count_a + friend_count_b - 2 - mutual_count"
    return fill_missing_pairs(
        network.with_friend_counts(network.friendships), scores
    ).selectExpr(
        *PAIR_KEYS,
        "mutual_count",
        f"ifnull(try_divide(mutual_count, {union_size_sql}), 0) AS overlap",
        "rarity_score",
    )


def find_closest_friends(network: Network, count: int) -> DataFrame:
    """Return each user's top `count` friends by mutual friend count, breaking ties by lower id."""
    mutual_counts = symmetrize_pairs(triangles.compute_mutual_counts(network))
    top_friends = top_k_per_group(
        mutual_counts, ["user_id"], [desc("mutual_count"), "friend_id"], count
    )
    return top_friends.select("user_id", "rank_no", "friend_id", "mutual_count")


def compute_clustering_coefficients(network: Network) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    vertices = triangles.triangles(network).select(
        explode(array(*triangles.VERTEX_COLUMNS)).alias("user_id")
    )
    triangle_counts = vertices.groupBy("user_id").agg(F.count("*").alias("triangles"))
    return network.friend_counts.join(triangle_counts, "user_id", "left").selectExpr(
        "user_id",
        "friend_count",
        "ifnull(triangles, 0) AS triangles",
        f"ifnull(try_divide(triangles, {_FRIEND_PAIR_COUNT_SQL}), 0) AS clustering",
    )


def compute_degree_distribution(network: Network) -> DataFrame:
    """Compute the user count per degree and the fraction of users with at least that degree."""
    histogram = network.friend_counts.groupBy("friend_count").agg(
        F.count("*").alias("user_count")
    )
    cumulative = OrderedGroups.whole_table(
        histogram, ["friend_count"]
    ).with_running_sum("up_to", col("user_count"))
    total_users = network.user_count
    return cumulative.frame().selectExpr(
        "friend_count",
        "user_count",
        f"({total_users} - up_to + user_count) / {total_users} AS share_at_least",
    )


def summarize_graph(network: Network) -> DataFrame:
    """Return one row with the graph's size, triangle count, transitivity and degree assortativity."""
    triangle_count = triangles.triangles(network).count()
    edge_degrees = network.with_friend_counts(network.friendships).selectExpr(
        "stack(2, friend_count_a, friend_count_b, friend_count_b, friend_count_a) AS (own, other)"
    )
    # A user of degree d is the `own` endpoint of d rows, which sum to their d(d-1)/2 friend pairs.
    return edge_degrees.selectExpr(
        f"{network.user_count}L AS user_count",
        f"{network.friendship_count}L AS friendships",
        f"{triangle_count}L AS triangles",
        f"try_divide({3 * triangle_count}, sum((own - 1) / 2)) AS transitivity",
        "if(min(own) < max(own), covar_pop(own, other) / var_pop(own), NULL) AS assortativity",
    )


def get_dated_friendships(links: DataFrame) -> DataFrame:
    """Return each timestamped friendship, with its earliest link time as `since`."""
    dated_links = links.where("user_id != friend_id AND linked_at IS NOT NULL")
    return dated_links.groupBy(ordered_pair(*ENTRY_KEYS)).agg(
        F.min("linked_at").alias("since")
    )


def compute_monthly_triadic_closure(dated_network: Network) -> DataFrame:
    """Aggregate new friendships by month, with the mutual friends they had strictly beforehand."""
    triangle_edges = triangles.explode_triangle_edges(
        triangles.triangles(dated_network, "since")
    )
    prior_mutual_counts = count_mutual_friends(
        triangle_edges.where("tag_a < tag AND tag_b < tag")
    )
    return (
        fill_missing_pairs(dated_network.friendships, prior_mutual_counts)
        .groupBy(utc_month(col("since")).alias("month_start"))
        .agg(
            F.count("*").alias("new_friendships"),
            expr("count_if(mutual_count > 0) AS with_prior_mutual"),
            avg("mutual_count").alias("mean_prior_mutual"),
        )
    )


def compute_network_growth(dated_friendships: DataFrame) -> DataFrame:
    """Count new users and friendships per month, with running totals."""
    month = utc_month(col("since")).alias("month_start")
    first_seen = (
        symmetrize_pairs(dated_friendships)
        .groupBy("user_id")
        .agg(F.min("since").alias("since"))
    )
    events = dated_friendships.select(month, lit(False).alias("is_user")).union(
        first_seen.select(month, lit(True))
    )
    monthly_counts = events.groupBy("month_start").agg(
        expr("count_if(is_user) AS new_users"),
        expr("count_if(NOT is_user) AS new_friendships"),
    )
    return (
        OrderedGroups.whole_table(monthly_counts, ["month_start"])
        .with_running_sum("total_users", col("new_users"))
        .with_running_sum("total_friendships", col("new_friendships"))
        .frame()
    )
