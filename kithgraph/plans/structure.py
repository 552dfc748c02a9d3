"""Jobs that analyze the structure of the full graph, built from the edge table."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.graph import cliques, cohesion, communities, components, paths, walks
from kithgraph.plans.defaults import SOURCE_USER
from kithgraph.plans.sizing import with_input_sized_session
from kithgraph.sources.dataset import DataLocation, Dataset


def connected_components(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the connected components of the friendship graph.

    Columns: user_id, component_id (the lowest id in the component), component_size.
    """
    return components.connected_components(Dataset(spark, data).network().friendships)


def degrees_of_separation(
    spark: SparkSession, data: DataLocation, *, source: int = SOURCE_USER
) -> DataFrame:
    """Compute each reachable user's shortest-path distance from `source`, and their predecessor.

    Columns: user_id, hops, via_id (the lowest-id friend one hop closer to the source).
    """
    return paths.degrees_of_separation(Dataset(spark, data).network(), source)


def influence_rank(
    spark: SparkSession, data: DataLocation, *, tolerance: float = 0.005
) -> DataFrame:
    """Compute each user's PageRank as an influence score, to within a relative tolerance.

    Columns: user_id, score.
    """
    return walks.influence_rank(Dataset(spark, data).network(), tolerance)


def proximity_to_user(
    spark: SparkSession,
    data: DataLocation,
    *,
    source: int = SOURCE_USER,
    steps: int = 20
) -> DataFrame:
    """Score proximity to `source` using a random walk with restart (personalized PageRank).

    Columns: user_id, score (the exact probability that the walk is at the user after the last step).
    """
    return walks.proximity_to_user(Dataset(spark, data).network(), source, steps)


def core_numbers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each user's core number (k-core decomposition).

    The core number is the largest k such that the user is in a subgraph with minimum degree k.
    Columns: user_id, core_number.
    """
    return cohesion.core_numbers(Dataset(spark, data).network())


@with_input_sized_session("friend_links")
def cohesive_friendships(
    spark: SparkSession, data: DataLocation, *, min_support: int = 3
) -> DataFrame:
    """Compute the k-truss: the maximal subgraph with at least `min_support` triangles per edge.

    Columns: user_a, user_b, support.
    """
    return cohesion.cohesive_friendships(Dataset(spark, data).network(), min_support)


@with_input_sized_session("friend_links")
def friend_circles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find each user's circles: the connected components of their ego network, without the user.

    Columns: user_id, friend_id, circle_id (the lowest id in the circle), circle_size.
    """
    return components.friend_circles(Dataset(spark, data).network())


def close_friend_groups(
    spark: SparkSession, data: DataLocation, *, min_size: int = 5
) -> DataFrame:
    """List the maximal cliques with at least `min_size` members.

    Columns: members (comma-separated ids), member_count.
    """
    return cliques.find_maximal_cliques(Dataset(spark, data).network(), min_size)


def label_communities(
    spark: SparkSession, data: DataLocation, *, steps: int = 10
) -> DataFrame:
    """Detect communities using label propagation.

    Columns: user_id, community_id, community_size.
    """
    return communities.label_communities(Dataset(spark, data).network(), steps)


@with_input_sized_session("friend_links")
def modularity_communities(
    spark: SparkSession, data: DataLocation, *, min_gain: float = 0.003
) -> DataFrame:
    """Detect hierarchical communities by modularity optimization.

    Level 1 is the finest. Each later level merges communities from the previous one and has
    higher modularity.
    Columns: user_id, level, community_id, community_size, modularity.
    """
    return communities.modularity_communities(Dataset(spark, data).network(), min_gain)
