"""Jobs that compute tie strength and network structure metrics from the edge table."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import suggestions, ties
from kithgraph.operators.backtest import backtest_suggestions
from kithgraph.operators.network import Network
from kithgraph.operators.pairs import ENTRY_KEYS, get_distinct_pairs
from kithgraph.plans.defaults import TOP_COUNT
from kithgraph.plans.sizing import with_input_sized_session
from kithgraph.sources.changes import filter_valid_friend_changes
from kithgraph.sources.dataset import DataLocation, Dataset
from kithgraph.storage.scratch import materialize


@with_input_sized_session("friend_links")
def friend_suggestions(
    spark: SparkSession, data: DataLocation, *, count: int = TOP_COUNT
) -> DataFrame:
    """Suggest the top `count` non-friends for each user, ranked by mutual friend count.

    The counts are exact: all mutual friends are included, even high-degree users.
    Columns: user_id, rank_no, suggested_id, mutual_count.
    """
    return suggestions.friend_suggestions(Dataset(spark, data).network(), count)


@with_input_sized_session("friend_links", "friend_changes")
def backtest_friend_suggestions(
    spark: SparkSession, data: DataLocation, *, count: int = TOP_COUNT
) -> DataFrame:
    """Evaluate how well suggestions predict later friendships, against a popularity baseline.

    Suggestions use only the edge table. Each user who gains a friend in the change log is evaluated
    on their top `k` non-friends, ranked by mutual friends (`mutual`) and by degree (`popular`).
    Columns: method, k, tested_users, hits, precision_at_k, recall_at_k (the mean over users).
    """
    dataset = Dataset(spark, data)
    adds_df = filter_valid_friend_changes(dataset.table("friend_changes")).where(
        "change_type = 'add'"
    )
    return backtest_suggestions(
        dataset.network(), materialize(get_distinct_pairs(adds_df, *ENTRY_KEYS)), count
    )


def tie_strength(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score each friendship by mutual friend count, neighborhood overlap and Adamic-Adar index.

    Columns: user_a, user_b, mutual_count, overlap, rarity_score (Adamic-Adar).
    """
    return ties.compute_tie_strength(Dataset(spark, data).network())


def closest_friends(
    spark: SparkSession, data: DataLocation, *, count: int = 3
) -> DataFrame:
    """Return the top `count` friends of each user, ranked by mutual friend count.

    Columns: user_id, rank_no, friend_id, mutual_count (at least 1).
    """
    return ties.find_closest_friends(Dataset(spark, data).network(), count)


def user_clustering(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each user.

    Columns: user_id, friend_count, triangles, clustering.
    """
    return ties.compute_clustering_coefficients(Dataset(spark, data).network())


def degree_distribution(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count users by degree (number of friends), to show the hubs and the long tail.

    Columns: friend_count, user_count, share_at_least.
    """
    return ties.compute_degree_distribution(Network(Dataset(spark, data).friendships()))


def graph_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return summary statistics for the whole network as a single row.

    `transitivity` is the fraction of connected triples that are closed. `assortativity` is
    positive if high-degree users tend to be friends with each other.
    Columns: user_count, friendships, triangles, transitivity, assortativity.
    """
    return ties.summarize_graph(Dataset(spark, data).network())


def triadic_closure_by_month(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count new friendships between users who already had a mutual friend, by UTC month.

    Columns: month_start, new_friendships, with_prior_mutual, mean_prior_mutual.
    """
    dated_friendships_df = ties.get_dated_friendships(
        Dataset(spark, data).table("friend_links")
    )
    return ties.compute_monthly_triadic_closure(Network.store(dated_friendships_df))


def network_growth(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute new and cumulative counts of connected users and friendships, by UTC month.

    Columns: month_start, new_users, new_friendships, total_users, total_friendships.
    """
    return ties.compute_network_growth(
        ties.get_dated_friendships(Dataset(spark, data).table("friend_links"))
    )
