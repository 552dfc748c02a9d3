"""Age and location analytics for users and their friends, from the friend-list and profile files.

Unless a job states otherwise, a user's profile is their last line in the profile file.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import demographics, oldest
from kithgraph.operators.mutual import ListedNetwork
from kithgraph.operators.profiles import get_max_age_per_user, user_ages
from kithgraph.plans.defaults import SNAPSHOT_DATE, TOP_COUNT
from kithgraph.sources.dataset import DataLocation, Dataset


def oldest_friend_ranking(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rank all users by the age of their oldest friend, using every profile record of each friend.

    Columns: user_id, max_friend_age, rank_no (ties go to the lower id).
    """
    dataset = Dataset(spark, data)
    ages_df = get_max_age_per_user(dataset.profiles(), as_of)
    return oldest.rank_users(
        oldest.oldest_friend_age(dataset.listings_by_line(), ages_df)
    )


def state_top_users_by_oldest_friend(
    spark: SparkSession,
    data: DataLocation,
    *,
    as_of: date = SNAPSHOT_DATE,
    count: int = TOP_COUNT
) -> DataFrame:
    """Return the top users in each state by the age of their oldest friend, with their addresses.

    Columns: state, rank_no, user_id, street, city, max_friend_age.
    """
    dataset = Dataset(spark, data)
    current_profiles_df = dataset.current_profiles()
    max_friend_age_df = oldest.oldest_friend_age(
        dataset.listings_by_line(), user_ages(current_profiles_df, as_of)
    )
    return oldest.get_top_users_per_state(max_friend_age_df, current_profiles_df, count)


def friend_age_stats(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the minimum, maximum, mean and exact median age of each user's friends.

    Columns: user_id, aged_friends, min_age, max_age, mean_age, median_age.
    """
    dataset = Dataset(spark, data)
    return demographics.compute_friend_age_stats(
        dataset.entries(), dataset.current_profiles(), as_of
    )


def age_mixing(
    spark: SparkSession,
    data: DataLocation,
    *,
    as_of: date = SNAPSHOT_DATE,
    band_years: int = 10
) -> DataFrame:
    """Count friend-list entries by the age bands of the user and the friend.

    Columns: user_band, friend_band, entries, share (fraction of all entries in the user's band).
    """
    dataset = Dataset(spark, data)
    return demographics.compute_age_mixing(
        dataset.entries(), dataset.current_profiles(), as_of, band_years
    )


def state_connectedness(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the friendships between each pair of states and normalize by their user counts.

    Columns: state_a, state_b, friendships, density (fraction of all possible resident pairs).
    """
    dataset = Dataset(spark, data)
    return demographics.compute_state_connectedness(
        dataset.listings(), dataset.current_profiles()
    )


def upcoming_friend_birthdays(
    spark: SparkSession,
    data: DataLocation,
    *,
    as_of: date = SNAPSHOT_DATE,
    days: int = 7
) -> DataFrame:
    """List each user's friends with a birthday in the next `days` days, including `as_of`.

    Columns: user_id, friend_id, name, birthday, turns.
    """
    dataset = Dataset(spark, data)
    current_profiles_df = dataset.current_profiles()
    return demographics.find_upcoming_birthdays(
        dataset.listings_by_line(), current_profiles_df, as_of, days
    )


def place_rollup(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Roll up user count, mean friend count and mean age by city, by state and overall.

    Columns: grain (`city`, `state` or `all`), state, city, user_count, mean_list_size, mean_age.
    """
    dataset = Dataset(spark, data)
    return demographics.rollup_by_location(
        dataset.entries(), dataset.current_profiles(), as_of
    )


def top_pairs_by_mutual_friends(
    spark: SparkSession, data: DataLocation, *, count: int = TOP_COUNT
) -> DataFrame:
    """Find the pairs of friends with the most mutual friends, with their names and cities.

    Columns: rank_no, user_a, user_b, mutual_count, name_a, city_a, name_b, city_b.
    """
    dataset = Dataset(spark, data)
    network = ListedNetwork(dataset.listings())
    return demographics.find_top_pairs(network, dataset.current_profiles(), count)


def oldest_mutual_friend(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find the oldest mutual friend of every pair of friends.

    Columns: user_a, user_b, friend_id, name, age.
    """
    dataset = Dataset(spark, data)
    network = ListedNetwork(dataset.listings())
    return demographics.find_oldest_mutual_friend(
        network, dataset.current_profiles(), as_of
    )


def local_mutual_friends(spark: SparkSession, data: DataLocation) -> DataFrame:
    """For friends who live in the same city, count the mutual friends who live there too.

    Columns: user_a, user_b, city, state, mutual_count, local_count.
    """
    dataset = Dataset(spark, data)
    network = ListedNetwork(dataset.listings())
    return demographics.count_local_mutual_friends(network, dataset.current_profiles())
