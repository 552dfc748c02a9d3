"""Batch jobs that process the full request log in one run."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import as_of, requests
from kithgraph.operators.mutual import intersect_friend_lists
from kithgraph.operators.pairs import PAIR_KEYS
from kithgraph.operators.profiles import join_friend_profiles
from kithgraph.plans.sizing import with_input_sized_session
from kithgraph.sources.changes import filter_valid_friend_changes
from kithgraph.sources.dataset import DataLocation, Dataset
from kithgraph.storage.scratch import materialize


def mutual_friends_for_requests(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the mutual friends of every requested pair, friends or not, including pairs with none.

    Columns: user_a, user_b, are_friends, mutual_count, mutual_friends.
    """
    dataset = Dataset(spark, data)
    requested_pairs = materialize(dataset.requested_pairs())
    return requests.mutual_friends_for_requests(dataset.friend_lists(), requested_pairs)


def mutual_friend_details_for_requests(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Return the name and birth date of each mutual friend of every requested pair.

    Columns: user_a, user_b, friend_id, name, dob_raw; one row per profile record of the friend.
    """
    dataset = Dataset(spark, data)
    mutual_friends = intersect_friend_lists(
        dataset.friend_lists(), materialize(dataset.requested_pairs())
    )
    return join_friend_profiles(materialize(mutual_friends), dataset.profiles()).drop(
        "line_no"
    )


@with_input_sized_session("friend_links", "pair_requests")
def request_connection_degree(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify every requested pair as a first-, second- or third-degree connection.

    Columns: user_a, user_b, hops (null if more than three hops apart, disconnected or unknown).
    """
    dataset = Dataset(spark, data)
    requested_pairs = materialize(dataset.requested_pairs())
    return materialize(
        requests.compute_connection_degrees(dataset.network(), requested_pairs)
    )


@with_input_sized_session("friend_links", "friend_changes", "pair_requests")
def mutual_count_at_request_time(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the mutual friends of each request's two users as of the request timestamp.

    The point-in-time graph is the edge table with all valid changes up to that timestamp applied.
    Columns: request_id, are_friends, mutual_count.
    """
    dataset = Dataset(spark, data)
    changes = filter_valid_friend_changes(dataset.table("friend_changes"))
    valid_requests = dataset.table("pair_requests").where(
        "user_a != user_b AND asked_at IS NOT NULL"
    )
    mutual_counts = as_of.compute_mutual_counts_as_of(
        as_of.compute_friendship_deltas(dataset.friendships(), changes),
        valid_requests.select("request_id", *PAIR_KEYS, "asked_at").distinct(),
    )
    return materialize(mutual_counts)
