"""Link prediction for requested pairs of users who are not yet friends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kithgraph.functions.dates import utc_date
from kithgraph.functions.ids import ordered_pair
from kithgraph.learning.fitting import fit_probability
from kithgraph.operators import mutual
from kithgraph.operators.network import Network, join_both_users, find_hot_users
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, get_distinct_pairs
from kithgraph.operators.ties import score_mutual_friends
from kithgraph.storage.scratch import materialize

# All features come from the network snapshot before the requests, to avoid label leakage.
FEATURES = [
    "ln(1 + mutual_count)",
    "int(mutual_count > 0)",
    "ln(1 + rarity_score)",
    "sqrt(mutual_count / greatest(friend_count_a + friend_count_b - mutual_count, 1))",
    "ln(1 + least(friend_count_a, friend_count_b))",
    "ln(1 + greatest(friend_count_a, friend_count_b))",
]


def predict_new_friendships(
    network: Network, requests: DataFrame, changes: DataFrame, split_date: date
) -> DataFrame:
    """Return `score` and `became_friends` for pairs first requested on or after `split_date` (UTC)."""
    valid_requests = requests.where("user_a != user_b AND asked_at IS NOT NULL")
    first_request_date = utc_date(F.min("asked_at"))
    candidates = materialize(
        valid_requests.groupBy(ordered_pair(*PAIR_KEYS))
        .agg((first_request_date < split_date).alias("is_example"))
        .join(network.friendships, PAIR_KEYS, "left_anti")
    )
    mutual_friends = materialize(mutual.intersect_friend_lists(network, candidates))
    pair_degrees = join_both_users(
        candidates, network.friend_counts, find_hot_users(candidates), "left"
    )
    features_df = mutual.fill_missing_pairs(
        pair_degrees.fillna(0), score_mutual_friends(network, mutual_friends)
    )
    added_pairs = get_distinct_pairs(changes.where("change_type = 'add'"), *ENTRY_KEYS)
    labelled_df = materialize(mutual.with_friendship_flag(features_df, added_pairs))

    became_friends = col("are_friends")
    fallback_score = expr("mutual_count / (mutual_count + 1)")
    score = fit_probability(
        labelled_df.where("is_example"), FEATURES, became_friends, fallback_score
    )
    return labelled_df.where("NOT is_example").select(
        *PAIR_KEYS, became_friends.alias("became_friends"), score.alias("score")
    )
