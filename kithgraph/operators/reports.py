"""Build the five reports as typed rows and format each row as a text `line`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from kithgraph.functions import lines
from kithgraph.functions.ids import literal_pair
from kithgraph.operators import mutual
from kithgraph.operators.lists import concat_chunks, collect_sorted_chunks
from kithgraph.operators.mutual import ListedNetwork, OneSidedPolicy
from kithgraph.operators.ordered import OrderedGroups
from kithgraph.operators.pairs import (
    PAIR_KEYS,
    PairOrder,
    Pairs,
    apply_pair_order,
    entries_to_pairs,
    create_pairs_df,
    select_pairs,
)
from kithgraph.operators.profiles import (
    ADDRESS_COLUMNS,
    filter_profiles_by_ids,
    with_label,
)
from kithgraph.storage.scratch import materialize


def mutual_friends_all(
    listings: DataFrame,
    pair_order: PairOrder = PairOrder.NUMERIC,
    one_sided: OneSidedPolicy = OneSidedPolicy.INTERSECT,
) -> DataFrame:
    """Return the non-empty `mutual_friends` of all pairs where either user lists the other."""
    network = ListedNetwork(listings)
    mutual_lists = network.mutual_lists()
    if OneSidedPolicy(one_sided) is OneSidedPolicy.PASSTHROUGH:
        intersected = mutual.intersect_by_pair(network.pairs, mutual_lists)
        mutual_lists = mutual.fill_one_sided_pairs(
            intersected, network.listed_entries()
        )
        mutual_lists = mutual.filter_pairs_with_mutual_friends(mutual_lists)
    return apply_pair_order(mutual_lists, pair_order).select(
        *PAIR_KEYS, "mutual_friends"
    )


def mutual_friends_for_pairs(
    listings: DataFrame,
    pairs: Pairs,
    pair_order: PairOrder = PairOrder.NUMERIC,
    one_sided: OneSidedPolicy = OneSidedPolicy.INTERSECT,
) -> DataFrame:
    """Return `mutual_friends`, possibly empty, for the `pairs` where either user lists the other.

    With lexical ordering, a pair only matches if it is requested in lexical order.
    """
    if PairOrder(pair_order) is PairOrder.LEXICAL:
        pairs = [
            (user_a, user_b) for user_a, user_b in pairs if str(user_a) <= str(user_b)
        ]
    requested_pairs = sorted({(min(pair), max(pair)) for pair in pairs})
    entries = materialize(mutual.get_entries_for_pairs(listings, requested_pairs))
    friend_pairs = select_pairs(
        entries_to_pairs(entries),
        create_pairs_df(entries.sparkSession, requested_pairs),
    )
    mutual_lists = mutual.collect_mutual_friends(
        mutual.find_mutual_friends_for_literal_pairs(entries, requested_pairs)
    )
    if OneSidedPolicy(one_sided) is OneSidedPolicy.PASSTHROUGH:
        mutual_lists = mutual.fill_one_sided_pairs(
            mutual.intersect_by_pair(friend_pairs, mutual_lists), entries
        )
    else:
        mutual_lists = mutual.fill_missing_pairs(friend_pairs, mutual_lists)
    return apply_pair_order(mutual_lists, pair_order).select(
        *PAIR_KEYS, "mutual_friends"
    )


def mutual_friends_of(listings: DataFrame, user_a: int, user_b: int) -> DataFrame:
    """Return exactly one row with the `mutual_friends` of two users, even if they are unknown."""
    mutual_lists = mutual.collect_mutual_friends(
        mutual.mutual_friends_of_two(listings, user_a, user_b)
    )
    pair_df = create_pairs_df(listings.sparkSession, [(user_a, user_b)])
    return mutual.fill_missing_pairs(pair_df, mutual_lists).select(
        *PAIR_KEYS, "mutual_friends"
    )


def mutual_friend_details(
    listings: DataFrame, profiles: DataFrame, user_a: int, user_b: int
) -> DataFrame:
    """Return exactly one row with the `entry_count` and `details` of two users' mutual friends."""
    matched_profiles = filter_profiles_by_ids(
        profiles, mutual.mutual_friends_of_two(listings, user_a, user_b)
    )
    mutual_profiles = matched_profiles.withColumnRenamed("user_id", "friend_id").select(
        "*", *literal_pair(user_a, user_b)
    )
    pair_df = create_pairs_df(listings.sparkSession, [(user_a, user_b)])
    return mutual.fill_missing_pairs(
        pair_df, aggregate_details_per_pair(mutual_profiles)
    )


def aggregate_details_per_pair(mutual_profiles: DataFrame) -> DataFrame:
    """Aggregate each pair's mutual friend profiles into `entry_count` and `details`, sorted by id."""
    entry = struct("friend_id", "label", "line_no").alias("entry")
    labels = with_label(mutual_profiles).select(*PAIR_KEYS, entry)
    chunks = collect_sorted_chunks(OrderedGroups.store(labels, PAIR_KEYS, ["entry"]))
    details = concat_chunks(
        chunks, PAIR_KEYS, col("items.label"), lines.DETAILS_SEPARATOR
    )
    return details.toDF(*PAIR_KEYS, "entry_count", "details")


def report_pairs(mutual_lists: DataFrame) -> DataFrame:
    """Add a `line` column formatted like `(3,8)   5,21`."""
    return mutual_lists.withColumn(
        "line", lines.format_template(lines.PAIR_LINE, *PAIR_KEYS, "mutual_friends")
    )


def report_two_users(mutual_lists: DataFrame) -> DataFrame:
    """Add a `line` column formatted like `3, 8<TAB>(5,21)`."""
    line = lines.format_template(lines.TWO_USERS_LINE, *PAIR_KEYS, "mutual_friends")
    return mutual_lists.withColumn("line", line)


def report_details(detail_lists: DataFrame) -> DataFrame:
    """Replace `details` with a `line` column formatted like `3 8<TAB>[Ada:3/4/1985, Sam:1/9/1930]`."""
    line = lines.format_template(lines.DETAILS_LINE, *PAIR_KEYS, "details")
    return detail_lists.withColumn("line", line).drop("details")


def report_top_users(top: DataFrame) -> DataFrame:
    """Add lines such as `(3,(1 Oak Street,Akron,Ohio),71.0)`."""
    line = lines.format_template(
        lines.TOP_USER_LINE, "user_id", *ADDRESS_COLUMNS, "max_friend_age"
    )
    return top.withColumn("line", line)
