"""The report pipeline's stages, each exposed as a standalone job over the full input.

Run one to inspect an intermediate result or export it to a downstream system.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import lists, mutual, oldest, pairs, profiles, reports
from kithgraph.operators.mutual import ListedNetwork
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, PairOrder
from kithgraph.plans.defaults import MAX_IDS_PER_PART, SNAPSHOT_DATE, TOP_COUNT, USER_A
from kithgraph.sources import friend_lists as friend_list_file
from kithgraph.sources.dataset import DataLocation, Dataset
from kithgraph.sources.lines import read_numbered_lines
from kithgraph.storage import outputs
from kithgraph.storage.scratch import materialize


def valid_adjacency_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the well-formed lines of the friend-list file.

    Columns: line, user_id.
    """
    lines = Dataset(spark, data).lines("adjacency_lines")
    return friend_list_file.get_valid_adjacency_lines(lines).drop("line_no")


def friend_edges(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Explode the friend lists into one row per listed friend.

    Columns: user_id, friend_id.
    """
    return Dataset(spark, data).entries()


def friends_of(
    spark: SparkSession, data: DataLocation, *, user: int = USER_A
) -> DataFrame:
    """List the friends of one user.

    Columns: friend_id.
    """
    return pairs.get_friend_ids(Dataset(spark, data).entries(), user)


def friend_sets(
    spark: SparkSession, data: DataLocation, *, part_ids: int = MAX_IDS_PER_PART
) -> DataFrame:
    """Aggregate the edge table into one friend set per user, splitting large sets into parts.

    Columns: user_id, part (zero-based), friend_count (per part), friends (comma-separated).
    """
    entries = pairs.symmetrize_pairs(materialize(Dataset(spark, data).friendships()))
    return lists.concat_ids_in_parts(entries, part_ids).toDF(
        "user_id", "part", "friend_count", "friends"
    )


def sorted_id_list(
    spark: SparkSession, data: DataLocation, *, part_ids: int = MAX_IDS_PER_PART
) -> DataFrame:
    """Invert the friend lists: for each listed id, return the sorted ids of the users who list it.

    Columns: user_id, part (zero-based), lister_count (per part), listers (comma-separated).
    """
    reversed_entries = materialize(Dataset(spark, data).entries()).toDF(
        "friend_id", "user_id"
    )
    inverted_lists = lists.concat_ids_in_parts(reversed_entries, part_ids)
    return inverted_lists.toDF("user_id", "part", "lister_count", "listers")


def sort_by_key(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sort all friend pairs by pair key, as in the pair reports.

    Columns: user_a, user_b.
    """
    return (
        pairs.entries_to_pairs(Dataset(spark, data).listings())
        .select(PAIR_KEYS)
        .orderBy(PAIR_KEYS)
    )


def select_pairs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter the friend pairs to those in the request log.

    Columns: user_a, user_b, listed_by.
    """
    dataset = Dataset(spark, data)
    return pairs.select_pairs(
        pairs.build_friend_pairs(dataset.listings()), dataset.requested_pairs()
    )


def intersect_friend_ids(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the friend ids that appear in both the friend lists and the edge table.

    Columns: friend_id.
    """
    dataset = Dataset(spark, data)
    return mutual.intersect_friend_ids(dataset.listings(), dataset.linked_listings())


def intersect_friend_lists(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return one row per requested pair and mutual friend.

    Columns: user_a, user_b, friend_id.
    """
    dataset = Dataset(spark, data)
    requested_pairs = materialize(dataset.requested_pairs())
    return mutual.intersect_friend_lists(dataset.friend_lists(), requested_pairs)


def intersect_by_pair(
    spark: SparkSession, data: DataLocation, *, part_ids: int = MAX_IDS_PER_PART
) -> DataFrame:
    """Intersect each pair's friend lists by the legacy rules, emitting one-sided lists only once.

    If only one user lists the other, that user's entire list counts as mutual. The pair's row names
    them in `sole_lister`, and their list is emitted in zero-based parts in rows with null pair keys.
    Columns: user_a, user_b (in lexicographic order), mutual_friends, sole_lister, part.
    """
    network = ListedNetwork(Dataset(spark, data).listings())
    intersections = mutual.intersect_by_pair(network.pairs, network.mutual_lists())
    sole_lister_entries = mutual.get_sole_lister_entries(
        mutual.with_sole_lister(network.pairs), network.listed_entries()
    )
    list_parts = lists.concat_ids_in_parts(
        materialize(sole_lister_entries).toDF(*ENTRY_KEYS), part_ids
    )
    return pairs.apply_pair_order(intersections, PairOrder.LEXICAL).unionByName(
        list_parts.selectExpr(
            "text AS mutual_friends", "user_id AS sole_lister", "part"
        ),
        allowMissingColumns=True,
    )


def pairs_with_mutual_friends(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the mutual friends of each requested pair that has at least one.

    Columns: user_a, user_b, mutual_count, mutual_friends.
    """
    return mutual.collect_mutual_friends(intersect_friend_lists(spark, data))


def user_addresses(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the address from every profile record.

    Columns: user_id, street, city, state.
    """
    return profiles.select_addresses(Dataset(spark, data).profiles())


def user_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the display label used in reports for every profile record.

    Columns: user_id, label (`name:birth date`).
    """
    return profiles.with_label(Dataset(spark, data).profiles()).select(
        "user_id", "label"
    )


def profiles_of(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter the profiles to users who appear in at least one friend list.

    Columns: user_id, name, street, city, state, dob_raw, birth_date.
    """
    dataset = Dataset(spark, data)
    friend_ids = dataset.listings().select("friend_id").distinct()
    return profiles.filter_profiles_by_ids(dataset.profiles(), friend_ids).drop(
        "line_no"
    )


def friend_profiles_broadcast(
    spark: SparkSession, data: DataLocation, *, broadcast_bytes: int | None = None
) -> DataFrame:
    """Join friends to their profiles, broadcasting the profiles unless they exceed the threshold.

    The `broadcast_bytes` threshold defaults to the session's `spark.kithgraph.broadcastBytes`.
    Columns: user_id, friend_id, name, dob_raw.
    """
    dataset = Dataset(spark, data)
    joined = profiles.join_friend_profiles(
        dataset.entries(), dataset.profiles(), broadcast_bytes
    )
    return joined.drop("line_no")


def friend_profiles_shuffle(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join friends to their profiles with a shuffle join, regardless of size.

    Columns: user_id, friend_id, name, dob_raw.
    """
    return friend_profiles_broadcast(spark, data, broadcast_bytes=0)


def friend_ages(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each listed friend's age, taking the maximum if they have multiple profiles.

    Columns: user_id, friend_id, age.
    """
    dataset = Dataset(spark, data)
    return profiles.join_friend_ages(
        dataset.entries(), profiles.get_max_age_per_user(dataset.profiles(), as_of)
    )


def oldest_friend_age(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the maximum friend age for each user.

    Columns: user_id, max_friend_age.
    """
    dataset = Dataset(spark, data)
    ages = profiles.get_max_age_per_user(dataset.profiles(), as_of)
    return oldest.oldest_friend_age(dataset.listings_by_line(), ages)


def sort_by_friend_age(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Sort all users by maximum friend age, descending.

    Columns: user_id, max_friend_age.
    """
    return oldest.sort_by_friend_age(oldest_friend_age(spark, data, as_of=as_of))


def top_k_users(
    spark: SparkSession,
    data: DataLocation,
    *,
    as_of: date = SNAPSHOT_DATE,
    count: int = TOP_COUNT
) -> DataFrame:
    """Return the top `count` users by maximum friend age, including users without a profile.

    Columns: user_id, max_friend_age.
    """
    return oldest.get_top_k_users(oldest_friend_age(spark, data, as_of=as_of), count)


def with_addresses(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Join each user's maximum friend age to the user's own address.

    Columns: user_id, street, city, state, max_friend_age.
    """
    max_friend_ages = oldest_friend_age(spark, data, as_of=as_of)
    return oldest.with_addresses(max_friend_ages, Dataset(spark, data).profiles())


def report_pairs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Format the requested pairs that have mutual friends as pair report lines.

    Columns: user_a, user_b, line.
    """
    return reports.report_pairs(pairs_with_mutual_friends(spark, data)).select(
        *PAIR_KEYS, "line"
    )


def report_two_users(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Format every requested pair as a two-user report line.

    Columns: user_a, user_b, line.
    """
    requested_pairs = Dataset(spark, data).requested_pairs()
    mutual_friends = mutual.fill_missing_pairs(
        requested_pairs, pairs_with_mutual_friends(spark, data)
    )
    return reports.report_two_users(mutual_friends).select(*PAIR_KEYS, "line")


def report_details(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Format every requested pair as a details report line, with names and birth dates.

    Columns: user_a, user_b, entry_count, line.
    """
    dataset = Dataset(spark, data)
    mutual_friends = materialize(intersect_friend_lists(spark, data))
    details = reports.aggregate_details_per_pair(
        profiles.join_friend_profiles(mutual_friends, dataset.profiles())
    )
    return reports.report_details(
        mutual.fill_missing_pairs(dataset.requested_pairs(), details)
    )


def report_top_users(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Format all users, not only the top k, as oldest-friend report lines.

    Columns: user_id, line.
    """
    rows = with_addresses(spark, data, as_of=as_of)
    return reports.report_top_users(rows).select("user_id", "line")


def write_report(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    lines: str = "adjacency_lines"
) -> DataFrame:
    """Write one of the two line-based inputs to text files, preserving line order.

    Columns: line_no, line, as read back from the files.
    """
    path = outputs.resolve_output_folder(spark, output).path
    outputs.write_report(Dataset(spark, data).numbered_lines(lines), path, ["line_no"])
    return read_numbered_lines(spark, path)
