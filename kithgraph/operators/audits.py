"""Data quality checks on the inputs: defects, unmatched ids and likely duplicate accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from kithgraph.functions.ids import ordered_pair, parse_id
from kithgraph.operators import mutual
from kithgraph.operators.mutual import ListedNetwork
from kithgraph.operators.network import FriendLists, join_both_users, find_hot_users
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, PairOrder, apply_pair_order
from kithgraph.operators.skew import self_join
from kithgraph.sources import friend_lists as friend_list_file
from kithgraph.sources import profiles as profile_file
from kithgraph.storage.scratch import materialize

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _aggregate_checks(rows: DataFrame, **counts: Column) -> DataFrame:
    """Return one `(check_name, found)` row per aggregate, with 0 for empty input."""
    totals = rows.agg(
        *[coalesce(count, lit(0)).alias(name) for name, count in counts.items()]
    )
    return totals.unpivot([], list(counts), "check_name", "found")


def count_friend_list_defects(lines: DataFrame) -> DataFrame:
    """Count each kind of defect in the lines of a friend-list file."""
    line = col("line")
    reason = col("reason")
    count = col("count")
    per_user = lines.groupBy(
        friend_list_file.get_rejection_reason(line).alias("reason"),
        parse_id(substring_index(line, "\t", 1)),
    ).count()
    line_checks = _aggregate_checks(
        per_user,
        lines=F.sum(count),
        bad_shape=F.sum(when(reason == "bad_shape", count)),
        bad_user=F.sum(when(reason == "bad_user", count)),
        split_user=count_if(reason.isNull() & (count > 1)),
    )

    tokens = friend_list_file.explode_friend_tokens(lines).withColumn(
        "friend_id", parse_id(col("token"))
    )
    per_pair = tokens.groupBy(
        isnotnull("friend_id").alias("good"), *ordered_pair(*ENTRY_KEYS)
    ).agg(
        F.count("*").alias("count"),
        when(F.min("user_id") == F.max("user_id"), 1).otherwise(2).alias("listers"),
    )
    is_valid = col("good")
    lister_count = col("listers")
    is_self_loop = col("user_a") == col("user_b")
    token_checks = _aggregate_checks(
        per_pair,
        bad_token=F.sum(when(~is_valid, count)),
        repeated_entry=F.sum(when(is_valid, count - lister_count)),
        self_listed=count_if(is_valid & is_self_loop),
        one_sided=count_if(is_valid & ~is_self_loop & (lister_count == 1)),
    )
    return line_checks.union(token_checks)


def count_profile_defects(lines: DataFrame, as_of: date) -> DataFrame:
    """Count each kind of defect in the lines of a profile file."""
    line = col("line")
    line_checks = _aggregate_checks(
        lines, lines=F.count("*"), bad_id=count_if(~profile_file.has_user_id(line))
    )

    profiles = profile_file.parse_profiles(
        lines.withColumn("width", size(split(line, ",")))
    )
    defects = {
        "short": col("width") < profile_file.FIELD_COUNT,
        "long": col("width") > profile_file.FIELD_COUNT,
        "no_birth_date": isnull("dob_raw"),
        "bad_birth_date": isnotnull("dob_raw") & isnull("birth_date"),
        "future_birth_date": col("birth_date") > as_of,
    }
    details = struct(*profile_file.DETAIL_FIELD_INDEXES)
    per_user = profiles.groupBy("user_id").agg(
        *[count_if(defect).alias(name) for name, defect in defects.items()],
        (F.count("*") > 1).alias("repeated"),
        (F.min(details) != F.max(details)).alias("conflicting"),
    )
    user_checks = _aggregate_checks(
        per_user,
        **{name: F.sum(name) for name in defects},
        repeated_user=count_if("repeated"),
        conflicting_user=count_if("conflicting"),
    )
    return line_checks.union(user_checks)


def find_unmatched_users(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find users who list no friends, are listed by no one, or do not have exactly one profile."""
    roles = entries.selectExpr(
        "posexplode(array(user_id, friend_id)) AS (role, user_id)"
    ).union(profiles.selectExpr("2", "user_id"))
    counts = roles.groupBy("user_id").agg(
        expr("count_if(role = 0) AS list_size"),
        expr("count_if(role = 1) AS listed_by"),
        expr("count_if(role = 2) AS profile_count"),
    )
    return counts.where("list_size = 0 OR listed_by = 0 OR profile_count != 1")


def find_friendship_mismatches(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Find friendships present in only one source, with `found_in` set to `lists` or `links`."""
    tagged_entries = listings.select(*ENTRY_KEYS, lit(True).alias("listed")).union(
        links.select(*ENTRY_KEYS, lit(False))
    )
    source_flags = (
        tagged_entries.where("user_id != friend_id")
        .groupBy(ordered_pair(*ENTRY_KEYS))
        .agg(
            bool_or("listed").alias("in_lists"),
            bool_or(~col("listed")).alias("in_links"),
        )
    )
    return source_flags.where("in_lists != in_links").selectExpr(
        *PAIR_KEYS, "if(in_lists, 'lists', 'links') AS found_in"
    )


def compare_legacy_mutual_counts(listings: DataFrame) -> DataFrame:
    """Return each pair in lexical order, with its correct `mutual_count` and its `legacy_count`."""
    network = ListedNetwork(listings)
    list_sizes = (
        network.listed_entries().groupBy("user_id").agg(F.count("*").alias("list_size"))
    )
    pairs = mutual.with_sole_lister(network.pairs)
    one_sided_pairs = network.attach(
        pairs.where("sole_lister IS NOT NULL"), list_sizes, "sole_lister"
    )
    mutual_counts = mutual.fill_missing_pairs(
        network.pairs, mutual.count_mutual_friends(network.mutual_friends())
    )
    comparison = mutual_counts.join(
        one_sided_pairs.select(*PAIR_KEYS, "list_size"), PAIR_KEYS, "left"
    ).selectExpr(
        *PAIR_KEYS,
        "list_size IS NOT NULL AS one_sided",
        "mutual_count",
        "coalesce(list_size, mutual_count) AS legacy_count",
    )
    return apply_pair_order(comparison, PairOrder.LEXICAL)


def find_duplicate_accounts(
    friend_lists: FriendLists, current_profiles: DataFrame
) -> DataFrame:
    """Find pairs with the same name, city and birth date, and their friends' Jaccard similarity."""

    def normalize(column_name: str) -> Column:
        return translate(trim(column_name), _ASCII_UPPER, _ASCII_UPPER.lower()).alias(
            column_name
        )

    match_keys = ["name", "city", "birth_date"]
    normalized_profiles = materialize(
        current_profiles.select(
            "user_id", normalize("name"), normalize("city"), "birth_date"
        ).where("name != '' AND city != '' AND birth_date IS NOT NULL")
    )
    # Every match produces an output row, so the self-join spreads a hot key over many tasks.
    pairs = materialize(
        self_join(normalized_profiles, match_keys)
        .select("a.user_id", "b.user_id")
        .toDF(*PAIR_KEYS)
    )
    mutual_counts = mutual.count_mutual_friends(
        mutual.intersect_friend_lists(friend_lists, pairs)
    )
    with_friend_counts = join_both_users(
        mutual_counts, friend_lists.friend_counts, find_hot_users(pairs)
    )
    scores = with_friend_counts.selectExpr(
        *PAIR_KEYS,
        "mutual_count",
        "mutual_count / (friend_count_a + friend_count_b - mutual_count) AS similarity",
    )
    return mutual.fill_missing_pairs(pairs, scores)
