"""Rank users by the age of their oldest friend."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc

from kithgraph.functions.dates import AgeRule
from kithgraph.operators.ordered import OrderedGroups, top_k_per_group
from kithgraph.operators.profiles import (
    ADDRESS_COLUMNS,
    join_friend_ages,
    get_max_age_per_user,
)
from kithgraph.operators.skew import HotKeys, lookup_join

# With two numeric columns per row, a top-k result of this size is only a few megabytes.
_MAX_BROADCAST_ROWS = 100_000


def _friend_age_order() -> list[Column]:
    return [desc("max_friend_age"), asc("user_id")]


def oldest_friend_age(entries: DataFrame, ages: DataFrame) -> DataFrame:
    """Compute `max_friend_age` for users with a friend of known age. Duplicate entries are allowed."""
    return (
        join_friend_ages(entries, ages)
        .groupBy("user_id")
        .agg(F.max("age").alias("max_friend_age"))
    )


def sort_by_friend_age(max_friend_ages: DataFrame) -> DataFrame:
    """Sort by `max_friend_age` descending, breaking ties by lowest user id."""
    return max_friend_ages.orderBy(_friend_age_order())


def get_top_k_users(max_friend_ages: DataFrame, k: int) -> DataFrame:
    """Return the top `k` users. Each task keeps only its local top `k`, avoiding a global sort."""
    return sort_by_friend_age(max_friend_ages).limit(k)


def with_addresses(
    users: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join users to their addresses. A user gets one row per profile line, so zero or more rows."""
    joined = lookup_join(profiles, users, ["user_id"], hot=hot_keys)
    return joined.select("user_id", *ADDRESS_COLUMNS, "max_friend_age")


def top_users(max_friend_ages: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Return the top `k` users with addresses. Users without a profile are dropped, not replaced."""
    top_users = get_top_k_users(max_friend_ages, k)
    if k <= _MAX_BROADCAST_ROWS:
        return with_addresses(broadcast(top_users), profiles, HotKeys())
    return with_addresses(top_users, profiles)


def get_top_users_as_of(
    entries: DataFrame, profiles: DataFrame, as_of: date, k: int, rule: AgeRule
) -> DataFrame:
    """Run `top_users` with ages computed from `profiles` on the `as_of` date."""
    return top_users(
        oldest_friend_age(entries, get_max_age_per_user(profiles, as_of, rule)),
        profiles,
        k,
    )


def rank_users(max_friend_ages: DataFrame) -> DataFrame:
    """Assign every user a `rank_no`, without gaps or ties."""
    with_sort_key = max_friend_ages.withColumn("youth", -col("max_friend_age"))
    ranked = OrderedGroups.whole_table(
        with_sort_key, ["youth", "user_id"]
    ).with_position("rank_no")
    return ranked.frame().select("user_id", "max_friend_age", "rank_no")


def get_top_users_per_state(
    max_friend_ages: DataFrame, current_profiles: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` users in each state. `current_profiles` must have one row per user."""
    residents = with_addresses(
        max_friend_ages, current_profiles.where("state IS NOT NULL"), HotKeys()
    )
    top_users = top_k_per_group(residents, ["state"], _friend_age_order(), k)
    return top_users.select(
        "state", "rank_no", "user_id", "street", "city", "max_friend_age"
    )
