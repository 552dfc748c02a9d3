"""Age and location statistics for users and their friends. `current_profiles` has one row per user."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_diff,
    desc,
    explode,
    expr,
    grouping,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    year,
)

from kithgraph.functions.dates import age_on, birthday_in
from kithgraph.operators import mutual
from kithgraph.operators.mutual import ListedNetwork
from kithgraph.operators.network import join_both_users, find_hot_users
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, get_distinct_pairs
from kithgraph.operators.profiles import (
    join_friend_ages,
    user_ages,
    with_age,
    join_on_friend_id,
)
from kithgraph.operators.skew import HotKeys, lookup_join
from kithgraph.storage.scratch import materialize


def build_age_histogram(ages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `count`, cumulative count (`up_to`) and group `total` for each group and `age`.

    Age has low cardinality, so exact quantiles can be computed for groups of any size.
    """
    group_window = Window.partitionBy(*keys)
    return (
        ages.groupBy(*keys, "age")
        .count()
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("age")))
        .withColumn("total", F.sum("count").over(group_window))
    )


def age_at_rank(rank: Column) -> Column:
    """Aggregate `build_age_histogram` rows to the lowest age whose cumulative count reaches `rank`."""
    return F.min(when(col("up_to") >= rank, col("age")))


def compute_friend_age_stats(
    entries: DataFrame, current_profiles: DataFrame, as_of: date
) -> DataFrame:
    """Compute the count, min, max, mean and median of friend ages for each user."""
    histogram = build_age_histogram(
        join_friend_ages(entries, user_ages(current_profiles, as_of)), ["user_id"]
    )
    total = col("total")
    return histogram.groupBy("user_id").agg(
        F.sum("count").alias("aged_friends"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        expr("sum(age * count) / sum(count) AS mean_age"),
        ((age_at_rank(total / 2) + age_at_rank((total + 1) / 2)) / 2).alias(
            "median_age"
        ),
    )


def compute_friend_age_quantiles(
    entries: DataFrame,
    current_profiles: DataFrame,
    as_of: date,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute friend age percentiles, grouped by the state of the user who lists the friend."""
    entries = materialize(entries)
    ages = user_ages(current_profiles, as_of).selectExpr("user_id AS friend_id", "age")
    residents = current_profiles.where("state IS NOT NULL").select("user_id", "state")
    entries_with_state = lookup_join(entries, residents, ["user_id"])
    entries_with_age = lookup_join(
        entries_with_state,
        ages,
        ["friend_id"],
        hot=HotKeys.find(entries, ["friend_id"]),
    )
    return (
        build_age_histogram(entries_with_age, ["state"])
        .groupBy("state")
        .agg(
            F.sum("count").alias("entries"),
            *[
                age_at_rank(col("total") * pct / 100).alias(f"p{pct}")
                for pct in percentiles
            ],
        )
    )


def compute_age_mixing(
    entries: DataFrame, current_profiles: DataFrame, as_of: date, band_years: int
) -> DataFrame:
    """Count entries by user and friend age band, with each count's share of the user band's total."""
    ages = user_ages(current_profiles, as_of).where("age >= 0")
    bands = materialize(
        ages.selectExpr("user_id", f"int(age div {band_years} * {band_years})")
    )
    # Pre-aggregate by user and friend band so that hubs do not skew the join on user_id.
    user_band_counts = (
        join_on_friend_id(
            entries.where("user_id != friend_id"), bands.toDF("user_id", "friend_band")
        )
        .groupBy("user_id", "friend_band")
        .count()
    )
    mixing_matrix = (
        user_band_counts.join(bands.toDF("user_id", "user_band"), "user_id")
        .groupBy("user_band", "friend_band")
        .agg(F.sum("count").alias("entries"))
    )
    band_total = F.sum("entries").over(Window.partitionBy("user_band"))
    return mixing_matrix.withColumn("share", col("entries") / band_total)


def compute_state_connectedness(
    raw_entries: DataFrame, current_profiles: DataFrame
) -> DataFrame:
    """Compute the friendship count and density (actual / possible) for each pair of states."""
    residents = materialize(
        current_profiles.where("state IS NOT NULL").select("user_id", "state")
    )
    pairs = materialize(get_distinct_pairs(raw_entries, *ENTRY_KEYS))
    friendship_counts = (
        join_both_users(pairs, residents, find_hot_users(pairs))
        .selectExpr(
            "least(state_a, state_b) AS state_a",
            "greatest(state_a, state_b) AS state_b",
        )
        .groupBy("state_a", "state_b")
        .agg(count("*").alias("friendships"))
    )
    state_sizes = residents.groupBy("state").agg(count("*").cast("double"))
    possible_pairs = "if(state_a = state_b, size_a * (size_a - 1) / 2, size_a * size_b)"
    return (
        friendship_counts.join(state_sizes.toDF("state_a", "size_a"), "state_a")
        .join(state_sizes.toDF("state_b", "size_b"), "state_b")
        .selectExpr(
            "state_a",
            "state_b",
            "friendships",
            f"friendships / {possible_pairs} AS density",
        )
    )


def find_upcoming_birthdays(
    entries: DataFrame, current_profiles: DataFrame, start: date, days: int
) -> DataFrame:
    """Return each user's friends whose next birthday is in the `days`-day window from `start`."""
    birth_date = col("birth_date")
    birthday_this_year = birthday_in(lit(start.year), birth_date)
    next_birthday = when(birthday_this_year >= start, birthday_this_year).otherwise(
        birthday_in(lit(start.year + 1), birth_date)
    )
    upcoming_birthdays = (
        current_profiles.select(
            "user_id", "name", next_birthday.alias("birthday"), birth_date
        )
        .withColumn("turns", year("birthday") - year(birth_date))
        .where((date_diff("birthday", lit(start)) < days) & (col("turns") > 0))
    )
    reminders = join_on_friend_id(
        entries.where("user_id != friend_id"), upcoming_birthdays
    )
    return reminders.select(*ENTRY_KEYS, "name", "birthday", "turns").distinct()


def rollup_by_location(
    entries: DataFrame, current_profiles: DataFrame, as_of: date
) -> DataFrame:
    """Roll up user count, mean friend list size and mean age by city, by state and overall."""
    list_sizes = entries.groupBy("user_id").agg(count("*").alias("list_size"))
    users = with_age(current_profiles, as_of).join(list_sizes, "user_id", "left")
    grain = when(grouping("state") == 1, "all").when(grouping("city") == 1, "state")
    metrics = users.rollup("state", "city").agg(
        grain.otherwise("city").alias("grain"),
        count("*").alias("user_count"),
        expr("avg(ifnull(list_size, 0)) AS mean_list_size"),
        avg("age").alias("mean_age"),
    )
    return metrics.select(
        "grain", "state", "city", "user_count", "mean_list_size", "mean_age"
    )


def find_top_pairs(
    network: ListedNetwork, current_profiles: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` pairs of distinct users by mutual friend count, with names and cities."""
    sort_order = [desc("mutual_count"), *PAIR_KEYS]
    counts = mutual.count_mutual_friends(
        network.mutual_friends().where("user_a < user_b")
    )
    top_pairs = counts.orderBy(*sort_order).limit(k)
    # At most `k` rows remain after the limit, so they can be ranked in a single array.
    sorted_pairs = sort_array(
        collect_list(struct(-col("mutual_count"), *PAIR_KEYS, "mutual_count"))
    )
    ranked_pairs = materialize(
        top_pairs.agg(sorted_pairs.alias("best"))
        .select(posexplode("best"))
        .selectExpr(
            "pos + 1 AS rank_no", "col.user_a", "col.user_b", "col.mutual_count"
        )
    )
    user_ids = ranked_pairs.select(explode(array(*PAIR_KEYS)).alias("user_id"))
    user_details = current_profiles.join(user_ids, "user_id", "left_semi").select(
        "user_id", "name", "city"
    )
    return join_both_users(ranked_pairs, user_details, HotKeys(), "left").select(
        *ranked_pairs.columns, "name_a", "city_a", "name_b", "city_b"
    )


def find_oldest_mutual_friend(
    network: ListedNetwork, current_profiles: DataFrame, as_of: date
) -> DataFrame:
    """Return the oldest mutual friend of each pair of distinct users, breaking ties by lowest id."""
    birth_dates = current_profiles.where("birth_date IS NOT NULL").select(
        "user_id", "birth_date", "name"
    )
    mutual_friends = network.mutual_friends().where("user_a < user_b")
    return (
        network.attach(mutual_friends, birth_dates, "friend_id")
        .groupBy(PAIR_KEYS)
        .agg(F.min(struct("birth_date", "friend_id", "name")).alias("oldest"))
        .withColumn("age", age_on(col("oldest.birth_date"), as_of))
        .select(*PAIR_KEYS, "oldest.friend_id", "oldest.name", "age")
    )


def count_local_mutual_friends(
    network: ListedNetwork, current_profiles: DataFrame
) -> DataFrame:
    """For friends in the same city and state, count all mutual friends and those who live there."""
    located_profiles = current_profiles.dropna(subset=["city", "state"])
    locations = materialize(
        located_profiles.select("user_id", struct("city", "state").alias("place"))
    )
    same_city_pairs = join_both_users(
        network.friendships.select(PAIR_KEYS), locations, network.hubs
    ).where("place_a = place_b")
    counts_by_location = (
        network.attach(network.mutual_friends(), locations, "friend_id", "left")
        .groupBy(*PAIR_KEYS, "place")
        .count()
    )
    return (
        same_city_pairs.join(counts_by_location, PAIR_KEYS, "left")
        .groupBy(*PAIR_KEYS, "place_a.city", "place_a.state")
        .agg(
            expr("sum(ifnull(count, 0)) AS mutual_count"),
            expr("sum(if(place = place_a, count, 0)) AS local_count"),
        )
    )
