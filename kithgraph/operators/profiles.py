"""Profile deduplication, age calculation, and joins between profiles and friend list entries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, octet_length
from pyspark.sql.types import StringType

from kithgraph import settings
from kithgraph.functions.dates import AgeRule, age_on
from kithgraph.functions.lines import DETAILS_ENTRY, format_template
from kithgraph.operators.pairs import ENTRY_KEYS
from kithgraph.operators.skew import (
    HotKeys,
    grid_join,
    lookup_join,
    lookup_join_ids,
    estimate_row_bytes,
)

ADDRESS_COLUMNS = ["street", "city", "state"]


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by user, keeping the record with the highest `line_no`."""
    value_columns = [
        name for name in profiles.columns if name not in ("user_id", "line_no")
    ]
    return profiles.groupBy("user_id").agg(
        *[max_by(name, "line_no").alias(name) for name in value_columns]
    )


def select_addresses(profiles: DataFrame) -> DataFrame:
    """Select the user id and address columns of each profile."""
    return profiles.select("user_id", *ADDRESS_COLUMNS)


def with_label(profiles: DataFrame) -> DataFrame:
    """Add a `label` column for reports, formatted as `name:birth date`."""
    return profiles.withColumn(
        "label", format_template(DETAILS_ENTRY, "name", "dob_raw")
    )


def with_age(
    profiles: DataFrame, as_of: date, rule: AgeRule = AgeRule.CALENDAR
) -> DataFrame:
    """Add an `age` column, which is null if the birth date is missing or invalid."""
    return profiles.withColumn("age", age_on(col("birth_date"), as_of, rule))


def user_ages(
    profiles: DataFrame, as_of: date, rule: AgeRule = AgeRule.CALENDAR
) -> DataFrame:
    """Return the profiles that have a valid birth date, with an `age` column."""
    return with_age(profiles.where("birth_date IS NOT NULL"), as_of, rule)


def get_max_age_per_user(
    profiles: DataFrame, as_of: date, rule: AgeRule = AgeRule.CALENDAR
) -> DataFrame:
    """Return `(user_id, age)` with the maximum age across each user's profile records."""
    earliest_birth_dates = profiles.groupBy("user_id").agg(
        F.min("birth_date").alias("birth_date")
    )
    return user_ages(earliest_birth_dates, as_of, rule).select("user_id", "age")


def join_on_friend_id(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join entries on `friend_id` to a table with one row per user, dropping unmatched ones."""
    return lookup_join(
        entries, users.withColumnRenamed("user_id", "friend_id"), ["friend_id"]
    )


def join_friend_ages(entries: DataFrame, ages: DataFrame) -> DataFrame:
    """Return `(user_id, friend_id, age)` with the friend's age. Expects one age per user."""
    return join_on_friend_id(entries, ages.select("user_id", "age")).select(
        *ENTRY_KEYS, "age"
    )


def filter_profiles_by_ids(profiles: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all profile records of the users in `ids`, a table of distinct `friend_id` values."""
    return lookup_join_ids(
        profiles, ids.selectExpr("friend_id AS user_id"), ["user_id"], "left_semi"
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the in-memory size of a flat table by scanning it instead of using plan statistics."""
    row_bytes = lit(estimate_row_bytes(df)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_friend_profiles(
    entries: DataFrame, profiles: DataFrame, broadcast_bytes: int | None = None
) -> DataFrame:
    """Add `line_no`, `name` and `dob_raw` to each entry, with one row per friend profile record.

    Uses a broadcast join if the profiles take at most `broadcast_bytes`. Otherwise uses a shuffle
    join, salting both frequently listed friends and users with many profile records.
    """
    if broadcast_bytes is None:
        broadcast_bytes = settings.get_broadcast_bytes(entries.sparkSession)
    details = profiles.selectExpr("user_id AS friend_id", "line_no", "name", "dob_raw")
    if broadcast_bytes > 0 and measure_size_bytes(details) <= broadcast_bytes:
        joined = entries.join(broadcast(details), "friend_id")
    else:
        hot_profile_keys = HotKeys.find(details, ["friend_id"])
        joined = grid_join(
            entries, details.hint("merge"), ["friend_id"], right_hot=hot_profile_keys
        )
    return joined.select(*entries.columns, "line_no", "name", "dob_raw")
