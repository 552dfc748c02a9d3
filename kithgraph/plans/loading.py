"""Jobs that convert between the raw text files and typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithgraph.functions.dates import AgeRule, age_on
from kithgraph.functions.lines import FRIEND_LIST_LINE, format_template
from kithgraph.operators import lists, pairs, profiles
from kithgraph.operators.pairs import PairOrder
from kithgraph.plans.defaults import SNAPSHOT_DATE
from kithgraph.sources import friend_lists as friend_list_file
from kithgraph.sources import profiles as profile_file
from kithgraph.sources.dataset import DataLocation, Dataset
from kithgraph.storage.outputs import resolve_output_folder, write_report, write_table
from kithgraph.storage.scratch import materialize


def load_adjacency(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load the friend-list file into the `friend_sets` table, and malformed lines into `rejected`.

    The table stores each user's friends as a sorted array; a hub's is split across multiple rows.
    Columns: user_id, friend_count, friends (comma-separated), one row per user.
    """
    dataset = Dataset(spark, data)
    output_folder = resolve_output_folder(spark, output)
    friend_sets_df = write_table(
        lists.friend_sets(dataset.listings()), (output_folder / "friend_sets").path
    )
    is_malformed = ~friend_list_file.is_well_formed(col("line"))
    malformed_df = dataset.numbered_lines("adjacency_lines", only=is_malformed)
    write_table(
        friend_list_file.get_rejected_lines(malformed_df),
        (output_folder / "rejected").path,
    )
    return lists.format_friend_sets(friend_sets_df)


def load_profiles(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load the profile file into the `profiles` table, and malformed lines into `rejected`.

    Duplicate and conflicting records for a user are kept; the table stores `line_no` to order them.
    Columns: user_id, name, street, city, state, dob_raw, birth_date.
    """
    output_folder = resolve_output_folder(spark, output)
    lines_df = Dataset(spark, data).numbered_lines("profile_lines")
    profiles_df = write_table(
        profile_file.parse_profiles(lines_df), (output_folder / "profiles").path
    )
    write_table(
        profile_file.rejected_lines(lines_df), (output_folder / "rejected").path
    )
    return profiles_df.drop("line_no")


def export_adjacency_file(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    split_hubs: bool = False,
) -> DataFrame:
    """Export the edge table as a symmetric friend-list file that the report jobs can read.

    Writes one line per user. With `split_hubs`, a list too large for one task is split across
    multiple lines, which every job in this package reads as a single list.
    Columns: user_id, friend_count, line.
    """
    friend_sets_df = lists.friend_sets(Dataset(spark, data).linked_listings())
    if split_hubs:
        formatted_df = friend_sets_df.selectExpr(
            "user_id",
            "bigint(size(friends)) AS friend_count",
            "array_join(CAST(friends AS array<string>), ',') AS friends",
        )
    else:
        formatted_df = lists.format_friend_sets(friend_sets_df)
    line = format_template(FRIEND_LIST_LINE, "user_id", "friends")
    lines_df = materialize(
        formatted_df.select("user_id", "friend_count", line.alias("line"))
    )
    write_report(lines_df, resolve_output_folder(spark, output).path)
    return lines_df


def friend_pairs(
    spark: SparkSession,
    data: DataLocation,
    *,
    pair_order: PairOrder = PairOrder.NUMERIC,
) -> DataFrame:
    """Return one row per friendship, indicating whose friend list contains it.

    Columns: user_a, user_b, listed_by (`a`, `b`, `both` or `self`).
    """
    return pairs.build_friend_pairs(Dataset(spark, data).listings(), pair_order)


def friend_profiles(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Write a table of every listed friend's name and birth date.

    The size of the profiles is measured first to choose between a broadcast and a shuffle join.
    Columns: user_id, friend_id, name, dob_raw.
    """
    dataset = Dataset(spark, data)
    friend_profiles_df = profiles.join_friend_profiles(
        dataset.entries(), dataset.profiles(), broadcast_bytes
    )
    return write_table(
        friend_profiles_df.drop("line_no"), resolve_output_folder(spark, output).path
    )


def user_ages(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the calendar age and the legacy age for every profile with a valid birth date.

    Columns: user_id, age, legacy_age (increments one month after the birthday).
    """
    legacy_age = age_on(col("birth_date"), as_of, AgeRule.ZERO_BASED_MONTH)
    ages_df = profiles.user_ages(Dataset(spark, data).profiles(), as_of)
    return ages_df.select("user_id", "age", legacy_age.alias("legacy_age"))
