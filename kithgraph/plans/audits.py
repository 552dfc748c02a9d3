"""Data quality checks to run on the inputs before relying on job results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import audits, migration
from kithgraph.operators.pairs import Pairs
from kithgraph.plans.defaults import SNAPSHOT_DATE, TOP_COUNT, DEFAULT_PAIRS
from kithgraph.sources.dataset import DataLocation, Dataset
from kithgraph.storage.outputs import resolve_output_folder, write_table
from kithgraph.storage.scratch import materialize


def adjacency_quality_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the defects in the friend-list file by type.

    The checks are `lines`, `bad_shape` (field count is not two), `bad_user`, `bad_token`,
    `repeated_entry`, `split_user` (user has multiple lines), `self_listed` and `one_sided`.
    Columns: check_name, found.
    """
    return audits.count_friend_list_defects(
        Dataset(spark, data).lines("adjacency_lines")
    )


def profile_quality_report(
    spark: SparkSession, data: DataLocation, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the defects in the profile file by type.

    The checks are `lines`, `bad_id`, `short`, `long`, `no_birth_date`, `bad_birth_date`,
    `future_birth_date`, `repeated_user` and `conflicting_user`.
    Columns: check_name, found.
    """
    return audits.count_profile_defects(
        Dataset(spark, data).lines("profile_lines"), as_of
    )


def unmatched_users(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find user ids that reports would drop or duplicate.

    These users have no friend list, appear in no friend list, or have zero or multiple profiles.
    Columns: user_id, list_size, listed_by, profile_count.
    """
    dataset = Dataset(spark, data)
    return audits.find_unmatched_users(dataset.entries(), dataset.profiles())


def reconcile_lists_with_links(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find friendships that are in either the friend-list file or the edge table, but not both.

    Columns: user_a, user_b, found_in (`lists` or `links`).
    """
    dataset = Dataset(spark, data)
    return audits.find_friendship_mismatches(
        dataset.listings(), dataset.table("friend_links")
    )


def legacy_mutual_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the legacy mutual friend counts with the correct counts, to audit a migration.

    The legacy rules order a pair's ids lexicographically and, for a one-sided pair, count the
    listing user's entire friend list as mutual friends.
    Columns: user_a, user_b, one_sided, mutual_count, legacy_count.
    """
    return audits.compare_legacy_mutual_counts(Dataset(spark, data).listings())


def legacy_report_differences(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pairs: Pairs = DEFAULT_PAIRS,
    as_of: date = SNAPSHOT_DATE,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Write a table of the report rows added, dropped or changed by migrating off the legacy rules.

    A report row is a pair with its mutual friend count, or a user with their oldest friend's age.
    To generate the full reports under any rule, pass the matching options to `run_all_reports`.
    Columns: report, user_a, user_b, old_value, new_value (null where the row is absent),
    swapped (the old report has the higher id first).
    """
    dataset = Dataset(spark, data)
    entries_df = materialize(dataset.entries())
    profiles_df = materialize(dataset.profiles())
    diff_df = migration.diff_pair_reports(entries_df, pairs).union(
        migration.diff_top_user_reports(entries_df, profiles_df, as_of, count)
    )
    return write_table(diff_df, resolve_output_folder(spark, output).path)


def duplicate_accounts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find accounts with the same name, city and birth date, and score their friend overlap.

    Matching ignores leading and trailing spaces and ASCII case. `similarity` is the Jaccard
    similarity of the two friend lists.
    Columns: user_a, user_b, mutual_count, similarity.
    """
    dataset = Dataset(spark, data)
    return audits.find_duplicate_accounts(
        dataset.friend_lists(), dataset.current_profiles()
    )
