"""Jobs that incrementally update stored tables from the change logs.

The merge jobs perform an initial load on the first run. Later runs must use the same `output`
and accept any batch of changes: old, new or overlapping.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kithgraph.functions.dates import utc_date
from kithgraph.operators import as_of, erasure, oldest, upkeep
from kithgraph.operators.profiles import user_ages
from kithgraph.plans.defaults import HISTORICAL_DATE, TOP_COUNT
from kithgraph.plans.sizing import with_input_sized_session
from kithgraph.sources import changes
from kithgraph.sources.dataset import SCHEMAS, DataLocation, Dataset
from kithgraph.sources.lines import LINES_SCHEMA, is_line_table, read_lines
from kithgraph.storage.outputs import resolve_output_folder, write_report, write_table
from kithgraph.storage.scratch import materialize, save_scratch_table


def merge_friend_changes(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Merge added and removed friendships into the stored friend-list table, `entries`.

    The latest change per pair is applied. Invalid changes are written to `rejected` with a reason.
    Columns: user_id, friend_id, changed_at (null for entries unchanged since the initial load).
    """
    dataset = Dataset(spark, data)
    output_folder = resolve_output_folder(spark, output)
    stored_entries = upkeep.StoredEntries(output_folder / "entries")
    if not stored_entries.table.exists():
        stored_entries.load(dataset.entries())
    changes_df = dataset.table("friend_changes")
    upkeep.get_rejected_changes_table(output_folder / "rejected", changes_df).merge(
        changes.filter_invalid_friend_changes(changes_df)
    )
    stored_entries.apply(changes.filter_valid_friend_changes(changes_df))
    return stored_entries.read()


def merge_profile_changes(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the stored `profiles` table, which has one row per user.

    The latest change per user is applied. Invalid changes are written to `rejected` with a reason.
    Columns: user_id, name, street, city, state, dob_raw, changed_at.
    """
    dataset = Dataset(spark, data)
    output_folder = resolve_output_folder(spark, output)
    stored_profiles = upkeep.StoredProfiles(output_folder / "profiles")
    if not stored_profiles.table.exists():
        stored_profiles.load(dataset.current_profiles())
    changes_df = dataset.table("profile_changes")
    upkeep.get_rejected_changes_table(output_folder / "rejected", changes_df).merge(
        changes.filter_invalid_profile_changes(changes_df)
    )
    stored_profiles.apply(changes.filter_valid_profile_changes(changes_df))
    return stored_profiles.read()


@with_input_sized_session("friend_links", "friend_changes")
def refresh_mutual_counts(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored `mutual_counts` table and return the changed rows.

    This includes pairs that are not in the change log but gained or lost a mutual friend.
    Columns: user_a, user_b, old_count, new_count (null when the two users are not friends).
    """
    dataset = Dataset(spark, data)
    stored_counts = upkeep.StoredMutualCounts(
        resolve_output_folder(spark, output) / "mutual_counts"
    )
    if not stored_counts.table.exists():
        stored_counts.load(dataset.network())
    valid_changes_df = changes.filter_valid_friend_changes(
        dataset.table("friend_changes")
    )
    return stored_counts.apply(upkeep.get_latest_friendship_states(valid_changes_df))


def address_history(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write each user's address history as an SCD Type 2 table, for point-in-time reports.

    Columns: user_id, version_no, street, city, state, valid_from, valid_to.
    """
    dataset = Dataset(spark, data)
    valid_changes_df = changes.filter_valid_profile_changes(
        dataset.table("profile_changes")
    )
    history_df = upkeep.build_address_history(
        dataset.current_profiles(), valid_changes_df
    )
    return write_table(history_df, resolve_output_folder(spark, output).path)


def erase_deleted_users(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write copies of all six inputs without the users whose latest profile change is a delete.

    Rows that reference an erased user are dropped, except in other users' friend lists, where only
    the id is removed. The inputs are not modified, and text inputs are written as text. The
    `erasures` audit table is written only after the copies are checked for remaining references.
    Columns: user_id, source (the input name), rows_affected (its rows that referenced the user).
    """
    dataset = Dataset(spark, data)
    output_folder = resolve_output_folder(spark, output)
    latest_states_df = upkeep.get_latest_profile_states(
        changes.filter_valid_profile_changes(dataset.table("profile_changes"))
    )
    erased_users = save_scratch_table(
        latest_states_df.where("deleted").select("user_id")
    )
    audit_dfs, remaining_dfs = [], []
    for name, schema in SCHEMAS.items():
        if schema == LINES_SCHEMA and not is_line_table(dataset.path(name)):
            source_df = dataset.numbered_lines(name)
            path = (output_folder / name).path
            write_report(
                erasure.erase_users(name, source_df, erased_users), path, ["line_no"]
            )
            cleaned_df = read_lines(spark, path)
        else:
            source_df = spark.read.parquet(dataset.path(name))
            path = (output_folder / f"{name}.parquet").path
            cleaned_df = write_table(
                erasure.erase_users(name, source_df, erased_users), path
            )
        counts_df = erased_users.frame.join(
            erasure.count_affected_rows(name, source_df, erased_users),
            "user_id",
            "left",
        ).fillna(0)
        audit_dfs.append(
            counts_df.select("user_id", lit(name).alias("source"), "rows_affected")
        )
        remaining_dfs.append(
            erasure.count_affected_rows(name, cleaned_df, erased_users)
        )
    if remaining := reduce(DataFrame.union, remaining_dfs).count():
        raise RuntimeError(
            f"the copies in {output_folder.path} still name erased users {remaining} times"
        )
    return write_table(
        reduce(DataFrame.union, audit_dfs), (output_folder / "erasures").path
    )


def top_users_on_day(
    spark: SparkSession,
    data: DataLocation,
    *,
    day: date = HISTORICAL_DATE,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Return the top `count` users by oldest friend's age, with their addresses, as of `day`.

    Both change logs are applied to the friend-list and profile files up to the end of that UTC day.
    Columns: user_id, street, city, state, max_friend_age.
    """
    dataset = Dataset(spark, data)
    cutoff_filter = utc_date(col("changed_at")) <= day
    friend_changes_df = changes.filter_valid_friend_changes(
        dataset.table("friend_changes")
    ).where(cutoff_filter)
    profile_changes_df = changes.filter_valid_profile_changes(
        dataset.table("profile_changes")
    ).where(cutoff_filter)
    entries_df = materialize(
        as_of.apply_friend_changes(dataset.entries(), friend_changes_df)
    )
    profiles_df = materialize(
        as_of.apply_profile_changes(dataset.current_profiles(), profile_changes_df)
    )
    max_ages_df = oldest.oldest_friend_age(entries_df, user_ages(profiles_df, day))
    return oldest.top_users(max_ages_df, profiles_df, count)
