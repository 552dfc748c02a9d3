"""Change log validation: split changes into valid rows and rejected rows with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from kithgraph.sources.profiles import DETAIL_FIELD_INDEXES


def _rejection_reason(id_checks: Column, *allowed_types: str) -> Column:
    """Extend the `id_checks` chain with timestamp and type checks; return the first failure."""
    change_type = col("change_type")
    return id_checks.when(col("changed_at").isNull(), "missing_time").when(
        change_type.isNull() | ~change_type.isin(*allowed_types), "unknown_type"
    )


def _friend_change_rejection_reason() -> Column:
    user_id = col("user_id")
    friend_id = col("friend_id")
    id_checks = when(user_id.isNull() | friend_id.isNull(), "missing_user").when(
        user_id == friend_id, "self_link"
    )
    return _rejection_reason(id_checks, "add", "remove")


def _profile_change_rejection_reason() -> Column:
    return _rejection_reason(
        when(col("user_id").isNull(), "missing_user"), "upsert", "delete"
    )


def _filter_invalid(changes_df: DataFrame, reason: Column) -> DataFrame:
    return (
        changes_df.withColumn("reason", reason).where("reason IS NOT NULL").distinct()
    )


def filter_valid_friend_changes(changes_df: DataFrame) -> DataFrame:
    """Return timestamped adds and removes between two different users. Duplicates are kept."""
    return changes_df.where(_friend_change_rejection_reason().isNull())


def filter_invalid_friend_changes(changes_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid friendship changes, each with a rejection `reason`."""
    return _filter_invalid(changes_df, _friend_change_rejection_reason())


def filter_valid_profile_changes(changes_df: DataFrame) -> DataFrame:
    """Return timestamped upserts and deletes that have a user id.

    Empty strings are converted to null, as they are when parsing the profile file.
    """
    normalized_cols = {
        name: nullif(col(name), lit("")) for name in DETAIL_FIELD_INDEXES
    }
    return changes_df.where(_profile_change_rejection_reason().isNull()).withColumns(
        normalized_cols
    )


def filter_invalid_profile_changes(changes_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid profile changes, each with a rejection `reason`."""
    return _filter_invalid(changes_df, _profile_change_rejection_reason())
