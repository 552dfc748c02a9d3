"""Diff the reports produced by the legacy rules against those produced by the corrected rules."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from kithgraph.functions.dates import AgeRule
from kithgraph.functions.ids import ordered_pair
from kithgraph.operators.audits import compare_legacy_mutual_counts
from kithgraph.operators.oldest import get_top_users_as_of
from kithgraph.operators.pairs import PAIR_KEYS, Pairs


def diff_pair_reports(entries: DataFrame, requested_pairs: Pairs) -> DataFrame:
    """Diff both pair reports, using mutual friend counts as the old and new values.

    Only counts are compared, so a hub's list is never duplicated for each one-sided friendship.
    """

    def is_in_pairs(pair: list[Column | str], pairs: list[list[int]]) -> Column:
        return array_contains(lit(pairs).cast("array<array<bigint>>"), array(pair))

    def build_report_struct(report_name: str, in_old: Column, in_new: Column) -> Column:
        values = when(in_old, old_count).alias("old_value"), when(
            in_new, new_count
        ).alias("new_value")
        return struct(lit(report_name).alias("report"), *values)

    old_count = col("legacy_count")
    new_count = col("mutual_count")
    reports = array(
        build_report_struct("mutual_friends_all", old_count > 0, new_count > 0),
        build_report_struct(
            "mutual_friends_for_pairs",
            is_in_pairs(PAIR_KEYS, list(map(list, requested_pairs))),
            is_in_pairs(ordered_pair(*PAIR_KEYS), list(map(sorted, requested_pairs))),
        ),
    )
    is_swapped = expr("old_value IS NOT NULL AND user_a > user_b AS swapped")
    return (
        compare_legacy_mutual_counts(entries)
        .select(*PAIR_KEYS, inline(reports))
        .select(
            "report", *ordered_pair(*PAIR_KEYS), "old_value", "new_value", is_swapped
        )
        .where("swapped OR old_value IS DISTINCT FROM new_value")
    )


def diff_top_user_reports(
    entries: DataFrame, profiles: DataFrame, as_of: date, k: int
) -> DataFrame:
    """Diff the top users report, using the oldest friend's age as the old and new values."""
    old_df, new_df = (
        get_top_users_as_of(entries, profiles, as_of, k, rule)
        .selectExpr("user_id AS user_a", f"bigint(max_friend_age) AS {alias}")
        .distinct()
        for rule, alias in [
            (AgeRule.ZERO_BASED_MONTH, "old_value"),
            (AgeRule.CALENDAR, "new_value"),
        ]
    )
    return (
        old_df.join(new_df, "user_a", "full")
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "'top_users_by_oldest_friend' AS report",
            "user_a",
            "bigint(NULL) AS user_b",
            "old_value",
            "new_value",
            "false AS swapped",
        )
    )
