"""Streaming jobs that incrementally maintain the friendship graph and its derived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithgraph.operators import upkeep
from kithgraph.operators.network import Network
from kithgraph.operators.pairs import (
    ENTRY_KEYS,
    PAIR_KEYS,
    symmetrize_pairs,
    get_distinct_pairs,
)
from kithgraph.operators.profiles import join_friend_ages, get_max_age_per_user
from kithgraph.plans.defaults import SNAPSHOT_DATE
from kithgraph.sources.changes import filter_valid_friend_changes
from kithgraph.sources.dataset import DataLocation
from kithgraph.sources.friend_lists import parse_adjacency_entries
from kithgraph.storage.keyed import REVISION_COLUMN, KeyedTable
from kithgraph.storage.scratch import materialize
from kithgraph.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner


def stream_adjacency_ingest(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest adjacency list files as they arrive and upsert their entries into `entries`.

    Malformed lines and tokens are dropped. Later lines for a user extend their existing list.
    Columns: user_id, friend_id.
    """
    runner = StreamRunner(spark, data, output, pace)
    schema = "user_id bigint, friend_id bigint"
    entries_table = KeyedTable(
        runner.folder / "entries", schema, ENTRY_KEYS, precedence=f"-{REVISION_COLUMN}"
    )

    def upsert_entries(batch_df: DataFrame, batch_id: int) -> None:
        entries_table.merge(batch_df.distinct(), batch_id)

    runner.for_each_batch(
        parse_adjacency_entries(runner.read("adjacency_lines")), upsert_entries
    )
    return entries_table.read().select(ENTRY_KEYS)


def stream_friendship_state(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the current state of every changed friendship in `states`, including removed ones.

    Each pair keeps its latest change by event time, so a late, older change never overwrites it.
    Columns: user_a, user_b, are_friends, change_id, changed_at.
    """
    runner = StreamRunner(spark, data, output, pace)
    schema = f"user_a bigint, user_b bigint, are_friends boolean, {upkeep.CHANGE_COLUMNS_SCHEMA}"
    states_table = KeyedTable(
        runner.folder / "states", schema, PAIR_KEYS, upkeep.CHANGE_ORDER_KEY
    )

    def upsert_states(batch_df: DataFrame, batch_id: int) -> None:
        states_table.merge(upkeep.get_latest_friendship_states(batch_df), batch_id)

    runner.for_each_batch(
        filter_valid_friend_changes(runner.read("friend_changes")), upsert_states
    )
    return states_table.read().select(
        *PAIR_KEYS, "are_friends", "change_id", "changed_at"
    )


def stream_mutual_counts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain every friendship and its mutual friend count in `mutual_counts`.

    After the first batch, the cost of a new friendship scales with the shorter of its two users'
    friend lists.
    Columns: user_a, user_b, mutual_count (at least 1).
    """
    runner = StreamRunner(spark, data, output, pace)
    mutual_counts = upkeep.StoredMutualCounts(runner.folder / "mutual_counts")

    def update_mutual_counts(batch_df: DataFrame, batch_id: int) -> None:
        pairs = get_distinct_pairs(batch_df, *ENTRY_KEYS)
        if batch_id == 0:
            mutual_counts.load(Network.store(pairs))
        else:
            null_change_columns = [
                "timestamp(NULL) AS changed_at",
                "bigint(NULL) AS change_id",
            ]
            mutual_counts.apply(
                pairs.selectExpr(
                    *PAIR_KEYS, "true AS are_friends", *null_change_columns
                ),
                batch_id,
            )

    runner.for_each_batch(
        runner.read("friend_links").select(ENTRY_KEYS), update_mutual_counts
    )
    return mutual_counts.read().where("mutual_count > 0")


def stream_oldest_friend(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    as_of: date = SNAPSHOT_DATE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's oldest friend in `oldest_friends` as new friendships arrive.

    Columns: user_id, max_friend_age, friend_id (ties are broken by lowest ID).
    """
    runner = StreamRunner(spark, data, output, pace)
    ages = materialize(get_max_age_per_user(runner.inputs.profiles(), as_of))
    ordering_expr = "struct(max_friend_age, ~friend_id)"
    schema = "user_id bigint, max_friend_age int, friend_id bigint"
    oldest_friends_table = KeyedTable(
        runner.folder / "oldest_friends", schema, ["user_id"], ordering_expr
    )

    def upsert_oldest_friends(batch_df: DataFrame, batch_id: int) -> None:
        entries = symmetrize_pairs(get_distinct_pairs(batch_df, *ENTRY_KEYS))
        friend_ages = join_friend_ages(entries, ages).toDF(
            *ENTRY_KEYS, "max_friend_age"
        )
        oldest_in_batch = friend_ages.groupBy("user_id").agg(
            expr("max(max_friend_age) AS max_friend_age"),
            expr(f"max_by(friend_id, {ordering_expr}) AS friend_id"),
        )
        oldest_friends_table.merge(oldest_in_batch, batch_id)

    runner.for_each_batch(
        runner.read("friend_links").select(ENTRY_KEYS), upsert_oldest_friends
    )
    return oldest_friends_table.read().select("user_id", "max_friend_age", "friend_id")
