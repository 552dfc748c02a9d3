"""Streaming jobs that answer pair requests and track user activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from kithgraph.functions.dates import DAY, HOUR, period_start, add_duration
from kithgraph.functions.ids import ordered_pair
from kithgraph.operators import activity
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS
from kithgraph.operators.requests import enrich_requests
from kithgraph.operators.skew import lookup_join_ids
from kithgraph.operators.stored_lists import StoredFriendLists
from kithgraph.sources.changes import filter_valid_friend_changes
from kithgraph.sources.dataset import DataLocation
from kithgraph.storage.keyed import REVISION_COLUMN, KeyedTable
from kithgraph.storage.scratch import materialize, new_scratch_folder
from kithgraph.streaming.journal import EventLog
from kithgraph.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner
from kithgraph.streaming.sessions import SessionStore

# Event types that make up a conversion.
_REQUEST, _ADD = 0, 1


def stream_answer_requests(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Answer each request about two distinct users exactly once, appending to `answers`.

    Columns: request_id, user_a, user_b (in request order), are_friends, mutual_count.
    """
    runner = StreamRunner(spark, data, output, pace)
    friend_lists = StoredFriendLists(new_scratch_folder(spark, "lists"))
    friend_lists.add(materialize(runner.inputs.friendships()))
    request_schema = "request_id bigint, user_a bigint, user_b bigint"
    event_log = EventLog(runner.folder / "journal", request_schema, ["request_id"])
    answer_schema = f"{request_schema}, are_friends boolean, mutual_count bigint"
    answers_table = KeyedTable(runner.folder / "answers", answer_schema, ["request_id"])

    def answer_new_requests(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = event_log.record(batch_df, batch_id).select(
            "request_id", *PAIR_KEYS
        )
        answers_table.merge(enrich_requests(friend_lists, new_requests), batch_id)

    requests = runner.read("pair_requests").where("user_a != user_b")
    runner.for_each_batch(
        requests.selectExpr("request_id", *PAIR_KEYS, "received_at AS at"),
        answer_new_requests,
    )
    return answers_table.history().drop(REVISION_COLUMN)


def stream_hourly_changes(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count friendship adds and removes per UTC hour in `hours`, including late-arriving changes.

    Columns: hour_start, adds, removes, late_changes (received over an hour after their event time).
    """
    runner = StreamRunner(spark, data, output, pace)
    change_schema = "change_id bigint, change_type string, received_at timestamp"
    event_log = EventLog(runner.folder / "journal", change_schema, ["change_id"])
    counts_schema = (
        "hour_start timestamp, adds bigint, removes bigint, late_changes bigint"
    )
    hourly_table = KeyedTable(runner.folder / "hours", counts_schema, ["hour_start"])

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        deltas = materialize(
            activity.count_hourly_changes(event_log.record(batch_df, batch_id), HOUR)
        )
        affected_hours = deltas.select("hour_start")
        existing_counts = hourly_table.read(
            lambda df: lookup_join_ids(df, affected_hours, ["hour_start"], "left_semi")
        )
        sum_exprs = [F.sum(name).alias(name) for name in deltas.columns[1:]]
        hourly_table.merge(
            deltas.union(existing_counts.drop(REVISION_COLUMN))
            .groupBy("hour_start")
            .agg(*sum_exprs),
            batch_id,
        )

    changes = filter_valid_friend_changes(runner.read("friend_changes"))
    columns = ["change_id", "change_type", "received_at", "changed_at AS at"]
    runner.for_each_batch(changes.selectExpr(*columns), update_hourly_counts)
    return hourly_table.read().drop(REVISION_COLUMN)


def stream_friending_bursts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    min_added: int = 20,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag users who add many friends within an hour (a spam signal) in `bursts`.

    The one-hour windows slide every 15 minutes, so a burst may appear in several of them.
    Columns: user_id, window_start, added.
    """
    runner = StreamRunner(spark, data, output, pace)
    add_schema = "change_id bigint, user_id bigint, friend_id bigint, hour timestamp"
    event_log = EventLog(runner.folder / "journal", add_schema, ["change_id"])
    # Counts only increase, so keeping the highest stops a partially recomputed window from
    # overwriting a complete count.
    burst_schema = "user_id bigint, window_start timestamp, added bigint"
    bursts_table = KeyedTable(
        runner.folder / "bursts", burst_schema, ["window_start", "user_id"], "added"
    )

    def update_bursts(batch_df: DataFrame, batch_id: int) -> None:
        nearby_hours = array(
            *[add_duration(col("hour"), offset * HOUR) for offset in (-1, 0, 1)]
        )
        affected_hours = event_log.record(batch_df, batch_id).withColumn(
            "hour", explode(nearby_hours)
        )
        related_adds = event_log.related(affected_hours, ["user_id", "hour"])
        bursts_table.merge(
            activity.detect_friending_bursts(related_adds, min_added), batch_id
        )

    adds = (
        filter_valid_friend_changes(runner.read("friend_changes"))
        .where("change_type = 'add'")
        .selectExpr("change_id", *ENTRY_KEYS, "changed_at AS at")
        .withColumn("hour", period_start(col("at"), HOUR))
    )
    runner.for_each_batch(adds, update_bursts)
    return bursts_table.read().drop(REVISION_COLUMN)


def stream_request_sessions(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    gap_minutes: int = 30,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's requests into `sessions`, splitting on gaps over `gap_minutes`.

    Columns: user_a, first_at, last_at, requests, users_viewed.
    """
    runner = StreamRunner(spark, data, output, pace)
    session_store = SessionStore(runner.folder, timedelta(minutes=gap_minutes))
    requests = runner.read("pair_requests").dropna(subset=["user_a", "asked_at"])
    runner.for_each_batch(
        requests.selectExpr("request_id", *PAIR_KEYS, "asked_at AS at"),
        session_store.add,
    )
    return session_store.read()


def stream_request_conversions(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append to `conversions` each request whose two users became friends within a day of it.

    The request and the add may arrive in either order; the batch with the later one emits the match.
    Columns: request_id, change_id, delay_seconds.
    """
    runner = StreamRunner(spark, data, output, pace)
    key_columns = ["request_id", "change_id"]
    event_schema = "kind int, event_id bigint, user_a bigint, user_b bigint"
    event_log = EventLog(runner.folder / "journal", event_schema, ["kind", "event_id"])
    conversion_schema = "request_id bigint, change_id bigint, delay_seconds bigint"
    conversions_table = KeyedTable(
        runner.folder / "conversions", conversion_schema, key_columns
    )

    def match_new_events(batch_df: DataFrame, batch_id: int) -> None:
        related_events = materialize(
            event_log.related(event_log.record(batch_df, batch_id), PAIR_KEYS)
        )
        request_events = related_events.where(
            col("kind") == _REQUEST
        ).withColumnRenamed("event_id", "request_id")
        add_events = related_events.where(col("kind") == _ADD).withColumnRenamed(
            "event_id", "change_id"
        )
        is_new = col(REVISION_COLUMN) == batch_id
        new_request_matches = activity.find_request_conversions(
            request_events.where(is_new), add_events, DAY
        )
        new_add_matches = activity.find_request_conversions(
            request_events.where(~is_new), add_events.where(is_new), DAY
        )
        conversions_table.merge(new_request_matches.union(new_add_matches), batch_id)

    requests = (
        runner.read("pair_requests")
        .where("user_a != user_b AND asked_at IS NOT NULL")
        .select(lit(_REQUEST), "request_id", *ordered_pair(*PAIR_KEYS), "asked_at")
    )
    adds = (
        filter_valid_friend_changes(runner.read("friend_changes"))
        .where("change_type = 'add'")
        .select(lit(_ADD), "change_id", *ordered_pair(*ENTRY_KEYS), "changed_at")
    )
    runner.for_each_batch(
        requests.union(adds).toDF("kind", "event_id", *PAIR_KEYS, "at"),
        match_new_events,
    )
    return conversions_table.history().drop(REVISION_COLUMN)
