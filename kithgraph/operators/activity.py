"""Time-based activity analysis. Each operator takes deduplicated events with a timestamp `at`."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    unix_micros,
    when,
    window,
)

from kithgraph.functions.dates import HOUR, to_microseconds, period_start, add_duration
from kithgraph.operators.pairs import PAIR_KEYS
from kithgraph.operators.skew import (
    SELF_JOIN_BUCKET_ROWS,
    HotKeys,
    grid_join,
    lookup_join,
)
from kithgraph.storage.scratch import materialize


def count_hourly_changes(changes: DataFrame, late_after: timedelta) -> DataFrame:
    """Count `adds`, `removes` and late-arriving changes per UTC hour."""
    event_time = col("at")
    return changes.groupBy(period_start(event_time, HOUR).alias("hour_start")).agg(
        expr("count_if(change_type = 'add') AS adds"),
        expr("count_if(change_type = 'remove') AS removes"),
        count_if(col("received_at") > add_duration(event_time, late_after)).alias(
            "late_changes"
        ),
    )


def detect_friending_bursts(adds: DataFrame, min_added: int) -> DataFrame:
    """Find the windows in which a user added at least `min_added` distinct friends.

    Windows are one hour long and slide every 15 minutes.
    """
    window_counts = adds.groupBy("user_id", window("at", "1 hour", "15 minutes")).agg(
        count_distinct("friend_id").alias("added")
    )
    bursts = window_counts.where(col("added") >= min_added)
    return bursts.selectExpr("user_id", "window.start AS window_start", "added")


def sessionize_requests(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Group each `user_a`'s requests into sessions, with consecutive requests at most `gap` apart.

    Requests are pre-aggregated into time slots of length `gap`, which cannot contain a session
    boundary. The window then processes at most one row per slot, however active the user is.
    """
    slot_keys = ["user_a", "slot"]
    views = materialize(
        requests.groupBy(
            "user_a", period_start(col("at"), gap).alias("slot"), "user_b"
        ).agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count("*").alias("count"),
        )
    )
    user_window = Window.partitionBy("user_a").orderBy("slot")
    continues_session = col("first_at") <= add_duration(
        lag("last_at").over(user_window), gap
    )
    sessions = (
        views.groupBy(slot_keys)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("starts", when(continues_session, 0).otherwise(1))
        .select(*slot_keys, F.sum("starts").over(user_window).alias("session"))
    )
    return (
        lookup_join(views, sessions, slot_keys)
        .groupBy("user_a", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("count").alias("requests"),
            count_distinct("user_b").alias("users_viewed"),
        )
        .drop("session")
    )


def find_request_conversions(
    requests: DataFrame, adds: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each request to every add of the same pair that follows it within `max_delay`.

    Time is bucketed into periods of that length, so a request only joins the adds of two periods.
    """
    period = period_start(col("at"), max_delay)
    join_keys = [*PAIR_KEYS, "period"]
    bucketed_requests = requests.select(
        *PAIR_KEYS,
        explode(array(period, add_duration(period, max_delay))).alias("period"),
        "request_id",
        unix_micros("at").alias("asked"),
    )
    bucketed_adds = adds.select(
        *PAIR_KEYS,
        period.alias("period"),
        "change_id",
        unix_micros("at").alias("added"),
    )
    hot_keys = [
        HotKeys.find(side, join_keys, SELF_JOIN_BUCKET_ROWS)
        for side in (bucketed_requests, bucketed_adds)
    ]
    return (
        grid_join(bucketed_requests, bucketed_adds, join_keys, *hot_keys)
        .where(f"added - asked BETWEEN 0 AND {to_microseconds(max_delay)}")
        .selectExpr(
            "request_id", "change_id", "(added - asked) div 1000000 AS delay_seconds"
        )
    )
