"""A table of browsing sessions that late-arriving requests can extend or merge."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_seconds

from kithgraph.functions.dates import add_duration, utc_day
from kithgraph.operators.activity import sessionize_requests
from kithgraph.operators.skew import lookup_join_ids, lookup_join_saved
from kithgraph.storage.folders import Folder
from kithgraph.storage.keyed import REVISION_COLUMN, KeyedTable
from kithgraph.storage.scratch import materialize, save_scratch_table
from kithgraph.streaming.journal import EventLog, collect_distinct_days

_SESSION_KEY = ["last_at", "user_a", "first_at"]
_USER_DAY_KEY = ["user_a", "day"]


class SessionStore:
    """Incrementally maintained sessions for all requests so far.

    A session that was extended or merged leaves a tombstone row with null counts.
    """

    def __init__(self, folder: Folder, gap: timedelta):
        self._gap = gap
        self._journal = EventLog(
            folder / "journal",
            "request_id bigint, user_a bigint, user_b bigint",
            ["request_id"],
        )
        schema = (
            "user_a bigint, first_at timestamp, last_at timestamp, "
            "requests bigint, users_viewed bigint"
        )
        self._sessions = KeyedTable(folder / "sessions", schema, _SESSION_KEY)

    def add(self, requests: DataFrame, batch_id: int) -> None:
        """Log the new requests and recompute only the affected sessions from the event log."""
        new_requests = self._journal.record(requests, batch_id)
        new_intervals = new_requests.selectExpr(
            "user_a", "at AS first_at", "at AS last_at"
        )
        affected_sessions = materialize(
            self._near(
                _get_daily_time_ranges(new_intervals),
                min(collect_distinct_days(new_requests), default=0),
            )
        )
        time_ranges = save_scratch_table(
            _get_daily_time_ranges(new_intervals.union(affected_sessions))
        )
        candidate_requests = lookup_join_saved(
            self._journal.around(time_ranges.frame), time_ranges, _USER_DAY_KEY, "inner"
        )
        rebuilt_sessions = sessionize_requests(
            candidate_requests.where("at BETWEEN since AND until"), self._gap
        )
        self._sessions.merge(
            rebuilt_sessions.join(affected_sessions, _SESSION_KEY, "full"), batch_id
        )

    def read(self) -> DataFrame:
        return self._sessions.read().where("requests IS NOT NULL").drop(REVISION_COLUMN)

    def _near(self, time_ranges: DataFrame, first_day: int) -> DataFrame:
        """Return the stored sessions that are within the session gap of any of `time_ranges`."""
        padded_start = add_duration(col("first_at"), -self._gap)
        padded_end = add_duration(col("last_at"), self._gap)
        min_last_at = timestamp_seconds(
            lit((timedelta(first_day) - self._gap).total_seconds())
        )

        def filter_candidate_sessions(df: DataFrame) -> DataFrame:
            recent_sessions = df.where(col("last_at") >= min_last_at)
            users = time_ranges.select("user_a")
            return lookup_join_ids(
                recent_sessions, users.distinct(), ["user_a"], "left_semi"
            )

        return (
            self._sessions.read(filter_candidate_sessions)
            .where("requests IS NOT NULL")
            .withColumn(
                "day", explode(sequence(utc_day(padded_start), utc_day(padded_end)))
            )
            .join(time_ranges, _USER_DAY_KEY)
            .where((padded_start <= col("until")) & (padded_end >= col("since")))
            .select("user_a", "first_at", "last_at")
            .distinct()
        )


def _get_daily_time_ranges(intervals: DataFrame) -> DataFrame:
    """Return, per user and day, the `since`/`until` range covering all intervals on that day."""
    days = sequence(utc_day(col("first_at")), utc_day(col("last_at")))
    return (
        intervals.withColumn("day", explode(days))
        .groupBy(_USER_DAY_KEY)
        .agg(F.min("first_at").alias("since"), F.max("last_at").alias("until"))
    )
