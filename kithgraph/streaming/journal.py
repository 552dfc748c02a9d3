"""A deduplicated event log, keyed by day, used to correct earlier results when late data arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from kithgraph.functions.dates import utc_day
from kithgraph.operators.skew import HotKeys, lookup_join_ids
from kithgraph.storage.folders import Folder
from kithgraph.storage.keyed import REVISION_COLUMN, KeyedTable


class EventLog:
    """An append-only log of events with a timestamp `at` and non-null `ids` columns.

    Events are deduplicated on write, so reads need no shuffle.
    """

    def __init__(self, folder: Folder, schema: str, ids: Sequence[str]):
        self._ids = list(ids)
        self._table = KeyedTable(
            folder, f"day int, at timestamp, {schema}", ["day", *ids]
        )

    def record(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the events not seen in earlier batches. A replay returns them again."""
        dated_events = events.withColumn("day", utc_day(col("at")))
        stored_ids = self.around(dated_events).select(self._ids)
        incoming_ids = dated_events.select(self._ids).distinct()
        duplicate_ids = lookup_join_ids(
            stored_ids, incoming_ids, self._ids, "left_semi", HotKeys()
        )
        self._table.merge(
            dated_events.distinct().join(duplicate_ids, self._ids, "left_anti"),
            batch_id,
        )
        return self._table.history().where(col(REVISION_COLUMN) == batch_id)

    def around(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Return events within `margin` days of any `day` in `df`, skipping other Parquet pages."""
        days = {
            day + offset
            for day in collect_distinct_days(df)
            for offset in range(-margin, margin + 1)
        }
        return self._table.history().where(col("day").isin(sorted(days)))

    def related(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return events within one day of any `day` in `df` that match it on `join_keys`."""
        return lookup_join_ids(
            self.around(df, margin=1),
            df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect the distinct `day` values. Their number is bounded by the date range, not row count."""
    return df.agg(collect_set("day")).first()[0]
