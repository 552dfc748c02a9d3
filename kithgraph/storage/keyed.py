"""A Parquet table that supports upserts, used by the merge jobs and the streaming jobs.

Each merge appends a folder containing only its own rows, so its cost scales with the batch size
rather than the table size. Reads deduplicate by key (merge-on-read). Published folders are
immutable, so an interruption at any point leaves the last committed revision readable.
"""

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.types import StructType

from kithgraph import settings
from kithgraph.storage.folders import Folder, OwnedFolder
from kithgraph.storage.outputs import is_finished, publish_atomically

REVISION_COLUMN = "revision"
_DEFINITION_FILE = "_definition.json"

# Compact this many folders covering equally long revision ranges into one, which keeps the
# folder count logarithmic.
COMPACTION_INTERVAL = 8


class _RevisionRange(NamedTuple):
    """The inclusive range of revisions stored in one folder."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"revisions-{self.first:08d}-{self.last:08d}"


class KeyedTable:
    """A table with one row per key. Supports concurrent readers, but only one writer at a time.

    Each row records the `revision` that wrote it. For each key, reads return the row with the
    highest value of the SQL expression `precedence`, which by default is the latest revision.
    Files are sorted by key, so a filter on the first key column skips most Parquet pages.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        precedence: str = REVISION_COLUMN,
    ):
        self.folder = folder
        self.keys = list(keys)
        self._schema = StructType.fromDDL(f"{schema}, {REVISION_COLUMN} bigint")
        self._precedence = precedence
        self._definition = {
            "schema": schema,
            "keys": self.keys,
            "precedence": precedence,
        }
        self._written: dict[_RevisionRange, OwnedFolder] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at `path`, so that other programs can read or compact it."""
        folder = Folder(spark, path)
        if not (definition := folder.read_note(_DEFINITION_FILE)):
            raise FileNotFoundError(f"{folder.path} holds no table")
        return cls(folder, **json.loads(definition))

    def exists(self) -> bool:
        return bool(self._live_spans())

    def last_revision(self) -> int:
        """Return the last committed revision (zero-based), or -1 before the first merge."""
        ranges = self._live_spans()
        return ranges[-1].last if ranges else -1

    def merge(self, df: DataFrame, revision: int | None = None) -> None:
        """Upsert `df`, which must have unique keys. Missing columns are filled with null.

        Streaming jobs pass their batch ID as `revision`, so a batch that is replayed after a
        restart is detected and skipped.
        """
        last_revision = self.last_revision()
        if revision == last_revision:
            return
        if revision not in (None, last_revision + 1):
            raise ValueError(
                f"{self.folder.path} expects revision {last_revision + 1}, not {revision}"
            )
        if last_revision < 0:
            self.folder.write_note(_DEFINITION_FILE, json.dumps(self._definition))
        self._fold_due(last_revision)
        new_range = _RevisionRange(last_revision + 1, last_revision + 1)
        self._publish(new_range, df.withColumn(REVISION_COLUMN, lit(new_range.last)))
        if settings.should_remove_superseded(self.folder.spark):
            for superseded_range in self._written.keys() - self._live_spans():
                self._written.pop(superseded_range).remove()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. `key_filter` selects keys before the deduplication shuffle."""
        return self._winners(self._live_spans(), key_filter)

    def history(self) -> DataFrame:
        """Return all stored rows without a shuffle. Equals `read` if no key was written twice."""
        return self._rows(self._live_spans())

    def compact(self) -> str:
        """Compact all revisions into one plain Parquet folder and return its path."""
        ranges = self._live_spans()
        if not ranges:
            raise FileNotFoundError(f"{self.folder.path} holds no table")
        return (self.folder / self._fold(ranges).name).path

    def superseded(self) -> list[str]:
        """List the folders that new reads no longer use, for a retention policy to delete."""
        live_ranges = self._live_spans()
        return [
            (self.folder / rev_range.name).path
            for rev_range in self._spans()
            if rev_range not in live_ranges
        ]

    def _spans(self) -> list[_RevisionRange]:
        matches = (
            re.fullmatch(r"revisions-(\d+)-(\d+)", name) for name in self.folder.names()
        )
        ranges = [
            _RevisionRange(int(match[1]), int(match[2])) for match in matches if match
        ]
        return sorted(ranges, key=lambda rev_range: (rev_range.first, -rev_range.last))

    def _live_spans(self) -> list[_RevisionRange]:
        live_ranges: list[_RevisionRange] = []
        for rev_range in self._spans():
            if (
                not live_ranges or rev_range.first > live_ranges[-1].last
            ) and is_finished(self.folder / rev_range.name):
                live_ranges.append(rev_range)
        return live_ranges

    def _fold_due(self, last_revision: int) -> None:
        """Compact the last 8 revisions after every 8th, the last 64 after every 64th, and so on."""
        num_revisions = 1
        while (
            last_revision >= 0
            and (last_revision + 1) % (num_revisions * COMPACTION_INTERVAL) == 0
        ):
            num_revisions *= COMPACTION_INTERVAL
        if to_compact := [
            rev_range
            for rev_range in self._live_spans()
            if rev_range.first > last_revision - num_revisions
        ]:
            self._fold(to_compact)

    def _fold(self, ranges: list[_RevisionRange]) -> _RevisionRange:
        compacted_range = _RevisionRange(ranges[0].first, ranges[-1].last)
        if len(ranges) > 1:
            self._publish(compacted_range, self._winners(ranges))
        return compacted_range

    def _publish(self, rev_range: _RevisionRange, df: DataFrame) -> None:
        sorted_df = df.to(self._schema).sortWithinPartitions(*self.keys)
        self._written[rev_range] = publish_atomically(
            self.folder, rev_range.name, sorted_df.write.parquet
        )

    def _rows(self, ranges: list[_RevisionRange]) -> DataFrame:
        spark = self.folder.spark
        if not ranges:
            return spark.createDataFrame([], self._schema).limit(0)
        paths = [(self.folder / rev_range.name).path for rev_range in ranges]
        return spark.read.schema(self._schema).parquet(*paths)

    def _winners(
        self,
        ranges: list[_RevisionRange],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = key_filter(self._rows(ranges)) if key_filter else self._rows(ranges)
        if len(ranges) > 1:
            value_columns = [
                name for name in self._schema.names if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(
                *[
                    max_by(name, expr(self._precedence)).alias(name)
                    for name in value_columns
                ]
            )
        return df.select(*self._schema.names)
