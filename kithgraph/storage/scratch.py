"""Intermediate results, written as Parquet under the cluster's `spark.checkpoint.dir`.

A written table cuts the lineage, outlives any executor, and gives the optimizer a true size.
Each application works in a folder of its own, which is removed when the application ends.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kithgraph import settings
from kithgraph.session import get_parent_session
from kithgraph.storage.folders import Folder, TemporaryFolder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A table's upstream shuffle files are never read again once it is written, so Spark can delete
# them immediately instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Required except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def get_application_folder(spark: SparkSession) -> Folder:
    """Return this application's scratch folder, which is deleted when the application ends."""
    root = get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        app_folder = TemporaryFolder(spark, root, "kithgraph")
        app_folder.remove_at_exit()
        _application_folders[cache_key] = app_folder.path
    return Folder(spark, _application_folders[cache_key])


def new_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Allocate a unique folder that lasts until the application or `temporary_tables` block ends."""
    folder = TemporaryFolder(spark, get_application_folder(spark).path, label)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so streams do not leak them."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@dataclass(frozen=True)
class ScratchTable:
    """A scratch table and the metrics observed while writing it."""

    frame: DataFrame
    figures: dict[str, Any]
    _folder: TemporaryFolder

    @property
    def rows(self) -> int:
        return self.figures["rows"]

    def discard(self) -> None:
        """Delete the table's files. `frame` must not be read afterwards."""
        self._folder.remove()


def save_scratch_table(df: DataFrame, **aggregates: Column) -> ScratchTable:
    """Write `df`, counting its rows and computing `aggregates` in the same pass."""
    return _save_to_folder(new_scratch_folder(df.sparkSession, "table"), df, aggregates)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` once for reuse and read it back, using `spark` if given."""
    spark = spark or df.sparkSession
    return _write_and_reload(new_scratch_folder(spark, "table"), df, spark)


def compute_and_save(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> ScratchTable:
    """Save the result of `compute_fn` and delete the intermediate scratch tables it created."""
    folder = new_scratch_folder(spark, "table")
    with temporary_tables():
        return _save_to_folder(folder, compute_fn(), {})


class AppendableTable:
    """A scratch table that each pass of a job appends to, so it can be read in a single scan."""

    def __init__(self, spark: SparkSession, schema: str):
        self._folder = new_scratch_folder(spark, "table")
        self._reader = spark.read.schema(schema).option("recursiveFileLookup", True)

    def add(self, df: DataFrame, **aggregates: Column) -> ScratchTable:
        """Append `df` as a new part, collecting metrics as `save_scratch_table` does."""
        part_folder = TemporaryFolder(self._folder.spark, self._folder.path, "rows")
        return _save_to_folder(part_folder, df, aggregates)

    def read(self) -> DataFrame:
        """Return the rows appended so far. Requires at least one prior call to `add`."""
        return self._reader.parquet(self._folder.path)

    def finish(self, metrics: dict[str, Any]) -> ScratchTable:
        """Return all parts as one `ScratchTable`, with the metrics aggregated by the caller."""
        return ScratchTable(self.read(), metrics, self._folder)


def _save_to_folder(
    folder: TemporaryFolder, df: DataFrame, aggregates: dict[str, Column]
) -> ScratchTable:
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in aggregates.items()]
    observed_df = df.observe(observation, count("*").alias("rows"), *metric_columns)
    saved_df = _write_and_reload(folder, observed_df, df.sparkSession)
    metrics = observation.get
    log.info("saved %s: %s", df.columns, metrics)
    return ScratchTable(saved_df, metrics, folder)


def _write_and_reload(folder: Folder, df: DataFrame, spark: SparkSession) -> DataFrame:
    with settings.overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder.path)
    return get_parent_session(spark).read.schema(df.schema).parquet(folder.path)
