"""Writers for job outputs: tables, sorted text reports and resumable runs.

This module never overwrites or deletes data. Each result is written to a new or empty folder.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kithgraph.storage import scratch
from kithgraph.storage.folders import Folder, OwnedFolder

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
_PARAMETERS_FILE = "_parameters.json"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at `path`, or a scratch folder if no path is given."""
    return Folder(spark, path) if path else scratch.new_scratch_folder(spark, "output")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads the written files."""
    _create_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, sort_columns: Sequence[str] = ()) -> None:
    """Write the `line` column as text, sorted by `sort_columns` across the numbered part files."""
    sorted_df = df.orderBy(*sort_columns) if sort_columns else df
    _create_writer(sorted_df.select("line"), path).text(path)


def _create_writer(df: DataFrame, path: str) -> DataFrameWriter:
    if Folder(df.sparkSession, path).names():
        raise FileExistsError(f"{path} already holds data; choose a new output folder")
    return df.write.mode("append")


def is_finished(folder: Folder) -> bool:
    """Return whether `publish_atomically` committed this folder."""
    return (folder / FINISHED_MARKER).exists()


def publish_atomically(
    parent: Folder, name: str, write_fn: Callable[[str], object]
) -> OwnedFolder:
    """Atomically publish the folder `name` under `parent`.

    `write_fn` writes to a hidden staging folder, which is then renamed. The commit marker is
    written last because object stores rename one file at a time. Partial output from an
    interrupted attempt is moved to a hidden folder rather than deleted.
    """
    target = parent / name
    if is_finished(target):
        raise FileExistsError(target.path)
    attempt_id = f"{name}-{uuid4().hex}"
    staging_folder = parent / "_drafts" / attempt_id
    write_fn(staging_folder.path)
    if target.exists():
        target.rename(parent / f"_unfinished-{attempt_id}")
    staging_folder.rename(target)
    target.write_note(FINISHED_MARKER)
    log.info("published %s", target.path)
    return OwnedFolder(parent.spark, target.path)


class ResumableRun:
    """A run that stores its named steps in a folder and skips completed steps on restart."""

    def __init__(self, folder: Folder, parameters: Mapping[str, object]):
        """Start the run, or resume it if it was started with the same parameters."""
        self.folder = folder
        requested_json = json.dumps(parameters, sort_keys=True, default=str)
        stored_json = folder.read_note(_PARAMETERS_FILE)
        if stored_json and stored_json != requested_json:
            raise ValueError(
                f"{folder.path} belongs to a run with other parameters: {stored_json}"
            )
        if not stored_json:
            if set(folder.names()) - {_PARAMETERS_FILE}:
                raise FileExistsError(
                    f"{folder.path} holds data that is not from this run"
                )
            folder.write_note(_PARAMETERS_FILE, requested_json)

    def step(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` unless the step is already complete, and return its output path."""
        if is_finished(self.folder / name):
            log.info("reusing the finished step %s", name)
        else:
            publish_atomically(self.folder, name, write_fn)
        return (self.folder / name).path
