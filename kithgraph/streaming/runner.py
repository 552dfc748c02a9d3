"""Read inputs as file streams and run streaming queries, to completion or continuously."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithgraph.sources.dataset import SCHEMAS, DataLocation, Dataset
from kithgraph.sources.lines import LINES_SCHEMA, is_line_table
from kithgraph.storage.folders import Folder
from kithgraph.storage.outputs import resolve_output_folder
from kithgraph.storage.scratch import materialize, temporary_tables


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, it processes all available files and stops.

    If `every` is set to an interval such as "1 minute", it polls for new files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamRunner:
    """Runs a streaming job, storing its tables and checkpoint under one output folder."""

    def __init__(
        self, spark: SparkSession, data: DataLocation, output: str | None, pace: Pace
    ):
        self.spark = spark
        self.inputs = Dataset(spark, data)
        self.folder = resolve_output_folder(spark, output)
        self._pace = pace

    def read(self, name: str) -> DataFrame:
        """Read the named input as a file stream."""
        path = self.inputs.path(name)
        reader = self.spark.readStream
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        source_path = (
            f"{path[:-1]}[{path[-1]}]" if Folder(self.spark, path).is_file() else path
        )
        if SCHEMAS[name] == LINES_SCHEMA and not is_line_table(path):
            return reader.text(source_path).toDF("line")
        return reader.schema(SCHEMAS[name]).parquet(source_path)

    def for_each_batch(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Start or resume the streaming query and block until it terminates.

        `batch_handler` receives each materialized micro-batch and its batch ID. The last batch
        may be replayed after a restart.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                batch_handler(materialize(batch_df, self.spark), batch_id)

        trigger_interval = self._pace.every
        query = (
            stream_df.writeStream.foreachBatch(run_batch)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
