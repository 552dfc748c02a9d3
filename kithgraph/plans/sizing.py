"""Partition sizing for jobs that process narrow rows of ids."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph import settings
from kithgraph.session import bind_to_session, clone_session
from kithgraph.sources.dataset import DataLocation, Dataset

# An id takes about 3 bytes in a file and 5 in a shuffle, but about 50 in a hash table.
# With default partition sizes, a task would get tens of millions of rows and spill once or twice.
_TASK_BYTES = 16 * 2**20
_INPUT_BYTES_PER_PARTITION = 4 * 2**20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_input_sized_session(spark: SparkSession, *paths: str) -> SparkSession:
    """Clone `spark` with small partitions whose count scales with the input size at `paths`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    input_bytes = 0
    for path in paths:
        # The initial inputs may be missing when a job resumes from its stored tables.
        with suppress(AnalysisException):
            input_bytes += reader.load(path).agg(F.sum("length")).first()[0] or 0
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or settings.get_shuffle_partitions(spark)
    )
    num_partitions = max(
        configured_partitions, input_bytes // _INPUT_BYTES_PER_PARTITION
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        _INITIAL_PARTITIONS_KEY: num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES // 2,
        "spark.sql.files.openCostInBytes": _TASK_BYTES // 16,
        "parquet.block.size": _TASK_BYTES // 2,
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return clone_session(spark, conf_overrides)


def with_input_sized_session(*input_names: str) -> Callable:
    """Run a job in a session sized for the named inputs; bind the result to the caller's session."""

    def decorator(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def wrapper(
            spark: SparkSession, data: DataLocation, *args, **kwargs
        ) -> DataFrame:
            provided_names = [
                name
                for name in input_names
                if not isinstance(data, Mapping) or name in data
            ]
            sized_session = create_input_sized_session(
                spark, *map(Dataset(spark, data).path, provided_names)
            )
            return bind_to_session(job(sized_session, data, *args, **kwargs), spark)

        return wrapper

    return decorator
