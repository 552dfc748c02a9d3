"""Tuning options. They are read from the Spark session config, so `--conf` can set them."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SALT_BUCKET_ROWS_KEY = "spark.kithgraph.sliceRows"
BROADCAST_BYTES_KEY = "spark.kithgraph.broadcastBytes"
SHUFFLE_BATCH_BYTES_KEY = "spark.kithgraph.waveBytes"
REMOVE_SUPERSEDED_KEY = "spark.kithgraph.removeSuperseded"


def slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed and is salted across tasks."""
    return int(spark.conf.get(SALT_BUCKET_ROWS_KEY, "50000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that a job will broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_shuffle_batch_bytes(spark: SparkSession) -> int:
    """Return the shuffle size, in bytes, above which a step is split into sequential batches."""
    return int(spark.conf.get(SHUFFLE_BATCH_BYTES_KEY, str(3 * 2**30)))


def should_remove_superseded(spark: SparkSession) -> bool:
    """Return whether a run deletes the keyed-table folders it wrote once they are compacted."""
    return spark.conf.get(REMOVE_SUPERSEDED_KEY, "false").lower() == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
