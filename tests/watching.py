"""Test helpers for inspecting every table and report a job writes, including temporary tables."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kithgraph import settings

# Matches Cartesian and nested loop joins, row-wise Python UDFs, and single-partition windows/sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|BatchEvalPython|(?:Window|Sort) .*\n.*SinglePartition"
)

# Store the watcher ID in the Spark config so that streaming and per-step sessions inherit it.
_WATCHER_KEY = "spark.kithgraph.test.watcher"
_watchers: dict[str, Callable[[DataFrame], None]] = {}


def wrap_with_watcher(write_method: Callable) -> Callable:
    """Wrap a `DataFrameWriter` method to first pass its DataFrame to the session's watcher."""

    @wraps(write_method)
    def notify_and_write(writer: DataFrameWriter, *args, **kwargs):
        if watcher := _watchers.get(
            writer._df.sparkSession.conf.get(_WATCHER_KEY, None)
        ):
            watcher(writer._df)
        return write_method(writer, *args, **kwargs)

    return notify_and_write


@contextmanager
def watching(
    spark: SparkSession, look: Callable[[DataFrame], object]
) -> Iterator[list]:
    """Collect the result of calling `look` on each DataFrame the session writes in the block."""
    results, watcher_id = [], uuid4().hex
    _watchers[watcher_id] = lambda df: results.append(look(df))
    try:
        with settings.overridden(spark, {_WATCHER_KEY: watcher_id}):
            yield results
    finally:
        del _watchers[watcher_id]


def plan_text(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def bytes_shuffled(frame: DataFrame) -> int:
    """Execute the DataFrame and sum its uncompressed shuffle bytes. AQE must be disabled."""
    nodes = [frame._jdf.queryExecution().executedPlan()]
    nodes[0].execute().count()
    for node in nodes:
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
    return sum(node.metrics().apply("dataSize").value() for node in exchanges)


def rows_moved(frame: DataFrame) -> int:
    """Execute the DataFrame and count its shuffled plus output rows. AQE must be disabled."""
    nodes = [frame._jdf.queryExecution().executedPlan()]
    assert nodes[0].nodeName() != "AdaptiveSparkPlan"
    row_count = nodes[0].execute().count()
    for node in nodes:
        children = node.children()
        nodes += map(children.apply, range(children.size()))
        if node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count
