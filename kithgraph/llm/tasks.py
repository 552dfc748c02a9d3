"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithgraph.llm.arrays import slices_by_weight
from kithgraph.storage.shipping import ship_package

# Sized so that the arrays derived from one slice of text fit in the CPU's last-level cache.
SLICE_BYTES = 2 * 2**20


def slices_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `values` into slices of about `max_bytes`. An oversized string gets its own slice."""
    return slices_by_weight(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, max_bytes
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    sized_by: str | None = None,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map `func` over Arrow batches, split by the byte size of column `sized_by` if given."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                slices_by_bytes(batch[sized_by], max_bytes)
                if sized_by
                else [slice(None)]
            ):
                yield from func(batch[chunk])

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    return df.groupBy(group_col).applyInArrow(
        lambda table: pa.Table.from_batches([func(table)]), schema
    )
