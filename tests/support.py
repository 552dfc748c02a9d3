"""Shared test helpers."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kithgraph import settings
from kithgraph.sources.dataset import SCHEMAS

# Disable broadcast joins and partition coalescing, salt keys with only a few rows, and use a
# session time zone far from UTC.
LARGE_SCALE_CONF = {
    settings.SALT_BUCKET_ROWS_KEY: 6,
    settings.BROADCAST_BYTES_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.session.timeZone": "America/St_Johns",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def new_session(spark: SparkSession, conf: Mapping[str, object]) -> SparkSession:
    """Create a session with its own configuration on the same SparkContext."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows],
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields]),
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_input(path: Path, name: str, rows: Iterable[tuple]) -> str:
    """Write rows as a single Parquet file, using the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, SCHEMAS[name]), path)
    return str(path)


def write_inputs(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_input(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_links(data_dir: Path, pairs: Iterable[tuple[int, int]]) -> str:
    return write_inputs(data_dir, friend_links=[(*pair, None) for pair in pairs])


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_report_lines(report_dir: Path) -> list[str]:
    """Return the lines of a report's part files, in the same order as `cat part-*`."""
    text = "".join(
        part.read_text(encoding="utf-8") for part in sorted(report_dir.glob("part-*"))
    )
    return text.split("\n")[:-1]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by all non-double columns with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    sort_indices = [
        index for index, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the schema and rows of the SQL result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{str(actual_row)[:300]} != {str(expected_row)[:300]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows}"
