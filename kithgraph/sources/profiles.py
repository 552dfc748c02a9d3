"""Parser for the profile file: comma-separated fields with no header and no quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    split,
    substring_index,
    trim,
    when,
)

from kithgraph.functions.dates import parse_birth_date
from kithgraph.functions.ids import is_valid_id
from kithgraph.sources.lines import read_numbered_lines

# Zero-based index of each detail field. The user id is field 0; the remaining fields are unused.
DETAIL_FIELD_INDEXES = {"name": 1, "street": 3, "city": 4, "state": 5, "dob_raw": 9}
FIELD_COUNT = 10


def has_user_id(line: Column) -> Column:
    """Return whether the line starts with a valid user id, the only required profile field."""
    return is_valid_id(substring_index(line, ",", 1))


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid profile lines, each with a rejection `reason`: `blank` or `bad_id`."""
    line = col("line")
    reason = when(trim(line) == "", "blank").otherwise("bad_id")
    return lines_df.where(~has_user_id(line)).withColumn("reason", reason)


def parse_profiles(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into typed columns, without trimming. Empty and missing fields become null."""
    fields = col("fields")
    detail_cols = [
        nullif(get(fields, index), lit("")).alias(name)
        for name, index in DETAIL_FIELD_INDEXES.items()
    ]
    birth_date = parse_birth_date(get(fields, DETAIL_FIELD_INDEXES["dob_raw"])).alias(
        "birth_date"
    )
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    return (
        lines_df.where(has_user_id(col("line")))
        .withColumn("fields", split("line", ","))
        .select(
            *passthrough_cols,
            get(fields, 0).try_cast("bigint").alias("user_id"),
            *detail_cols,
            birth_date
        )
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per profile line, with its `line_no`. A user may have zero or more rows."""
    return parse_profiles(read_numbered_lines(spark, path))
