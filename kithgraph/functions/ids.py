"""Column expressions for user ids and id pairs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# An id is 1 to 18 ASCII digits, so it always fits a bigint.
ID_PATTERN = "[0-9]{1,18}"


def is_valid_id(text: Column) -> Column:
    """Check that the entire string is an id. Signs, spaces and non-ASCII digits are rejected."""
    return text.rlike(rf"\A{ID_PATTERN}\z")


def parse_id(text: Column) -> Column:
    """Parse an id as a bigint (`007` becomes 7), returning null if it is invalid."""
    return when(is_valid_id(text), text.try_cast("bigint"))


def ordered_pair(left_col: str, right_col: str) -> list[Column]:
    """Return `user_a` and `user_b`, lower id first, so both directions of a pair share one key."""
    return [
        least(left_col, right_col).alias("user_a"),
        greatest(left_col, right_col).alias("user_b"),
    ]


def literal_pair(user_a: int, user_b: int) -> list[Column]:
    """Return two ids from a job's arguments as `user_a` and `user_b` literals, in input order."""
    ids = {"user_a": user_a, "user_b": user_b}
    return [lit(user_id).cast("bigint").alias(name) for name, user_id in ids.items()]


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
