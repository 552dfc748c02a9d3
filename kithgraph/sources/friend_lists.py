"""Parser for the friend-list file, an adjacency list of `user<TAB>friend,friend,...` lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, split, substring_index, when

from kithgraph.functions.ids import ID_PATTERN, is_valid_id
from kithgraph.operators.lists import friend_sets
from kithgraph.sources.lines import read_lines

# Matches the rest of a line after the first field: exactly one more field, then any trailing tabs.
_SECOND_FIELD_PATTERN = r"\t[^\t]++\t*+\z"
_TWO_FIELDS_PATTERN = rf"\A[^\t]*+{_SECOND_FIELD_PATTERN}"
_VALID_LINE_PATTERN = rf"\A{ID_PATTERN}{_SECOND_FIELD_PATTERN}"


def is_well_formed(line: Column) -> Column:
    return line.rlike(_VALID_LINE_PATTERN)


def get_rejection_reason(line: Column) -> Column:
    """Return `bad_shape` if not exactly two fields, `bad_user` for an invalid user id, else null."""
    return when(~line.rlike(_TWO_FIELDS_PATTERN), "bad_shape").when(
        ~is_well_formed(line), "bad_user"
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines, each with a rejection `reason`."""
    return lines_df.withColumn("reason", get_rejection_reason(col("line"))).where(
        "reason IS NOT NULL"
    )


def get_valid_adjacency_lines(lines_df: DataFrame) -> DataFrame:
    """Return the well-formed lines, each with its parsed `user_id`."""
    user_id = substring_index("line", "\t", 1).try_cast("bigint")
    return lines_df.where(is_well_formed(col("line"))).withColumn("user_id", user_id)


def explode_friend_tokens(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode well-formed lines into one `(user_id, token)` row per comma-separated token."""
    tokens = split(get(split("line", "\t"), 1), ",")
    return get_valid_adjacency_lines(lines_df).select(
        "user_id", explode(tokens).alias("token"), *extra_cols
    )


def parse_adjacency_entries(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `(user_id, friend_id)` and `extra_cols` for each valid id token, keeping duplicates."""
    token = col("token")
    valid_tokens_df = explode_friend_tokens(lines_df, *extra_cols).where(
        is_valid_id(token)
    )
    return valid_tokens_df.select(
        "user_id", token.try_cast("bigint").alias("friend_id"), *extra_cols
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read the file as `friend_sets`, merging each user's lines and dropping invalid lines and tokens."""
    return friend_sets(parse_adjacency_entries(read_lines(spark, path)))
