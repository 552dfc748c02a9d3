"""Find and erase all references to a set of users, including in rows that other jobs reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from kithgraph.functions.ids import parse_id
from kithgraph.operators.skew import lookup_join_bounded, lookup_join_saved
from kithgraph.storage.scratch import ScratchTable

_ID_COLUMNS = ["user_id", "friend_id", "user_a", "user_b"]


def count_affected_rows(
    input_name: str, df: DataFrame, users: ScratchTable
) -> DataFrame:
    """Return `rows_affected` for each of `users` that the input references."""
    referenced_ids = df.select(
        explode(array_distinct(_referenced_user_ids(input_name, df))).alias("user_id")
    )
    counts = referenced_ids.groupBy("user_id").agg(count("*").alias("rows_affected"))
    return counts.join(users.frame, "user_id")


def erase_users(input_name: str, df: DataFrame, users: ScratchTable) -> DataFrame:
    """Remove the input rows that reference any of `users`.

    In other users' friend lists, only the erased ids are removed; tabs and commas are preserved.
    """
    if input_name == "adjacency_lines":
        return _erase_from_friend_lists(df, users)
    retained_df = df
    ids = _referenced_user_ids(input_name, df)
    erased_ids = users.frame.toDF("_named")
    for i in range(len(set(df.columns) & set(_ID_COLUMNS)) or 1):
        keyed_df = retained_df.withColumn("_named", ids[i])
        retained_df = lookup_join_bounded(
            keyed_df, erased_ids, users.rows, ["_named"], "left_anti"
        )
    return retained_df.select(df.columns)


def _referenced_user_ids(input_name: str, df: DataFrame) -> Column:
    if input_name == "adjacency_lines":
        return transform(split("line", "[\t,]"), parse_id)
    if input_name == "profile_lines":
        return array(parse_id(substring_index("line", ",", 1)))
    return array([column for column in _ID_COLUMNS if column in df.columns])


def _erase_from_friend_lists(lines: DataFrame, users: ScratchTable) -> DataFrame:
    token_array = regexp_extract_all("line", lit("[\t,]|[^\t,]+"), 0)
    tokens = lines.select("line_no", posexplode(token_array).alias("place", "token"))
    ids = tokens.select(
        "line_no", "place", parse_id(col("token")).alias("user_id")
    ).dropna()
    erased_positions = (
        lookup_join_saved(ids, users, ["user_id"], "left_semi")
        .groupBy("line_no")
        .agg(collect_list("place").alias("_places"))
    )

    def rebuild_line(line_tokens: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(line_tokens) - 1), "_places"
        )
        return array_join(
            transform(retained_positions, lambda pos: line_tokens[pos]), ""
        )

    # Bind the token array to a lambda variable so the line is tokenized once, not once per token.
    redacted_line = transform(array(token_array), rebuild_line)[0]
    return (
        lines.join(erased_positions, "line_no", "left")
        .where("array_contains(_places, 0) IS NOT TRUE")
        .withColumn(
            "line", when(isnull("_places"), col("line")).otherwise(redacted_line)
        )
        .select(lines.columns)
    )
