"""Aggregate rows into sorted lists and explode lists back into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    size,
    sort_array,
    struct,
)

from kithgraph.operators.ordered import CHUNK_COLUMN, OrderedGroups, split_into_parts
from kithgraph.operators.skew import HotKeys


def collect_sorted_chunks(groups: OrderedGroups) -> DataFrame:
    """Collect the groups' single sort column into a sorted `items` array per chunk."""
    items = sort_array(collect_list(*groups.order))
    return groups.rows.groupBy(*groups.keys, CHUNK_COLUMN).agg(items.alias("items"))


def concat_chunks(
    chunks: DataFrame, keys: Sequence[str], items: Column, separator: str = ","
) -> DataFrame:
    """Return each group's `item_count` and its items concatenated into one `text` value.

    Only the chunks of hot groups are shuffled, already formatted as strings. The final
    aggregation only has to concatenate them.
    """
    formatted_chunks = chunks.select(
        *keys,
        CHUNK_COLUMN,
        size(items).cast("bigint").alias("item_count"),
        array_join(items.cast("array<string>"), separator).alias("text"),
    )
    sorted_texts = sort_array(collect_list(struct(CHUNK_COLUMN, "text")))["text"]
    merged_hot_groups = (
        formatted_chunks.where(col(CHUNK_COLUMN).isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("item_count").alias("item_count"),
            array_join(sorted_texts, separator).alias("text"),
        )
    )
    return (
        formatted_chunks.where(col(CHUNK_COLUMN).isNull())
        .drop(CHUNK_COLUMN)
        .unionByName(merged_hot_groups)
    )


def concat_sorted_ids(
    df: DataFrame, keys: Sequence[str], may_be_hot: bool = True
) -> DataFrame:
    """Return each group's `item_count` and its sorted `friend_id` values as comma-separated `text`."""
    ids = df.select(*keys, "friend_id")
    if may_be_hot:
        groups = OrderedGroups.store(ids, keys, ["friend_id"])
    else:
        groups = OrderedGroups.of(ids, keys, ["friend_id"], is_hot=None)
    return concat_chunks(collect_sorted_chunks(groups), keys, col("items"))


def concat_ids_in_parts(entries: DataFrame, max_ids_per_part: int) -> DataFrame:
    """Return each user's sorted, comma-separated ids as `(user_id, part, item_count, text)` rows.

    `entries` must be materialized and deduplicated. Each row holds at most `max_ids_per_part` ids.
    """
    sorted_ids = sort_array(collect_list("friend_id")).cast("array<string>")
    return (
        split_into_parts(entries, ["user_id"], ["friend_id"], max_ids_per_part)
        .groupBy("user_id", "part")
        .agg(count("*").alias("item_count"), array_join(sorted_ids, ",").alias("text"))
    )


def friend_sets(raw_entries: DataFrame) -> DataFrame:
    """Deduplicate and collect entries into `(user_id, piece, friends)` rows, with `friends` sorted.

    Most users have one row with a null `piece`. A hub's set is split into several chunks.
    """
    keys, sort_columns = ["user_id"], ["friend_id"]
    is_hub = HotKeys.find(raw_entries, keys).is_hot(*keys)
    df = OrderedGroups.of(raw_entries, keys, sort_columns, is_hot=None).rows
    if is_hub is not None:
        hub_groups = OrderedGroups.in_pieces(
            raw_entries.where(is_hub).distinct(), keys, sort_columns
        )
        df = df.where(~is_hub).unionByName(hub_groups.rows)
    return df.groupBy(*keys, CHUNK_COLUMN).agg(
        sort_array(collect_set(*sort_columns)).alias("friends")
    )


def explode_friend_sets(sets_df: DataFrame) -> DataFrame:
    """Explode each user's `friends` array into `(user_id, friend_id)` entries."""
    return sets_df.select("user_id", explode("friends").alias("friend_id"))


def format_friend_sets(sets_df: DataFrame) -> DataFrame:
    """Format `friend_sets` output as one row per user: `friend_count` and comma-separated `friends`."""
    concatenated = concat_chunks(sets_df, ["user_id"], col("friends"))
    return concatenated.selectExpr(
        "user_id", "item_count AS friend_count", "text AS friends"
    )
