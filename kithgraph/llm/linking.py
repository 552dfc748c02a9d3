"""Find connected components of similar items from candidate blocks, avoiding all-pairs comparison.

A thousand near-duplicates have half a million links, but a thousand are enough to connect them.
Each block member is therefore first compared only with the block's pivot. After that, only members
still in different groups are paired. Skipped pairs could not have changed the groups, so the result
is the same as with every link, and no pair is verified twice.

Blocks are salted according to their row counts. Joins on a node are plain shuffle joins against a
table with one row per node, so adaptive query execution splits the skewed partition of a hot pivot.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from kithgraph import settings
from kithgraph.operators.skew import (
    SELF_JOIN_BUCKET_ROWS,
    explode_salts,
    assign_salt,
    with_group_aggregates,
)
from kithgraph.storage.scratch import materialize, save_scratch_table

PAIR_COLUMNS = ["low", "high"]
LINK_COLUMNS = [*PAIR_COLUMNS, "typical"]
LINK_SCHEMA = "low long, high long, typical double"

PairFilter = Callable[[Column, Column], Column]


def linked_groups(
    postings: DataFrame,
    pair_filter: PairFilter,
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map each `node` to its component's root, `group`. Roots and isolated nodes are omitted.

    `postings` is a materialized table of `block` and `member`, a struct whose first fields are a
    numeric pivot score `typical` and a long `node`. A block's highest-scoring member is its pivot.
    `pair_filter(a, b)` is a cheap, symmetric predicate on two members. Every link must pass it in
    at least one block. `verify` keeps the rows whose nodes `low` and `high` are linked.
    """
    with_pivots = with_group_aggregates(postings, ["block"], other=F.max("member"))
    pivot_pairs = materialize(
        _filter_candidate_pairs(
            with_pivots.where("member.node != other.node"), pair_filter
        )
    )
    links = materialize(verify(pivot_pairs))
    groups = _joined(_find_roots(links, col("typical")), links)
    remaining_pairs = _filter_candidate_pairs(
        _cross_group_pairs(postings, groups), pair_filter
    )
    unverified = save_scratch_table(
        remaining_pairs.join(pivot_pairs, PAIR_COLUMNS, "left_anti")
    )
    return _joined(groups, verify(unverified.frame)) if unverified.rows else groups


def groups_from_links(links: DataFrame) -> DataFrame:
    """Return components in the `linked_groups` format from materialized links with `low` < `high`."""
    return _joined(_find_roots(links, lit(0)), links)


def candidate_pairs(postings: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Return the distinct pairs that pass `pair_filter` in any block. Use this to list every link."""
    empty_groups = postings.sparkSession.range(0).selectExpr(
        "id AS node", "id AS group"
    )
    return _filter_candidate_pairs(
        _cross_group_pairs(postings, empty_groups), pair_filter
    )


def join_node_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Add the columns of `details`, one row per `node`, as `low_<name>` and `high_<name>`."""
    for side in PAIR_COLUMNS:
        prefixed_names = [
            side if name == "node" else f"{side}_{name}" for name in details.columns
        ]
        pairs = pairs.join(details.toDF(*prefixed_names), side)
    return pairs


def _filter_candidate_pairs(pairs: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Filter and deduplicate pairs. `high` is the higher-scoring node and `typical` is its score."""
    endpoints = [
        struct(f"{name}.typical", f"{name}.node") for name in ("member", "other")
    ]
    low = least(*endpoints)
    high = greatest(*endpoints)
    return (
        pairs.where(pair_filter(col("member"), col("other")))
        .groupBy(low["node"].alias("low"), high["node"].alias("high"))
        .agg(F.max(high["typical"]).cast("double").alias("typical"))
    )


def _find_roots(links: DataFrame, priority: Column) -> DataFrame:
    """Attach each `low` to its highest-priority `high` and return its tree's root as `group`.

    Pointer jumping doubles the distance covered on each pass, so long chains need few passes.
    """
    parent = max_by("high", struct(priority, "high")).alias("group")
    forest = save_scratch_table(
        links.groupBy(col("low").alias("node")).agg(parent), moved=count("*")
    )
    while forest.figures["moved"]:
        previous_forest = forest
        nodes = forest.frame.select("node", "group")
        updated = _replace_with_group_heads(
            nodes.withColumn("was", col("group")), "group", nodes
        )
        forest = save_scratch_table(updated, moved=count_if(col("group") != col("was")))
        previous_forest.discard()
    return forest.frame.select("node", "group")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups until no link spans two. The number of linked groups halves every two passes."""
    while True:
        for side in PAIR_COLUMNS:
            links = _replace_with_group_heads(links, side, groups)
        cross_links = links.where("low != high").select(
            least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS)
        )
        link_table = save_scratch_table(cross_links.toDF(*PAIR_COLUMNS).distinct())
        if not link_table.rows:
            return groups
        links = link_table.frame
        roots = _find_roots(link_table.frame, lit(0))
        groups = materialize(
            _replace_with_group_heads(groups, "group", roots).unionByName(roots)
        )


def _replace_with_group_heads(
    df: DataFrame, column: str, groups: DataFrame
) -> DataFrame:
    """Replace each node in `column` with the root of its group."""
    roots = groups.select(col("node").alias(column), col("group").alias("head"))
    replaced = df.join(roots, column, "left").withColumn(
        column, coalesce("head", column)
    )
    return replaced.select(df.columns)


def _cross_group_pairs(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each `member` outside its block's largest group with each `other` in a different group.

    Large blocks are salted on both sides, so each join tile matches a subset of the members outside
    the largest group against a subset of all members.
    """
    grouped = materialize(
        postings.withColumn("node", col("member.node"))
        .join(groups, "node", "left")
        .select("block", "node", "member", coalesce("group", "node").alias("group"))
    )
    salt_bucket_rows = min(
        SELF_JOIN_BUCKET_ROWS, settings.slice_rows(postings.sparkSession)
    )
    multi_group_blocks = (
        grouped.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / salt_bucket_rows).alias("rows"),
            ceil(F.sum("count") / salt_bucket_rows).alias("columns"),
        )
        .where("rows > 0")
    )
    block_members = materialize(grouped.join(materialize(multi_group_blocks), "block"))
    num_row_salts = col("rows")
    num_column_salts = col("columns")
    minority_members = block_members.where("group != largest").select(
        "block",
        assign_salt(num_row_salts, ["node"]).alias("row"),
        explode_salts(num_column_salts).alias("column"),
        "member",
        "group",
    )
    all_members = block_members.select(
        "block",
        explode_salts(num_row_salts).alias("row"),
        assign_salt(num_column_salts, ["node"]).alias("column"),
        col("member").alias("other"),
        col("group").alias("other_group"),
        "largest",
    )
    pairs = minority_members.join(all_members, ["block", "row", "column"])
    return pairs.where("other_group = largest OR other_group < group")
