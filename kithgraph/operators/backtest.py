"""Backtesting of friend suggestions against the friendships formed later."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, try_divide

from kithgraph.operators.network import Network, join_both_users, find_hot_users
from kithgraph.operators.ordered import OrderedGroups
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS
from kithgraph.operators.skew import lookup_join
from kithgraph.operators.suggestions import friend_suggestions
from kithgraph.storage.scratch import materialize


def backtest_suggestions(
    network: Network, added_pairs: DataFrame, max_k: int
) -> DataFrame:
    """Compute hits, precision@k and recall@k for each `method`, for `k` from 1 to `max_k`.

    `added_pairs` must be a materialized table of distinct pairs. Only pairs of existing users who
    were not already friends count, and every user in such a pair is evaluated.
    """
    new_pairs = added_pairs.join(network.friendships, PAIR_KEYS, "left_anti")
    eligible_pairs = join_both_users(
        new_pairs, network.friend_counts.select("user_id"), find_hot_users(added_pairs)
    )
    holdout = Network.store(eligible_pairs)
    suggestions = friend_suggestions(network, max_k).withColumnRenamed(
        "suggested_id", "friend_id"
    )
    mutual_hits = suggestions.join(holdout.entries, ENTRY_KEYS).selectExpr(
        "user_id", "rank_no", "'mutual'"
    )
    popular_hits = _rank_by_popularity(network, holdout, max_k).selectExpr(
        "user_id", "rank_no", "'popular'"
    )
    per_rank = (
        mutual_hits.union(popular_hits)
        .toDF("user_id", "k", "method")
        .join(holdout.friend_counts, "user_id")
        .groupBy("method", "k")
        .agg(expr("count(*) AS found"), expr("sum(1 / friend_count) AS shares"))
    )
    methods = network.spark.tvf.explode(lit(["mutual", "popular"])).toDF("method")
    cumulative_window = Window.partitionBy("method").orderBy("k")
    tested_users = lit(holdout.user_count).cast("bigint")
    hits = F.sum("found").over(cumulative_window)
    return (
        methods.withColumn("k", explode(sequence(lit(1), lit(max_k))))
        .join(per_rank, ["method", "k"], "left")
        .fillna(0)
        .select(
            "method",
            "k",
            tested_users.alias("tested_users"),
            hits.alias("hits"),
            try_divide(hits, col("k") * tested_users).alias("precision_at_k"),
            try_divide(F.sum("shares").over(cumulative_window), tested_users).alias(
                "recall_at_k"
            ),
        )
    )


def _rank_by_popularity(network: Network, holdout: Network, max_k: int) -> DataFrame:
    """Return the `rank_no` of each new friend among the user's `max_k` most popular non-friends.

    The rank is the friend's global popularity rank minus the number of excluded users (the user
    and their existing friends) ranked higher. This avoids building suggestion lists, even for a
    hub who is already friends with all the popular users.
    """
    sort_keys = network.friend_counts.selectExpr(
        "user_id", "-friend_count AS obscurity"
    )
    ranked_users = OrderedGroups.whole_table(
        sort_keys, ["obscurity", "user_id"]
    ).with_position("place")
    global_ranks = materialize(ranked_users.frame().select("user_id", "place"))
    ranked_new_friends = holdout.attach(holdout.entries, global_ranks, "friend_id")
    candidates = materialize(
        holdout.attach(ranked_new_friends, network.friend_counts, "user_id")
        .where(f"place <= friend_count + {max_k + 1}")
        .selectExpr("user_id", "place", "0 AS skipped")
    )
    users = candidates.select("user_id").distinct()
    existing_friends = lookup_join(
        network.entries, users, ["user_id"], "left_semi", network.hubs
    )
    excluded = network.attach(
        existing_friends.union(users.select("user_id", "user_id")),
        global_ranks,
        "friend_id",
    )
    combined = candidates.union(excluded.selectExpr("user_id", "place", "1"))
    return (
        OrderedGroups.store(combined, ["user_id"], ["place"])
        .with_running_sum("ahead", col("skipped"))
        .frame()
        .where(f"skipped = 0 AND place - ahead <= {max_k}")
        .selectExpr("user_id", "int(place - ahead) AS rank_no")
    )
