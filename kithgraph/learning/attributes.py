"""Predict a user's age and home state from those of their friends.

Holdout users are treated as unlabelled throughout and are predicted together with the truly
unlabelled users, so accuracy can be measured on every run. Self-loops are ignored, so a user's own
label never leaks into their features.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    stddev,
    struct,
    when,
)

from kithgraph.learning.fitting import (
    fit_probability,
    fit_to_convergence,
    is_held_out,
    feature_vector,
    weighted_sum,
)
from kithgraph.operators.network import FriendLists
from kithgraph.operators.profiles import with_age
from kithgraph.operators.skew import lookup_join
from kithgraph.storage.scratch import materialize, save_scratch_table

# Ages outside this range are typos or placeholder values.
MIN_AGE, MAX_AGE = 0, 100

# Ages are centred on the median known age. `trust` rises from 0 to 1 with the total vote weight.
AGE_FEATURES = [
    "median",
    "median * trust",
    "mean * trust",
    "(lower_quartile + upper_quartile) * trust",
    "median * trust / (1 + (upper_quartile - lower_quartile) / 10)",
    "trust",
]

# Features of a single (user, candidate state) pair.
STATE_FEATURES = [
    "ln(1 + votes)",
    "ln(1 + weight)",
    "votes / greatest(all_votes, 1)",
    "weight / greatest(all_weight, 0.1)",
    "ln(1 + all_votes)",
    "ln(residents)",
]


def _labelled_users(
    friend_lists: FriendLists, labels: DataFrame, holdout_modulus: int
) -> DataFrame:
    """Return each user's `friend_count`, `actual` label and `known` label (null if held out)."""
    users = friend_lists.friend_counts.join(
        labels.toDF("user_id", "actual"), "user_id", "full"
    )
    known_label = when(~is_held_out(holdout_modulus), col("actual"))
    return materialize(users.withColumn("known", known_label))


def _aggregate_label_votes(friend_lists: FriendLists, users: DataFrame) -> DataFrame:
    """Aggregate `votes` and their total `weight` per user and `known` label among their friends.

    High-degree friends are less informative, so they are down-weighted. Weights are multiples of
    1/4096, so sums are exact in any order and ties break deterministically.
    """
    weight_expr = "ceil(4096 / sqrt(10 + ifnull(friend_count, 0))) / 4096 AS weight"
    voters = users.where("known IS NOT NULL").selectExpr(
        "user_id AS friend_id", "known", weight_expr
    )
    edges = friend_lists.entries.where("user_id != friend_id")
    return (
        lookup_join(edges, voters, ["friend_id"], hot=friend_lists.widely_listed)
        .groupBy("user_id", "known")
        .agg(count("*").alias("votes"), F.sum("weight").alias("weight"))
    )


def predict_age(
    friend_lists: FriendLists, profiles: DataFrame, as_of: date, holdout_modulus: int
) -> DataFrame:
    """Return `actual_age` and `predicted_age` for holdout or unlabelled users who list a friend."""
    ages = with_age(profiles, as_of).where(col("age").between(MIN_AGE, MAX_AGE))
    users = _labelled_users(
        friend_lists, ages.select("user_id", "age"), holdout_modulus
    )
    median_age = users.selectExpr(f"ifnull(median(known), {MAX_AGE // 2})").first()[0]

    def weighted_quantile(fraction: float, name: str) -> Column:
        return expr(f"min(if(up_to >= {fraction} * total, age, NULL)) AS {name}")

    user_window = Window.partitionBy("user_id")
    age_stats = (
        _aggregate_label_votes(friend_lists, users)
        .withColumn("age", col("known") - median_age)
        .withColumn("up_to", F.sum("weight").over(user_window.orderBy("age")))
        .withColumn("total", F.sum("weight").over(user_window))
        .groupBy("user_id")
        .agg(
            weighted_quantile(0.25, "lower_quartile"),
            weighted_quantile(0.5, "median"),
            weighted_quantile(0.75, "upper_quartile"),
            expr("sum(age * weight) / sum(weight) AS mean"),
            expr("sum(weight) / (sum(weight) + 0.25) AS trust"),
        )
    )
    users_with_friends = users.where("friend_count > 0").join(
        age_stats, "user_id", "left"
    )
    feature_table = save_scratch_table(
        users_with_friends.fillna(0, age_stats.columns[1:]),
        examples=count("known"),
        spread=stddev("known"),
    )
    prediction = lit(median_age)
    if (
        feature_table.figures["examples"] > len(AGE_FEATURES)
        and feature_table.figures["spread"]
    ):
        prediction += _fit_age(
            feature_table.frame.where("known IS NOT NULL"), col("known") - median_age
        )
    return feature_table.frame.where("known IS NULL").select(
        "user_id",
        col("actual").alias("actual_age"),
        least(greatest(prediction, lit(MIN_AGE)), lit(MAX_AGE)).alias("predicted_age"),
    )


def _fit_age(examples: DataFrame, label: Column) -> Column:
    """Fit a linear model with Huber loss, which is robust to outliers from mistyped birth years."""
    train_df = examples.select(feature_vector(AGE_FEATURES), label.alias("label"))
    model = fit_to_convergence(
        LinearRegression(loss="huber", regParam=1e-4, tol=1e-4), train_df
    )
    return weighted_sum(AGE_FEATURES, model.coefficients, model.intercept)


def predict_home_state(
    friend_lists: FriendLists, profiles: DataFrame, holdout_modulus: int
) -> DataFrame:
    """Return `actual_state` and `predicted_state` for holdout or unlabelled users who list a friend.

    A user's candidates are their friends' states plus the most common state overall. A binary
    classifier scores each candidate, so the cost does not grow with the number of states.
    """
    users = _labelled_users(
        friend_lists, profiles.select("user_id", "state"), holdout_modulus
    )
    state_counts = save_scratch_table(
        users.where("known IS NOT NULL").groupBy(col("known").alias("state")).count(),
        commonest=expr("min_by(state, struct(-count, state))"),
    )
    users_with_friends = users.where("friend_count > 0")
    default_votes = users_with_friends.select(
        "user_id", lit(state_counts.figures["commonest"]), lit(0), lit(0.0)
    )
    user_window = Window.partitionBy("user_id")
    state_votes = materialize(
        _aggregate_label_votes(friend_lists, users)
        .withColumnRenamed("known", "state")
        .union(default_votes)
        .groupBy("user_id", "state")
        .agg(F.sum("votes").alias("votes"), F.sum("weight").alias("weight"))
        .withColumn("all_votes", F.sum("votes").over(user_window))
        .withColumn("all_weight", F.sum("weight").over(user_window))
        .join(users_with_friends, "user_id")
    )
    candidates = lookup_join(
        state_votes, state_counts.frame.toDF("state", "residents"), ["state"], "left"
    )
    examples = candidates.where("known IS NOT NULL")
    is_home_state = expr("state = known")
    score = fit_probability(
        examples, STATE_FEATURES, is_home_state, fallback=col("votes")
    )
    return (
        candidates.where("known IS NULL")
        .groupBy("user_id", col("actual").alias("actual_state"))
        .agg(min_by("state", struct(-score, "state")).alias("predicted_state"))
    )
