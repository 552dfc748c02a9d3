"""Point-in-time queries on the network, as of one timestamp or as of each request.

A friendship's history is a series of +1/-1 deltas, and its state at any time is their running sum.
Requests are merged into these series and evaluated in time order, which avoids a range join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
)

from kithgraph.functions.dates import parse_birth_date
from kithgraph.functions.ids import ordered_pair
from kithgraph.operators.mutual import intersect_friend_lists
from kithgraph.operators.network import FriendLists
from kithgraph.operators.ordered import OrderedGroups
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, symmetrize_pairs
from kithgraph.operators.skew import grid_join, lookup_join
from kithgraph.operators.upkeep import (
    get_latest_friendship_states,
    get_latest_profile_states,
)
from kithgraph.storage.scratch import materialize, save_scratch_table

# Key of the friendship between one user of a requested pair and a candidate mutual friend.
_LINK_KEYS = ["lower", "higher"]

# Deltas have a null request_id, which sorts first, so a request sees deltas at the same timestamp.
_EVENT_ORDER = ["at", "request_id"]


def apply_friend_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply valid changes to distinct entries, without maintaining a table."""
    latest_states = symmetrize_pairs(get_latest_friendship_states(changes))
    return (
        entries.join(latest_states, ENTRY_KEYS, "full")
        .where("ifnull(are_friends, true)")
        .select(ENTRY_KEYS)
    )


def apply_profile_changes(current_profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one profile per user with valid changes applied, without maintaining a table."""
    latest_states = get_latest_profile_states(changes)
    updated = latest_states.withColumn("birth_date", parse_birth_date(col("dob_raw")))
    unchanged = current_profiles.join(latest_states, "user_id", "left_anti")
    return unchanged.union(
        updated.where("NOT deleted").select(current_profiles.columns)
    )


def compute_friendship_deltas(friendships: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a row for each time `at` that a friendship started (`step` 1) or ended (`step` -1).

    `friendships` is the initial state and gets a null `at`. `changes` must already be validated.
    """
    initial_states = friendships.selectExpr(
        *PAIR_KEYS, "timestamp(NULL) AS at", "1 AS friends"
    )
    changed_states = changes.groupBy(*ordered_pair(*ENTRY_KEYS), "changed_at").agg(
        max_by(expr("int(change_type = 'add')"), "change_id")
    )
    return (
        OrderedGroups.store(initial_states.union(changed_states), PAIR_KEYS, ["at"])
        .with_previous("before", col("friends"))
        .frame()
        .selectExpr(*PAIR_KEYS, "at", "friends - ifnull(before, 0) AS step")
        .where("step != 0")
    )


def compute_mutual_counts_as_of(deltas: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute `are_friends` and `mutual_count` for each distinct request as of its `asked_at`.

    Anyone who was ever a friend of both users is a candidate. Each candidate is either tracked
    through their deltas or probed at each request for the pair, whichever is cheaper. This avoids
    a row explosion for both frequently requested pairs and frequently changing friendships.
    A candidate whose two friendships never changed is simply counted in the initial state.
    """
    deltas = materialize(deltas)
    request_events = materialize(
        requests.select(
            *ordered_pair(*PAIR_KEYS), col("asked_at").alias("at"), "request_id"
        )
    )
    pairs = materialize(request_events.groupBy(PAIR_KEYS).agg(count("*").alias("asks")))
    all_time_friends = FriendLists.store(
        symmetrize_pairs(deltas.groupBy(PAIR_KEYS).agg(count("at").alias("steps")))
    )
    all_time_mutuals = materialize(
        intersect_friend_lists(all_time_friends, pairs, add_up="steps")
    )
    candidates = lookup_join(
        all_time_mutuals.where("steps > 0"), pairs, PAIR_KEYS
    ).selectExpr(*PAIR_KEYS, "friend_id", "steps > 8 * asks AS restless")
    unchanged_mutuals = all_time_mutuals.where("steps = 0").selectExpr(
        *PAIR_KEYS, "timestamp(NULL) AS at", "1 AS gained"
    )
    mutual_deltas = unchanged_mutuals.union(
        _track_mutual_deltas(candidates.where("NOT restless").drop("restless"), deltas)
    )
    high_churn = save_scratch_table(candidates.where("restless").drop("restless"))
    if high_churn.rows:
        mutual_deltas = mutual_deltas.union(
            _probe_mutual_deltas(high_churn.frame, deltas, request_events)
        )

    net_deltas = (
        mutual_deltas.unionByName(
            lookup_join(deltas, pairs, PAIR_KEYS, "left_semi"), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEYS, "at")
        .agg(F.sum("step").alias("step"), F.sum("gained").alias("gained"))
    )
    timeline = net_deltas.unionByName(request_events, allowMissingColumns=True).fillna(
        0, ["step", "gained"]
    )
    return (
        OrderedGroups.store(timeline, PAIR_KEYS, _EVENT_ORDER)
        .with_running_sum("friends", col("step"))
        .with_running_sum("mutual_count", col("gained"))
        .where("request_id IS NOT NULL")
        .frame()
        .selectExpr("request_id", "friends > 0 AS are_friends", "mutual_count")
    )


def _explode_candidate_links(candidates: DataFrame) -> DataFrame:
    """Explode each row into two, one for the candidate's link to each `side` of the pair."""
    return candidates.withColumn("side", explode(array(*PAIR_KEYS))).withColumns(
        {"lower": least("side", "friend_id"), "higher": greatest("side", "friend_id")}
    )


def _track_mutual_deltas(candidates: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return a row for each time `at` that a pair `gained` (1) or lost (-1) a mutual friend."""
    events = grid_join(
        _explode_candidate_links(candidates),
        deltas.toDF(*_LINK_KEYS, "at", "step"),
        _LINK_KEYS,
    )
    return (
        OrderedGroups.store(
            events.drop(*_LINK_KEYS), [*PAIR_KEYS, "friend_id"], ["at", "side"]
        )
        .with_running_sum("links", col("step"))
        .frame()
        .selectExpr(
            *PAIR_KEYS, "at", "int(links = 2) - int(links - step = 2) AS gained"
        )
        .where("gained != 0")
    )


def _probe_mutual_deltas(
    candidates: DataFrame, deltas: DataFrame, request_events: DataFrame
) -> DataFrame:
    """Like `_track_mutual_deltas`, but evaluate the candidates only at request times.

    Each mutual friend is `gained` at the request's timestamp and lost one microsecond later.
    """
    request_times = request_events.groupBy(*PAIR_KEYS, "at").agg(
        F.min("request_id").alias("request_id")
    )
    probes = _explode_candidate_links(
        grid_join(candidates, request_times, PAIR_KEYS)
    ).withColumn("step", lit(0))
    timeline = probes.unionByName(
        deltas.toDF(*_LINK_KEYS, "at", "step"), allowMissingColumns=True
    )
    return (
        OrderedGroups.store(timeline, _LINK_KEYS, _EVENT_ORDER)
        .with_running_sum("linked", col("step"))
        .where("request_id IS NOT NULL")
        .frame()
        .groupBy(*PAIR_KEYS, "friend_id", "at")
        .agg(F.sum("linked").alias("links"))
        .where("links = 2")
        .selectExpr(
            *PAIR_KEYS,
            "stack(2, at, 1, at + INTERVAL 1 MICROSECOND, -1) AS (at, gained)"
        )
    )
