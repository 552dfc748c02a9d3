"""People you may know: the exact top-k non-friends of each user by mutual friend count.

Enumerating all friends of friends is infeasible, since a single hub of degree d produces d squared
pairs. Define a user's *idols* as the friends who are popular and have a higher degree than the
user; the user is their *follower*. A mutual friend is then either an idol of both users, or not.

* Mutual friends of the second kind are few enough to enumerate: such a friend is either not
  popular, or has one of the two users among their few higher-degree neighbors.
* Shared idols are counted by intersecting two short arrays, for the pairs found above and for a
  shortlist of the pairs whose only mutual friends are shared idols.

To build the shortlist, sort a user's idols by descending degree and take two of them. Rank their
common followers by how many of the preceding idols they follow, then by id. If the two are the
last idols that a candidate shares with the user, this rank reflects the candidate's true count,
and everyone ranked higher also outranks the candidate in the final result, unless they are the
user or an existing friend. The first `count + 1 + friend_count` positions therefore contain every
candidate who can reach the top k. A candidate who shares one idol is found the same way, among
that idol's followers ordered by id. Users with the same idol prefix share one ranking, which
reduces the cost of a hub from d squared to d. Two idols with many common followers have few
preceding idols, so long rankings are few in number.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    sort_array,
    struct,
    when,
)

from kithgraph import settings
from kithgraph.functions.arrays import runs
from kithgraph.operators.network import Network
from kithgraph.operators.ordered import OrderedGroups, top_k_per_group
from kithgraph.operators.packets import Post, rows_per_block
from kithgraph.operators.pairs import ENTRY_KEYS, symmetrize_pairs
from kithgraph.operators.skew import (
    SELF_JOIN_BUCKET_ROWS,
    HotKeys,
    grid_join,
    lookup_join,
)
from kithgraph.storage.scratch import materialize, save_scratch_table, compute_and_save

# A user is popular if their degree exceeds this multiple of the mean degree.
_POPULARITY_THRESHOLD = 10

_LAST_TWO_IDOL_COLUMNS = ["idol", "second"]
_RANKING_KEYS = [*_LAST_TWO_IDOL_COLUMNS, "before"]

_SHARED_IDOL_COUNT_SQL = "ifnull(array_size(array_intersect({}, {})), 0)"
# Sentinel used in place of the shared idol count when the two users are already friends.
_ALREADY_FRIENDS = -1
# Memory required per evidence row during ranking.
_EVIDENCE_ROW_BYTES = 64


def friend_suggestions(
    network: Network, count: int, popular_above: int | None = None
) -> DataFrame:
    """Return `(user_id, rank_no, suggested_id, mutual_count)`, breaking ties by lower id.

    `popular_above` is a degree threshold that affects only performance, never the result.
    """
    if popular_above is None:
        popular_above = (
            _POPULARITY_THRESHOLD * network.entry_count // max(network.user_count, 1)
        )
    top_candidates = compute_and_save(
        network.spark, lambda: _rank_candidates_in_blocks(network, count, popular_above)
    )
    ranked = top_candidates.frame
    if (is_hub := network.hubs.is_hot("user_id")) is not None:
        order = [desc("mutual_count"), "suggested_id"]
        hub_suggestions = top_k_per_group(
            ranked.where(is_hub), ["user_id"], order, count
        )
        ranked = ranked.where(~is_hub).unionByName(hub_suggestions)
    return ranked


def _rank_candidates_in_blocks(
    network: Network, count: int, popular_above: int
) -> DataFrame:
    """Partition evidence into blocks by user and rank it per block. Hubs are salted across blocks.

    An evidence row holds a user, a candidate, and counts of enumerated `paths` and `shared` idols.
    It is shuffled once, and only the top candidates are written.
    """
    entries = materialize(_with_idol_flag(network, popular_above))
    idols = materialize(_collect_idols(entries))
    paths, path_count = _build_path_evidence(network, entries, idols, popular_above)
    evidence = paths.union(_build_shortlist(network, idols, count)).union(
        network.entries.selectExpr(*ENTRY_KEYS, "0", str(_ALREADY_FRIENDS))
    )
    max_shortlist_rows = expr(
        f"sum(size(idols) * (size(idols) + 1L) DIV 2 * (friend_count + {count + 1}))"
    )
    estimated_rows = (
        path_count
        + (idols.agg(max_shortlist_rows).first()[0] or 0)
        + network.entry_count
    )
    partitioner = Post(network.spark, estimated_rows * _EVIDENCE_ROW_BYTES)
    block = partitioner.block_of(
        "user_id", when(network.hubs.slices("user_id") > 1, col("friend_id"))
    )
    schema = "user_id bigint, rank_no int, suggested_id bigint, mutual_count bigint"
    return rows_per_block(
        partitioner.deal(evidence, block, _aggregate_evidence),
        partial(_select_top_candidates, count),
        schema,
    )


def _aggregate_evidence(
    users: np.ndarray, candidates: np.ndarray, paths: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate the evidence to one row per user and candidate, sorted by those keys."""
    user_codes, candidate_codes = (
        np.unique(ids, return_inverse=True)[1] for ids in (users, candidates)
    )
    pair_codes = user_codes * len(candidate_codes) + candidate_codes
    order = np.argsort(pair_codes)
    group_starts, _ = runs(pair_codes[order])
    return (
        users[order[group_starts]],
        candidates[order[group_starts]],
        np.add.reduceat(paths[order], group_starts),
        np.minimum.reduceat(shared[order], group_starts),
    )


def _select_top_candidates(count: int, *evidence: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each user's top `count` non-friends, with their ranks and mutual friend counts."""
    users, candidates, paths, shared = _aggregate_evidence(*evidence)
    is_non_friend = shared != _ALREADY_FRIENDS
    mutual_counts = np.where(is_non_friend, paths + shared, 0)
    group_offsets = np.repeat(*runs(users))
    order = np.argsort(
        group_offsets * (mutual_counts.max() + 1) - mutual_counts, kind="stable"
    )
    ranks = np.arange(len(order)) - group_offsets + 1
    is_top_k = (ranks <= count) & is_non_friend[order]
    top_indices = order[is_top_k]
    return (
        users[top_indices],
        ranks[is_top_k],
        candidates[top_indices],
        mutual_counts[top_indices],
    )


def _with_idol_flag(network: Network, popular_above: int) -> DataFrame:
    """Return entries with the user's `friend_count`, the friend's `popularity`, and `is_idol`."""
    entries = network.with_friend_counts(network.friendships).selectExpr(
        """stack(2, user_a, user_b, friend_count_a, friend_count_b,
                    user_b, user_a, friend_count_b, friend_count_a)
           AS (user_id, friend_id, friend_count, popularity)"""
    )
    ranks_higher_sql = "struct(popularity, friend_id) > struct(friend_count, user_id)"
    return entries.withColumn(
        "is_idol", expr(f"popularity > {popular_above} AND {ranks_higher_sql}")
    )


def _collect_idols(entries: DataFrame) -> DataFrame:
    """Collect each user's `idols` into an array sorted by descending popularity."""
    sorted_idols = sort_array(
        collect_list(struct("popularity", "friend_id")), asc=False
    )
    grouped = entries.where("is_idol").groupBy("user_id", "friend_count")
    return grouped.agg(sorted_idols["friend_id"].alias("idols"))


def _build_path_evidence(
    network: Network, entries: DataFrame, idols: DataFrame, popular_above: int
) -> tuple[DataFrame, int]:
    """Return evidence for each mutual friend who is not an idol of both users, and its row count.

    A user's `peers` are the friends who are not their followers: all of the few friends of a
    non-popular user, and only the higher-degree friends of a popular one.
    """
    user_struct = struct("user_id", "idols")
    peers = save_scratch_table(
        network.attach(
            entries.where("NOT is_idol"), idols.drop("friend_count"), "user_id", "left"
        )
        # The output is far larger than the input, so partitions must not be coalesced by input size.
        .repartition(settings.get_shuffle_partitions(network.spark), "friend_id")
        .groupBy("friend_id", "popularity")
        .agg(collect_list(user_struct).alias("peers")),
        paths=expr("ifnull(sum(size(peers) * (2 * popularity - size(peers) - 1)), 0)"),
    )
    peer_pairs = peers.frame.selectExpr(
        "peers", "posexplode(peers) AS (place, a)"
    ).selectExpr("a", "explode(slice(peers, place + 2, size(peers))) AS b")
    followers = idols.select("user_id", "idols", explode("idols").alias("friend_id"))
    popular_users = peers.frame.where(f"popularity > {popular_above}")
    follower_peer_pairs = lookup_join(
        followers, popular_users, ["friend_id"], "left", network.hubs
    ).select(user_struct, explode("peers"))
    pairs = peer_pairs.union(follower_peer_pairs).selectExpr(
        "a.user_id AS user_a",
        "b.user_id AS user_b",
        "1 AS paths",
        f"{_SHARED_IDOL_COUNT_SQL.format('a.idols', 'b.idols')} AS shared",
    )
    return symmetrize_pairs(pairs), peers.figures["paths"]


def _assign_rankings(idols: DataFrame, count: int) -> DataFrame:
    """Return each user's ranking keys, with the number of positions needed as `places`.

    In a single-idol ranking, `second` equals `idol`.
    """
    return (
        idols.selectExpr("*", "posexplode(idols) AS (index, idol)")
        .selectExpr(
            "*", "posexplode(slice(idols, 1, index + 1)) AS (second_index, second)"
        )
        .selectExpr(
            "user_id",
            "idols",
            *_LAST_TWO_IDOL_COLUMNS,
            "slice(idols, 1, if(second = idol, 0, second_index)) AS before",
            f"friend_count + {count + 1} AS places",
        )
    )


def _get_ranking_candidates(user_rankings: DataFrame) -> DataFrame:
    """Return each ranking's followers, with `lacks` counting the preceding idols they don't follow."""
    rankings = user_rankings.groupBy(_RANKING_KEYS).agg(F.max("places").alias("places"))
    followers = user_rankings.selectExpr(
        *_LAST_TWO_IDOL_COLUMNS, "user_id AS follower", "before AS also_follows"
    )
    hot_idol_pairs = HotKeys.find(
        rankings, _LAST_TWO_IDOL_COLUMNS, SELF_JOIN_BUCKET_ROWS
    )
    return grid_join(
        rankings, followers, _LAST_TWO_IDOL_COLUMNS, hot_idol_pairs
    ).selectExpr(
        *_RANKING_KEYS,
        "places",
        "size(array_except(before, also_follows)) AS lacks",
        "follower",
    )


def _build_shortlist(network: Network, idols: DataFrame, count: int) -> DataFrame:
    """Return evidence for every suggestion whose mutual friends are all idols of both users."""
    user_rankings = _assign_rankings(idols, count)
    is_hub = network.hubs.is_hot("idol")
    groups = OrderedGroups.of(
        _get_ranking_candidates(user_rankings),
        _RANKING_KEYS,
        ["lacks", "follower"],
        is_hub,
    )
    # Bucket positions into power-of-two tiers, so a user joins at most twice as many rows as needed.
    top_followers = save_scratch_table(
        groups.with_position("place")
        .where("place <= places")
        .frame()
        .selectExpr(*_RANKING_KEYS, "length(bin(place)) AS tier", "place", "follower")
    )
    follower_idols = idols.selectExpr("user_id AS follower", "idols AS their_idols")
    hot_followers = HotKeys.find_in_saved(top_followers, ["follower"])
    ranked = materialize(
        lookup_join(
            top_followers.frame, follower_idols, ["follower"], hot=hot_followers
        )
    )
    user_tiers = user_rankings.withColumn(
        "tier", expr("explode(sequence(1, length(bin(places))))")
    )
    joined = grid_join(user_tiers, ranked, [*_RANKING_KEYS, "tier"])
    return joined.where("place <= places AND user_id != follower").selectExpr(
        "user_id",
        "follower",
        "0",
        _SHARED_IDOL_COUNT_SQL.format("idols", "their_idols"),
    )
