"""Brute-force reference implementations of the graph algorithms, using adjacency sets."""

from collections import Counter
from collections.abc import Iterable
from itertools import combinations, permutations

import numpy as np
import pyarrow.parquet as pq

Graph = dict[int, set[int]]


def build_graph(pairs: Iterable[tuple]) -> Graph:
    graph: Graph = {}
    for a, b in pairs:
        if None not in (a, b) and a != b:
            graph.setdefault(a, set()).add(b)
            graph.setdefault(b, set()).add(a)
    return graph


def read_graph(folder: str) -> Graph:
    links = pq.read_table(f"{folder}/friend_links.parquet").to_pydict()
    return build_graph(zip(links["user_id"], links["friend_id"], strict=True))


def friendships(graph: Graph) -> list[tuple[int, int]]:
    return sorted(
        (user, friend) for user in graph for friend in graph[user] if user < friend
    )


def shortest_paths(graph: Graph, source: int) -> tuple[dict[int, int], Counter]:
    """Return the BFS distance and the number of shortest paths to each reachable user."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for user in queue:
        for friend in graph[user]:
            if friend not in distances:
                distances[friend] = distances[user] + 1
                queue.append(friend)
            if distances[friend] == distances[user] + 1:
                path_counts[friend] += path_counts[user]
    return distances, path_counts


def connected_components(graph: Graph) -> list[tuple[int, int, int]]:
    reachable = {user: shortest_paths(graph, user)[0] for user in graph}
    return sorted(
        (user, min(members), len(members)) for user, members in reachable.items()
    )


def friend_circles(graph: Graph) -> list[tuple]:
    return [
        (user, *row)
        for user in sorted(graph)
        for row in connected_components(
            {friend: graph[friend] & graph[user] for friend in graph[user]}
        )
    ]


def page_rank(graph: Graph) -> dict[int, float]:
    users = list(graph)
    transition_matrix = np.array(
        [[(dst in graph[src]) / len(graph[src]) for src in users] for dst in users]
    )
    teleport = np.full(len(users), 0.15 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * transition_matrix, teleport)
    return dict(zip(users, scores, strict=True))


def core_numbers(graph: Graph) -> list[tuple[int, int]]:
    cores, remaining, k = {}, set(graph), 0
    while remaining:
        cores |= dict.fromkeys(remaining, k)
        k += 1
        while low_degree_users := {
            user for user in remaining if len(graph[user] & remaining) < k
        }:
            remaining -= low_degree_users
    return sorted(cores.items())


def k_truss(graph: Graph, min_support: int) -> list[tuple[int, int, int]]:
    rows = [(a, b, len(graph[a] & graph[b])) for a, b in friendships(graph)]
    supported_edges = [(a, b) for a, b, support in rows if support >= min_support]
    return (
        rows
        if len(supported_edges) == len(rows)
        else k_truss(build_graph(supported_edges), min_support)
    )


def maximal_cliques(graph: Graph, min_size: int) -> list[tuple[str, int]]:
    results, cliques = [], [(user,) for user in graph]
    for clique in cliques:
        mutual_friends = set.intersection(*[graph[user] for user in clique])
        cliques += [(*clique, user) for user in mutual_friends if user > clique[-1]]
        if not mutual_friends and len(clique) >= min_size:
            results.append((",".join(map(str, clique)), len(clique)))
    return sorted(results)


def betweenness(graph: Graph) -> dict[int, float]:
    bfs_results = {user: shortest_paths(graph, user) for user in graph}
    scores = dict.fromkeys(graph, 0.0)
    for src, dst in permutations(graph, 2):
        (src_distances, src_path_counts), (dst_distances, dst_path_counts) = (
            bfs_results[src],
            bfs_results[dst],
        )
        for user in src_distances.keys() & dst_distances.keys() - {src, dst}:
            if src_distances[user] + dst_distances[user] == src_distances[dst]:
                scores[user] += (
                    src_path_counts[user] * dst_path_counts[user] / src_path_counts[dst]
                )
    return {
        user: score / (len(graph) - 1) / (len(graph) - 2)
        for user, score in scores.items()
    }


def betweenness_by_levels(graph: Graph) -> dict[int, float]:
    """Compute `betweenness` with Brandes' algorithm, for graphs of a few thousand users."""
    user_index = {user: index for index, user in enumerate(graph)}
    all_src, all_dst = np.array(
        [(user_index[a], user_index[b]) for a in graph for b in graph[a]]
    ).T
    scores = np.zeros(len(graph))
    for source in range(len(graph)):
        path_counts, dependencies = np.zeros((2, len(graph)))
        path_counts[source], levels = 1, []
        frontier = path_counts > 0
        src = all_src
        dst = all_dst
        while frontier.any():
            unvisited = path_counts[dst] == 0
            src, dst = src[unvisited], dst[unvisited]
            levels.append((src[frontier[src]], dst[frontier[src]]))
            new_path_counts = np.bincount(
                levels[-1][1], path_counts[levels[-1][0]], len(graph)
            )
            frontier = new_path_counts > 0
            path_counts = path_counts + new_path_counts
        for src, dst in reversed(levels[1:]):
            np.add.at(
                dependencies,
                src,
                path_counts[src] / path_counts[dst] * (1 + dependencies[dst]),
            )
        scores += dependencies
    return dict(zip(graph, scores / (len(graph) - 1) / (len(graph) - 2), strict=True))


def modularity(graph: Graph, communities: dict[int, int]) -> float:
    edge_communities = [
        (communities[user], communities[friend])
        for user in graph
        for friend in graph[user]
    ]
    volumes = Counter(src for src, _ in edge_communities)
    internal_fraction = sum(src == dst for src, dst in edge_communities) / len(
        edge_communities
    )
    return internal_fraction - sum(
        (volume / len(edge_communities)) ** 2 for volume in volumes.values()
    )


def suggest_friends(graph: Graph, top_k: int) -> list[tuple[int, int, int, int]]:
    rows = []
    for user in sorted(graph):
        non_friends = graph.keys() - graph[user] - {user}
        ranked = sorted(
            (-len(graph[user] & graph[candidate]), candidate)
            for candidate in non_friends
        )
        top_candidates = enumerate(ranked[:top_k], start=1)
        rows += [
            (user, rank, candidate, -neg_mutual_count)
            for rank, (neg_mutual_count, candidate) in top_candidates
            if neg_mutual_count
        ]
    return rows


def similar_pairs(graph: Graph, min_similarity: float, min_friends: int) -> set[tuple]:
    users = sorted(user for user in graph if len(graph[user]) >= min_friends)
    rows = (
        (
            a,
            b,
            len(graph[a] & graph[b]),
            len(graph[a] & graph[b]) / len(graph[a] | graph[b]),
        )
        for a, b in combinations(users, 2)
    )
    return {row for row in rows if row[-1] >= min_similarity}


def area_under_curve(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    positives, negatives = list(positives), sorted(negatives)
    negatives_below = [
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    ]
    return float(np.mean(negatives_below)) / len(negatives)
