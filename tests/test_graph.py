"""Test the graph algorithms against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest

from kithgraph import settings
from kithgraph.operators.suggestions import friend_suggestions
from kithgraph.plans import structure
from kithgraph.sources.dataset import Dataset
from kithgraph.storage.scratch import CHECKPOINT_DIR_KEY
from tests import brute_force
from tests.support import to_sorted_rows, write_links
from tests.watching import watching

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def graph(odd_data):
    return brute_force.read_graph(odd_data)


def test_reaches_high_modularity_on_large_sparse_communities(spark, tmp_path):
    rng = random.Random(1)

    def sample_friend(user: int) -> int:
        in_same_community = rng.random() < 0.7
        return (
            user // 500 * 500 + rng.randrange(500)
            if in_same_community
            else rng.randrange(5000)
        )

    pairs = [(user, sample_friend(user)) for user in range(5000) for _ in range(5)]
    rows = to_sorted_rows(
        structure.modularity_communities(spark, write_links(tmp_path, pairs))
    )
    coarsest_level = {user: community for user, _, community, _, _ in rows}
    assert (
        brute_force.modularity(brute_force.build_graph(pairs), coarsest_level) >= 0.60
    )


def test_core_numbers_converge_in_few_iterations_on_long_paths(spark, tmp_path):
    path_edges = pairwise(range(2000))
    cycle_edges = [*pairwise(range(3000, 3100)), (3000, 3099)]
    leaf_edges = [(user, 2000 + user // 4) for user in range(0, 2000, 4)]
    data_dir = write_links(
        tmp_path, [*path_edges, *leaf_edges, *cycle_edges, (1999, 3000)]
    )
    with watching(spark, repr) as writes:
        actual = dict(to_sorted_rows(structure.core_numbers(spark, data_dir)))
    assert actual == {
        user: 1 if user < 3000 else 2 for user in brute_force.read_graph(data_dir)
    }
    assert len(writes) < 60


def test_influence_rank_matches_exact_pagerank_within_tolerance(large, odd_data, graph):
    scores = dict(to_sorted_rows(structure.influence_rank(large, odd_data)))
    assert scores == pytest.approx(brute_force.page_rank(graph), rel=0.005)


def test_influence_rank_converges_on_star_where_power_iteration_oscillates(
    spark, tmp_path
):
    star = [(0, leaf) for leaf in range(1, 300)]
    scores = dict(
        to_sorted_rows(structure.influence_rank(spark, write_links(tmp_path, star)))
    )
    assert scores == pytest.approx(
        brute_force.page_rank(brute_force.build_graph(star)), rel=0.005
    )


def test_core_numbers(large, odd_data, graph):
    assert to_sorted_rows(
        structure.core_numbers(large, odd_data)
    ) == brute_force.core_numbers(graph)


@pytest.mark.parametrize("min_support", [1, 3])
def test_cohesive_friendships(large, odd_data, graph, min_support):
    actual = to_sorted_rows(
        structure.cohesive_friendships(large, odd_data, min_support=min_support)
    )
    assert actual and actual == brute_force.k_truss(graph, min_support)


def test_friend_circles(large, odd_data, graph):
    assert to_sorted_rows(
        structure.friend_circles(large, odd_data)
    ) == brute_force.friend_circles(graph)


@pytest.mark.parametrize("min_size", [3, 5])
def test_close_friend_groups(large, odd_data, graph, min_size):
    actual = to_sorted_rows(
        structure.close_friend_groups(large, odd_data, min_size=min_size)
    )
    assert actual and actual == brute_force.maximal_cliques(graph, min_size)


def test_finds_large_clique_without_enumerating_subsets(spark, tmp_path):
    data_dir = write_links(tmp_path, combinations(range(60), 2))
    members = ",".join(map(str, range(60)))
    assert to_sorted_rows(structure.close_friend_groups(spark, data_dir)) == [
        (members, 60)
    ]


def test_clique_search_splits_dense_neighbourhood_into_multiple_passes(spark, tmp_path):
    independent_sets = [range(start, start + 3) for start in range(0, 24, 3)]
    pairs = [
        (src, dst) for src, dst in combinations(range(24), 2) if src // 3 != dst // 3
    ]
    spark.conf.set(settings.SALT_BUCKET_ROWS_KEY, 100)
    with watching(spark, lambda df: "tried" in df.columns) as search_passes:
        actual = to_sorted_rows(
            structure.close_friend_groups(spark, write_links(tmp_path, pairs))
        )
    assert actual == sorted(
        (",".join(map(str, clique)), 8) for clique in product(*independent_sets)
    )
    assert 1 < sum(search_passes) < 8


@pytest.mark.parametrize(
    "job",
    [
        structure.connected_components,
        structure.cohesive_friendships,
        structure.friend_circles,
        structure.close_friend_groups,
        structure.modularity_communities,
    ],
)
def test_job_retains_only_result_and_two_network_checkpoints(
    spark, odd_data, tmp_path, job
):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    spark.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert to_sorted_rows(job(spark, odd_data))
    assert len(list(tmp_path.glob("*/table-*"))) == 3


def test_long_path_is_single_connected_component(spark, tmp_path):
    users = random.Random(3).sample(range(10, 5000), 600)
    actual = to_sorted_rows(
        structure.connected_components(spark, write_links(tmp_path, pairwise(users)))
    )
    assert actual == [(user, min(users), len(users)) for user in sorted(users)]


def test_bfs_reaches_end_of_long_path(large, tmp_path):
    pairs = [*[(1, leaf) for leaf in range(100, 200)], *pairwise(range(1, 27))]
    actual = to_sorted_rows(
        structure.degrees_of_separation(large, write_links(tmp_path, pairs))
    )
    path_rows = [(user, user - 1, user - 1) for user in range(2, 27)]
    assert actual == [
        (1, 0, None),
        *path_rows,
        *[(leaf, 1, 1) for leaf in range(100, 200)],
    ]


def test_isolated_source_returns_empty_result(spark, odd_data):
    assert (
        to_sorted_rows(structure.degrees_of_separation(spark, odd_data, source=97))
        == []
    )
    assert to_sorted_rows(structure.proximity_to_user(spark, odd_data, source=97)) == []


def test_random_walk_respects_step_limit(spark, tmp_path):
    data_dir = write_links(tmp_path, pairwise(range(1, 9)))
    scores = dict(to_sorted_rows(structure.proximity_to_user(spark, data_dir, steps=3)))
    assert sorted(scores) == [1, 2, 3, 4]
    assert sum(scores.values()) == pytest.approx(1)


def test_community_levels_are_nested_and_report_correct_modularity(
    large, odd_data, graph
):
    rows = to_sorted_rows(structure.modularity_communities(large, odd_data))
    level_numbers = sorted({row[1] for row in rows})
    levels = [
        {row[0]: row[2] for row in rows if row[1] == level_number}
        for level_number in level_numbers
    ]
    scores = [brute_force.modularity(graph, level) for level in levels]

    assert level_numbers == list(range(1, len(levels) + 1))
    assert len(rows) == len(graph) * len(levels)
    assert scores == sorted(scores) and scores[-1] > 0.42
    for _, level_number, community, size, modularity in rows:
        members = [
            user
            for user, user_community in levels[level_number - 1].items()
            if user_community == community
        ]
        assert (community, size) == (min(members), len(members))
        assert modularity == pytest.approx(scores[level_number - 1])
    for finer, coarser in pairwise(levels):
        assert all(coarser[user] == coarser[finer[user]] for user in graph)


def test_modularity_communities_recover_ring_of_cliques(spark, tmp_path):
    clique_starts = range(0, 48, 6)
    pairs = [
        pair
        for start in clique_starts
        for pair in combinations(range(start, start + 6), 2)
    ]
    pairs += [(start, (start + 7) % 48) for start in clique_starts]
    rows = to_sorted_rows(
        structure.modularity_communities(spark, write_links(tmp_path, pairs))
    )
    coarsest_level = {user: community for user, _, community, _, _ in rows}
    assert Counter(coarsest_level.values()) == dict.fromkeys(clique_starts, 6)


@pytest.mark.parametrize(("popular_above", "count"), [(0, 2), (7, 10)])
def test_suggestions_are_exact_for_any_hub_degree_threshold(
    large, odd_data, graph, popular_above, count
):
    result_df = friend_suggestions(
        Dataset(large, odd_data).network(), count, popular_above
    )
    assert to_sorted_rows(result_df) == brute_force.suggest_friends(graph, count)


def test_suggestions_are_exact_with_many_overlapping_hubs(spark, tmp_path):
    rng = random.Random(4)
    hubs = rng.sample(range(300), 9)
    pairs = [(hub, user) for hub in hubs for user in range(300) if rng.random() < 0.45]
    pairs += [(user, friend) for user in range(280, 300) for friend in range(25)]
    pairs += [rng.sample(range(300), 2) for _ in range(200)]
    network = Dataset(spark, write_links(tmp_path, pairs)).network()
    expected = brute_force.suggest_friends(brute_force.build_graph(pairs), 10)
    assert to_sorted_rows(friend_suggestions(network, 10, popular_above=40)) == expected
