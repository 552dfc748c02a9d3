"""What the jobs on the whole network shuffle and write, which decides how large it may be."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from kithgraph import settings
from kithgraph.cli import discover_jobs
from kithgraph.graph import cohesion, communities, components, similarity, walks
from kithgraph.operators import requests, suggestions
from kithgraph.operators.network import Network
from kithgraph.plans.sizing import create_input_sized_session
from kithgraph.sources.dataset import Dataset
from tests import brute_force
from tests.support import frame, new_session, to_sorted_rows, write_links
from tests.watching import plan_text, rows_moved, watching

pytestmark = pytest.mark.side_by_side

USER_COUNT = 240
STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.BROADCAST_BYTES_KEY: 0,
}


@pytest.fixture(scope="module")
def groups(tmp_path_factory) -> str:
    """Close groups of twenty users, a few links between them, and a hub."""
    draw = random.Random(8)
    pairs = [
        (user, user // 20 * 20 + draw.randrange(20))
        for user in list(range(USER_COUNT)) * 7
    ]
    pairs += [draw.sample(range(USER_COUNT), 2) for _ in range(60)]
    pairs += [(100, user) for user in range(0, USER_COUNT, 2)]
    return write_links(tmp_path_factory.mktemp("groups"), pairs)


@pytest.fixture(scope="module")
def graph(groups):
    return brute_force.read_graph(groups)


def load_network(spark, data: str) -> Network:
    return Dataset(new_session(spark, STATIC_PLAN_CONF), data).network()


def run_with_row_count(network: Network, operator, *arguments) -> tuple[list, int]:
    """The operator's rows, and the number of rows that it shuffles, writes and returns."""
    with watching(network.spark, rows_moved) as moved:
        result = operator(network, *arguments)
    return to_sorted_rows(result), sum(moved) + rows_moved(result)


def test_larger_inputs_get_more_tasks_and_the_caller_keeps_their_settings(
    spark, tmp_path
):
    with (tmp_path / "links").open("wb") as sparse:
        sparse.truncate(400 * 2**20)
    before = spark.conf.getAll
    assert (
        settings.get_shuffle_partitions(
            create_input_sized_session(spark, str(tmp_path))
        )
        == 100
    )
    assert spark.conf.getAll == before


def test_the_steps_of_third_degree_chains_decide_the_number_of_tasks(
    spark, groups, graph
):
    network = load_network(spark, groups)
    network.spark.conf.set(settings.SALT_BUCKET_ROWS_KEY, 25)
    asked = [(a, b) for a in range(0, USER_COUNT, 10) for b in range(a + 1, USER_COUNT)]
    pairs = frame(network.spark, asked, "user_a bigint, user_b bigint")
    with watching(network.spark, plan_text) as plans:
        found = to_sorted_rows(requests.compute_connection_degrees(network, pairs))
    hops = {
        a: brute_force.shortest_paths(graph, a)[0] for a in range(0, USER_COUNT, 10)
    }
    assert found == [(a, b, hops[a][b] if hops[a][b] <= 3 else None) for a, b in asked]
    (tasks,) = re.findall(r"\(longer#\d+L, (\d+)\), REPARTITION", "".join(plans))
    assert int(tasks) > 30


def test_the_bands_of_ordinary_lists_are_never_grouped(spark, tmp_path, graph):
    pairs = [
        *brute_force.friendships(graph),
        *[(USER_COUNT, friend) for friend in graph[7]],
    ]
    network, graph = load_network(
        spark, write_links(tmp_path, pairs)
    ), brute_force.build_graph(pairs)
    with watching(network.spark, plan_text) as plans:
        found = to_sorted_rows(similarity.similar_friend_lists(network, 0.75, 5))
    assert found and set(found) <= brute_force.similar_pairs(graph, 0.75, 5)
    assert not re.search(r"hashpartitioning\(user_id#\d+L, band", "".join(plans))


def test_suggestions_move_no_row_per_friend_of_a_friend(spark, tmp_path):
    draw = random.Random(9)
    pairs = [draw.sample(range(400), 2) for _ in range(8000)]
    network = load_network(spark, write_links(tmp_path, pairs))
    found, moved = run_with_row_count(network, suggestions.friend_suggestions, 10)
    assert found == brute_force.suggest_friends(brute_force.build_graph(pairs), 10)
    assert moved < 8 * network.entry_count


class FirstWrite(Exception):
    """Ends a job as soon as it shows the session in which it works."""


SIZED_JOBS = [
    "reports_after_changes",
    "mutual_count_at_request_time",
    "refresh_mutual_counts",
    "backtest_friend_suggestions",
]


@pytest.mark.parametrize("name", SIZED_JOBS)
def test_a_job_on_rows_of_ids_works_in_small_tasks(spark, odd_data, name):
    def stop(written):
        raise FirstWrite(written.sparkSession)

    (job,) = [job for job in discover_jobs().values() if job.__name__ == name]
    with watching(spark, stop), pytest.raises(FirstWrite) as stopped:
        job(spark, odd_data)
    (used,) = stopped.value.args
    assert used is not spark
    assert (
        int(used.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
        <= 16 * 2**20
    )


def test_modularity_sweeps_move_no_row_per_friendship(spark, tmp_path):
    cliques = [
        (user, user // 30 * 30 + other) for user in range(120) for other in range(30)
    ]
    network = load_network(spark, write_links(tmp_path, cliques))

    def moved_in_sweep(written) -> int:
        return rows_moved(written) if "promise" in written.columns else 0

    with watching(network.spark, moved_in_sweep) as moved:
        found = to_sorted_rows(communities.modularity_communities(network, 0.003))
    assert {row[0]: row[2] for row in found} == {
        user: user // 30 * 30 for user in range(120)
    }
    assert 0 < max(moved) < 60


def test_a_cascade_of_weak_friendships_moves_no_row_per_side(spark, groups, graph):
    network = load_network(spark, groups)
    found, moved = run_with_row_count(network, cohesion.cohesive_friendships, 4)
    assert found and found == brute_force.k_truss(graph, 4)
    assert moved < 8 * network.entry_count


def test_core_steps_move_no_row_per_user(spark, groups, graph):
    found, moved = run_with_row_count(
        load_network(spark, groups), cohesion.core_numbers
    )
    assert found == brute_force.core_numbers(graph)
    assert moved < 3 * USER_COUNT


def test_circles_move_no_row_per_side_of_a_triangle(spark, groups, graph):
    network = load_network(spark, groups)
    found, moved = run_with_row_count(network, components.friend_circles)
    assert found == brute_force.friend_circles(graph)
    assert moved < 8 * network.entry_count


def test_influence_steps_move_no_row_per_user(spark, groups, graph):
    found, moved = run_with_row_count(
        load_network(spark, groups), walks.influence_rank, 0.005
    )
    assert dict(found) == pytest.approx(brute_force.page_rank(graph), rel=0.005)
    assert moved < 4 * USER_COUNT


def test_a_walk_moves_no_row_per_user(spark, groups):
    found, moved = run_with_row_count(
        load_network(spark, groups), walks.proximity_to_user, 1, 6
    )
    assert len(found) == USER_COUNT and sum(
        score for _, score in found
    ) == pytest.approx(1)
    assert moved < 3 * USER_COUNT


def test_label_votes_move_no_row_per_friendship(spark, groups, graph):
    labels = {user: user for user in graph}
    for _ in range(3):
        votes = {
            user: Counter(labels[one] for one in {user, *graph[user]}) for user in graph
        }
        labels = {
            user: max((n, label) for label, n in votes[user].items())[1]
            for user in graph
        }
    found, moved = run_with_row_count(
        load_network(spark, groups), communities.label_communities, 3
    )
    assert {user: label for user, label, _ in found} == labels
    assert moved < 5 * USER_COUNT
