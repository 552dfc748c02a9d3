"""Test approximate algorithms against exact results."""

import random
from statistics import median

import pytest

from kithgraph.operators.estimates import estimate_triangles
from kithgraph.sources.dataset import Dataset
from tests import brute_force

pytestmark = pytest.mark.side_by_side


def count_triangles(graph) -> int:
    return sum(len(graph[a] & graph[b]) for a, b in brute_force.friendships(graph)) // 3


def test_sampled_triangle_estimate_is_accurate_and_deterministic(spark, medium_data):
    network = Dataset(spark, medium_data).network()
    exact = count_triangles(brute_force.read_graph(medium_data))
    estimate = estimate_triangles(network, relative_error=0.02)
    assert exact != estimate == pytest.approx(exact, rel=0.05)
    assert estimate == estimate_triangles(network, relative_error=0.02)
