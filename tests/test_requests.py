"""Tests for point-in-time pair requests on frequently changing friendships."""

import random
from datetime import timedelta

from kithgraph.plans.requests import mutual_count_at_request_time
from kithgraph.plans.requests_sql import MUTUAL_COUNT_AT_REQUEST_TIME
from tests.odd_network import START_TIME
from tests.support import assert_matches_sql, write_inputs


def test_point_in_time_mutual_counts_with_high_churn_friendships(large, tmp_path):
    def timestamp_at(micros: int):
        return START_TIME + timedelta(microseconds=micros)

    rng = random.Random(8)
    changes = [
        (0, rng.choice([1, 2]), rng.choice(["add", "remove"]), timestamp_at(n))
        for n in range(400)
    ]
    requests = [
        (rng.choice([1, 2]), user, timestamp_at(rng.randrange(420)))
        for user in range(3, 60)
    ]
    requests += [
        (1, 2, timestamp_at(micros))
        for micros in (7, 7, 8, 9, 10, 11, 12, 50, 399, 400)
    ]
    requests += [(0, 1, timestamp_at(micros)) for micros in range(-2, 402, 3)]
    data_dir = write_inputs(
        tmp_path,
        friend_links=[(1, 2, None), *[(0, user, None) for user in range(2, 50)]],
        friend_changes=[
            (change_id, *change, START_TIME) for change_id, change in enumerate(changes)
        ],
        pair_requests=[
            (request_id, *request, START_TIME)
            for request_id, request in enumerate(requests)
        ],
    )
    actual_df = mutual_count_at_request_time(large, data_dir)
    assert_matches_sql(actual_df, MUTUAL_COUNT_AT_REQUEST_TIME, data_dir)
