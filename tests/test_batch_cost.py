"""Test that micro-batch cost depends on the batch size, not on the size of the stored state."""

from datetime import timedelta

import pytest

from kithgraph.streaming import activity, friendships
from tests.odd_network import START_TIME
from tests.support import new_session
from tests.test_streaming import STREAMING_JOB_INPUTS, write_landing_file
from tests.watching import rows_moved, watching

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
HISTORY_READING_JOBS = [
    job for job in STREAMING_JOB_INPUTS if job != friendships.stream_oldest_friend
]


def make_hub_rows(input_name: str, users: range) -> list[tuple]:
    """Return one row per user that links them to user 0, all within one hour."""
    change_time = START_TIME + timedelta(minutes=5)
    row_builders = {
        "adjacency_lines": lambda user: (user, f"0\t{user}"),
        "friend_links": lambda user: (0, user, START_TIME),
        "pair_requests": lambda user: (user, user, 0, START_TIME, START_TIME),
        "friend_changes": lambda user: (user, user, 0, "add", change_time, change_time),
    }
    return list(map(row_builders[input_name], users))


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", HISTORY_READING_JOBS)
def test_batch_cost_does_not_grow_with_history_size(spark, tmp_path, job):
    spark = new_session(spark, STATIC_PLAN_CONF)
    paths = {
        name: str(tmp_path / name)
        for name in [*STREAMING_JOB_INPUTS[job], "friend_links"]
    }
    # stream_answer_requests materializes the network as three tables before its first batch.
    num_setup_writes = 3 if job is activity.stream_answer_requests else 0

    def run_batch(users: range) -> None:
        for name in paths:
            write_landing_file(
                tmp_path, name, f"from{users.start}", make_hub_rows(name, users)
            )
        job(spark, paths, str(tmp_path / "out"))

    def measure_incremental_cost(history: range) -> int:
        run_batch(history)
        with watching(spark, rows_moved) as row_counts:
            run_batch(range(history.stop, history.stop + 1))
        return sum(row_counts[num_setup_writes:])

    early_cost = measure_incremental_cost(range(1, 300))
    late_cost = measure_incremental_cost(range(301, 3000))
    # Allow a few extra rows, since a key has one version in each directory it was written to.
    assert 0 < early_cost < 100 and late_cost == pytest.approx(early_cost, abs=10)
