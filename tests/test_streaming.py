"""Tests for streaming jobs across multiple micro-batches and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from kithgraph.storage.outputs import FINISHED_MARKER
from kithgraph.streaming import activity, friendships
from kithgraph.streaming.runner import Pace
from tests import odd_network
from tests.support import to_sorted_rows, write_input, write_text

STREAMING_JOB_INPUTS = {
    friendships.stream_adjacency_ingest: ["adjacency_lines"],
    friendships.stream_friendship_state: ["friend_changes"],
    friendships.stream_mutual_counts: ["friend_links"],
    friendships.stream_oldest_friend: ["friend_links"],
    activity.stream_answer_requests: ["pair_requests"],
    activity.stream_hourly_changes: ["friend_changes"],
    activity.stream_friending_bursts: ["friend_changes"],
    activity.stream_request_sessions: ["pair_requests"],
    activity.stream_request_conversions: ["pair_requests", "friend_changes"],
}


def write_landing_file(
    landing_dir: Path, input_name: str, file_name: str, rows: list[tuple]
) -> None:
    if input_name == "adjacency_lines":
        write_text(landing_dir / input_name / file_name, [line for _, line in rows])
    else:
        write_input(landing_dir / input_name / file_name, input_name, rows)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.mark.side_by_side
def test_late_request_merges_two_sessions_across_midnight(spark, tmp_path):
    def timestamp_at(minutes: int):
        return odd_network.START_TIME + timedelta(minutes=minutes)

    def run_batch(*minutes: int) -> list[tuple]:
        rows = [
            (1000 + minute, 7, minute % 2, timestamp_at(minute), timestamp_at(9000))
            for minute in minutes
        ]
        write_landing_file(tmp_path, "pair_requests", f"from{minutes[0]}", rows)
        inputs = {"pair_requests": str(tmp_path / "pair_requests")}
        return to_sorted_rows(
            activity.stream_request_sessions(spark, inputs, str(tmp_path / "out"))
        )

    last_session = (7, timestamp_at(71), timestamp_at(71), 1, 1)
    unmerged_sessions = [
        (7, timestamp_at(-45), timestamp_at(-20), 2, 2),
        (7, timestamp_at(40), timestamp_at(40), 1, 1),
    ]
    assert run_batch(-45, -20, 40, 71) == [*unmerged_sessions, last_session]
    assert run_batch(10) == [
        (7, timestamp_at(-45), timestamp_at(40), 4, 2),
        last_session,
    ]


@pytest.mark.side_by_side
def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()

    def add_file_and_await_commit(revision: int, line: str) -> None:
        Path(write_text(tmp_path / "next.txt", [line])).rename(
            landing_dir / f"{revision}.txt"
        )
        deadline = time.monotonic() + 300
        while (
            len(list(output_dir.glob(f"entries/revisions-*/{FINISHED_MARKER}")))
            <= revision
        ):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        inputs = {"adjacency_lines": str(landing_dir)}
        trigger = Pace(every="1 second")
        job = friendships.stream_adjacency_ingest
        future = pool.submit(job, spark, inputs, str(output_dir), pace=trigger)
        try:
            add_file_and_await_commit(0, "1\t2,3")
            add_file_and_await_commit(1, "1\t3,4")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_rows(future.result()) == [(1, 2), (1, 3), (1, 4)]
