"""Tests for merge jobs with batched, out-of-order and replayed change logs."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from kithgraph.operators.upkeep import StoredEntries, StoredMutualCounts
from kithgraph.plans import upkeep, upkeep_sql
from kithgraph.sources.dataset import get_input_paths
from kithgraph.sources.dataset_sql import FRIEND_CHANGES
from kithgraph.storage.folders import Folder
from kithgraph.storage.keyed import KeyedTable
from tests import brute_force, odd_network
from tests.support import (
    assert_matches_sql,
    to_sorted_rows,
    run_sql,
    write_input,
    write_inputs,
)


def write_overlapping_batches(
    batch_dir: Path, odd_data: str, log_name: str
) -> list[dict[str, str]]:
    """Write three overlapping batches covering the change log and return each run's inputs."""
    rows = odd_network.inputs()[log_name]
    batches = [rows[1::2], rows[0::2], rows[1::3]]
    return [
        get_input_paths(odd_data)
        | {log_name: write_input(batch_dir / f"{batch_id}.parquet", log_name, batch)}
        for batch_id, batch in enumerate(batches)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "log", "statement", "valid"),
    [
        (
            upkeep.merge_friend_changes,
            "friend_changes",
            upkeep_sql.MERGED_ENTRIES,
            "user_id <> friend_id AND change_type IN ('add', 'remove')",
        ),
        (
            upkeep.merge_profile_changes,
            "profile_changes",
            upkeep_sql.MERGED_PROFILES,
            "user_id IS NOT NULL AND change_type IN ('upsert', 'delete')",
        ),
    ],
    ids=["friends", "profiles"],
)
def test_merge_result_is_independent_of_batch_order(
    spark, odd_data, tmp_path, job, log, statement, valid
):
    for inputs in write_overlapping_batches(tmp_path, odd_data, log):
        merged_df = job(spark, inputs, str(tmp_path / "out"))
    assert_matches_sql(merged_df, statement, odd_data)

    rejected_df = KeyedTable.open(spark, str(tmp_path / "out" / "rejected")).read()
    expected_sql = f"""
        SELECT DISTINCT * FROM {log} WHERE ({valid} AND changed_at IS NOT NULL) IS NOT true
    """
    assert_matches_sql(rejected_df.drop("reason", "revision"), expected_sql, odd_data)
    reason_counts = Counter(
        reason for (reason,) in to_sorted_rows(rejected_df.select("reason"))
    )
    assert reason_counts.keys() >= {"missing_user", "missing_time", "unknown_type"}


def test_interrupted_merge_leaves_last_committed_table_readable(
    spark, odd_data, tmp_path, monkeypatch
):
    first_inputs, second_inputs, _ = write_overlapping_batches(
        tmp_path, odd_data, "friend_changes"
    )
    output_dir = str(tmp_path / "out")
    committed_rows = to_sorted_rows(
        upkeep.merge_friend_changes(spark, first_inputs, output_dir)
    )
    original_write_note = Folder.write_note

    def fail_before_commit_marker(folder: Folder, *args: str) -> None:
        if f"{output_dir}/entries/" in folder.path:
            raise InterruptedError
        original_write_note(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_note", fail_before_commit_marker)
        upkeep.merge_friend_changes(spark, second_inputs, output_dir)

    assert (
        to_sorted_rows(StoredEntries(Folder(spark, f"{output_dir}/entries")).read())
        == committed_rows
    )
    merged_df = upkeep.merge_friend_changes(spark, second_inputs, output_dir)
    assert_matches_sql(merged_df, upkeep_sql.MERGED_ENTRIES, odd_data)


@pytest.mark.side_by_side
def test_incremental_refresh_matches_full_recompute(large, odd_data, tmp_path):
    output_dir = str(tmp_path / "out")
    batch_results = [
        to_sorted_rows(upkeep.refresh_mutual_counts(large, inputs, output_dir))
        for inputs in write_overlapping_batches(tmp_path, odd_data, "friend_changes")
    ]
    assert batch_results[0] and batch_results[1] and not batch_results[2]

    latest_changes_sql = (
        f"WITH {FRIEND_CHANGES} SELECT user_a, user_b, change_type FROM winning_changes"
    )
    edge_states = dict.fromkeys(
        brute_force.friendships(brute_force.read_graph(odd_data)), "add"
    )
    edge_states |= {
        (a, b): change_type
        for a, b, change_type in to_sorted_rows(run_sql(latest_changes_sql, odd_data))
    }
    graph = brute_force.build_graph(
        pair for pair, change_type in edge_states.items() if change_type == "add"
    )
    stored_df = StoredMutualCounts(Folder(large, f"{output_dir}/mutual_counts")).read()
    expected = [
        (a, b, len(graph[a] & graph[b])) for a, b in brute_force.friendships(graph)
    ]
    assert to_sorted_rows(stored_df) == expected


@pytest.mark.side_by_side
def test_daily_snapshot_includes_changes_through_end_of_day(large, tmp_path):
    midnight = odd_network.START_TIME
    before_midnight = midnight - timedelta(microseconds=1)
    # These profiles are synthetic test data.
    data_dir = write_inputs(
        tmp_path,
        adjacency_lines=[(1, "1\t2")],
        profile_lines=[
            (1, "1,Ada,,1 Oak Street,Akron,Ohio,,,,"),
            (2, "2,,,,,,,,,1/1/1916"),
        ],
        friend_changes=[
            (1, 3, 1, "add", before_midnight, midnight),
            (2, 2, 1, "remove", midnight, midnight),
        ],
        profile_changes=[
            (
                1,
                3,
                "upsert",
                "Sam",
                None,
                None,
                None,
                "11/5/1976",
                before_midnight,
                midnight,
            ),
            (
                2,
                1,
                "upsert",
                "Ada",
                "2 Elm Street",
                "Waco",
                "Texas",
                None,
                midnight,
                midnight,
            ),
        ],
    )
    before_df = upkeep.top_users_on_day(large, data_dir, day=before_midnight.date())
    after_df = upkeep.top_users_on_day(large, data_dir, day=midnight.date())
    assert to_sorted_rows(before_df) == [(1, "1 Oak Street", "Akron", "Ohio", 100)]
    assert to_sorted_rows(after_df) == [(1, "2 Elm Street", "Waco", "Texas", 40)]
