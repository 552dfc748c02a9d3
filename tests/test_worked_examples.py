"""Small test cases with hand-computed expected results. All profiles are synthetic."""

import math
from datetime import date, timedelta

import pytest

from kithgraph.plans import audits, reports, requests, stages, structure, ties, upkeep
from kithgraph.sources.dataset import Dataset, get_input_paths
from tests.odd_network import START_TIME
from tests.support import (
    read_report_lines,
    to_sorted_rows,
    write_inputs,
    write_links,
    write_text,
)

pytestmark = pytest.mark.side_by_side


def timestamp_at_hour(hour: int):
    return START_TIME + timedelta(hours=hour)


def lines(*texts: str) -> list[tuple]:
    return list(enumerate(texts))


def test_address_history(large, tmp_path):
    def make_change(
        change_id: int, hour: int, street: str | None, change_type: str = "upsert"
    ) -> tuple:
        return (
            change_id,
            1,
            change_type,
            "Ada",
            street,
            "Akron",
            "",
            None,
            timestamp_at_hour(hour),
            timestamp_at_hour(9),
        )

    data_dir = write_inputs(
        tmp_path,
        profile_lines=lines("1,Ada,,Old,Akron", "1,Ada,,Oak,Akron"),
        profile_changes=[
            make_change(1, 1, "Oak"),
            make_change(3, 2, "Elm"),
            make_change(2, 2, "Ash"),
            make_change(4, 3, None, "delete"),
            make_change(5, 4, "Elm"),
            make_change(6, 5, "Fir", "UPSERT"),
        ],
    )
    assert to_sorted_rows(upkeep.address_history(large, data_dir)) == [
        (1, 1, "Oak", "Akron", None, None, timestamp_at_hour(2)),
        (1, 2, "Elm", "Akron", None, timestamp_at_hour(2), timestamp_at_hour(3)),
        (1, 3, "Elm", "Akron", None, timestamp_at_hour(4), None),
    ]


def test_connection_degrees_on_path_graph(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        friend_links=[(user, user + 1, None) for user in range(1, 5)],
        pair_requests=[
            (other_user, other_user, 1, None, START_TIME)
            for other_user in (1, 2, 3, 4, 5, 99)
        ],
    )
    actual = to_sorted_rows(requests.request_connection_degree(spark, data_dir))
    assert actual == [(1, 2, 1), (1, 3, 2), (1, 4, 3), (1, 5, None), (1, 99, None)]


def test_label_propagation_separates_triangles_joined_by_bridge(spark, tmp_path):
    data_dir = write_links(
        tmp_path, [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
    )
    actual = to_sorted_rows(structure.label_communities(spark, data_dir))
    assert actual == [(1, 3, 3), (2, 3, 3), (3, 3, 3), (4, 6, 3), (5, 6, 3), (6, 6, 3)]


def test_tie_strength_on_triangle_with_pendant_edge(spark, tmp_path):
    data_dir = write_links(tmp_path, [(1, 2), (2, 1), (1, 3), (2, 3), (3, 4), (8, 9)])
    degree_2_weight = pytest.approx(1 / math.log(2))
    degree_3_weight = pytest.approx(1 / math.log(3))
    assert to_sorted_rows(ties.tie_strength(spark, data_dir)) == [
        (1, 2, 1, 1.0, degree_3_weight),
        (1, 3, 1, 0.5, degree_2_weight),
        (2, 3, 1, 0.5, degree_2_weight),
        (3, 4, 0, 0, 0),
        (8, 9, 0, 0, 0),
    ]


def test_duplicate_accounts(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        adjacency_lines=lines("1\t7,8,9", "2\t8,9,10"),
        profile_lines=lines(
            "1,Ada,,,Akron,,,,,3/4/1985",
            "2, ADA ,,,akron,,,,,03/04/1985",
            "3,Ada,,,Akron,,,,,3/4/1985",
            "4,Ada,,,Akron,,,,,3/4/1985",
            "4,Ada,,,Waco,,,,,3/4/1985",
            "5,Émile,,,Akron,,,,,3/4/1985",
            "6,émile,,,Akron,,,,,3/4/1985",
        ),
    )
    actual = to_sorted_rows(audits.duplicate_accounts(spark, data_dir))
    assert actual == [(1, 2, 2, 0.5), (1, 3, 0, 0), (2, 3, 0, 0)]


def test_backtest_scores_mutual_and_popular_methods(large, tmp_path):
    added_pairs = [(1, 3), (3, 1), (1, 5), (1, 2), (1, 99)]
    data_dir = write_inputs(
        tmp_path,
        friend_links=[(user, user + 1, None) for user in range(1, 5)],
        friend_changes=[
            (n, *pair, "add", START_TIME, START_TIME)
            for n, pair in enumerate(added_pairs)
        ],
    )
    actual = to_sorted_rows(ties.backtest_friend_suggestions(large, data_dir, count=3))
    assert actual == [
        *[("mutual", k, 3, 2, pytest.approx(2 / 3 / k), 0.5) for k in (1, 2, 3)],
        *[("popular", k, 3, 2, pytest.approx(2 / 3 / k), 0.5) for k in (1, 2)],
        ("popular", 3, 3, 4, pytest.approx(4 / 9), 1.0),
    ]


def test_user_erasure_preserves_unrelated_data(large, tmp_path):
    def make_change(change_id: int, user_id: int, change_type: str) -> tuple:
        return (
            change_id,
            user_id,
            change_type,
            *[None] * 5,
            timestamp_at_hour(change_id),
            timestamp_at_hour(9),
        )

    data_dir = write_inputs(
        tmp_path / "in",
        profile_lines=lines("007,Ada", "8,7", " 7,x"),
        friend_links=[(7, 7, None), (8, 7, None), (8, 7, None), (8, None, None)],
        profile_changes=[
            make_change(1, 7, "delete"),
            make_change(2, 8, "delete"),
            make_change(3, 8, "upsert"),
        ],
    )
    adjacency_lines = ["7\t8", "8\t07,17,7,,7.0\t7", "\t7", "", "7,8"]
    inputs = get_input_paths(data_dir) | {
        "adjacency_lines": write_text(tmp_path / "friends.txt", adjacency_lines)
    }
    audit_df = upkeep.erase_deleted_users(large, inputs, str(tmp_path / "out"))
    assert {row[:2]: row[2] for row in to_sorted_rows(audit_df)} == {
        (7, "adjacency_lines"): 4,
        (7, "friend_changes"): 0,
        (7, "friend_links"): 3,
        (7, "pair_requests"): 0,
        (7, "profile_changes"): 1,
        (7, "profile_lines"): 1,
    }
    cleaned_dataset = Dataset(large, str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out" / "adjacency_lines") == [
        "8\t,17,,,7.0\t",
        "\t",
        "",
    ]
    assert to_sorted_rows(cleaned_dataset.table("profile_lines")) == [
        (1, "8,7"),
        (2, " 7,x"),
    ]
    assert to_sorted_rows(cleaned_dataset.table("friend_links")) == [(8, None, None)]


def test_full_run_with_legacy_rules_and_difference_report(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        adjacency_lines=lines("9\t10,11,12", "10\t9,11", "11\t9,10"),
        profile_lines=lines("9,Ada,,Oak,Akron,Ohio", "12,Sam,,,,,,,,10/1/1950"),
    )
    legacy_options = {
        "pair_order": "lexical",
        "one_sided": "passthrough",
        "age_rule": "zero_based_month",
    }
    report_rows = to_sorted_rows(
        reports.run_all_reports(
            spark, data_dir, pairs=[(9, 10), (12, 9)], **legacy_options
        )
    )
    assert [line for _, _, line in report_rows if line.startswith("(")] == [
        *["(10,9)   11", "(10,11)   9", "(11,9)   10", "(12,9)   10,11,12"],
        "(12,9)   10,11,12",
        "(9,(Oak,Akron,Ohio),65.0)",
    ]
    assert to_sorted_rows(
        audits.legacy_report_differences(spark, data_dir, pairs=[(9, 10)])
    ) == [
        ("mutual_friends_all", 9, 10, 1, 1, True),
        ("mutual_friends_all", 9, 11, 1, 1, True),
        ("mutual_friends_all", 9, 12, 3, None, True),
        ("mutual_friends_for_pairs", 9, 10, None, 1, False),
        ("top_users_by_oldest_friend", 9, None, 65, 66, False),
    ]


def test_reports_reflect_merged_changes_and_rerun_from_stored_tables(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        adjacency_lines=lines("0\t5", "1\t6"),
        friend_changes=[(1, 5, 1, "add", START_TIME, START_TIME)],
        profile_changes=[
            (
                1,
                5,
                "upsert",
                "Be,\nth",
                None,
                None,
                None,
                "11/18/1970",
                START_TIME,
                START_TIME,
            )
        ],
    )
    output_dir = str(tmp_path / "out")
    report_rows = to_sorted_rows(
        reports.reports_after_changes(spark, data_dir, output_dir)
    )
    assert report_rows == [
        ("mutual_friend_details", 1, "0 1\t[Be, th:11/18/1970]"),
        ("mutual_friends_of", 1, "0, 1\t(5)"),
    ]
    rerun_df = reports.reports_after_changes(
        spark, {}, output_dir, merge=False, as_of=date(2020, 1, 1)
    )
    assert to_sorted_rows(rerun_df) == report_rows


def test_hub_friend_list_is_split_into_bounded_parts_without_losing_ids(
    large, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        adjacency_lines=lines("0\t5,4,3,2,1", *[f"{user}\t0" for user in range(1, 5)]),
        friend_links=[(0, user, None) for user in range(1, 6)],
    )
    friend_sets_df = stages.friend_sets(large, data_dir, part_ids=2).where(
        "user_id = 0"
    )
    assert to_sorted_rows(friend_sets_df) == [
        (0, 0, 2, "1,2"),
        (0, 1, 2, "3,4"),
        (0, 2, 1, "5"),
    ]
    inbound_ids_df = stages.sorted_id_list(large, data_dir, part_ids=3).where(
        "user_id = 0"
    )
    assert to_sorted_rows(inbound_ids_df) == [(0, 0, 3, "1,2,3"), (0, 1, 1, "4")]
    one_sided_df = stages.intersect_by_pair(large, data_dir, part_ids=3).where(
        "sole_lister IS NOT NULL"
    )
    assert to_sorted_rows(one_sided_df) == [
        (0, 5, None, 0, None),
        (None, None, "1,2,3", 0, 0),
        (None, None, "4,5", 0, 1),
    ]
