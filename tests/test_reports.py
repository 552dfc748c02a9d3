"""End-to-end tests for the five reports, from text input to exact output lines."""

from datetime import date

import pytest

from kithgraph.plans import reports
from tests.support import read_report_lines, to_sorted_rows, write_text

FRIEND_LIST_LINES = [
    "0\t1,5,20",
    "1\t0,5,20,28193,29826",
    "5\t0,1",
    "20\t0,1,28193",
    "6222\t19263,19272,19280,19281,19282",
    "6245\t28041,28056",
    "19263\t6222,19272",
    "19272\t6222,19263,19280,19281,19282",
    "19280\t6222,19272",
    "19281\t6222,19272",
    "19282\t6222,19272",
    "28041\t6245,28054,28056,28061",
    "28054\t28041,28056",
    "28056\t6245,28041,28054,28061",
    "28061\t28041,28056",
    "28193\t1,20",
    "29826\t1",
]

# These profiles are synthetic test data.
PROFILE_LINES = [
    "0,Ada,x,1 Oak Street,Akron,Ohio,x,x,x,3/4/1985",
    "1,Sam,x,2 Elm Street,Waco,Texas,x,x,x,1/15/1930",
    "5,Beth,x,3 Ash Street,Reno,Nevada,x,x,x,8/27/1970",
    "20,Juan,x,4 Fir Street,Mesa,Arizona,x,x,x,9/12/1991",
    "29826,Kim,x,5 Yew Street,Bend,Oregon,x,x,x,6/30/1960",
]

# Deliberately malformed: a duplicate ID, an empty list, no tab, a third field, a trailing comma.
IRREGULAR_FRIEND_LIST_LINES = [
    "1\t2,3,4",
    "2\t1,3",
    "3\t1,2,2",
    "4\t",
    "5",
    "6\t1\t2",
    "7\t7,8",
    "8\t7",
    "9\t10,11,",
    "10\t9,11",
    "11\t9,10",
]

EXPECTED_PAIR_LINES = [
    "(0,1)   5,20",
    "(1,29826)   ",
    "(20,28193)   1",
    "(6222,19272)   19263,19280,19281,19282",
    "(28041,28056)   6245,28054,28061",
]

EXPECTED_TOP_LINES = {
    0: "(0,(1 Oak Street,Akron,Ohio),86.0)",
    1: "(1,(2 Elm Street,Waco,Texas),56.0)",
    5: "(5,(3 Ash Street,Reno,Nevada),86.0)",
    20: "(20,(4 Fir Street,Mesa,Arizona),86.0)",
    29826: "(29826,(5 Yew Street,Bend,Oregon),86.0)",
}


@pytest.fixture
def files(tmp_path) -> dict[str, str]:
    return {
        "adjacency_lines": write_text(tmp_path / "friends.txt", FRIEND_LIST_LINES),
        "profile_lines": write_text(tmp_path / "profiles.txt", PROFILE_LINES),
    }


@pytest.fixture
def irregular(files, tmp_path) -> None:
    files["adjacency_lines"] = write_text(
        tmp_path / "irregular.txt", IRREGULAR_FRIEND_LIST_LINES
    )


@pytest.fixture
def written(spark, files, tmp_path):
    def run_report(job, **options) -> list[str]:
        job(spark, files, str(tmp_path / "report"), **options)
        return read_report_lines(tmp_path / "report")

    return run_report


def test_all_pairs_report_excludes_pairs_without_mutual_friends(written):
    lines = written(reports.mutual_friends_all)
    assert len(lines) == 23
    assert [
        line for line in lines if line in EXPECTED_PAIR_LINES
    ] == EXPECTED_PAIR_LINES[:1] + EXPECTED_PAIR_LINES[2:]


def test_irregular_lists_use_set_intersection_by_default(written, irregular):
    assert written(reports.mutual_friends_all) == [
        "(1,2)   3",
        "(1,3)   2",
        "(2,3)   1",
        "(7,7)   7,8",
        "(7,8)   7",
        "(9,10)   11",
        "(9,11)   10",
        "(10,11)   9",
    ]


def test_irregular_lists_with_legacy_rules(written, irregular):
    assert written(
        reports.mutual_friends_all, pair_order="lexical", one_sided="passthrough"
    ) == [
        "(1,2)   3",
        "(1,3)   2",
        "(1,4)   2,3,4",
        "(2,3)   1",
        "(7,7)   7,8",
        "(7,8)   7",
        "(10,9)   11",
        "(10,11)   9",
        "(11,9)   10",
    ]


def test_requested_pairs_keep_empty_results(written):
    assert written(reports.mutual_friends_for_pairs) == EXPECTED_PAIR_LINES


def test_empty_pair_list_produces_empty_report(written):
    assert written(reports.mutual_friends_for_pairs, pairs=[]) == []


def test_lexical_order_omits_pairs_requested_in_reverse(written):
    lines = written(reports.mutual_friends_for_pairs, pair_order="lexical")
    assert lines == [
        line for line in EXPECTED_PAIR_LINES if not line.startswith("(6222")
    ]


@pytest.mark.parametrize(
    ("one_sided", "lone"), [("intersect", ""), ("passthrough", "2,3,4")]
)
def test_handles_reversed_duplicate_and_non_friend_pairs(
    written, irregular, one_sided, lone
):
    pairs = [(4, 1), (2, 1), (1, 2), (7, 7), (2, 4), (1, 777)]
    lines = written(reports.mutual_friends_for_pairs, pairs=pairs, one_sided=one_sided)
    assert lines == ["(1,2)   3", f"(1,4)   {lone}", "(7,7)   7,8"]


@pytest.mark.parametrize(
    ("user_a", "user_b", "line"),
    [(0, 1, "0, 1\t(5,20)"), (20, 5, "20, 5\t(0,1)"), (0, 777, "0, 777\t()")],
)
def test_single_pair_report_always_has_one_line(written, user_a, user_b, line):
    assert written(reports.mutual_friends_of, user_a=user_a, user_b=user_b) == [line]


@pytest.mark.parametrize(
    ("user_a", "user_b", "line"),
    [(0, 1, "0 1\t[Beth:8/27/1970, Juan:9/12/1991]"), (6222, 19272, "6222 19272\t[]")],
)
def test_details_include_only_mutual_friends_with_profiles(
    written, user_a, user_b, line
):
    assert written(reports.mutual_friend_details, user_a=user_a, user_b=user_b) == [
        line
    ]


@pytest.mark.parametrize(
    ("count", "users"), [(10, EXPECTED_TOP_LINES), (2, [0, 5]), (4, [0, 5, 20])]
)
def test_top_users_limit_is_applied_before_address_join(written, count, users):
    lines = written(reports.top_users_by_oldest_friend, count=count)
    assert lines == [EXPECTED_TOP_LINES[user] for user in users]


@pytest.mark.parametrize(("rule", "age"), [("calendar", 90), ("zero_based_month", 89)])
def test_top_users_with_custom_as_of_date(written, rule, age):
    options = {"as_of": date(2020, 1, 15), "count": 1, "age_rule": rule}
    lines = written(reports.top_users_by_oldest_friend, **options)
    assert lines == [f"(0,(1 Oak Street,Akron,Ohio),{age}.0)"]


def test_report_order_is_preserved_across_part_files(large, odd_data, tmp_path):
    rows = to_sorted_rows(reports.mutual_friends_all(large, odd_data, str(tmp_path)))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_report_lines(tmp_path) == [line for *_, line in rows]


def inject_failure_after_write(monkeypatch, writer_name: str, step: str) -> None:
    """Patch a writer to fail once, right after it writes the given step's files."""
    original_write = getattr(reports, writer_name)

    def write_then_fail(df, path, *order_by):
        original_write(df, path, *order_by)
        if step in path.rsplit("/", 1)[-1]:
            monkeypatch.undo()
            raise InterruptedError

    monkeypatch.setattr(reports, writer_name, write_then_fail)


def test_staged_run_retries_incomplete_step_and_reuses_completed_step(
    spark, files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "run"
    for step in ("oldest_friend_age", "top_users"):
        inject_failure_after_write(monkeypatch, "write_table", step)
        with pytest.raises(InterruptedError):
            reports.staged_top_users(spark, files, str(output_dir))
        assert not (output_dir / step).exists()

    (tmp_path / "friends.txt").unlink()
    top_users = reports.staged_top_users(spark, files, str(output_dir)).collect()
    assert [(row.user_id, row.staged_users) for row in top_users] == [
        (user, 6) for user in EXPECTED_TOP_LINES
    ]

    profile_inputs = {"profile_lines": files["profile_lines"]}
    saved_ages = str(output_dir / "oldest_friend_age")
    standalone_df = reports.staged_top_users(
        spark, profile_inputs, count=2, saved_ages=saved_ages
    )
    assert [row.user_id for row in standalone_df.collect()] == [0, 5]


def test_resumed_run_writes_only_incomplete_reports(
    spark, files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "run"
    inject_failure_after_write(monkeypatch, "write_report", "mutual_friends_of")
    with pytest.raises(InterruptedError):
        reports.run_all_reports(spark, files, str(output_dir))
    assert not (output_dir / "mutual_friends_of").exists()
    completed_files = set(output_dir.glob("mutual_friends_*/part-*"))

    rows = to_sorted_rows(reports.run_all_reports(spark, files, str(output_dir)))
    assert completed_files and completed_files < set(
        output_dir.glob("mutual_friends_*/part-*")
    )
    assert len(rows) == 23 + 5 + 1 + 1 + 5
    assert (
        read_report_lines(output_dir / "mutual_friends_for_pairs")
        == EXPECTED_PAIR_LINES
    )
    assert read_report_lines(output_dir / "mutual_friends_of") == ["0, 1\t(5,20)"]
    assert read_report_lines(output_dir / "top_users_by_oldest_friend") == list(
        EXPECTED_TOP_LINES.values()
    )

    with pytest.raises(ValueError, match="other parameters"):
        reports.run_all_reports(spark, files, str(output_dir), user_b=5)
