"""Tests for adjacency and profile text file I/O. Profiles and malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from kithgraph.operators.lists import explode_friend_sets
from kithgraph.plans import loading
from kithgraph.sources.dataset import Dataset
from kithgraph.sources.friend_lists import read_adjacency
from kithgraph.sources.lines import read_numbered_lines
from tests import brute_force
from tests.support import read_report_lines, to_sorted_rows, write_text

pytestmark = pytest.mark.side_by_side


def test_load_adjacency_merges_lists_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        "12\t1,,y,02",
        "x\t1,2",
        "13\t2\t\t",
        "4\t",
        "013\t1,2",
        "6\t1\t2",
        "",
        "9\t-1, 2",
    ]
    inputs = {"adjacency_lines": write_text(tmp_path / "friends.txt", lines)}
    loaded_df = loading.load_adjacency(spark, inputs, str(tmp_path / "out"))

    assert to_sorted_rows(loaded_df) == [(12, 2, "1,2"), (13, 2, "1,2")]
    friend_sets_df = spark.read.parquet(str(tmp_path / "out" / "friend_sets"))
    assert to_sorted_rows(friend_sets_df) == [(12, None, [1, 2]), (13, None, [1, 2])]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out" / "rejected"))) == [
        (2, "x\t1,2", "bad_user"),
        (4, "4\t", "bad_shape"),
        (6, "6\t1\t2", "bad_shape"),
        (7, "", "bad_shape"),
    ]


def test_load_profiles_preserves_raw_text_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines = [
        "id,name",
        "14,Lee",
        " ",
        '015, Jo ,x,"1 Oak,Akron",Ohio,x,x,x,2/30/1970,more',
    ]
    lines += ["16,,x,,,,x,x,x,2/29/2000"]
    inputs = {"profile_lines": write_text(tmp_path / "profiles.txt", lines)}

    assert to_sorted_rows(
        loading.load_profiles(spark, inputs, str(tmp_path / "out"))
    ) == [
        (14, "Lee", None, None, None, None, None),
        (15, " Jo ", '"1 Oak', 'Akron"', "Ohio", "2/30/1970", None),
        (16, None, None, None, None, "2/29/2000", date(2000, 2, 29)),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert to_sorted_rows(rejected_df) == [(1, "id,name", "bad_id"), (3, " ", "blank")]


def test_line_numbers_are_consecutive_across_splits_and_files(large, tmp_path):
    large.conf.set("spark.sql.files.maxPartitionBytes", "400")
    large.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = [f"line {line_no}" for line_no in range(1, 501)]
    write_text(tmp_path / "a.txt", lines[:7])
    write_text(tmp_path / "b.txt", lines[7:450])
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[450:]).encode())
    )
    assert to_sorted_rows(read_numbered_lines(large, str(tmp_path))) == list(
        enumerate(lines, start=1)
    )


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    file_names = ["part-00002-x.txt", "part-99999-x.txt", "part-100000-x.txt"]
    for file_name in file_names:
        write_text(tmp_path / file_name, [file_name])
    assert to_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == list(
        enumerate(file_names, start=1)
    )


def test_multi_megabyte_line_is_not_truncated(spark, tmp_path):
    friend_ids = range(10**9, 10**9 + 200_000)
    path = write_text(
        tmp_path / "friends.txt", [f"1\t{','.join(map(str, reversed(friend_ids)))}\t"]
    )
    loaded_df = loading.load_adjacency(spark, {"adjacency_lines": path})
    assert to_sorted_rows(loaded_df) == [
        (1, len(friend_ids), ",".join(map(str, friend_ids)))
    ]


@pytest.mark.parametrize("split_hubs", [False, True])
def test_adjacency_export_round_trips(large, odd_data, tmp_path, split_hubs):
    graph = brute_force.read_graph(odd_data)
    loading.export_adjacency_file(large, odd_data, str(tmp_path), split_hubs=split_hubs)
    assert (len(read_report_lines(tmp_path)) > len(graph)) is split_hubs

    entries = [(user, friend) for user in graph for friend in graph[user]]
    parseable_entries = sorted(entry for entry in entries if min(entry) >= 0)
    assert (
        to_sorted_rows(explode_friend_sets(read_adjacency(large, str(tmp_path))))
        == parseable_entries
    )


def test_missing_input_error_includes_input_name(spark):
    with pytest.raises(ValueError, match="profile_lines"):
        Dataset(spark, {"adjacency_lines": "friends.txt"}).profiles()
