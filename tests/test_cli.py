"""Test the command-line interface."""

import inspect

import pytest

from kithgraph import cli
from tests.support import read_report_lines, to_sorted_rows, write_text


@pytest.fixture
def triangle(tmp_path) -> list[str]:
    lines = ["9\t10,11", "10\t9,11", "11\t9,10"]
    return ["--adjacency-lines", write_text(tmp_path / "friends.txt", lines)]


def test_report_accepts_paths_and_options(spark, tmp_path, triangle):
    options = ["--pairs", "10,9", "10,11", "--pair-order", "lexical"]
    output_args = ["--output", str(tmp_path / "out")]
    cli.main(["mutual_friends_for_pairs", *triangle, *options, *output_args], spark)
    assert read_report_lines(tmp_path / "out") == ["(10,9)   11", "(10,11)   9"]


def test_writes_result_as_parquet(spark, tmp_path, odd_data):
    profiles_path = write_text(tmp_path / "profiles.txt", ["1,,,,,,,,,3/4/1985"])
    input_args = ["--data", odd_data, "--profile-lines", profiles_path]
    output_path = str(tmp_path / "out")
    cli.main(
        ["user_ages", *input_args, "--as-of", "2025-03-04", "--output", output_path],
        spark,
    )
    assert to_sorted_rows(spark.read.parquet(output_path)) == [(1, 40, 39)]


def test_as_of_date_defaults_to_today():
    start_date = cli.day("today")
    args = cli.build_parser().parse_args(["run_all_reports", "--friend-sets", "sets"])
    assert start_date <= args.as_of <= cli.day("today") and args.friend_sets == "sets"


def test_prints_preview_when_output_is_omitted(spark, triangle, capsys):
    cli.main(["stream_adjacency_ingest", *triangle, "--files-per-batch", "1"], spark)
    assert "|     11|       10|" in capsys.readouterr().out


def test_jobs_have_unique_names_and_documented_columns():
    job_names = [
        name
        for module in cli.JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    ]
    assert sorted(job_names) == sorted(cli.discover_jobs())
    assert [
        name
        for name, job in cli.discover_jobs().items()
        if "Columns: " not in job.__doc__
    ] == []
    assert all(
        name in cli.build_parser().format_help()
        for name in job_names[:1] + job_names[-1:]
    )
