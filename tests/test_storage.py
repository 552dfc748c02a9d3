"""Tests for scratch tables, job outputs and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kithgraph import settings
from kithgraph.storage import scratch
from kithgraph.storage.folders import Folder
from kithgraph.storage.keyed import COMPACTION_INTERVAL, KeyedTable
from kithgraph.storage.outputs import ResumableRun, write_table
from kithgraph.streaming import activity
from tests.support import frame, to_sorted_rows, write_text

SCHEMA = "key bigint, value bigint"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_table = scratch.save_scratch_table(spark.range(5), total=F.sum("id"))
    assert (scratch_table.rows, scratch_table.figures["total"]) == (5, 10)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_table.frame.inputFiles()
    )


def test_streaming_job_cleans_up_scratch_tables(spark, odd_data, tmp_path):
    scratch_root = Path(
        scratch.new_scratch_folder(spark, "probe").path.removeprefix("file:")
    ).parent
    initial_paths = set(scratch_root.iterdir())
    activity.stream_request_sessions(spark, odd_data, str(tmp_path))
    assert set(scratch_root.iterdir()) == initial_paths


def test_cluster_requires_shared_checkpoint_dir():
    def make_unconfigured_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_shared_root(make_unconfigured_session("local[8]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_unconfigured_session("yarn"))


def test_overridden_conf_is_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": 77, settings.SALT_BUCKET_ROWS_KEY: 1}
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), settings.overridden(spark, overrides):
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_existing_data_is_never_overwritten(spark, tmp_path):
    write_text(tmp_path / "precious.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        ResumableRun(Folder(spark, str(tmp_path)), {})
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_partially_committed_step_is_quarantined_and_rerun(spark, tmp_path):
    run = ResumableRun(Folder(spark, str(tmp_path)), {})
    write_text(tmp_path / "numbers" / "part-00000", ["half"])
    path = run.step("numbers", spark.range(2).write.parquet)
    assert to_sorted_rows(spark.read.parquet(path)) == [(0,), (1,)]
    assert len(list(tmp_path.glob("_unfinished-numbers-*/part-00000"))) == 1


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), SCHEMA, ["key"])
    expected = {}
    assert not table.exists() and to_sorted_rows(table.read()) == []
    for revision in range(COMPACTION_INTERVAL + 2):
        rows = [(revision % 3, revision), (100 + revision, None)]
        table.merge(frame(spark, rows, SCHEMA))
        expected |= {key: (key, value, revision) for key, value in rows}

    assert len(table.superseded()) == COMPACTION_INTERVAL
    assert to_sorted_rows(table.read()) == sorted(expected.values())
    assert to_sorted_rows(spark.read.parquet(table.compact())) == sorted(
        expected.values()
    )


def test_opt_in_cleanup_removes_only_superseded_folders_from_current_run(
    large, tmp_path
):
    large.conf.set(settings.REMOVE_SUPERSEDED_KEY, "true")
    KeyedTable(Folder(large, str(tmp_path)), SCHEMA, ["key"]).merge(
        frame(large, [(0, 0)], SCHEMA)
    )
    table = KeyedTable.open(large, str(tmp_path))
    for key in range(1, COMPACTION_INTERVAL + 1):
        table.merge(frame(large, [(key, key)], SCHEMA))
    assert [Path(path).name for path in table.superseded()] == [
        "revisions-00000000-00000000"
    ]
    assert to_sorted_rows(table.read()) == [
        (key, key, key) for key in range(COMPACTION_INTERVAL + 1)
    ]


def test_merge_skips_replayed_batch_and_detects_lost_checkpoint(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), SCHEMA, ["key"])
    for revision, value in [(0, 10), (1, 11), (1, 12)]:
        table.merge(frame(spark, [(1, value)], SCHEMA), revision)
    assert to_sorted_rows(table.read()) == [(1, 11, 1)]
    with pytest.raises(ValueError, match="expects revision 2"):
        table.merge(frame(spark, [], SCHEMA), revision=0)
