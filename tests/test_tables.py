"""Tests for table storage and scratch directory cleanup."""

from pathlib import Path

import pytest

from riskmart.runtime import (
    IterationCheckpointer,
    get_checkpoint_root,
    run_concurrently,
    materialize,
    scratch_scope,
    self_cleaning,
)
from riskmart.schemas import Relation
from riskmart.sources.tables import AppendTable, KeyedTable, MonthlyTable, SnapshotTable
from tests.support import copy_without_unused, collect_tuples

ITEMS = Relation("items", {"id": "bigint", "name": "string"})


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ITEMS.ddl)


def test_failed_write_preserves_previous_snapshot(spark, tmp_path, items):
    table = SnapshotTable(spark, str(tmp_path), ITEMS)
    table.replace(items((1, "old")))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id = 7, raise_error('lost'), 'new') AS name"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "second")
    assert collect_tuples(table.read()) == [(1, "old")]
    assert not table.has("second")

    table.replace(table.read().selectExpr("id", "name || 'er' AS name"), "second")
    assert collect_tuples(table.read()) == [(1, "older")]


def test_files_without_success_marker_are_ignored_but_not_deleted(
    spark, tmp_path, items
):
    table = AppendTable(spark, str(tmp_path), ITEMS)
    table.append(items((1, "kept")))
    uncommitted_dir = tmp_path / "commit_id=0000000002.added.rows"
    no_marker_option = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    items((2, "half-written")).write.option(*no_marker_option).parquet(
        str(uncommitted_dir)
    )

    table.insert_absent(items((2, "whole")))
    assert collect_tuples(table.read()) == [(1, "kept"), (2, "whole")]
    assert table.unused_folders() == [f"file:{uncommitted_dir}"]


def test_insert_skips_existing_keys_and_compaction_preserves_data(
    spark, tmp_path, items
):
    table = AppendTable(spark, str(tmp_path), ITEMS)
    assert table.last_key("id") == 0
    table.insert_absent(items((1, "a"), (1, "a"), (5, None)), "first")
    table.insert_absent(items((5, "changed"), (9, "c")), "second")
    table.insert_absent(items((9, "c")), "third")
    assert collect_tuples(table.added_by("second")) == [(9, "c")]
    assert table.last_key("id") == 9

    table.compact()
    assert len(table.live_commits()) == 1
    assert table.has("first")
    assert collect_tuples(table.read()) == [(1, "a"), (5, None), (9, "c")]


def test_compaction_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    def make_monthly_df(*id_month_pairs):
        df = spark.createDataFrame(list(id_month_pairs), "id bigint, month int")
        return df.selectExpr(
            "id", "'x' AS name", "make_date(2024, month, 1) AS month_start"
        )

    table = MonthlyTable(spark, str(tmp_path / "items"), ITEMS, order="id")
    table.append(make_monthly_df((1, 1), (2, 2), (99, None)), "first")
    table.compact()
    january_partition, _ = table.live_parts()
    table.append(make_monthly_df((3, 2)), "second")
    table.append(make_monthly_df(), "empty")
    table.compact()
    table.compact()
    table.append(make_monthly_df(), "last")
    february_partition = f"commit_id={table.commits()[4].name}/month_start=2024-02-01"
    assert table.live_parts() == [january_partition, february_partition]

    copy_path = copy_without_unused(table.path, tmp_path / "copy", table)
    cleaned_table = MonthlyTable(spark, copy_path, ITEMS, order="id")
    assert collect_tuples(cleaned_table.read(), "id") == [(1,), (2,), (3,)]
    assert cleaned_table.labels() == {"first", "second", "empty", "last"}
    assert cleaned_table.last_key("id") == 3
    assert not cleaned_table.unused_folders()


def test_reset_clears_rows_and_labels(spark, tmp_path, items):
    table = AppendTable(spark, str(tmp_path), ITEMS)
    table.append(items((1, "a")), "first")
    table.reset()
    assert table.read().isEmpty()
    assert not table.has("first")


def test_rejects_path_traversal_in_label(spark, tmp_path, items):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), ITEMS).append(items(), "../elsewhere")


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, items):
    table = KeyedTable(spark, str(tmp_path), ITEMS, ["id"], max_commits=2)
    table.upsert(items((1, "a"), (2, "b"), (3, "c")), "first")
    table.upsert(items((1, None)), "second", replacing=items((1, "a"), (2, "b")))
    assert collect_tuples(table.read()) == [(1, None), (3, "c")]

    table.upsert(items((2, "back")), "third")
    assert len(table.live_commits()) == 1
    assert table.has("first")
    assert collect_tuples(table.read()) == [(1, None), (2, "back"), (3, "c")]


def get_input_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.save(spark.range(3))
    first_checkpoint_dir = get_input_dir(first_df)
    assert collect_tuples(checkpointer.save(first_df.filter("id > 0"))) == [(1,), (2,)]
    assert not first_checkpoint_dir.exists()


def test_scratch_is_under_checkpoint_root_and_scope_deletes_only_its_own_dirs(spark):
    outer_dir = get_input_dir(materialize(spark.range(3)))
    inner_dirs = []
    with scratch_scope(spark):
        run_concurrently(
            spark,
            [lambda: inner_dirs.append(get_input_dir(materialize(spark.range(3))))],
        )
        assert inner_dirs[0].exists()
    assert not inner_dirs[0].exists()
    assert outer_dir.exists()
    assert outer_dir.is_relative_to(get_checkpoint_root(spark).removeprefix("file:"))


def test_failed_job_deletes_staging_dirs_but_preserves_input(spark):
    input_df = materialize(spark.range(3))
    staging_dirs = []

    @self_cleaning
    def run_failing_job(df):
        staged_df = materialize(df)
        staging_dirs.append(get_input_dir(staged_df))
        return staged_df.selectExpr("IF(id = 2, raise_error('lost'), id) AS id")

    with pytest.raises(Exception, match="lost"):
        run_failing_job(df=input_df)
    assert not staging_dirs[0].exists() and input_df.count() == 3


def test_retained_result_is_cleaned_up_by_enclosing_scope(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            retained_dir = get_input_dir(retain(materialize(spark.range(3))))
        assert retained_dir.exists()
    assert not retained_dir.exists()
