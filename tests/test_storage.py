"""Test the warehouse and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from claimstar.sources.scratch import (
    CHECKPOINT_SETTING,
    release_materialized,
    materialize,
    materialize_summary,
    get_scratch_root,
)
from claimstar.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, stop_before_commit


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def ids(df):
    return [row[0] for row in collect_sorted_rows(df.select("id"))]


def test_transaction_commits_changes_atomically(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    with warehouse.transaction():
        warehouse.append("a", spark.range(2, 3))
        warehouse.replace("b", spark.range(1))
        assert ids(warehouse.read("a")) == [0, 1, 2]
        assert reopen_warehouse(warehouse).table_names == ["a"]
        assert ids(reopen_warehouse(warehouse).read("a")) == [0, 1]
    assert reopen_warehouse(warehouse).table_names == ["a", "b"]
    assert ids(reopen_warehouse(warehouse).read("a")) == [0, 1, 2]


def test_crash_before_commit_rolls_back_transaction(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    with stop_before_commit(1), warehouse.transaction():
        warehouse.replace("a", spark.range(9))
        warehouse.set_mark("done", True)
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert ids(reader.read("a")) == [0, 1]
        assert reader.mark("done") is None
    assert len(warehouse.unused_folders()) == 1


def test_replace_preserves_existing_files_and_reader_snapshots(spark, warehouse):
    original_df = warehouse.replace("a", spark.range(3))
    (unmanaged_file := Path(warehouse.root, "a", "note.txt")).write_text("not ours")
    warehouse.replace("a", original_df.selectExpr("id + 10 AS id"))
    assert ids(warehouse.read("a")) == [10, 11, 12]
    assert ids(original_df) == [0, 1, 2]
    assert unmanaged_file.exists()


def test_commit_from_stale_snapshot_is_rejected(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace("b", spark.range(1))
    assert reopen_warehouse(warehouse).table_names == ["a"]


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.replace("a", spark.sql("SELECT 1L AS id, 'x' AS name"))
    warehouse.append("a", spark.sql("SELECT 'y' AS name, true AS extra, 2 AS id"))
    assert collect_sorted_rows(warehouse.read("a")) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="name"):
        warehouse.append("a", spark.range(1))
    with pytest.raises(LookupError):
        warehouse.read("b")


def test_write_routed_splits_rows_across_tables(spark, warehouse):
    warehouse.replace("even", spark.range(-2, -1))
    df = spark.range(4).withColumn("note", lit("n"))
    route = expr("if(id % 2 = 0, 'even', 'odd')")
    written = warehouse.write_routed(
        df, route, replace={"odd": ["id", "note"], "none": ["note"]}, append=["even"]
    )
    assert ids(written["even"]) == [0, 2]
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("even")) == [
        (-2,),
        (0,),
        (2,),
    ]
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("odd")) == [
        (1, "n"),
        (3, "n"),
    ]
    assert reopen_warehouse(warehouse).read("none").columns == ["note"]


def test_table_supports_file_removal_and_compaction(spark, warehouse):
    df = spark.range(12).selectExpr("id", "int(id % 3) AS part")
    warehouse.create("a", df.schema, partition_by="part")
    warehouse.append("a", df.where("id < 6"))
    warehouse.append("a", df.where("id >= 6"))

    def remove_partition(partition_value):
        paths = [
            path.partition("/warehouse/")[2]
            for path in warehouse.read("a").inputFiles()
            if f"={partition_value}/" in path
        ]
        return ids(warehouse.take_files("a", paths))

    assert remove_partition(1) == [1, 4, 7, 10]
    warehouse.append("a", df.where("id = 4"))
    assert remove_partition(2) == [2, 5, 8, 11]
    assert ids(reopen_warehouse(warehouse).read("a")) == [0, 3, 4, 6, 9]

    warehouse.compact("a")
    assert len(warehouse.folders("a")) == 1
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("a")) == [
        (0, 0),
        (3, 0),
        (4, 1),
        (6, 0),
        (9, 0),
    ]


def test_release_materialized_deletes_only_scratch_tables_of_current_process(
    spark, warehouse
):
    warehouse_df = warehouse.replace("a", spark.range(3))
    scratch_df = materialize(spark.range(3), "numbers")
    scratch_files = [
        Path(path.removeprefix("file://")) for path in scratch_df.inputFiles()
    ]
    assert scratch_files and all(path.exists() for path in scratch_files)
    release_materialized(scratch_df)
    assert not any(path.exists() for path in scratch_files)
    with pytest.raises(ValueError):
        release_materialized(warehouse_df)
    assert ids(warehouse_df) == [0, 1, 2]


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_scratch_directory():
    assert (
        get_scratch_root(
            make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(make_fake_cluster_session({}))


@pytest.mark.parametrize(("size", "is_written"), [(10, False), (11, True)])
def test_summary_above_inline_limit_is_written_in_full(spark, size, is_written):
    summary = materialize_summary(spark.range(size), "numbers", max_inline_rows=10)
    assert ids(summary) == list(range(size))
    assert bool(summary.inputFiles()) == is_written
