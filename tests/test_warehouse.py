"""Tests for warehouse transaction guarantees and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, rand

from tests.support import make_df, rows
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import InvalidDatabaseError
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import (
    loop_storage,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from tillhouse.sources.warehouse import (
    ConcurrentChangeError,
    TableNotFoundError,
    WriteTarget,
    Warehouse,
)


def publish(warehouse, table_name, *ids):
    with warehouse.change() as change:
        change.replace(
            table_name, make_df(warehouse.spark, "id long", [(i,) for i in ids])
        )


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(TableNotFoundError, match="sales"):
        warehouse.read("sales")


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="no table name"):
        publish(warehouse, "../elsewhere", 1)


def test_failed_change_commits_nothing(spark, warehouse):
    publish(warehouse, "first", 1)
    with pytest.raises(OSError), warehouse.change() as change:
        change.replace_all({"first": spark.range(5), "second": spark.range(5)})
        raise OSError("the job dies here")
    assert rows(warehouse.read("first")) == [(1,)]
    assert "second" not in warehouse.snapshot()


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    publish(warehouse, "numbers", 1, 2)
    original = warehouse.read("numbers")
    with warehouse.change() as change:
        change.replace(
            "numbers", original.select(col("id").cast("string").alias("text"))
        )
    assert rows(Warehouse(spark, warehouse.folder.path).read("numbers"), "text") == [
        ("1",),
        ("2",),
    ]
    assert rows(original) == [(1,), (2,)]
    assert rows(spark.read.parquet(*warehouse.unused_folders())) == [(1,), (2,)]


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, warehouse):
    publish(warehouse, "numbers", 1)
    with warehouse.change() as change:
        change.append("numbers", make_df(spark, "note string, id long", [("new", 2)]))
        with pytest.raises(TypeError, match="id:string"):
            change.append("numbers", make_df(spark, "id string", [("3",)]))
    assert rows(warehouse.read("numbers")) == [(1, None), (2, "new")]


def test_repeated_appends_keep_one_parquet_folder_and_small_commit_files(
    spark, warehouse
):
    for i in range(200):
        with warehouse.change() as change:
            change.append("numbers", spark.range(i, i + 1, numPartitions=1))
    sizes = [
        path.stat().st_size
        for path in sorted(Path(warehouse.folder.path).glob("commits/*/commit.json"))
    ]
    [folder] = Path(warehouse.folder.path).glob("data/*/*")
    assert sizes[-1] - sizes[1] < 10 and rows(spark.read.parquet(str(folder))) == [
        (i,) for i in range(200)
    ]
    assert Warehouse(spark, warehouse.folder.path).last_commit()["number"] == 200


def test_reader_completes_pending_file_moves_after_post_commit_failure(
    spark, warehouse, monkeypatch
):
    def fail_move(*_):
        raise OSError("the job dies here")

    publish(warehouse, "numbers", 7)
    with monkeypatch.context() as patch, pytest.raises(
        OSError
    ), warehouse.change() as change:
        change.append("numbers", spark.range(2))
        patch.setattr(Folder, "move_remaining", fail_move)
    assert rows(Warehouse(spark, warehouse.folder.path).read("numbers")) == [
        (0,),
        (1,),
        (7,),
    ]


def test_only_first_writer_claims_commit_number(warehouse):
    assert [
        warehouse.folder.claim("commits/1", "commit.json", text)
        for text in ("first", "second")
    ] == [True, False]
    assert warehouse.folder.read_text("commits/1/commit.json") == "first"


def test_append_split_routes_each_row_to_exactly_one_table(spark, warehouse):
    df = make_df(
        spark,
        "id int, year int, good boolean",
        [(1, 2019, True), (2, 2019, False), (3, None, None)],
    )
    valid_target = WriteTarget("kept", ["id", "year"], partition_by="year")
    rejected_target = WriteTarget("rest", ["id", "good"])
    with warehouse.change() as change:
        for batch in (df, df.filter("good"), df.limit(0)):
            change.append_split(batch, col("good"), valid_target, rejected_target)
    assert rows(warehouse.read("kept")) == [(1, 2019), (1, 2019)]
    assert rows(warehouse.read("rest")) == [(2, False), (3, None)]


def test_concurrent_changes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as pending_change:
        pending_change.replace("first", spark.range(1))
        publish(warehouse, "second", 2)
    with pytest.raises(
        ConcurrentChangeError, match="second"
    ), warehouse.change() as pending_change:
        pending_change.append("second", spark.range(1))
        publish(warehouse, "second", 3)
    assert (rows(warehouse.read("first")), rows(warehouse.read("second"))) == (
        [(0,)],
        [(3,)],
    )


def test_added_since_distinguishes_append_from_overwrite(spark, warehouse):
    publish(warehouse, "numbers", 7)
    revision = warehouse.snapshot().revision("numbers")
    with warehouse.change() as change:
        change.append("numbers", spark.range(1))
    assert rows(warehouse.snapshot().added_since("numbers", revision)) == [(0,)]
    publish(warehouse, "numbers", 7, 0)
    assert warehouse.snapshot().added_since("numbers", revision) is None


def test_shared_catalog_reflects_table_updates_and_drops(spark, warehouse):
    publish(warehouse, "numbers", 1)
    for _ in range(2):
        warehouse.share("shared")
    reader = spark.newSession()
    assert rows(reader.sql("SELECT id FROM shared.numbers")) == [(1,)]
    publish(Warehouse.named(spark.newSession(), "shared"), "numbers", 2)
    assert rows(reader.sql("SELECT id FROM shared.numbers")) == [(2,)]
    with warehouse.change() as change:
        change.drop("numbers")
    assert not spark.catalog.tableExists("shared.numbers")


def test_share_rejects_unrelated_existing_database(spark, warehouse):
    spark.sql("CREATE DATABASE precious")
    with pytest.raises(InvalidDatabaseError):
        warehouse.share("precious")


def test_loop_storage_deletes_previous_result_after_storing_next(spark):
    def files_exist(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with loop_storage(spark) as store:
        first = store(spark.range(3))
        second = store(first.filter("id > 0"))
        assert (files_exist(first), files_exist(second), second.count()) == (
            False,
            True,
            2,
        )
    assert not files_exist(second)


def test_materialized_dataframe_reads_only_from_checkpoint_dir(spark):
    materialized = materialize(spark.range(3).withColumn("draw", rand()))
    assert materialized.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_scratch_scope_removes_only_its_own_folders_across_threads(spark):
    unscoped_folder = scratch_folder(spark, "outside")
    with scratch_scope(spark):
        scoped_folders = [
            scratch_folder(spark, "here"),
            *run_concurrently(spark, lambda: scratch_folder(spark, "there")),
        ]
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert Path(unscoped_folder).is_dir()
    assert not any(Path(folder).exists() for folder in scoped_folders)
