"""Test that warehouse transactions are atomic and scratch files are written to shared storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sheetmart.operators.pruning import build_range_predicate
from sheetmart.queries import cleaning, star
from sheetmart.sources import warehouse as storage
from sheetmart.sources.scratch import materialize, create_scratch_path, scratch_scope
from sheetmart.sources.warehouse import Warehouse, publish
from tests.support.results import assert_same_rows, run_job_sql


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key long, value string"
    ).coalesce(1)


def test_merge_replaces_all_rows_for_a_key_and_persists(spark, tmp_path, pairs):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.transaction() as txn:
        txn.replace("t", pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    snapshot_df = warehouse.read("t")
    with warehouse.transaction() as txn:
        txn.merge("t", pairs((1, "e"), (4, "f")), "key", delete=pairs((1, ""), (2, "")))
        before_df, after_df = txn.before_and_after("t")
        assert_same_rows(before_df, [(1, "a"), (1, "b"), (2, "c")])
        assert_same_rows(after_df, [(1, "e"), (4, "f")])
    with warehouse.transaction() as txn:
        txn.append("t", pairs((2, "g"), (4, "h")))
        txn.progress["job"] = 7

    reopened = Warehouse(spark, tmp_path)
    assert (reopened.version, reopened.progress) == (3, {"job": 7})
    assert_same_rows(
        reopened.read("t"), [(1, "e"), (2, "g"), (3, "d"), (4, "f"), (4, "h")]
    )
    assert snapshot_df.count() == 4


def test_failed_transaction_commits_no_tables(spark, tmp_path, pairs):
    publish(pairs((1, "old")), "t", tmp_path)
    writer = Warehouse(spark, tmp_path)
    with pytest.raises(Exception, match="broken"), writer.transaction() as txn:
        txn.replace("t", pairs((1, "new")))
        txn.replace(
            "u", spark.range(1).select(F.raise_error("broken").cast("int").alias("x"))
        )
    warehouse = Warehouse(spark, tmp_path)
    assert list(warehouse.tables) == ["t"]
    assert_same_rows(warehouse.read("t"), [(1, "old")])


def test_conflicting_commit_is_rejected(spark, tmp_path, pairs):
    stale_writer = Warehouse(spark, tmp_path)
    publish(pairs((1, "winner")), "t", tmp_path)
    with pytest.raises(FileExistsError), stale_writer.transaction() as txn:
        txn.replace("t", pairs((1, "loser")))
    assert_same_rows(Warehouse(spark, tmp_path).read("t"), [(1, "winner")])


def test_append_rejects_schema_mismatch(spark, tmp_path, pairs):
    publish(pairs((1, "a")), "t", tmp_path)
    writer = Warehouse(spark, tmp_path)
    with pytest.raises(ValueError, match="do not fit"), writer.transaction() as txn:
        txn.append("t", spark.range(1))


def test_many_merges_are_compacted(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PENDING_MERGES", 3)
    for step in range(6):
        with Warehouse(spark, tmp_path).transaction() as txn:
            txn.merge("t", pairs((step % 2, str(step))), "key")
    warehouse = Warehouse(spark, tmp_path)
    assert len(warehouse.tables["t"].merged) == 2
    assert_same_rows(warehouse.read("t"), [(0, "4"), (1, "5")])


def test_small_merges_are_compacted_without_rewriting_large_table(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_MERGES", 3)
    publish(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value"),
        "t",
        tmp_path,
    )
    warehouse = Warehouse(spark, tmp_path)
    base_dirs = warehouse.tables["t"].appended
    for step in range(5):
        with warehouse.transaction() as txn:
            txn.merge(
                "t", pairs((step % 2, str(step))), "key", delete=pairs((2 + step, ""))
            )
    assert (
        warehouse.tables["t"].appended == base_dirs
        and len(warehouse.tables["t"].merged) < 3
    )
    assert_same_rows(warehouse.read("t").filter("key < 7"), [(0, "4"), (1, "3")])
    warehouse.compact()
    assert not warehouse.tables["t"].merged and warehouse.read("t").count() == 19_995


@pytest.mark.parametrize(
    "keys", [[], [5, 9], [-(2**63), *range(0, 3000, 7), 2**63 - 1]]
)
def test_range_predicate_covers_every_key(spark, keys):
    df = spark.createDataFrame([(key,) for key in [*keys, 2**40]], "key long")
    range_predicate = build_range_predicate("key", df.filter(F.col("key") != 2**40))
    assert_same_rows(df.filter(range_predicate), [(key,) for key in keys])


def test_rerun_replaces_star_schema_without_deleting_files(
    spark, tmp_path, tiny_dir, odd_dir
):
    star.star_schema_load(spark, tiny_dir, tmp_path)
    original_files = set(tmp_path.rglob("*.parquet"))
    result_df = star.star_schema_load(spark, odd_dir, tmp_path)
    assert_same_rows(result_df, run_job_sql(odd_dir, "star_schema_load"))
    assert original_files < set(tmp_path.rglob("*.parquet"))


def test_rejected_rows_are_quarantined(spark, tmp_path, odd_dir):
    rejected_df = cleaning.rejected_revenue_rows(spark, odd_dir, tmp_path)
    star.outlet_master_table(spark, odd_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(
        warehouse.read("kept_revenue"), run_job_sql(odd_dir, "drop_missing_keys")
    )
    assert warehouse.read("kept_revenue").count() + rejected_df.count() == 400
    rejected_ids = {
        row.transaction_id for row in warehouse.read("refused_outlet_rows").collect()
    }
    assert {"T1", "1.0", "5\n", str(2**63)} <= rejected_ids and not rejected_ids & {
        None,
        "7",
        " 012 ",
    }


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (scratch_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_root = Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).parent
    assert Path(scratch_file.removeprefix("file://")).is_relative_to(checkpoint_root)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_file,) = materialize(outer_df.coalesce(1)).inputFiles()
    assert not Path(inner_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_path(spark, "rows")
