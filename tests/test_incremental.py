"""Tests that incremental loads and merges match a full rebuild, including after failures."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sheetmart.plans import incremental
from sheetmart.queries import incremental as jobs
from sheetmart.schema import FACT_COLUMNS, STAR_TABLES
from sheetmart.sources.tables import read_sources, read_table
from sheetmart.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, run_job_sql
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    START_TIME,
    generate_edge_case_tables,
    make_profile,
    make_purchase,
    write_tables,
)

UPDATE_TABLE_BY_SOURCE = {
    "revenue_rows": "revenue_updates",
    "user_profiles": "profile_updates",
}


def assert_star_matches_sql(warehouse: Warehouse, data_dir: str) -> None:
    for name, columns in STAR_TABLES.items():
        expected = run_job_sql(data_dir, "fact_table" if name == "fact" else name)
        assert_same_rows(warehouse.read(name).select(*columns), expected)


def write_edited_data_dir(folder, tables: dict[str, list[dict]]) -> str:
    """Write the source tables with all updates applied and return the data directory."""

    def apply_updates(name: str) -> list[dict]:
        ordered_rows = tables[name] + sorted(
            tables[UPDATE_TABLE_BY_SOURCE[name]], key=lambda row: row["update_id"]
        )
        return list({row["row_id"]: row for row in ordered_rows}.values())

    return write_tables(
        folder, {name: apply_updates(name) for name in UPDATE_TABLE_BY_SOURCE}
    )


def test_loads_resume_after_failure_with_different_cutoffs(spark, odd_dir, tmp_path):
    with stopped_at_commit(3):
        jobs.append_star_loads(spark, odd_dir, tmp_path, loads=7)
    assert Warehouse(spark, tmp_path).version == 2
    jobs.append_star_loads(spark, odd_dir, tmp_path, loads=3)
    jobs.append_star_loads(spark, odd_dir, tmp_path, loads=4)
    assert Warehouse(spark, tmp_path).version == 5
    assert_star_matches_sql(Warehouse(spark, tmp_path), odd_dir)


def test_loads_preserve_duplicate_rows_and_skip_empty_batches(
    spark, tmp_path, as_if_large
):
    late_arrival = {"loaded_at": START_TIME + timedelta(days=9)}
    tables = {
        "revenue_rows": [
            make_purchase(1, 1),
            make_purchase(2, None),
            make_purchase(3, 2, None, **late_arrival),
        ]
        * 2,
        "user_profiles": [make_profile(1, None), make_profile(2, 1, **late_arrival)]
        * 2,
    }
    data_dir = write_tables(tmp_path, tables)
    monthly_df = jobs.append_star_loads(spark, data_dir, tmp_path / "star")
    assert_same_rows(monthly_df, run_job_sql(data_dir, "append_star_loads"))
    assert_star_matches_sql(Warehouse(spark, tmp_path / "star"), data_dir)


@pytest.mark.parametrize("seed", [2, 3])
def test_updates_and_loads_are_order_independent(spark, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    data_dir = write_tables(tmp_path / "source", tables)
    sources = read_sources(spark, data_dir)
    warehouse = Warehouse(spark, tmp_path / "star")
    predicates = ["update_id % 3 = 2", "update_id % 3 > 0", "update_id % 3 = 0"]
    for cutoff, predicate in zip(
        incremental.compute_load_cutoffs(*sources, 3), predicates
    ):
        incremental.load_increment(warehouse, *sources, cutoff)
        update_dfs = [
            read_table(spark, data_dir, name).filter(predicate)
            for name in UPDATE_TABLE_BY_SOURCE.values()
        ]
        incremental.apply_edits(warehouse, *update_dfs)
    assert_star_matches_sql(
        warehouse, write_edited_data_dir(tmp_path / "edited", tables)
    )


def test_load_after_merge_preserves_updates_and_ingests_late_arriving_rows(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    for name in UPDATE_TABLE_BY_SOURCE:
        max_loaded_at = max(
            row["loaded_at"]
            for source in UPDATE_TABLE_BY_SOURCE
            for row in tables[source]
        )
        tables[name][0]["loaded_at"] = tables[name][1]["loaded_at"] = max_loaded_at
    tables["profile_updates"] = []
    data_dir = write_tables(
        tmp_path, tables | {name: tables[name][::2] for name in UPDATE_TABLE_BY_SOURCE}
    )
    jobs.merge_revenue_updates(spark, data_dir, tmp_path / "star")
    write_tables(
        tmp_path, {name: tables[name][1::2] for name in UPDATE_TABLE_BY_SOURCE}
    )
    for _ in range(2):
        jobs.append_star_loads(spark, data_dir, tmp_path / "star")
        assert Warehouse(spark, tmp_path / "star").version == 3
    assert_star_matches_sql(
        Warehouse(spark, tmp_path / "star"),
        write_edited_data_dir(tmp_path / "edited", tables),
    )


def test_small_merge_reads_and_writes_only_affected_key_ranges(
    spark, tmp_path, as_if_large
):
    tables = {
        "revenue_rows": [make_purchase(row_id, row_id // 10) for row_id in range(4000)],
        "user_profiles": [make_profile(user_id, user_id) for user_id in range(400)],
        "revenue_updates": [
            make_purchase(2000, 7, update_id=1),
            make_purchase(2001, None, update_id=2),
        ],
        "profile_updates": [make_profile(201, 201, 99.0, update_id=1)],
    }
    data_dir = write_tables(tmp_path, tables)
    warehouse = Warehouse(spark, tmp_path / "star")
    incremental.initialize_star(warehouse, *read_sources(spark, data_dir))
    unaffected_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("star/fact/*/*.parquet")
        if not {2000, 2019} & set(pq.read_table(file)["revenue_row_id"].to_pylist())
    }
    assert len(unaffected_files) >= 6
    # Corrupt everything except the Parquet footers, so the job fails if it scans these files.
    for file, content in unaffected_files.items():
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
        file.with_name(f".{file.name}.crc").unlink()
    jobs.refresh_star_changes(spark, data_dir, warehouse.path)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    warehouse = Warehouse(spark, warehouse.path)
    assert_star_matches_sql(
        warehouse, write_edited_data_dir(tmp_path / "edited", tables)
    )
    assert (
        len(pq.read_table(f"{warehouse.path}/{warehouse.tables['fact'].merged[0]}"))
        == 13
    )


@pytest.mark.parametrize(
    "name", ["merge_revenue_updates", "merge_profile_updates", "refresh_star_changes"]
)
def test_merge_recovers_from_failure_and_is_idempotent(spark, odd_dir, tmp_path, name):
    job = getattr(jobs, name)
    with stopped_at_commit(2):
        job(spark, odd_dir, tmp_path)
    assert_star_matches_sql(Warehouse(spark, tmp_path), odd_dir)
    for _ in range(2):
        assert_same_rows(job(spark, odd_dir, tmp_path), run_job_sql(odd_dir, name))
        assert Warehouse(spark, tmp_path).version == 2


def test_merge_handles_duplicate_ids_and_null_keys(spark, tmp_path, any_size):
    duplicate_rows = [make_purchase(1, 1)] * 2 + [make_purchase(2, 1)] * 2
    same_id_rows = [make_purchase(3, 2), make_purchase(3, 3)]
    tables = {
        "revenue_rows": [
            *duplicate_rows,
            *same_id_rows,
            make_purchase(4, None),
            make_purchase(5, 4),
        ],
        "user_profiles": [
            make_profile(1, 1),
            make_profile(2, 2),
            make_profile(3, 3),
            make_profile(4, None),
        ],
        "revenue_updates": [
            make_purchase(2, None, update_id=1),
            make_purchase(4, 4, None, update_id=2),
        ]
        * 2,
        "profile_updates": [
            make_profile(row_id, row_id, 50.0, update_id=row_id) for row_id in (1, 2, 3)
        ],
    }
    change_counts_df = jobs.refresh_star_changes(
        spark, write_tables(tmp_path, tables), tmp_path / "star"
    )
    assert_same_rows(
        change_counts_df.select("table_name", "inserted", "deleted"),
        [("fact", 1, 2), ("dim_user", 0, 0), ("dim_product", 0, 0)],
    )
    fact_df = Warehouse(spark, tmp_path / "star").read("fact")
    assert_same_rows(
        fact_df.select("revenue_row_id", "user_id", "session_duration_min"),
        [
            (1, 1, 50.0),
            (1, 1, 50.0),
            (3, 2, 50.0),
            (3, 3, 50.0),
            (4, 4, 0.0),
            (5, 4, 0.0),
        ],
    )


def test_merge_writes_only_changed_rows(spark, sample_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    incremental.initialize_star(warehouse, *read_sources(spark, sample_dir))
    incremental.apply_edits(warehouse, read_table(spark, sample_dir, "revenue_updates"))
    (merge_dir,) = warehouse.tables["fact"].merged
    assert (
        spark.read.parquet(f"{tmp_path}/{merge_dir}").count()
        < warehouse.read("fact").count() / 10
    )


def test_dimension_attribute_update_does_not_rewrite_facts(spark, odd_dir, tmp_path):
    (revenue_df, profiles_df), warehouse = read_sources(spark, odd_dir), Warehouse(
        spark, tmp_path
    )
    incremental.initialize_star(warehouse, revenue_df, profiles_df)
    region_updates_df = profiles_df.withColumns(
        {"update_id": F.col("row_id"), "region": F.lit("South")}
    )
    incremental.apply_edits(warehouse, profile_edits=region_updates_df)
    assert_same_rows(
        warehouse.read("fact").select(*FACT_COLUMNS), run_job_sql(odd_dir, "fact_table")
    )
    assert spark.read.parquet(
        f"{tmp_path}/{warehouse.tables['fact'].merged[0]}"
    ).isEmpty()
    assert {user.region for user in warehouse.read("dim_user").collect()} == {
        "South",
        "Unknown",
    }
