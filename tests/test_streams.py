"""Test that streaming jobs match batch results regardless of batching, arrival order and restarts."""

import pyarrow.parquet as pq
import pytest

from sheetmart.queries import streams
from sheetmart.sources.tables import read_table, stream_table
from sheetmart.sources.warehouse import MAX_APPENDED_FOLDERS, Warehouse
from sheetmart.streaming.dimensions import upsert_products
from sheetmart.streaming.facts import append_facts
from sheetmart.streaming.sink import StreamSink
from tests.support.results import assert_same_rows, run_job_sql
from tests.support.stops import stopped_at_commit
from tests.support.tables import generate_edge_case_tables, write_tables

STATEMENT_BY_JOB = {
    "stream_fact_table": "stream_fact_table",
    "stream_dim_user": "dim_user",
    "stream_dim_product": "stream_dim_product",
    "stream_revenue_updates": "stream_revenue_updates",
    "stream_daily_revenue": "stream_daily_revenue",
    "stream_price_histogram": "price_histogram",
    "stream_users_by_age_group": "stream_users_by_age_group",
}
STREAMED_TABLES_BY_JOB = {
    "stream_dim_user": ["revenue_rows", "user_profiles"],
    "stream_revenue_updates": ["revenue_updates"],
    "stream_users_by_age_group": ["profile_updates"],
    "stream_workbook_ingest": ["workbooks"],
}


def run_three_batches_with_failures(spark, tmp_path, job_name, tables):
    """Run a job over three batches, failing the second before its commit and, on retry, just after."""
    job = getattr(streams, job_name)
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    streamed_tables = {
        table: tables.pop(table)
        for table in STREAMED_TABLES_BY_JOB.get(job_name, ["revenue_rows"])
    }

    def write_batch(batch_index: int) -> None:
        write_tables(
            source_dir,
            {table: rows[batch_index::3] for table, rows in streamed_tables.items()},
        )

    data_dir = write_tables(source_dir, tables)
    write_batch(0)
    job(spark, data_dir, output_dir)
    write_batch(1)
    for after_commit in (False, True):
        with stopped_at_commit(1, after_commit):
            job(spark, data_dir, output_dir)
    write_batch(2)
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize("name", STATEMENT_BY_JOB)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, tmp_path, odd_dir, name
):
    result_df = run_three_batches_with_failures(
        spark, tmp_path, name, generate_edge_case_tables()
    )
    assert_same_rows(result_df, run_job_sql(odd_dir, STATEMENT_BY_JOB[name]))


def test_workbooks_are_ingested_exactly_once(spark, tmp_path, sample_dir):
    tables = {"workbooks": pq.read_table(f"{sample_dir}/workbooks.parquet").to_pylist()}
    log_df = run_three_batches_with_failures(
        spark, tmp_path, "stream_workbook_ingest", tables
    )
    assert_same_rows(
        log_df, streams.stream_workbook_ingest(spark, sample_dir, tmp_path / "whole")
    )
    restarted = Warehouse(spark, tmp_path / "output")
    uninterrupted = Warehouse(spark, tmp_path / "whole")
    for table in ("purchases", "refused_workbooks"):
        assert_same_rows(restarted.read(table), uninterrupted.read(table))


def test_scoring_reuses_model_across_restarts(spark, tmp_path, odd_dir):
    scored_df = run_three_batches_with_failures(
        spark, tmp_path, "stream_price_scoring", generate_edge_case_tables()
    )
    features_pdf = run_job_sql(odd_dir, "select_features").to_pandas()
    assert scored_df.count() == len(features_pdf)
    predictions = (
        features_pdf.merge(scored_df.toPandas())
        .groupby("session_duration_min")
        .predicted_price
    )
    assert (
        predictions.size().sum() == len(features_pdf)
        and (predictions.nunique() == 1).all()
    )


def test_backlog_is_processed_in_micro_batches(spark, tmp_path, odd_dir):
    (tmp_path / "revenue_rows.parquet").mkdir()
    sink = StreamSink(Warehouse(spark, tmp_path / "output"))
    revenue_stream = stream_table(
        spark, str(tmp_path), "revenue_rows", files_per_batch=1
    )
    assert upsert_products(sink, revenue_stream).isEmpty()
    for batch_index in range(3):
        write_tables(
            tmp_path,
            {
                "revenue_rows": generate_edge_case_tables()["revenue_rows"][
                    batch_index::3
                ]
            },
        )
    assert_same_rows(
        upsert_products(sink, revenue_stream),
        run_job_sql(odd_dir, "stream_dim_product"),
    )
    assert sink.warehouse.progress == {"stream_dim_product": 2}


def test_many_micro_batches_are_compacted_without_changing_rows(
    spark, tmp_path, odd_dir
):
    revenue_rows = generate_edge_case_tables()["revenue_rows"]
    for batch_index in range(100):
        write_tables(tmp_path, {"revenue_rows": revenue_rows[batch_index::100]})
    sink = StreamSink(Warehouse(spark, tmp_path / "output"))
    revenue_stream = stream_table(
        spark, str(tmp_path), "revenue_rows", files_per_batch=1
    )
    facts_df = append_facts(
        sink, revenue_stream, read_table(spark, odd_dir, "user_profiles")
    )
    assert sink.warehouse.progress == {"stream_fact": 99}
    assert len(sink.warehouse.tables["fact"].appended) < MAX_APPENDED_FOLDERS
    assert_same_rows(facts_df, run_job_sql(odd_dir, "stream_fact_table"))
