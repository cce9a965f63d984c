"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

import random
from datetime import timedelta

import pytest

from sheetmart.cli import discover_jobs
from sheetmart.queries.sql import list_statement_names
from tests.support.results import assert_same_rows, run_job_sql
from tests.support.tables import START_TIME, make_profile, make_purchase, write_tables

STATEMENT_BY_JOB = {name: name for name in list_statement_names()}
STATEMENT_BY_JOB |= {
    "stream_dim_user": "dim_user",
    "stream_price_histogram": "price_histogram",
}
JOBS_REQUIRING_ROWS = {"baseline_metrics"}


def assert_job_matches_sql(spark, data_dir, job):
    assert_same_rows(
        discover_jobs()[job](spark, data_dir),
        run_job_sql(data_dir, STATEMENT_BY_JOB[job]),
    )


@pytest.mark.parametrize("job", STATEMENT_BY_JOB)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_job_matches_sql(spark, sample_dir, job)


@pytest.mark.parametrize("job", STATEMENT_BY_JOB)
def test_job_matches_sql_on_skewed_edge_cases_without_broadcasts(
    spark, odd_dir, as_if_large, configure, job
):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_job_matches_sql(spark, odd_dir, job)


@pytest.mark.parametrize(
    "job", [job for job in STATEMENT_BY_JOB if job not in JOBS_REQUIRING_ROWS]
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_job_matches_sql(spark, empty_dir, job)


def test_user_history_matches_sql_with_frequent_profile_updates(spark, tmp_path):
    rng = random.Random(0)

    def make_update(update_id: int) -> dict:
        row_id = rng.randrange(7)
        user_id = rng.choice([1, 1, 2, None])
        loaded_at = START_TIME + timedelta(hours=update_id + rng.randrange(5))
        return make_profile(
            row_id,
            user_id,
            region=str(update_id),
            update_id=update_id,
            loaded_at=loaded_at,
        )

    tables = {
        "revenue_rows": [make_purchase(1, 1), make_purchase(2, 2)],
        "user_profiles": [make_profile(row_id, region="first") for row_id in range(9)],
        "profile_updates": list(map(make_update, range(600))),
    }
    assert_job_matches_sql(spark, write_tables(tmp_path, tables), "dim_user_history")
