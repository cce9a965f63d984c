"""End-to-end tests for the reporting pipeline and its CLI."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheetmart import cli
from sheetmart.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, run_job_sql


def test_cli_persists_result_of_job_without_outputs(spark, tiny_dir, tmp_path):
    cli.main(["price_histogram", tiny_dir, "--output", str(tmp_path)])
    stored_df = Warehouse(spark, tmp_path).read("price_histogram")
    assert_same_rows(stored_df, run_job_sql(tiny_dir, "price_histogram"))
    with pytest.raises(SystemExit):
        cli.main(["price_histogram", tiny_dir, "--every", "1 minute"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
