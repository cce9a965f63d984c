"""Helpers for running reference SQL in DuckDB and comparing result rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetmart.queries.sql import load_statement


def run_job_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's DuckDB statement against a data directory and return the result."""
    return run_statement(data_dir, load_statement(job_name))


def run_statement(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB statement with the data directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN distinct from null."""
    actual = _to_arrow_table(actual)
    if not isinstance(expected, list):
        expected = _to_arrow_table(expected)
        assert _get_column_types(actual) == _get_column_types(expected)
        expected = _rows(expected)
    actual_rows = sorted(_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _rows_approx_equal(
            row, expected_row
        ), f"{row} instead of {expected_row}"


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    rounded_floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return repr(exact_values), repr(rounded_floats)


def _rows_approx_equal(row: tuple, expected_row: tuple) -> bool:
    def values_match(left, right) -> bool:
        if not (isinstance(left, float) and isinstance(right, float)):
            return left == right
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)

    return len(row) == len(expected_row) and all(map(values_match, row, expected_row))
