"""Test workbook jobs against plain Python and pandas references, using sample and edge-case files."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from sheetmart.queries import streams
from sheetmart.schema import (
    CATEGORIES,
    MASTER_COLUMNS,
    MEASURES,
    OPTIONAL_COLUMNS,
    PROFILE_COLUMNS,
    REVENUE_COLUMNS,
)
from sheetmart.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, collect_tuples
from tests.support.sheets import (
    PROFILE_HEADERS,
    REVENUE_HEADERS,
    zip_parts,
    make_workbook_row,
    reference_read_workbook,
    make_workbook,
)
from tests.support.tables import write_tables

SAMPLE_TIMESTAMP = datetime(2024, 1, 5, 14, 5)
NUMBER_COLUMNS = {"transaction_id", "user_id", *MEASURES}
REVENUE_SHEET = [
    [*REVENUE_HEADERS, None, "price_pkr", "Region", "A.B`c", "row_no"],
    [
        105,
        1,
        SAMPLE_TIMESTAMP,
        500,
        "Video",
        "Subscription",
        "stray",
        1,
        "North",
        True,
        4,
    ],
    ["101", 2, "09/03/2025", "free", "Video", "Freemium"],
    [],
    [102, 9, SAMPLE_TIMESTAMP, "300.50", "None", 17.5],
    [None, 1, SAMPLE_TIMESTAMP, 100, "Notes", "One-time"],
    ["T1", 1, SAMPLE_TIMESTAMP, " 12", "Notes", "One-time"],
    [106.9, 3.9, SAMPLE_TIMESTAMP, 1000, "Notes", False],
    [107, 3, SAMPLE_TIMESTAMP, -5, "notes", SAMPLE_TIMESTAMP],
    ["N/A"],
]
PROFILE_SHEET = [
    PROFILE_HEADERS,
    [1, "13-15", 30],
    [2],
    [2, "16-18", 45],
    [3, 17, "60"],
    [None, "x", 5],
]
# The corrupt files are synthetic test data.
EDGE_CASE_WORKBOOKS = [
    make_workbook_row(2**62, "revenue", make_workbook(REVENUE_SHEET)),
    make_workbook_row(-4, "revenue", make_workbook(REVENUE_SHEET)),
    make_workbook_row(
        5,
        "revenue",
        make_workbook(REVENUE_SHEET[:1] + REVENUE_SHEET[1:3] * 400, False, True),
    ),
    make_workbook_row(
        6,
        "revenue",
        make_workbook([[*REVENUE_HEADERS, "region", "user_id", "user_id_user"]]),
    ),
    make_workbook_row(
        7, "revenue", make_workbook([["user_id", "Price (PKR)", " Date"], [1, 2, 3]])
    ),
    make_workbook_row(8, "revenue", b""),
    make_workbook_row(9, "revenue", make_workbook(REVENUE_SHEET)[:-30]),
    make_workbook_row(10, "revenue", zip_parts({"notes.txt": "no workbook"})),
    make_workbook_row(11, "Revenue", make_workbook([[], [1]])),
    make_workbook_row(12, "profiles", make_workbook(PROFILE_SHEET, shared=False)),
    make_workbook_row(13, "profiles", make_workbook([["USER_ID", "REGION", "Region"]])),
    make_workbook_row(
        14,
        "operational",
        make_workbook(
            [["ÉQUIPE", "N", "On", "Big"], ["a", "7.0", SAMPLE_TIMESTAMP, 1e19]]
        ),
    ),
    make_workbook_row(
        15,
        "operational",
        make_workbook([["n", "Ok", "Empty", "A.B`c"], [8, True, None, 1]]),
    ),
    make_workbook_row(
        16,
        "competitive",
        make_workbook([["None", "Row No"], [SAMPLE_TIMESTAMP, 1], [1, 2]]),
    ),
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), {"workbooks": EDGE_CASE_WORKBOOKS}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


class ReferenceWorkbook:
    """An input workbook parsed and validated in plain Python to compute expected results."""

    def __init__(self, row: dict) -> None:
        self.id = row["workbook_id"]
        self.kind = row["kind"]
        self.content = row["content"]
        sheet = reference_read_workbook(self.content)
        self.headers, self.rows = sheet or ({}, {})
        self.columns = {
            normal(header): index for index, header in reversed(self.headers.items())
        }
        required = {"revenue": ["User_ID", "transaction_id", *REVENUE_COLUMNS[2:-1]]}
        required["profiles"] = [
            name for name in PROFILE_COLUMNS if name != "feature_usage"
        ]
        present = [*self.columns, *self.headers.values()]
        self.absent = sheet and [
            name for name in required.get(self.kind, []) if name not in present
        ]
        error_checks = {
            "unreadable": not sheet,
            "missing_columns": self.absent,
            "empty": not self.rows,
        }
        self.status = next(
            (status for status, failed in error_checks.items() if failed), "ok"
        )

    def lines(self, converters: dict) -> list[tuple]:
        def convert_row(cells: dict) -> list:
            return [
                convert(cells.get(self.columns.get(name)))
                for name, convert in converters.items()
            ]

        last_row_no = max(self.rows) if self.status == "ok" else 0
        return [
            (self.id, row_no, *convert_row(self.rows.get(row_no, {})))
            for row_no in range(2, last_row_no + 1)
        ]


def read_reference_workbooks(
    data_dir: str, kind: str | None = None
) -> list[ReferenceWorkbook]:
    rows = (
        pq.read_table(f"{data_dir}/workbooks.parquet")
        .sort_by("workbook_id")
        .to_pylist()
    )
    return [ReferenceWorkbook(row) for row in rows if kind in (None, row["kind"])]


def normal(header: str) -> str:
    return header.lower().replace(" ", "_")


def as_number(value) -> float | None:
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    return float(value) if is_numeric_string or isinstance(value, float) else None


def as_text(value) -> str | None:
    if isinstance(value, (bool, float)):
        return repr(value).lower().removesuffix(".0")
    return value and str(value)


def get_column_converters(columns) -> dict:
    return {name: as_number if name in NUMBER_COLUMNS else as_text for name in columns}


def read_reference_rows(data_dir: str, kind: str, converters: dict) -> list[tuple]:
    return [
        row
        for workbook in read_reference_workbooks(data_dir, kind)
        for row in workbook.lines(converters)
    ]


def infer_reference_schemas(workbooks: list[ReferenceWorkbook]) -> list[tuple]:
    values = defaultdict(list)
    workbook_counts = Counter()
    for workbook in workbooks:
        for name, index in workbook.columns.items():
            workbook_counts[workbook.kind, name] += 1
            values[workbook.kind, name] += [
                row[index] for row in workbook.rows.values() if index in row
            ]

    def infer_type(cells: list) -> str:
        numbers = [as_number(cell) for cell in cells]
        if None not in numbers:
            fits_bigint = cells and all(n % 1 == 0 and abs(n) < 2**63 for n in numbers)
            return "bigint" if fits_bigint else "double"
        cell_types = {type(cell) for cell in cells}
        return (
            "timestamp"
            if cell_types == {datetime}
            else "boolean" if cell_types == {bool} else "string"
        )

    return [
        (*key, workbook_counts[key], len(cells), infer_type(cells))
        for key, cells in values.items()
    ]


def build_reference_master_rows(data_dir: str) -> list[tuple]:
    def read_workbooks_with_join_key(kind: str) -> list[ReferenceWorkbook]:
        workbooks = [
            workbook
            for workbook in read_reference_workbooks(data_dir, kind)
            if "user_id" in workbook.columns
        ]
        return [
            workbook
            for workbook in workbooks
            if kind != "revenue" or "User_ID" in workbook.headers.values()
        ]

    def read_joinable_records(kind: str, other_kind: str) -> list[tuple[tuple, dict]]:
        records = []
        converters = get_column_converters(MASTER_COLUMNS)
        for workbook in read_workbooks_with_join_key(kind):
            missing_columns = set(converters) - {*OPTIONAL_COLUMNS, *workbook.columns}
            if any(
                missing_columns <= set(other.columns)
                for other in read_workbooks_with_join_key(other_kind)
            ):
                column_indexes = {
                    name: index
                    for name, index in workbook.columns.items()
                    if name in converters
                }
                for row_no, cells in workbook.rows.items():
                    values = {
                        name: converters[name](cells.get(index))
                        for name, index in column_indexes.items()
                    }
                    records.append(((workbook.id, row_no), values))
        return records

    profiles_by_user, rows = defaultdict(list), []
    for record in read_joinable_records("profiles", "revenue"):
        profiles_by_user[record[1]["user_id"]].append(record)
    for sale_position, sale in read_joinable_records("revenue", "profiles"):
        for profile_position, profile in profiles_by_user[sale["user_id"]] or [
            ((-1, -1), {})
        ]:
            non_null_values = {
                name: value
                for name, value in (profile | sale).items()
                if value is not None
            }
            row = (
                dict.fromkeys(MEASURES, 0.0)
                | dict.fromkeys(CATEGORIES, "Unknown")
                | non_null_values
            )
            if len(row) == len(MASTER_COLUMNS):
                transaction_id, user_id, *other_values = [
                    row[name] for name in MASTER_COLUMNS
                ]
                rows.append(
                    (
                        *sale_position,
                        *profile_position,
                        int(transaction_id),
                        int(user_id),
                        *other_values,
                    )
                )
    return rows


def test_stream_logs_each_revenue_workbook(spark, data_dir, tmp_path):
    expected = []
    for workbook in read_reference_workbooks(data_dir, "revenue"):
        rows = workbook.lines(get_column_converters(REVENUE_COLUMNS))
        prices = [row[5] or 0.0 for row in rows if None not in row[2:5]]
        expected.append(
            (workbook.id, workbook.status, len(rows), len(prices), float(sum(prices)))
        )
    assert_same_rows(
        streams.stream_workbook_ingest(spark, data_dir, tmp_path), expected
    )
    purchases_df = Warehouse(spark, tmp_path).read("purchases")
    assert purchases_df.dropna().count() == sum(row[3] for row in expected)
