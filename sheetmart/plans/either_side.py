"""Load the star schema, taking each non-key column from the revenue or profile workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.cleaning import clean_revenue
from sheetmart.operators.dedupe import dedupe_first
from sheetmart.operators.headers import REVENUE_KEY_HEADER
from sheetmart.operators.joins import skew_aware_join
from sheetmart.plans import ingest
from sheetmart.plans.ingest import LAYOUTS, LINE_KEY, Layout
from sheetmart.plans.star import DIMENSION_KEYS, validate_star, read_star
from sheetmart.schema import (
    MASTER_COLUMNS,
    NO_PROFILE_ID,
    OPTIONAL_COLUMNS,
    STAR_TABLES,
)
from sheetmart.sources.warehouse import Transaction

MASTER_COLUMN_TYPES = Layout(MASTER_COLUMNS).types
REQUIRED_COLUMNS = [name for name in MASTER_COLUMNS if name not in OPTIONAL_COLUMNS]
SORT_COLUMNS = [
    f"{side}_{name}" for side in ("revenue", "profile") for name in LINE_KEY
]


def load_star_from_sheets(txn: Transaction, sheets: DataFrame) -> None:
    """Write `master`, the star schema and `refused_workbooks` from the stored sheets."""
    sheets = validate_sheets(sheets)
    txn.replace("refused_workbooks", ingest.refused_workbooks(sheets))
    txn.replace("master", build_master_rows(sheets))
    master = txn.read("master")
    for name, columns in STAR_TABLES.items():
        table_df = master.select(*SORT_COLUMNS, *columns)
        key = DIMENSION_KEYS.get(name)
        txn.replace(
            name, dedupe_first(table_df, [key], SORT_COLUMNS) if key else table_df
        )
    validate_star(read_star(txn))


def validate_sheets(sheets: DataFrame) -> DataFrame:
    """Add `missing_columns` and `status` to the decoded sheets.

    A file must have its join key. Any required columns it lacks must all come from one file of the
    other kind that also has its key. Validation runs on the driver over the distinct sets of
    missing columns, of which there can only be a few thousand.
    """
    is_revenue = F.col("kind") == "revenue"
    key = F.when(is_revenue, REVENUE_KEY_HEADER).otherwise("user_id")
    headers = F.when(is_revenue, F.map_values("headers")).otherwise(
        F.col("column_names")
    )
    absent_columns = F.array_except(F.lit(REQUIRED_COLUMNS), "column_names")
    sheets = sheets.withColumn(
        "lacks", F.when(F.array_contains(headers, key), absent_columns)
    )
    layouts = sorted(sheets.select("kind", "lacks").dropna().distinct().collect())

    def find_unresolved_columns(kind: str, absent: list[str]) -> list[str]:
        candidates = [set(other) for other_kind, other in layouts if other_kind != kind]
        best_match = min(
            candidates,
            key=lambda other: len(other.intersection(absent)),
            default=absent,
        )
        return [name for name in absent if name in best_match]

    missing_by_layout = sheets.sparkSession.createDataFrame(
        [(*layout, find_unresolved_columns(*layout)) for layout in layouts],
        "kind string, lacks array<string>, missing_columns array<string>",
    )
    validated = sheets.join(F.broadcast(missing_by_layout), ["kind", "lacks"], "left")
    missing = F.coalesce("missing_columns", F.array(key))
    return ingest.with_status(validated.withColumn("missing_columns", missing))


def build_master_rows(sheets: DataFrame) -> DataFrame:
    """Join and clean all accepted rows. Revenue takes precedence if both files have a column."""
    revenue, profiles = [_extract_keyed_rows(sheets, kind) for kind in LAYOUTS]
    joined = skew_aware_join(
        revenue, profiles, "user_id", left_id="revenue_line", right_id="profiles_line"
    )

    def resolve_column(name: str) -> Column:
        in_revenue = F.array_contains("revenue.supplied", name)
        return F.when(in_revenue, F.col("revenue")[name]).otherwise(
            F.col("profiles")[name]
        )

    sort_keys = [F.col(f"{kind}_line")[name] for kind in LAYOUTS for name in LINE_KEY]
    master = joined.select(*sort_keys, *map(resolve_column, MASTER_COLUMNS)).toDF(
        *SORT_COLUMNS, *MASTER_COLUMNS
    )
    return clean_revenue(master).fillna(NO_PROFILE_ID, SORT_COLUMNS)


def _extract_keyed_rows(sheets: DataFrame, kind: str) -> DataFrame:
    """Return the raw `user_id`, source position and values of each `kind` row with a user ID."""
    supplied = F.array_intersect(F.lit(list(MASTER_COLUMNS)), "column_names")
    accepted_sheets = ingest.accepted(sheets, kind).withColumn("supplied", supplied)
    keyed_rows = ingest.typed_rows(
        accepted_sheets, MASTER_COLUMN_TYPES, carried=["supplied"]
    ).dropna(subset="user_id")
    position = F.struct(*LINE_KEY)
    values = F.struct("supplied", *MASTER_COLUMNS)
    return keyed_rows.select(
        "user_id", position.alias(f"{kind}_line"), values.alias(kind)
    )
