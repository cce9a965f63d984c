"""Summary reports on a stored star schema, used to inspect the results of loads and updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.dates import month_start
from sheetmart.operators.changes import CHANGE_TYPES
from sheetmart.operators.columns import stacked
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.sizes import measured
from sheetmart.schema import (
    DURATION,
    FACT_COLUMNS,
    PRICE,
    PRODUCT_COLUMNS,
    STAR_TABLES,
    UNKNOWN,
    USER_COLUMNS,
)
from sheetmart.sources.warehouse import Warehouse


def summarize_changes(warehouse: Warehouse) -> DataFrame:
    """Count inserted, updated, deleted and unchanged rows per table for the last logged update."""

    def summarize_table(name: str) -> DataFrame:
        present_df = warehouse.read(name).select(F.lit("present").alias("change"))
        labels_df = present_df.union(warehouse.read(f"{name}_changes").select("change"))
        counts = {
            kind: F.count_if(F.col("change") == kind)
            for kind in ("present", *CHANGE_TYPES)
        }
        return labels_df.agg(
            F.lit(name).alias("table_name"),
            *[counts[kind].alias(kind) for kind in CHANGE_TYPES],
            (counts["present"] - counts["inserted"] - counts["updated"]).alias(
                "unchanged"
            ),
        )

    return stacked(map(summarize_table, STAR_TABLES))


def summarize_users(warehouse: Warehouse) -> DataFrame:
    """Return each stored user with fact totals and whether the last logged update changed them."""
    totals = (
        warehouse.read("fact")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("fact_rows"), F.sum(DURATION).alias("duration_total_min")
        )
    )
    changes = warehouse.read("dim_user_changes").select("user_id", "change")
    users = (
        warehouse.read("dim_user")
        .join(changes, "user_id", "left")
        .join(totals, "user_id")
    )
    is_changed = F.col("change").isNotNull().alias("changed")
    return users.select(*USER_COLUMNS, is_changed, "fact_rows", "duration_total_min")


def summarize_by_month(warehouse: Warehouse) -> DataFrame:
    """Return monthly fact totals, buyers, and counts of 'Unknown' revenue models and age groups."""
    products = measured(warehouse.read("dim_product").select(*PRODUCT_COLUMNS))
    facts = warehouse.read("fact").select("revenue_row_id", *FACT_COLUMNS)
    facts = skew_aware_join(
        facts, products, "product_category", "inner", left_id="revenue_row_id"
    )
    user_months = facts.groupBy(month_start(), "user_id").agg(
        F.count("*").alias("fact_rows"),
        F.sum(PRICE).alias("revenue_pkr"),
        F.sum(DURATION).alias("duration_total_min"),
        F.count_if(F.col("revenue_model") == UNKNOWN).alias("unknown_model_rows"),
    )
    by_month = user_months.join(warehouse.read("dim_user"), "user_id").groupBy(
        "month_start"
    )
    return by_month.agg(
        *[
            F.sum(name).alias(name)
            for name in ("fact_rows", "revenue_pkr", "duration_total_min")
        ],
        F.count("*").alias("buyers"),
        F.count_if(F.col("age_group") == UNKNOWN).alias("unknown_age_buyers"),
        F.sum("unknown_model_rows").alias("unknown_model_rows"),
    )
