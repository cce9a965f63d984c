"""Jobs that incrementally update a stored star schema. Each is safe to interrupt and rerun."""

from pyspark.sql import DataFrame, SparkSession

from sheetmart.plans import incremental, star_reports
from sheetmart.schema import FACT_COLUMNS, SOURCE_ORDER_COLUMNS, STAR_TABLES
from sheetmart.sources.tables import read_sources, read_table, read_tables
from sheetmart.sources.warehouse import Warehouse


def append_star_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Run incremental loads, handling late purchases and profiles, and return a monthly summary."""
    sources = read_sources(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    for cutoff in incremental.compute_load_cutoffs(*sources, loads):
        incremental.load_increment(warehouse, *sources, cutoff)
    return star_reports.summarize_by_month(warehouse)


def merge_revenue_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revenue inserts, updates and deletes into the star schema and return the fact rows."""
    warehouse = _get_or_create_star(spark, data_dir, output_dir)
    incremental.apply_edits(
        warehouse, revenue_edits=read_table(spark, data_dir, "revenue_updates")
    )
    return warehouse.read("fact").select(
        *SOURCE_ORDER_COLUMNS, *FACT_COLUMNS, "update_id"
    )


def merge_profile_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge profile updates into `dim_user` and `fact`, and return users with a `changed` flag."""
    warehouse = _get_or_create_star(spark, data_dir, output_dir)
    edits = read_table(spark, data_dir, "profile_updates")
    incremental.apply_edits(warehouse, profile_edits=edits, log_changes=["dim_user"])
    return star_reports.summarize_users(warehouse)


def refresh_star_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply revenue and profile updates together, log the changed rows and count them per table."""
    warehouse = _get_or_create_star(spark, data_dir, output_dir)
    edits = read_tables(spark, data_dir, "revenue_updates", "profile_updates")
    incremental.apply_edits(warehouse, *edits, log_changes=list(STAR_TABLES))
    return star_reports.summarize_changes(warehouse)


def _get_or_create_star(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    incremental.initialize_star(warehouse, *read_sources(spark, data_dir))
    return warehouse
