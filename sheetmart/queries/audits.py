"""Jobs that check source data quality and audit the effects of the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.plans import audits, conflicts, profiling
from sheetmart.plans.master import Master, clean_purchases
from sheetmart.schema import (
    PROFILE_CATEGORIES,
    PROFILE_COLUMNS,
    REVENUE_CATEGORIES,
    REVENUE_COLUMNS,
)
from sheetmart.sources.tables import read_sources, read_table


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue between the source and the fact table, per load date."""
    return audits.load_reconciliation(*read_sources(spark, data_dir))


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values are imputed in each master table column, and why."""
    return audits.imputation_report(*read_sources(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers whose duplicate profiles inflate row counts and revenue, and by how much."""
    return audits.join_fanout_audit(*read_sources(spark, data_dir))


def unmatched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List buyers without a profile, and users with a profile but no user dimension row."""
    return audits.unmatched_users(*read_sources(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 0.5% of all purchases, who dominate the model."""
    return audits.heavy_users(read_table(spark, data_dir, "revenue_rows"))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source transaction ids and classify them as exact duplicates or conflicts."""
    revenue = read_table(spark, data_dir, "revenue_rows")
    return conflicts.repeated_transactions(clean_purchases(revenue))


def fact_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per transaction, removing source duplicates and profile join fan-out."""
    return conflicts.fact_without_repeats(Master.read(spark, data_dir))


def dim_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories sold under multiple revenue models; the dimension keeps only one."""
    return conflicts.find_product_conflicts(
        clean_purchases(read_table(spark, data_dir, "revenue_rows"))
    )


def dim_user_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting values across a buyer's profile rows."""
    return conflicts.find_user_conflicts(Master.read(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the business columns of both raw inputs: nulls, distinct values, skew and ranges."""

    def profile_table(table: str, columns: tuple[str, ...]) -> DataFrame:
        stats_df = profiling.profile_columns(
            read_table(spark, data_dir, table), columns
        )
        return stats_df.select(F.lit(table).alias("source_table"), "*")

    return profile_table("revenue_rows", REVENUE_COLUMNS).union(
        profile_table("user_profiles", PROFILE_COLUMNS)
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of category values, which split dimension rows and chart bars."""
    revenue, profiles = read_sources(spark, data_dir)
    revenue_values = profiling.unpivot_category_values(revenue, REVENUE_CATEGORIES)
    profile_values = profiling.unpivot_category_values(profiles, PROFILE_CATEGORIES)
    return profiling.find_spelling_variants(revenue_values.union(profile_values))
