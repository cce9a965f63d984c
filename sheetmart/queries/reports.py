"""Jobs that produce chart data and revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from sheetmart.operators import ranking, summaries
from sheetmart.plans import charts, revenue
from sheetmart.plans.master import Master
from sheetmart.plans.pricing import train_and_predict_holdout, split_examples
from sheetmart.plans.star import limit_master, build_user_dimension
from sheetmart.schema import DURATION, MEASURES, PRICE, SOURCE_ORDER_COLUMNS
from sheetmart.session import run_in_parallel
from sheetmart.sources.scratch import materialize
from sheetmart.sources.tables import read_table
from sheetmart.sources.warehouse import Warehouse


def chart_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all four chart datasets from a single input snapshot and return their union."""
    master = Master.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    age_groups = build_user_dimension(master).select("age_group")
    split_df, users = run_in_parallel(
        spark, lambda: split_examples(master), lambda: materialize(age_groups)
    )
    tables = charts.build_chart_tables(
        split_df, users, train_and_predict_holdout(split_df)
    )
    with warehouse.transaction() as txn:
        for name, df in tables.items():
            txn.replace(name, df)
    return charts.union_chart_tables({name: warehouse.read(name) for name in tables})


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows in 20 equal-width price bins."""
    return charts.price_histogram(Master.read(spark, data_dir))


def price_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product category's fact rows in 20 bins over its own price range."""
    return charts.price_histogram_by(Master.read(spark, data_dir), "product_category")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile rows with a non-null session duration in 20 equal-width bins."""
    return summaries.histogram(read_table(spark, data_dir, "user_profiles"), DURATION)


def price_duration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per master row for the scatter plot of price vs. session duration."""
    return Master.read(spark, data_dir).rows(*MEASURES).select(PRICE, DURATION)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 2,000 scatter plot points."""
    return charts.sample_scatter_points(Master.read(spark, data_dir))


def price_duration_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scatter plot points in a 20 by 20 grid of bins."""
    return charts.build_price_duration_grid(Master.read(spark, data_dir))


def price_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend and correlation of price vs. duration, per category and overall."""
    return charts.fit_price_duration_trend(Master.read(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and duration percentiles, which are more robust to outliers than bins."""
    return charts.estimate_measure_quantiles(Master.read(spark, data_dir))


def users_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per age group, largest first."""
    return charts.users_by_age_group(build_user_dimension(Master.read(spark, data_dir)))


def approx_users_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per age group, by month and over all time."""
    return charts.count_monthly_users_by_age_group(Master.read(spark, data_dir))


def user_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers by each of the five attributes of the user dimension."""
    return charts.count_users_by_attribute(
        build_user_dimension(Master.read(spark, data_dir))
    )


def feature_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product features by the number of profile rows that list them as most used."""
    return summaries.value_counts(
        read_table(spark, data_dir, "user_profiles"), "feature_usage"
    )


def master_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the master table in source order, with all columns."""
    return ranking.top_n(
        limit_master(Master.read(spark, data_dir), keys=()).rows(), SOURCE_ORDER_COLUMNS
    )


def monthly_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, transactions and buyers by month and product."""
    return revenue.monthly_revenue_by_product(Master.read(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and buyers by age group, region and revenue model, with all subtotals."""
    return revenue.revenue_by_segment(Master.read(spark, data_dir))


def payment_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's revenue by payment status."""
    return revenue.payment_status_mix(Master.read(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue for each monthly cohort of new buyers."""
    return revenue.compute_cohort_retention(Master.read(spark, data_dir))
