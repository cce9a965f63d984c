"""Revenue reports over the star schema, computed without materializing the profile join fan-out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.functions.dates import month_start
from sheetmart.operators.cleaning import impute_categorical, impute_numeric
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.sizes import measured
from sheetmart.plans.master import Master
from sheetmart.plans.star import build_product_dimension
from sheetmart.schema import DURATION, KEY_COLUMNS, PRICE, PRODUCT_COLUMNS

SEGMENT_COLUMNS = ("age_group", "region", "revenue_model")


def fact_total_aggregates() -> list[Column]:
    """Return weighted `fact_rows` and `revenue_pkr` aggregates for `Master.weighted` rows."""
    revenue = F.sum(F.col(PRICE) * F.col("copies"))
    return [F.sum("copies").alias("fact_rows"), revenue.alias("revenue_pkr")]


def monthly_revenue_by_product(master: Master) -> DataFrame:
    """Aggregate fact rows, transactions, buyers and revenue by month and product."""
    weighted_df = master.weighted(*KEY_COLUMNS, PRICE, "product_category")
    monthly_df = weighted_df.groupBy(month_start(), "product_category").agg(
        *fact_total_aggregates(),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("user_id").alias("buyers"),
    )
    return monthly_df.join(
        build_product_dimension(master.purchases), "product_category"
    ).select(
        "month_start",
        *PRODUCT_COLUMNS,
        "fact_rows",
        "transactions",
        "buyers",
        "revenue_pkr",
    )


def revenue_by_segment(master: Master) -> DataFrame:
    """Cube fact rows, buyers, revenue and mean duration by age group, region and revenue model.

    All eight grouping sets are summed from the finest grain. A user has one age group and one
    region, so buyer counts are additive over those columns. When rolling up revenue models, only
    one row per user is counted to avoid double counting.
    """
    products = measured(
        build_product_dimension(master.purchases).select(*PRODUCT_COLUMNS)
    )
    purchases = master.purchases.select(
        "revenue_row_id", "user_id", "product_category", PRICE
    )
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("revenue_model")
    )
    spending = (
        skew_aware_join(
            purchases, products, "product_category", left_id="revenue_row_id"
        )
        .groupBy("user_id", "revenue_model")
        .agg(F.count("*").alias("purchases"), F.sum(PRICE).alias("spent"))
        .withColumn("stands_for_user", row_number == 1)
    )
    profiles_by_user = impute_numeric(master.profiles).groupBy("user_id")
    users = profiles_by_user.agg(
        *[
            F.min_by(name, "profile_row_id").alias(name)
            for name in ("age_group", "region")
        ],
        F.count("*").alias("copies"),
        F.sum(DURATION).alias("minutes"),
    )
    segment_totals = (
        impute_categorical(spending.join(users, "user_id", "left"))
        .fillna({"copies": 1, "minutes": 0})
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.sum(F.col("purchases") * F.col("copies")).alias("facts"),
            F.count("*").alias("model_buyers"),
            F.count_if("stands_for_user").alias("users"),
            F.sum(F.col("spent") * F.col("copies")).alias("revenue"),
            F.sum(F.col("purchases") * F.col("minutes")).alias("minutes"),
        )
    )
    is_model_rollup = F.grouping("revenue_model") == 1
    return segment_totals.cube(*SEGMENT_COLUMNS).agg(
        F.sum("facts").alias("fact_rows"),
        F.when(is_model_rollup, F.sum("users"))
        .otherwise(F.sum("model_buyers"))
        .alias("buyers"),
        F.sum("revenue").alias("revenue_pkr"),
        (F.sum("minutes") / F.sum("facts")).alias("mean_duration_min"),
    )


def payment_status_mix(master: Master) -> DataFrame:
    """Compute fact rows, revenue and row share for each payment status within each category."""
    status_df = master.weighted("product_category", "payment_status", PRICE)
    status_df = status_df.groupBy("product_category", "payment_status").agg(
        *fact_total_aggregates()
    )
    category_row_count = F.sum("fact_rows").over(Window.partitionBy("product_category"))
    return status_df.withColumn("row_share", F.col("fact_rows") / category_row_count)


def compute_cohort_retention(master: Master) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by first purchase month.

    Purchases are pre-aggregated by user and month, which limits skew to at most one row per user
    per month.
    """
    user_months = master.purchases.groupBy(master.key, month_start()).agg(
        F.sum(PRICE).alias("spent")
    )
    user_months = user_months.join(
        master.profile_variants(), master.key, "left"
    ).fillna(1, "copies")
    cohort_month = F.min("month_start").over(Window.partitionBy(master.key))
    months_since = (
        F.months_between("month_start", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    revenue = F.sum(F.col("spent") * F.col("copies")).alias("revenue_pkr")
    grouped = user_months.withColumn("cohort_month", cohort_month).groupBy(
        "cohort_month", months_since
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_users = F.first("active_users").over(cumulative_window)
    return grouped.agg(F.count("*").alias("active_users"), revenue).select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
        "revenue_pkr",
        (F.sum("revenue_pkr").over(cumulative_window) / cohort_users).alias(
            "cumulative_pkr_per_user"
        ),
    )
