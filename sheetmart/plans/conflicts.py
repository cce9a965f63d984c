"""Duplicate keys in the sources, and the conflicting values that keep-first deduplication drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.operators.cleaning import impute_categorical, impute_numeric
from sheetmart.operators.joins import skew_aware_join, matching
from sheetmart.plans.master import Master
from sheetmart.schema import (
    DURATION,
    FACT_COLUMNS,
    PRODUCT_COLUMNS,
    REVENUE_COLUMNS,
    UNKNOWN,
    USER_ATTRIBUTES,
)


def repeated_transactions(purchases: DataFrame) -> DataFrame:
    """Return duplicated transaction IDs and the columns in which their rows differ."""
    compared_cols = [name for name in REVENUE_COLUMNS if name != "transaction_id"]
    # Duplicates are rare, so find their IDs first to avoid shuffling all the other wide rows.
    duplicate_ids = (
        purchases.groupBy("transaction_id")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    duplicate_rows = matching(purchases, duplicate_ids, "revenue_row_id")
    differing_cols = [
        F.when(F.min(name) != F.max(name), name) for name in compared_cols
    ]
    return duplicate_rows.groupBy("transaction_id").agg(
        F.count("*").alias("entries"),
        F.min("revenue_row_id").alias("first_row_id"),
        F.max("revenue_row_id").alias("last_row_id"),
        F.array_compact(F.array(*differing_cols)).alias("differing_columns"),
    )


def fact_without_repeats(master: Master) -> DataFrame:
    """Keep the first fact row per transaction ID, with the original row count in `merged_rows`."""
    profile_summary = master.profiles.groupBy(master.key).agg(
        F.count("*").alias("copies"),
        F.min_by(DURATION, "profile_row_id").alias(DURATION),
    )
    joined = skew_aware_join(
        master.purchases, profile_summary, master.key, left_id="revenue_row_id"
    )
    fact_struct = F.struct(*[name for name in FACT_COLUMNS if name != "transaction_id"])
    transactions = (
        impute_numeric(joined)
        .groupBy("transaction_id")
        .agg(
            F.min_by(fact_struct, "revenue_row_id").alias("first"),
            F.sum(F.coalesce("copies", F.lit(1))).alias("merged_rows"),
        )
    )
    return transactions.select("*", "first.*").select(*FACT_COLUMNS, "merged_rows")


def find_product_conflicts(purchases: DataFrame) -> DataFrame:
    """List the revenue models of categories that have several, flagging the one in the dimension."""
    product_counts = purchases.groupBy(*PRODUCT_COLUMNS).agg(
        F.count("*").alias("row_count"), F.min("revenue_row_id").alias("first_row_id")
    )
    category_window = Window.partitionBy("product_category")
    revenue_models = product_counts.select(
        *PRODUCT_COLUMNS,
        "row_count",
        (F.col("row_count") / F.sum("row_count").over(category_window)).alias("share"),
        "first_row_id",
        (F.col("first_row_id") == F.min("first_row_id").over(category_window)).alias(
            "in_dimension"
        ),
        F.count("*").over(category_window).alias("models"),
    )
    return revenue_models.filter(F.col("models") > 1).drop("models")


def find_user_conflicts(master: Master) -> DataFrame:
    """Return attributes that differ across a buyer's profiles, with the first and latest values."""
    profiles = master.profiles.filter(F.col(master.key).isNotNull())
    duplicate_keys = (
        profiles.groupBy(master.key).count().filter(F.col("count") > 1).drop("count")
    )
    buyer_keys = duplicate_keys.join(
        master.purchases.select(master.key).distinct(), master.key
    )
    duplicate_profiles = matching(profiles, buyer_keys, "profile_row_id")
    attribute_values = (
        impute_categorical(duplicate_profiles)
        .unpivot(
            [master.key, "profile_row_id"],
            list(USER_ATTRIBUTES),
            "column_name",
            "value",
        )
        .groupBy(F.col(master.key).alias("user_id"), "column_name", "value")
        .agg(
            F.min("profile_row_id").alias("first"),
            F.max("profile_row_id").alias("last"),
        )
    )
    first_id_if_known = F.when(F.col("value") != UNKNOWN, F.col("first"))
    attributes = attribute_values.groupBy("user_id", "column_name").agg(
        F.count("*").alias("distinct_values"),
        F.min_by("value", "first").alias("kept_value"),
        F.max_by("value", "last").alias("latest_value"),
        F.min_by("value", first_id_if_known).alias("first_known_value"),
    )
    return attributes.filter(F.col("distinct_values") > 1)
