"""Streaming jobs that upsert one row per key and tolerate out-of-order input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.cleaning import (
    drop_missing_keys,
    has_required_keys,
    impute_categorical,
)
from sheetmart.operators.columns import stacked
from sheetmart.operators.sizes import measured
from sheetmart.plans.master import clean_purchases
from sheetmart.schema import REVENUE_COLUMNS, USER_ATTRIBUTES
from sheetmart.sources.warehouse import Transaction
from sheetmart.streaming.sink import StreamSink


def upsert_users(
    sink: StreamSink, revenue: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Upsert `dim_user` from the revenue and profile streams.

    Aggregating their union avoids a stream-stream join, which would have to keep every row in
    state. The state per user is their earliest profile so far and whether they made a purchase.
    """
    purchases = drop_missing_keys(revenue).select(
        "user_id", F.lit(True).alias("has_bought")
    )
    profiles = profiles.select(
        "user_id", "row_id", F.struct(*USER_ATTRIBUTES).alias("profile")
    )
    events = stacked([purchases, profiles.filter(F.col("user_id").isNotNull())])
    users = events.groupBy("user_id").agg(
        F.bool_or("has_bought").alias("has_bought"),
        F.min_by("profile", "row_id").alias("profile"),
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        buyers = batch_df.filter("has_bought").select("user_id", "profile.*")
        txn.merge("dim_user", impute_categorical(buyers), "user_id")

    return sink.run("dim_user", users, write_batch, "update")


def upsert_products(sink: StreamSink, revenue: DataFrame) -> DataFrame:
    """Upsert `dim_product` with each category's first row ID and purchase count."""
    products = (
        clean_purchases(revenue)
        .groupBy("product_category")
        .agg(
            F.min_by("revenue_model", "revenue_row_id").alias("revenue_model"),
            F.min("revenue_row_id").alias("first_row_id"),
            F.count("*").alias("row_count"),
        )
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.merge("dim_product", batch_df, "product_category")

    return sink.run("dim_product", products, write_batch, "update")


def upsert_edited_rows(sink: StreamSink, edits: DataFrame) -> DataFrame:
    """Upsert the latest version and version count of each edited revenue row into `edited_lines`.

    Redelivered edits are deduplicated against `seen_edits`. Streaming deduplication would shuffle
    all copies of an edit to one task, whereas a batch aggregation reduces them map-side.
    """
    latest = F.max_by(F.struct("update_id", *REVENUE_COLUMNS), "update_id").alias(
        "latest"
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_edits = batch_df.dropDuplicates(["update_id"])
        existing_dfs = []
        if "edited_lines" in txn.tables:
            seen_edits = txn.read("seen_edits", near=batch_df.select("update_id"))
            new_edits = measured(new_edits.join(seen_edits, "update_id", "left_anti"))
            edited_ids = new_edits.select("row_id").distinct()
            existing_dfs.append(
                txn.read("edited_lines", edited_ids).join(
                    edited_ids, "row_id", "left_semi"
                )
            )
        lines = (
            stacked([new_edits.withColumn("versions", F.lit(1)), *existing_dfs])
            .groupBy("row_id")
            .agg(latest, F.sum("versions").alias("versions"))
            .select("row_id", "latest.*", "versions")
        )
        is_valid = has_required_keys(lines).alias("is_kept")
        lines = lines.select(
            "row_id", "update_id", *REVENUE_COLUMNS, is_valid, "versions"
        )
        txn.merge("edited_lines", lines, "row_id")
        txn.append("seen_edits", new_edits.select("update_id"), "update_id")

    return sink.run(
        "edited_lines",
        edits.select("row_id", "update_id", *REVENUE_COLUMNS),
        write_batch,
    )
