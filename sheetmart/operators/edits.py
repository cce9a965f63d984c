"""Sheet edits: each replaces the entire row at `row_id`, and the highest `update_id` wins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.columns import stacked
from sheetmart.operators.dedupe import dedupe_first


def with_null_update_id(source_df: DataFrame) -> DataFrame:
    """Add a null `update_id` to source rows, so that any edit supersedes them."""
    return source_df.withColumn("update_id", F.lit(None).cast("long"))


def get_unapplied_edits(edits_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the latest edit per `row_id`, unless it or a newer edit is already in `applied_df`."""
    latest_df = dedupe_first(
        edits_df.select(*applied_df.columns), ["row_id"], [F.desc("update_id")]
    )
    applied_ids_df = applied_df.filter(F.col("update_id").isNotNull()).select(
        F.col("row_id").alias("_line"), F.col("update_id").alias("_applied")
    )
    is_stale = (F.col("row_id") == F.col("_line")) & (
        F.col("update_id") <= F.col("_applied")
    )
    return latest_df.join(applied_ids_df, is_stale, "left_anti")


def distinct_users(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null `user_id` values across all the DataFrames."""
    return stacked(df.select("user_id") for df in dfs).dropna().distinct()
