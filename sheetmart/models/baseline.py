"""Baseline for the forests: predict the mean price of the other rows with the same duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.metrics import exact_mean, r2_from_stats, squared
from sheetmart.operators.joins import skew_aware_join
from sheetmart.schema import DURATION, PRICE
from sheetmart.sources.scratch import materialize


def leave_one_out_scores(df: DataFrame, group_col: str) -> DataFrame:
    """Return the baseline's MSE and R-squared per group, plus an overall row with a null group.

    Scores are derived from a single cube aggregation, without computing per-row predictions. The
    cube marks rolled-up columns with null, so `group_col` and the duration must not contain nulls.
    """
    cube_df = df.cube(group_col, DURATION).agg(
        F.count("*").alias("rows"),
        exact_mean(PRICE).alias("mean"),
        F.var_pop(PRICE).alias("variance"),
        F.min(PRICE).alias("low"),
        F.max(PRICE).alias("high"),
    )
    grouped = _with_squared_errors(materialize(cube_df), group_col).groupBy(group_col)
    is_subtotal = F.col(DURATION).isNull()

    def group_stat(name: str) -> Column:
        return F.max(F.when(is_subtotal, F.col(name)))

    mse = F.sum(F.when(~is_subtotal, F.col("squared_errors"))) / group_stat("rows")
    is_constant = group_stat("low") == group_stat("high")
    return grouped.agg(
        group_stat("rows").alias("row_count"),
        mse.alias("mse"),
        r2_from_stats(
            mse, group_stat("variance"), group_stat("rows"), is_constant
        ).alias("r2"),
        group_stat("low").alias("actual_min"),
        group_stat("high").alias("actual_max"),
    )


def _with_squared_errors(cube_df: DataFrame, group_col: str) -> DataFrame:
    """Add the sum of squared leave-one-out errors for each cube cell.

    A row is predicted from the pool of rows with its duration, or from all rows if its duration is
    unique. Leaving it out of a pool of n rows scales its residual by n / (n - 1).
    """
    pools_df = cube_df.filter(F.col(group_col).isNull() & (F.col("rows") > 1)).select(
        DURATION, "rows", "mean"
    )
    overall = pools_df.filter(F.col(DURATION).isNull()).first()
    if overall is None:
        raise ValueError("leaving one row out needs at least two rows")
    pools_df = pools_df.toDF(DURATION, "pool_rows", "pool_mean")
    pool_size = F.coalesce("pool_rows", F.lit(overall.rows))
    bias = F.col("mean") - F.coalesce("pool_mean", F.lit(overall.mean))
    sse = (
        F.col("rows")
        * (F.col("variance") + squared(bias))
        * squared(pool_size / (pool_size - 1))
    )
    return skew_aware_join(cube_df, pools_df, DURATION, left_id=group_col).withColumn(
        "squared_errors", sse
    )
