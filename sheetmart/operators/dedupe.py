"""Deduplicate by key with an explicit ordering. Rows are reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null keys form one group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def first_values_by_key(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the `columns` and `order_by` values from the first row of each key.

    Faster than `dedupe_first` for low-cardinality columns because it avoids sorting the full input.
    """
    candidates_df = df.groupBy(key, *columns).agg(F.min(order_by).alias(order_by))
    return dedupe_first(candidates_df, [key], [order_by]) if columns else candidates_df
