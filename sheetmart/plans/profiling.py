"""Profile the columns of the raw sources before cleaning."""

import operator
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.functions.text import folded
from sheetmart.functions.values import nan_as_null
from sheetmart.operators.columns import stacked
from sheetmart.schema import MEASURES


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-column statistics in a single scan.

    Reports the row count, missing count, exact distinct count, count of the most frequent value
    and, for measures, the minimum and maximum.
    """
    values = df.select(*[nan_as_null(df, name).alias(name) for name in columns])
    measures = [F.col(name).cast("double") for name in columns if name in MEASURES]
    value_counts = values.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in columns]).alias(
            "column_name"
        ),
        F.count("*").alias("rows"),
    )
    is_not_null = reduce(operator.or_, [F.col(name).isNotNull() for name in columns])
    measure = F.coalesce(*measures, F.lit(None).cast("double"))
    # An empty table yields no counts, so add the names to get an output row for every column.
    column_names_df = df.sparkSession.createDataFrame(
        pa.table({"column_name": list(columns)})
    )
    by_column = stacked([value_counts, column_names_df]).groupBy("column_name")
    return by_column.agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(~is_not_null, F.col("rows"))).alias("missing_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.max(F.when(is_not_null, F.col("rows"))).alias("top_count"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
    ).fillna(0, ["row_count", "missing_count", "top_count"])


def unpivot_category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot text columns into `column_name` and `spelling`, dropping nulls."""
    unpivoted = df.unpivot([], list(columns), "column_name", "spelling")
    return unpivoted.filter(F.col("spelling").isNotNull())


def find_spelling_variants(category_values: DataFrame) -> DataFrame:
    """Find category values that differ only in case, whitespace or Unicode form.

    Each variant is returned with the most frequent spelling in its group, as `usual_spelling`.
    """
    spelling_counts = category_values.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    variant_window = Window.partitionBy("column_name", "folded")
    most_frequent = F.first("spelling").over(
        variant_window.orderBy(F.desc("row_count"), "spelling")
    )
    windowed = spelling_counts.withColumn(
        "folded", folded(F.col("spelling"))
    ).withColumns(
        {"usual_spelling": most_frequent, "variants": F.count("*").over(variant_window)}
    )
    variants = windowed.filter(F.col("variants") > 1)
    return variants.select(
        "column_name", "spelling", "folded", "row_count", "usual_spelling"
    )
