"""Running sums and lag/lead values over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.operators.columns import stacked
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.sizes import fits_broadcast, measured
from sheetmart.sources.scratch import materialize


def with_window_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
    crowded: Column | None = None,
) -> DataFrame:
    """Add window columns per group, in ascending order. Keys must be non-null with no sort ties.

    Each column in `sums` gets `<name>_so_far`, its running sum including the current row. Each
    column in `neighbours` gets `previous_<name>` and `next_<name>`, its lag and lead ignoring nulls.

    Broadcast-sized input uses a plain window. Larger input is range-partitioned, which splits groups
    into segments, and each segment's results are adjusted using one-row summaries of the others.

    If the skewed groups are known, pass `crowded`, a predicate on `partition_by`. Only those groups
    are materialized and range-partitioned. The rest are read from `df` again and are not split.
    """
    if crowded is None:
        df = skewed_df = materialize(df)
    else:
        skewed_df = measured(df.filter(crowded))
    if fits_broadcast(skewed_df):
        return df.withColumns(
            _build_window_columns(partition_by, order_by, sums, neighbours)
        )
    # Materialize the range partitions so their IDs stay stable if a task is retried later.
    partitioned = skewed_df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    segment_keys = [*partition_by, "_range"]
    context = materialize(
        _compute_cross_range_context(
            partitioned, partition_by, order_by, sums, neighbours
        )
    )
    joined = skew_aware_join(
        partitioned.withColumn("_piece", F.struct(*segment_keys)),
        context,
        "_piece",
        "inner",
        left_id=order_by[0],
    )
    window_cols = _build_window_columns(segment_keys, order_by, sums, neighbours)
    if crowded is not None:
        empty_context = {
            name: F.lit(0 if name.endswith("_so_far") else None) for name in window_cols
        }
        unskewed_df = df.filter(~crowded).withColumn(
            "_beyond", F.struct(*_alias_columns(empty_context))
        )
        joined = stacked([joined, unskewed_df])
    for name, local in window_cols.items():
        carry = F.col("_beyond")[name]
        window_cols[name] = (
            local + carry if name.endswith("_so_far") else F.coalesce(local, carry)
        )
    return joined.withColumns(window_cols).drop("_range", "_piece", "_beyond")


def _build_window_columns(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    neighbours: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_cols = {f"{name}_so_far": F.sum(name).over(running_window) for name in sums}
    for name in neighbours:
        window_cols[f"previous_{name}"] = F.expr(f"lag({name}) IGNORE NULLS").over(
            window
        )
        window_cols[f"next_{name}"] = F.expr(f"lead({name}) IGNORE NULLS").over(window)
    return window_cols


def _compute_cross_range_context(
    partitioned: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """For each segment, return the sums of earlier segments and the adjacent non-null values."""
    aggs = {name: F.sum(name) for name in sums}
    context_cols = {
        f"{name}_so_far": F.col(f"{name}_so_far") - F.col(name) for name in sums
    }
    for name in neighbours:
        sort_key = F.when(F.col(name).isNotNull(), F.struct(*order_by))
        aggs |= {
            f"first_{name}": F.min_by(name, sort_key),
            f"last_{name}": F.max_by(name, sort_key),
        }
        context_cols[f"previous_{name}"] = F.col(f"previous_last_{name}")
        context_cols[f"next_{name}"] = F.col(f"next_first_{name}")
    segments = partitioned.groupBy(*partition_by, "_range").agg(*_alias_columns(aggs))
    boundary_cols = [name for name in aggs if name not in sums]
    return segments.withColumns(
        _build_window_columns(partition_by, ["_range"], sums, boundary_cols)
    ).select(
        F.struct(*partition_by, "_range").alias("_piece"),
        F.struct(*_alias_columns(context_cols)).alias("_beyond"),
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
