"""Value counts, ranges and histograms."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.bins import Bins
from sheetmart.functions.values import is_present, nan_as_null
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.ranking import with_row_numbers
from sheetmart.operators.sizes import measured

BIN_COUNT = 20
INFINITE_RANGE_MESSAGE = "cannot bin infinite values"

Bounds = tuple[float, float]


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return `row_count` per non-missing value, ranked in `place` by descending count, then value."""
    non_missing = rows.filter(is_present(rows, column))
    counts = non_missing.groupBy(column).agg(F.count("*").alias("row_count"))
    return with_row_numbers(counts, [F.desc("row_count"), column], "place")


def value_range(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum and maximum non-missing values as `low` and `high`."""
    value = nan_as_null(rows, column).cast("double")
    return rows.groupBy(*group_by).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )


def histogram_bounds(rows: DataFrame, column: str) -> Bounds:
    """Return the value range, padded by 0.5 each way if constant, or (0, 1) if there are no values."""
    low, high = value_range(rows, column).first()
    if low is None:
        return 0.0, 1.0
    if math.isinf(high - low) or math.isinf(low):
        raise ValueError(f"{INFINITE_RANGE_MESSAGE} of {column}")
    return (low - 0.5, high + 0.5) if low == high else (low, high)


def histogram(
    rows: DataFrame,
    column: str,
    bins: int = BIN_COUNT,
    weight: str | None = None,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Return `bin`, `lower_edge`, `upper_edge` and `row_count` per equal-width bin, even if empty.

    `weight` names an optional column of row weights. Pass `bounds` when the same value range can
    be computed from a cheaper table.
    """
    bound_cols = _bounds_to_columns(
        bounds or histogram_bounds(rows, column), "low", "high"
    )
    bounds_df = rows.sparkSession.range(0, 1, numPartitions=1).withColumns(bound_cols)
    return _count_bins(
        rows.withColumns(bound_cols), bounds_df, column, [], bins, weight
    ).orderBy("bin")


def histogram_by(
    rows: DataFrame,
    column: str,
    group_col: str,
    ranges: DataFrame,
    row_id: str,
    bins: int = BIN_COUNT,
    weight: str | None = None,
) -> DataFrame:
    """Compute a histogram per value of `group_col`, using per-group `ranges` from `value_range`."""
    low, high = F.col("low"), F.col("high")
    padding = (
        F.when(
            ~(high - low < math.inf),
            F.raise_error(f"{INFINITE_RANGE_MESSAGE} of {column}"),
        )
        .when(low == high, 0.5)
        .otherwise(0.0)
    )
    ranges = measured(
        ranges.withColumns({"low": low - padding, "high": high + padding})
    )
    joined = skew_aware_join(
        rows, ranges, group_col, "inner", left_id=row_id, nulls_match=True
    )
    return _count_bins(joined, ranges, column, [group_col], bins, weight)


def grid_counts(
    rows: DataFrame,
    axes: Mapping[str, tuple[str, Bounds]],
    bins: int = BIN_COUNT,
    weight: str | None = None,
) -> DataFrame:
    """Return `row_count` per non-empty grid cell. `axes` maps a label to a column and its bounds.

    Each axis adds the columns `<label>_bin`, `<label>_from` and `<label>_to`.
    """
    bound_cols, bin_cols, edge_cols = {}, {}, {}
    for label, (column, bounds) in axes.items():
        axis = Bins(f"_{label}_low", f"_{label}_high", bins)
        rows = rows.filter(is_present(rows, column))
        bound_cols |= _bounds_to_columns(bounds, axis.low, axis.high)
        bin_cols[f"{label}_bin"] = axis.index_of(column)
        edge_cols[f"{label}_from"] = axis.lower_edge(f"{label}_bin")
        edge_cols[f"{label}_to"] = axis.upper_edge(f"{label}_bin")
    cells = rows.withColumns(bound_cols).withColumns(bin_cols).groupBy(*bin_cols)
    counts = cells.agg(F.sum(_weight_column(weight)).alias("row_count"))
    return (
        counts.withColumns(bound_cols)
        .withColumns(edge_cols)
        .select(*bin_cols, *edge_cols, "row_count")
    )


def _count_bins(
    rows: DataFrame,
    ranges: DataFrame,
    column: str,
    group_by: Sequence[str],
    bins: int,
    weight: str | None,
) -> DataFrame:
    axis = Bins("low", "high", bins)
    group_keys = [*group_by, "low", "high"]
    binned = rows.filter(is_present(rows, column)).select(
        *group_keys,
        axis.index_of(column).alias("bin"),
        _weight_column(weight).alias("row_count"),
    )
    empty_bins = ranges.select(
        *group_keys, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))), F.lit(0)
    )
    counts = (
        binned.union(empty_bins)
        .groupBy(*group_keys, "bin")
        .agg(F.sum("row_count").alias("row_count"))
    )
    edge_cols = axis.lower_edge("bin").alias("lower_edge"), axis.upper_edge(
        "bin"
    ).alias("upper_edge")
    return counts.select(*group_by, "bin", *edge_cols, "row_count")


def _bounds_to_columns(
    bounds: Bounds, low_col: str, high_col: str
) -> dict[str, Column]:
    return {low_col: F.lit(float(bounds[0])), high_col: F.lit(float(bounds[1]))}


def _weight_column(name: str | None) -> Column:
    return F.col(name) if name else F.lit(1)
