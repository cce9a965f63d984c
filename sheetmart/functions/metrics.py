"""Aggregate expressions for regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared(value: Column) -> Column:
    """Return the square of the value."""
    return value * value


def exact_mean(col_name: str) -> Column:
    """Return the mean, avoiding floating-point summation error when all values are equal."""
    return F.when(F.min(col_name) == F.max(col_name), F.min(col_name)).otherwise(
        F.avg(col_name)
    )


def mean_squared_error(actual: str, predicted: str) -> Column:
    """Return the mean squared error of the predictions."""
    return F.avg(squared(F.col(actual) - F.col(predicted)))


def r2_score(actual: str, predicted: str) -> Column:
    """Return the coefficient of determination (R squared), which may be negative."""
    return r2_from_stats(
        mse=mean_squared_error(actual, predicted),
        variance=F.var_pop(actual),
        rows=F.count(actual),
        is_constant=F.min(actual) == F.max(actual),
    )


def r2_from_stats(
    mse: Column, variance: Column, rows: Column, is_constant: Column
) -> Column:
    """Compute R squared from aggregated statistics.

    Returns NaN for fewer than two rows. For a constant target, returns 1 if `mse` is 0, else 0.
    """
    return (
        F.when(rows < 2, float("nan"))
        .when(is_constant, (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, variance))
    )
