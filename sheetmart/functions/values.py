"""Expressions for handling missing values and casting ids to integers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in sheet headers literally."""
    return "`" + name.replace("`", "``") + "`"


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_present(df: DataFrame, name: str) -> Column:
    """Return true where the column is neither null nor NaN. The null check supports pushdown."""
    value = F.col(quoted(name))
    return (
        value.isNotNull() & ~F.isnan(value)
        if is_floating(df, name)
        else value.isNotNull()
    )


def nan_as_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    value = F.col(quoted(name))
    return F.when(~F.isnan(value), value) if is_floating(df, name) else value


def parse_integer_id(df: DataFrame, name: str) -> Column:
    """Cast an id to a 64-bit integer, returning null if it is missing or invalid.

    Fractions are truncated toward zero. Strings must be digits with an optional sign and
    surrounding spaces. Out-of-range values never wrap around, regardless of ANSI mode.
    """
    value = F.col(quoted(name))
    long_value = value.try_cast("long")
    if is_floating(df, name):
        return F.when((value >= -(2.0**63)) & (value < 2.0**63), long_value)
    if isinstance(df.schema[name].dataType, StringType):
        return F.when(value.rlike(INTEGER_PATTERN), long_value)
    return long_value


def id_cast_status(df: DataFrame, name: str) -> Column:
    """Classify the result of `parse_integer_id`: 'missing', 'refused', 'truncated' or 'exact'."""
    status = F.when(~is_present(df, name), "missing")
    status = status.when(parse_integer_id(df, name).isNull(), "refused")
    if not isinstance(df.schema[name].dataType, StringType):
        status = status.when(F.col(quoted(name)) % 1 != 0, "truncated")
    return status.otherwise("exact")
