"""Shuffle-free cleaning: impute missing values, drop rows with missing keys and cast ids."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.values import parse_integer_id, is_present, nan_as_null, quoted
from sheetmart.schema import CATEGORIES, ID_COLUMNS, KEY_COLUMNS, MEASURES, UNKNOWN


def impute_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURES, fill_value: float = 0
) -> DataFrame:
    """Replace nulls and NaNs in `columns` with `fill_value`, skipping missing columns."""
    return _cast_and_fill(df, columns, "double", float(fill_value))


def impute_categorical(
    df: DataFrame, columns: Sequence[str] = CATEGORIES, fill_value: str = UNKNOWN
) -> DataFrame:
    """Cast `columns` to string and fill nulls with `fill_value`, skipping missing columns."""
    return _cast_and_fill(df, columns, "string", fill_value)


def impute_missing_values(df: DataFrame) -> DataFrame:
    """Impute the standard measure columns with 0 and the category columns with 'Unknown'."""
    return impute_categorical(impute_numeric(df))


def has_required_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> Column:
    """Return a predicate that is true when none of the keys is null or NaN."""
    return reduce(operator.and_, [is_present(df, key) for key in keys])


def missing_key_names(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> Column:
    """Return an array column with the names of the keys missing from each row."""
    return F.array_compact(
        F.array(*[F.when(~is_present(df, key), key) for key in keys])
    )


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows where any key is null or NaN."""
    return df.filter(has_required_keys(df, keys))


def has_integer_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> Column:
    """Return a predicate that is true when all ids are present and valid for `cast_keys`."""
    return reduce(
        operator.and_, [parse_integer_id(df, name).isNotNull() for name in columns]
    )


def cast_keys(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Cast ids to 64-bit integers using `parse_integer_id`. An invalid id fails the job."""
    dtypes = dict(df.dtypes)

    def cast_or_raise(name: str) -> Column:
        error_message = F.concat(F.lit(f"{name} is no 64-bit integer: "), quoted(name))
        raise_if_present = F.when(is_present(df, name), F.raise_error(error_message))
        return F.coalesce(parse_integer_id(df, name), raise_if_present)

    return df.withColumns(
        {name: cast_or_raise(name) for name in columns if dtypes[name] != "bigint"}
    )


def clean_revenue(df: DataFrame) -> DataFrame:
    """Drop revenue rows with missing keys, impute missing values and cast ids."""
    return cast_keys(impute_missing_values(drop_missing_keys(df)))


def _cast_and_fill(
    df: DataFrame, columns: Sequence[str], dtype: str, fill_value: float | str
) -> DataFrame:
    dtypes = dict(df.dtypes)
    existing = [name for name in columns if name in dtypes]
    if not existing:
        return df
    casts = {
        name: nan_as_null(df, name).cast(dtype)
        for name in existing
        if dtypes[name] != dtype
    }
    return (df.withColumns(casts) if casts else df).fillna(
        fill_value, list(map(quoted, existing))
    )
