"""Column operations that work by position, so names like `Region` and `region` are unambiguous."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from sheetmart.operators.headers import mask_duplicate_names, normalize_name


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names and replace spaces with underscores."""
    return _rename_by_position(df, [normalize_name(name) for name in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns according to `mapping`, matching names case-sensitively."""
    return _rename_by_position(df, [mapping.get(name, name) for name in df.columns])


def drop_column_if_exists(df: DataFrame, column: str) -> DataFrame:
    """Drop any columns with the given name, matching case-sensitively."""
    return _rename_by_position(
        df, [None if name == column else name for name in df.columns]
    )


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    return _rename_by_position(df, mask_duplicate_names(df.columns))


def stacked(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def require_columns(
    requirements: Mapping[str, tuple[Sequence[str], Iterable[str]]],
) -> None:
    """Raise a ValueError listing all missing required columns, if there are any.

    `requirements` maps each table name to its actual columns and its required columns.
    """
    errors = []
    for table, (actual, required) in requirements.items():
        if missing := [name for name in required if name not in actual]:
            errors.append(f"{', '.join(missing)} in {table}")
    if errors:
        raise ValueError(f"required columns are absent: {'; '.join(errors)}")


def _rename_by_position(df: DataFrame, names: Sequence[str | None]) -> DataFrame:
    """Rename columns by position, dropping those whose new name is None."""
    if list(names) == df.columns:
        return df
    renames = {
        f"_{position}": name for position, name in enumerate(names) if name is not None
    }
    positional_df = df.toDF(*[f"_{position}" for position in range(len(names))])
    return positional_df.select(*renames).toDF(*renames.values())
