"""Deterministic, exact-size splits and samples based on row IDs and a seed, not storage order.

`id_cols` are integer columns, or structs of integers, that together uniquely identify a row. The
splits scan their input several times, so materialize it first if it is expensive to compute.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmart.functions.dates import timestamp_sort_keys
from sheetmart.operators.ranking import RankBoundaries
from sheetmart.schema import NO_PROFILE_ID, SEED

HOLDOUT_FRACTION = 0.2


def train_test_split(
    df: DataFrame,
    id_cols: Sequence[str],
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    output_col: str = "is_holdout",
) -> DataFrame:
    """Flag a random `fraction` of rows, rounded up. Each `output_col` gives an independent split."""
    return df.withColumn(
        output_col,
        _is_holdout(df, _random_sort_keys(df, id_cols, seed, output_col), fraction),
    )


def group_split(
    df: DataFrame, group_col: str, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag all rows of a random `fraction` of the groups, rounded up, in `is_holdout`.

    The flag is a predicate on the group ID, so no join is needed and large groups cause no skew.
    """
    groups = df.select(group_col).distinct()
    sort_keys = _random_sort_keys(df, [group_col], seed, "group")
    return df.withColumn("is_holdout", _is_holdout(groups, sort_keys, fraction))


def time_split(
    df: DataFrame,
    time_col: str,
    id_cols: Sequence[str],
    fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Flag the latest `fraction` of rows, rounded up, in `is_holdout`. `id_cols` break ties."""
    boundaries = RankBoundaries(
        df, [*timestamp_sort_keys(time_col), *_integer_id_columns(df, id_cols)]
    )
    (is_train,) = boundaries.among_first(
        boundaries.total - _holdout_size(boundaries.total, fraction)
    )
    return df.withColumn("is_holdout", ~is_train)


def assign_folds(
    df: DataFrame, id_cols: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each row a random `fold` from 1 to `num_folds`. Fold sizes differ by at most one."""
    boundaries = RankBoundaries(df, _random_sort_keys(df, id_cols, seed, "fold"))
    if boundaries.total < num_folds:
        raise ValueError(f"{boundaries.total} rows are too few for {num_folds} folds")
    predicates = boundaries.among_first(
        *[boundaries.total * fold // num_folds for fold in range(1, num_folds)]
    )
    return df.withColumn(
        "fold", sum(((~predicate).cast("int") for predicate in predicates), F.lit(1))
    )


def sample_exactly(
    df: DataFrame,
    id_cols: Sequence[str],
    size: int,
    at_least: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Return a uniform sample of `size` rows, or all rows if there are fewer.

    `at_least` is a lower bound on the input row count. It enables a pre-filter so that tasks emit
    about twice `size` rows in total, instead of `size` rows each. It does not change the sample.
    """
    sort_keys = _random_sort_keys(df, id_cols, seed, "sample")
    # The probability that fewer than `size` rows pass this filter is below 1e-100.
    expected_rows = 2 * size + 1000
    if at_least > expected_rows:
        df = df.filter(sort_keys[0] < 2**64 * expected_rows // at_least - 2**63)
    return df.orderBy(*sort_keys).limit(size)


def _integer_id_columns(df: DataFrame, id_cols: Sequence[str]) -> list[Column]:
    columns = []
    for name in id_cols:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StructType):
            columns += [
                F.coalesce(F.col(name)[field], F.lit(NO_PROFILE_ID))
                for field in data_type.names
            ]
        else:
            columns.append(F.col(name))
    return columns


def _random_sort_keys(
    df: DataFrame, id_cols: Sequence[str], seed: int, namespace: str
) -> list[Column]:
    integer_ids = _integer_id_columns(df, id_cols)
    return [F.xxhash64(F.lit(f"{namespace}:{seed}"), *integer_ids), *integer_ids]


def _is_holdout(df: DataFrame, sort_keys: Sequence[Column], fraction: float) -> Column:
    boundaries = RankBoundaries(df, sort_keys)
    return boundaries.among_first(_holdout_size(boundaries.total, fraction))[0]


def _holdout_size(total: int, fraction: float) -> int:
    size = math.ceil(total * fraction)
    if not 0 < size < total:
        raise ValueError(
            f"holding out {fraction:.0%} of {total} rows would leave one side empty"
        )
    return size
