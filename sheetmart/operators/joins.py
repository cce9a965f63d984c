"""Equi-joins that handle key skew on either side."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from sheetmart.functions.values import nan_as_null
from sheetmart.operators.headers import SUFFIXES, suffix_overlapping_names
from sheetmart.operators.sizes import estimate_size_bytes, fits_broadcast, measured
from sheetmart.session import run_in_parallel

# A key is hot if its rows alone exceed this fraction of an average shuffle partition.
HOT_KEY_FRACTION = 0.25
# Salt buckets are hash-partitioned, so they must be small to keep the partitions balanced.
SALT_BUCKET_FRACTION = 1 / 32
# Approximate sample size for hot key detection. It affects only the plan, never the result.
SAMPLE_BYTES = 2**20
MIN_SAMPLE_FRACTION = 0.001


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    left_id: str,
    right_id: str | None = None,
    nulls_match: bool = False,
    hot_right: pa.Table | None = None,
) -> DataFrame:
    """Left or inner join on `key`, which must be the only column common to both sides.

    The right side is broadcast if it fits the threshold. Otherwise both sides are shuffled and hot
    keys are salted: rows on the skewed side are assigned to salt buckets by hashing `left_id` or
    `right_id`, and matching rows on the other side are replicated to every bucket. Omit `right_id`
    when the right side is unique by key. When joining the same right side repeatedly, pass its
    `find_hot_keys` result as `hot_right` to avoid recomputing it.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a balanced join is 'left' or 'inner', not {how!r}")
    if not nulls_match:
        right = right.filter(F.col(key).isNotNull())
    right = right.withColumnRenamed(key, "_right_key")
    left_key = F.col(key)
    right_key = F.col("_right_key")
    condition = left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
    if fits_broadcast(right):
        return left.join(F.broadcast(right), condition, how).drop("_right_key")
    if fits_broadcast(left):
        right = right.join(F.broadcast(left.select(key)), condition, "left_semi")
    hot_keys = run_in_parallel(
        left.sparkSession,
        lambda: find_hot_keys(left, key),
        lambda: (
            find_hot_keys(right, "_right_key")
            if right_id and hot_right is None
            else hot_right
        ),
    )
    return _salted_join(
        left, right, key, condition, how, left_id, right_id, hot_keys
    ).drop("_right_key")


def matching(rows: DataFrame, keys: DataFrame, row_id: str) -> DataFrame:
    """Semi-join `rows` to `keys`, a single-column DataFrame of distinct join keys."""
    return skew_aware_join(
        rows, measured(keys), keys.columns[0], "inner", left_id=row_id
    )


def left_join_suffixed(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    suffixes: Sequence[str] = SUFFIXES,
    row_id: str = "row_id",
) -> DataFrame:
    """Null-safe left join that keeps all columns from both sides and treats NaN keys as null.

    Column names that match exactly get their side's suffix. Both sides need a `row_id` column.
    """
    require_compatible_key_types(left.schema[left_on], right.schema[right_on])

    def prepare_side(
        rows: DataFrame, key: str, names: list[str], id_alias: str
    ) -> DataFrame:
        return rows.select("*", nan_as_null(rows, key), row_id).toDF(
            *names, "_key", id_alias
        )

    left_names, right_names = suffix_overlapping_names(
        left.columns, right.columns, suffixes
    )
    return skew_aware_join(
        prepare_side(left, left_on, left_names, "_left_id"),
        prepare_side(right, right_on, right_names, "_right_id"),
        "_key",
        left_id="_left_id",
        right_id="_right_id",
        nulls_match=True,
    ).drop("_key", "_left_id", "_right_id")


def require_compatible_key_types(left: StructField, right: StructField) -> None:
    """Raise `TypeError` if only one join key is numeric, as Spark would cast it implicitly."""
    if isinstance(left.dataType, NumericType) != isinstance(
        right.dataType, NumericType
    ):
        raise TypeError(f"cannot join {left.simpleString()} to {right.simpleString()}")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: Column,
    how: str,
    left_id: str,
    right_id: str | None,
    hot_keys: Sequence[pa.Table | None],
) -> DataFrame:
    create_df = left.sparkSession.createDataFrame
    hot_left, hot_right = [
        F.broadcast(create_df(keys)) if keys else None for keys in hot_keys
    ]
    if hot_left is not None:
        left = _assign_salt(left, key, hot_left, left_id, "_left_piece")
        right = _replicate_per_salt(right, "_right_key", hot_left, "_left_target").drop(
            "_pieces"
        )
        condition &= F.col("_left_piece") == F.col("_left_target")
    if hot_right is not None:
        right = _assign_salt(right, "_right_key", hot_right, right_id, "_right_piece")
        left = _replicate_per_salt(left, key, hot_right, "_right_target")
        condition &= F.col("_right_piece") == F.col("_right_target")
    joined = left.join(right, condition, how)
    if hot_right is not None:
        # A replicated row always matches in some bucket, so drop replicas that hit an empty one.
        joined = joined.filter(
            (F.col("_pieces") == 1) | F.col("_right_piece").isNotNull()
        )
    return joined.drop(
        "_pieces", "_left_piece", "_left_target", "_right_piece", "_right_target"
    )


def find_hot_keys(rows: DataFrame, key: str) -> pa.Table:
    """Return the hot keys, at most a few per shuffle partition, with their salt bucket counts."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col(key).alias("_hot_key"))
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / (estimate_size_bytes(keys) + 1))
    )
    total_and_top_keys = (
        keys.sample(fraction, seed=0)
        .rollup("_hot_key")
        .agg(F.grouping("_hot_key").alias("is_total"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .limit(1 + int(num_partitions / HOT_KEY_FRACTION))
        .toArrow()
    )
    total, counts = np.split(total_and_top_keys["rows"].to_numpy(), [1])
    partition_loads = counts / total * num_partitions
    salt_counts = np.minimum(
        counts, np.ceil(partition_loads / SALT_BUCKET_FRACTION)
    ).astype("int32")
    candidates = pa.table(
        {"_hot_key": total_and_top_keys["_hot_key"][1:], "_pieces": salt_counts}
    )
    return candidates.filter(partition_loads > HOT_KEY_FRACTION)


def _with_salt_counts(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    joined = rows.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    return joined.withColumn("_pieces", F.coalesce("_pieces", F.lit(1))).drop(
        "_hot_key"
    )


def _assign_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, row_id: str, salt_col: str
) -> DataFrame:
    """Assign each row to one of its key's salt buckets, deterministically across task retries."""
    salt = F.pmod(F.xxhash64(row_id), "_pieces").cast("int")
    return (
        _with_salt_counts(rows, key, hot_keys)
        .withColumn(salt_col, salt)
        .drop("_pieces")
    )


def _replicate_per_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt bucket of its key, keeping the bucket count in `_pieces`."""
    salts = F.sequence(F.lit(0), F.col("_pieces") - 1)
    return _with_salt_counts(rows, key, hot_keys).withColumn(salt_col, F.explode(salts))
