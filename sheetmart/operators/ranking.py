"""Exact global ranking without a single-partition sort."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.operators.sizes import fits_broadcast, measured
from sheetmart.session import run_in_parallel
from sheetmart.sources.scratch import materialize

BUCKET_BITS = 12
SORTABLE_ROWS = 100_000
LONG_RANGE = 2**64 - 1


class _Bucket(NamedTuple):
    low: int
    high: int
    rows: int


class RankBoundaries:
    """Finds exact rank boundaries for integer sort keys that together uniquely identify a row.

    Each pass counts rows in about 4,096 buckets, and the next pass narrows to the bucket containing
    the target rank. Two passes handle 400 million uniformly distributed rows and three handle a
    trillion. Only the bucket counts are shuffled.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[Column]) -> None:
        self._order = [
            column.cast("long").alias(f"_{i}") for i, column in enumerate(order_by)
        ]
        self._keys = rows.select(*self._order)
        self._buckets = _count_buckets(self._keys, 0, LONG_RANGE)
        self.total = sum(bucket.rows for bucket in self._buckets)

    def among_first(self, *counts: int) -> list[Column]:
        """For each count, return a predicate that matches exactly the first `count` rows."""
        if not all(1 <= count <= self.total for count in counts):
            raise ValueError(f"cannot cut {self.total} rows after {counts}")
        searches = [
            partial(_find_key_at_rank, self._keys, count, self._buckets, 0)
            for count in counts
        ]
        return [
            self._up_to(boundary)
            for boundary in run_in_parallel(self._keys.sparkSession, *searches)
        ]

    def _up_to(self, boundary: Sequence[int]) -> Column:
        condition = F.lit(True)
        for column, value in reversed(list(zip(self._order, boundary))):
            condition = (column < value) | ((column == value) & condition)
        return condition


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers in a total order, using one task only for broadcast-sized input."""
    rows = measured(rows)
    if fits_broadcast(rows):
        return rows.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    # Materialize the sorted partitions so their IDs stay stable if a task is retried later.
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    sorted_df = materialize(rows.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    # This window and the broadcast hold only one row per shuffle partition.
    cumulative_rows = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (cumulative_rows - F.col("last_id")).alias("_offset")
    )
    joined = sorted_df.join(F.broadcast(offsets), "_range")
    return joined.withColumn(output_col, F.col("_id") + F.col("_offset")).drop(
        *id_cols, "_offset"
    )


def top_n(
    rows: DataFrame, order_by: Sequence[Column | str], count: int = 5
) -> DataFrame:
    """Return the first `count` rows in the given order, with their row number in `line_no`."""
    top_rows = rows.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("line_no"), "*"
    )


def _count_buckets(keys: DataFrame, depth: int, span: int) -> list[_Bucket]:
    key_col = keys.columns[depth]
    bucket = F.shiftright(key_col, max(0, span.bit_length() - BUCKET_BITS))
    counts = (
        keys.groupBy(bucket).agg(F.min(key_col), F.max(key_col), F.count("*")).toArrow()
    )
    return sorted(map(_Bucket, *[column.to_pylist() for column in counts.columns[1:]]))


def _find_key_at_rank(
    keys: DataFrame, rank: int, buckets: list[_Bucket], depth: int
) -> Sequence[int]:
    """Return the sort key at `rank` among rows whose first `depth` key columns are equal."""
    for bucket in buckets:
        if rank <= bucket.rows:
            break
        rank -= bucket.rows
    keys = keys.filter(F.col(keys.columns[depth]).between(bucket.low, bucket.high))
    if bucket.rows <= SORTABLE_ROWS:
        return keys.orderBy(*keys.columns).offset(rank - 1).first()
    span = bucket.high - bucket.low
    if not span:
        depth, span = depth + 1, LONG_RANGE
    return _find_key_at_rank(keys, rank, _count_buckets(keys, depth, span), depth)
