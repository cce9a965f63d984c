"""Range predicates for data skipping on tables sorted by key."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 6
MAX_RANGES = 2**RANGE_BITS


def build_range_predicate(column: str, intervals: DataFrame) -> Column:
    """Build a predicate covering all intervals of an integer column, for Parquet filter pushdown.

    `intervals` holds inclusive lower and upper bounds, or one column of individual values. Beyond
    `MAX_RANGES` intervals, nearby ones are merged, so the predicate may also match other values.
    """
    intervals = (
        intervals.select(intervals.columns[0], intervals.columns[-1])
        .toDF("low", "high")
        .dropna()
    )
    ranges = intervals.limit(MAX_RANGES + 1).collect()
    if len(ranges) > MAX_RANGES:
        min_low, max_low = intervals.agg(F.min("low"), F.max("low")).first()
        bucket = F.shiftright(
            "low", max(0, (max_low - min_low).bit_length() - RANGE_BITS)
        )
        ranges = intervals.groupBy(bucket).agg(F.min("low"), F.max("high")).collect()
    predicates = [F.expr(f"{column} BETWEEN {row[-2]} AND {row[-1]}") for row in ranges]
    return reduce(operator.or_, predicates, F.lit(False))
