"""A low-discrepancy schedule for interleaving sources.

Slot i maps to the i-th van der Corput point (the bit reversal of i) and is assigned to the source
whose cumulative weight interval contains that point. The first 2^k points cover every multiple of
2^-k exactly once. With weights measured in blocks, each source therefore gets exactly one slot per
block, and stays within about k slots of its proportional share in any prefix of the schedule.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.batches import Batches
from sheetmart.operators.sequences import with_window_columns
from sheetmart.sources.scratch import materialize

# Bucket points into cells of 2^12 consecutive values so the range join runs as an equi-join.
_CELL_BITS = 12


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Return one row per zero-based `slot`, with its `source_no` and `rank` within that source.

    `sources` must have a unique integer `source_no` and each source's number of `blocks`.
    """
    spark = sources.sparkSession
    sources = sources.filter("blocks > 0").select("source_no", "blocks")
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(total_blocks - 1, 0).bit_length()
    intervals = with_window_columns(sources, [], ["source_no"], sums=["blocks"])
    intervals = intervals.withColumnRenamed("blocks_so_far", "high")
    intervals = intervals.withColumn("low", F.col("high") - F.col("blocks"))
    cells = F.sequence(
        F.shiftright("low", _CELL_BITS), F.shiftright(F.col("high") - 1, _CELL_BITS)
    )
    intervals = materialize(intervals.withColumn("cell", F.explode(cells)))
    points = spark.range(2**num_bits).select(
        "id", _van_der_corput("id", num_bits).alias("point")
    )
    assigned = (
        points.withColumn("cell", F.shiftright("point", _CELL_BITS))
        .join(intervals, "cell")
        .filter("low <= point AND point < high")
    )
    rank_fn = partial(_compute_ranks, digits=num_bits, total=total_blocks)
    return assigned.mapInArrow(rank_fn, "slot long, source_no long, rank long")


def earlier_points_below(
    indexes: np.ndarray, limits: np.ndarray | int, digits: int
) -> np.ndarray:
    """For each index, count the preceding van der Corput points that are below its limit.

    Each set bit of an index corresponds to a run of earlier indexes whose points are evenly spaced.
    Counting per run ranks the slots without a sort, regardless of source size.
    """
    counts = np.zeros_like(indexes)
    offsets = np.zeros_like(indexes)
    for bit_pos in range(digits):
        has_run = indexes >> (digits - 1 - bit_pos) & 1
        stride = 2 << bit_pos
        counts += has_run * ((limits - offsets + stride - 1) // stride)
        offsets += has_run << bit_pos
    return counts


def _van_der_corput(index: str, digits: int) -> Column:
    """Return the van der Corput point for the `index` column, scaled by 2^digits."""
    bits = [
        F.getbit(index, F.lit(bit_pos)).cast("long")
        for bit_pos in reversed(range(digits))
    ]
    return sum(
        (F.shiftleft(bit, bit_pos) for bit_pos, bit in enumerate(bits)),
        F.lit(0).cast("long"),
    )


def _compute_ranks(batches: Batches, digits: int, total: int) -> Batches:
    for batch in batches:
        count_below = partial(
            earlier_points_below, batch["id"].to_numpy(), digits=digits
        )
        ranks = count_below(batch["high"].to_numpy()) - count_below(
            batch["low"].to_numpy()
        )
        source_ids = batch["source_no"].cast(pa.int64())
        yield pa.record_batch(
            {"slot": count_below(total), "source_no": source_ids, "rank": ranks}
        )
