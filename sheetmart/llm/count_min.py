"""A distributed count-min sketch that scales with its input and is never collected to the driver.

The sketch is split into shards of bounded size, with all counters for a key in the same shard. Each
partition shuffles the non-zero counters of its partial sketch to the shards, where they are summed.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmart.llm.batches import Batches, rebatch, group_bounds
from sheetmart.llm.words import scrambled

MAX_COUNT = 255
DEPTH = 2
# At depth 2 and this width, 1.4% of the keys that occur once are overestimated.
WIDTH_PER_KEY = 8
KEYS_PER_SHARD = 1_000_000
_KEYS_PER_BATCH = 500_000


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: `shards` shards, each with `depth` rows of `width` one-byte counters."""

    shards: int
    width: int
    depth: int = DEPTH

    @classmethod
    def sized_for(cls, keys: DataFrame) -> "CountMin":
        """Size a sketch so that its error rate and shard size stay bounded for any key count."""
        num_keys = keys.count()
        num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(2 * num_partitions, math.ceil(num_keys / KEYS_PER_SHARD))
        return cls(num_shards, WIDTH_PER_KEY * (num_keys // num_shards + 1))

    def estimate(self, keys_df: DataFrame, query_df: DataFrame) -> DataFrame:
        """Replace the long `key` column of `query_df` with an `estimate` of its count in `keys_df`.

        Counts are never underestimated, except that counters saturate at `MAX_COUNT`. Hot keys are
        fine in `keys_df`, but each partition of `query_df` should contain a key only a few times.
        """
        partial_sketches = keys_df.select("key").mapInArrow(
            self._partition_sketches, "shard long, cells binary, counts binary"
        )
        sharded_queries = query_df.withColumn(
            "shard", F.pmod("key", F.lit(self.shards))
        )
        schema = StructType([*query_df.drop("key").schema]).add("estimate", "integer")
        cogrouped = partial_sketches.groupBy("shard").cogroup(
            sharded_queries.groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda sketches, rows: self._answer(sketches, rows), schema
        )

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the counter index of each key in each row of its shard."""
        hashes, cells = keys.view(np.uint64), []
        for row in range(self.depth):
            hashes = scrambled(hashes + 1)
            cells.append(row * self.width + (hashes % self.width).astype(np.int64))
        return np.array(cells)

    def _partition_sketches(self, batches: Batches) -> Batches:
        shard_size = self.depth * self.width
        for batch in rebatch(batches, _KEYS_PER_BATCH):
            keys = batch["key"].to_numpy()
            cells = keys % self.shards * shard_size + self._cells(keys)
            cells, counts = np.unique(cells, return_counts=True)
            shards, cells = cells // shard_size, (cells % shard_size).astype("<u4")
            counts = np.minimum(counts, MAX_COUNT).astype(np.uint8)
            bounds = group_bounds(pa.array(shards))
            yield pa.record_batch(
                {
                    "shard": shards[bounds[:-1]],
                    "cells": [
                        cells[start:end].tobytes() for start, end in pairwise(bounds)
                    ],
                    "counts": [
                        counts[start:end].tobytes() for start, end in pairwise(bounds)
                    ],
                }
            )

    def _merged(self, sketches: pa.Table) -> np.ndarray:
        cells = np.frombuffer(b"".join(sketches["cells"].to_pylist()), "<u4")
        counts = np.frombuffer(b"".join(sketches["counts"].to_pylist()), np.uint8)
        cells, inverse_indices = np.unique(cells, return_inverse=True)
        counters = np.zeros(self.depth * self.width, np.uint8)
        counters[cells] = np.minimum(np.bincount(inverse_indices, counts), MAX_COUNT)
        return counters

    def _answer(self, sketches: pa.Table, rows: pa.Table) -> pa.Table:
        estimates = self._merged(sketches)[self._cells(rows["key"].to_numpy())].min(
            axis=0
        )
        rows = rows.drop_columns(["key", "shard"])
        return rows.append_column("estimate", pa.array(estimates, pa.int32()))
