"""Bootstrap samples of all trees at once, drawn from counted rows instead of from single ones.

A bootstrap draws each row Poisson(1) times, so a *cell* of n equal rows is drawn Poisson(n) times.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.schema import DURATION, PRICE, SEED
from sheetmart.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ForestSettings:
    """The number of trees and the random seed for bootstrap sampling."""

    trees: int = 100
    seed: int = SEED


def aggregate_cells(rows: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Group by the keys and price, returning each group's count as `rows` and a seeded `hash`.

    If the input has a `copies` column, it is used as the row weight.
    """
    copies = F.col("copies") if "copies" in rows.columns else F.lit(1)
    is_finite = (F.abs(DURATION) < np.inf) & (F.abs(PRICE) < np.inf)
    price = F.when(is_finite, F.col(PRICE)).otherwise(
        F.raise_error("a forest needs finite values")
    )
    cells_df = rows.groupBy(*keys, price.alias(PRICE)).agg(F.sum(copies).alias("rows"))
    return cells_df.withColumn("hash", F.xxhash64(F.lit(seed), *keys, PRICE))


def draws(num_trees: int) -> Column:
    """Return an array column with a cell's bootstrap count for each tree."""

    @F.arrow_udf("array<long>")
    def draw_counts(hashes: pa.Array, rows: pa.Array) -> pa.Array:
        counts = draw_bootstrap_counts(hashes.to_numpy(), rows.to_numpy(), num_trees)
        return pa.ListArray.from_arrays(
            np.arange(len(hashes) + 1) * num_trees, counts.ravel()
        )

    return draw_counts("hash", "rows")


def bootstrap_sums_by_duration(cells_df: DataFrame, num_trees: int) -> DataFrame:
    """Aggregate the sampled `weight` and price `total` by `model`, `tree_no` and duration.

    `low` and `high` are the minimum and maximum price at that duration, including unsampled rows.
    """

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            models, durations, prices, row_counts, hashes = map(
                np.asarray, batch.columns
            )
            key_changed = (models[1:] != models[:-1]) | (
                durations[1:] != durations[:-1]
            )
            starts = np.flatnonzero(np.append(True, key_changed))
            counts = draw_bootstrap_counts(hashes, row_counts, num_trees)
            yield pa.record_batch(
                {
                    "model": models[starts].repeat(num_trees).astype("int64"),
                    "tree_no": np.tile(
                        np.arange(1, num_trees + 1, dtype="int32"), len(starts)
                    ),
                    DURATION: durations[starts].repeat(num_trees),
                    "weight": np.add.reduceat(counts, starts).ravel(),
                    "total": np.add.reduceat(counts * prices[:, None], starts).ravel(),
                    "low": np.minimum.reduceat(prices, starts).repeat(num_trees),
                    "high": np.maximum.reduceat(prices, starts).repeat(num_trees),
                }
            )

    agg_schema = "weight long, total double, low double, high double"
    return (
        cells_df.select("model", DURATION, PRICE, "rows", "hash")
        .sortWithinPartitions("model", DURATION)
        .mapInArrow(
            aggregate_batches,
            f"model long, tree_no int, {DURATION} double, {agg_schema}",
        )
        .groupBy("model", "tree_no", DURATION)
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("total").alias("total"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def draw_bootstrap_counts(
    hashes: np.ndarray, rows: np.ndarray, num_trees: int
) -> np.ndarray:
    """Return the number of rows sampled from each cell for each tree."""
    return _poisson_inverse_cdf(rows, _hash_to_uniforms(hashes, np.arange(num_trees)))


class BootstrapSampler:
    """Draws the same counts as `draw_bootstrap_counts`, for one tree and a subset of the cells."""

    def __init__(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        self._hashes, self._rows = hashes, rows
        means = np.union1d(rows[rows > 1], [1])
        counts, cdfs = zip(*map(_poisson_cdf_table, means))
        self._counts = np.concatenate(counts)
        self._single = cdfs[0]
        # Complex numbers sort by real part first, so one binary search covers all the CDF tables.
        self._shares = np.concatenate(
            [mean + 1j * cdf for mean, cdf in zip(means, cdfs)]
        )

    def draw(self, tree_index: int, cell_indices: np.ndarray) -> np.ndarray:
        """Return the bootstrap counts of the given cells for the tree at 0-based `tree_index`."""
        row_counts = self._rows[cell_indices]
        uniforms = _hash_to_uniforms(
            self._hashes[cell_indices], np.array([tree_index])
        )[:, 0]
        samples = np.searchsorted(self._single, uniforms, "right") * row_counts
        multi_row = np.flatnonzero(row_counts > 1)
        positions = np.searchsorted(
            self._shares, row_counts[multi_row] + 1j * uniforms[multi_row], "right"
        )
        samples[multi_row] = self._counts[positions]
        return samples


def _hash_to_uniforms(hashes: np.ndarray, tree_indices: np.ndarray) -> np.ndarray:
    """Generate a uniform value in [0, 1) for each hash and tree using SplitMix64.

    The hash is the only seed, so the forest is deterministic across partitioning and task retries.
    """
    increments = (tree_indices + 1).astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
    state = hashes.astype("uint64")[:, None] + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _poisson_inverse_cdf(means: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Apply the inverse Poisson CDF to each row of uniforms, using one lookup table per mean."""
    samples = np.empty(uniforms.shape, "int64")
    for mean in np.unique(means):
        counts, cdf = _poisson_cdf_table(mean)
        mask = means == mean
        samples[mask] = counts[np.searchsorted(cdf, uniforms[mask], "right")]
    return samples


def _poisson_cdf_table(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the truncated support of Poisson(`mean`) and the CDF at each value."""
    half_width = int(9 * math.sqrt(mean)) + 12
    counts = np.arange(max(0, mean - half_width), mean + half_width)
    log_mass = np.append(0, np.log(mean / counts[1:]).cumsum())
    cumulative_mass = np.exp(log_mass - log_mass.max()).cumsum()
    return counts, cumulative_mass / cumulative_mass[-1]
