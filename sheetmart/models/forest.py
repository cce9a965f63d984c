"""A random forest that predicts price from session duration, stored as a table of leaves.

A fully grown regression tree on one feature has a leaf for every distinct sampled value, with
splits at the midpoints between adjacent values. No split search is needed: Spark aggregates the
bootstrap counts by tree and duration and looks up the adjacent durations. Any number of forests,
such as one per fold or category, train in a single scan, and no node has to hold all durations.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.models.bootstrap import (
    ForestSettings,
    aggregate_cells,
    bootstrap_sums_by_duration,
)
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.sequences import with_window_columns
from sheetmart.operators.sizes import fits_broadcast
from sheetmart.schema import DURATION, PREDICTED_PRICE
from sheetmart.sources.scratch import materialize

LEAF_COLUMNS = ("tree_no", "leaf_no", "duration_from", "duration_to", "leaf_price")


@dataclass(frozen=True)
class Forest:
    """A trained forest, backed by a persisted table of leaves."""

    leaves: DataFrame

    def predict(self, df: DataFrame, row_id: str = "revenue_row_id") -> DataFrame:
        """Add a `predicted_price` column.

        A forest small enough to broadcast is evaluated in a UDF with one binary search per row. A
        larger one scores the distinct durations, and the predictions are joined back to the input.
        """
        if self._steps is not None:
            return df.withColumn(PREDICTED_PRICE, _step_function(*self._steps))
        predictions_df = average_tree_predictions(self.votes(df)).drop("model")
        return skew_aware_join(
            df, materialize(predictions_df), DURATION, left_id=row_id
        )

    def votes(self, df: DataFrame) -> DataFrame:
        """Return each tree's prediction, as `vote`, for each distinct duration in `df`."""
        return predict_per_tree(
            *[table.withColumn("model", F.lit(0)) for table in (self.leaves, df)]
        )

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray] | None:
        """The mean prediction as a step function, or None if the forest is too big to broadcast."""
        if not fits_broadcast(self.leaves):
            return None
        leaves_pdf = self.leaves.toArrow().to_pandas().sort_values("leaf_no")
        if leaves_pdf.empty:
            raise ValueError("a forest needs rows, all with finite values")
        upper_bounds = np.unique(leaves_pdf.duration_to.fillna(np.inf))
        total, low, high = 0.0, np.inf, -np.inf
        for _, tree in leaves_pdf.groupby("tree_no"):
            preds = tree.leaf_price.to_numpy()[
                np.searchsorted(tree.duration_to[:-1], upper_bounds)
            ]
            total = total + preds
            low = np.minimum(low, preds)
            high = np.maximum(high, preds)
        return upper_bounds[:-1], np.clip(total / leaves_pdf.tree_no.max(), low, high)


def fit_trees(df: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Train a single forest and return its leaves for storage."""
    return fit_forests_by_model(df.withColumn("model", F.lit(0)), settings).select(
        *LEAF_COLUMNS
    )


def fit_forest(df: DataFrame, settings: ForestSettings = ForestSettings()) -> Forest:
    """Train a single forest and materialize it for prediction."""
    return Forest(materialize(fit_trees(df, settings)))


def fit_forests_by_model(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Train one forest per value of the integer `model` column and return their leaves.

    A leaf covers the interval (`duration_from`, `duration_to`], where null means unbounded.
    """
    sums_df = bootstrap_sums_by_duration(
        aggregate_cells(df, ["model", DURATION], settings.seed), settings.trees
    )
    is_sampled = F.col("weight") > 0
    sample_cols = {
        "drawn": F.when(is_sampled, F.col(DURATION)),
        "leaves": is_sampled.cast("int"),
    }
    sums_df = sums_df.withColumns({**sample_cols, "durations": F.lit(1)})
    windowed_df = with_window_columns(
        sums_df, ["model", "tree_no"], [DURATION], ["leaves", "durations"], ["drawn"]
    )
    # A very small input can produce an empty bootstrap sample; such a tree gets one fallback leaf.
    is_fallback = (F.col("durations_so_far") == 1) & F.col("next_drawn").isNull()
    price = F.least("high", F.greatest("low", F.try_divide("total", "weight")))
    return windowed_df.where(is_sampled | is_fallback).select(
        "model",
        "tree_no",
        F.greatest("leaves_so_far", F.lit(1)).cast("int").alias("leaf_no"),
        midpoint(F.col("previous_drawn"), F.col(DURATION)).alias("duration_from"),
        midpoint(F.col(DURATION), F.col("next_drawn")).alias("duration_to"),
        price.alias("leaf_price"),
    )


def predict_per_tree(leaves_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return each tree's prediction, as `vote`, for each distinct `model` and duration.

    This is an as-of join: when sorted together with a tree's leaves, each duration follows the
    leaf that covers it.
    """
    (num_trees,) = leaves_df.agg(F.max("tree_no")).first()
    tree_no = F.explode(F.sequence(F.lit(1), F.lit(num_trees or 1))).alias("tree_no")
    queries_df = (
        features_df.select("model", DURATION).dropna().distinct().select("*", tree_no)
    )
    lower_bound = F.coalesce("duration_from", F.lit(-np.inf))
    # A duration equal to a leaf's lower bound belongs to the previous leaf, if there is one.
    tiebreaker = F.when(F.col("duration_from").isNull(), -1).otherwise(1)
    leaf_starts_df = leaves_df.select(
        "model", lower_bound, "tree_no", tiebreaker, "leaf_price"
    )
    combined_df = queries_df.withColumns(
        {"turn": F.lit(0), "price": F.lit(None)}
    ).union(leaf_starts_df)
    windowed_df = with_window_columns(
        combined_df, ["model", "tree_no"], [DURATION, "turn"], neighbours=["price"]
    )
    prediction = F.col("previous_price").alias("vote")
    return windowed_df.where("turn = 0").select(
        "model", DURATION, "tree_no", prediction
    )


def average_tree_predictions(predictions_df: DataFrame) -> DataFrame:
    """Average the tree predictions, clamped to their min and max to guard against rounding."""
    mean = F.least(F.max("vote"), F.greatest(F.min("vote"), F.avg("vote")))
    return predictions_df.groupBy("model", DURATION).agg(mean.alias(PREDICTED_PRICE))


def midpoint(lower: Column, upper: Column) -> Column:
    """Return a split threshold in [`lower`, `upper`), or null if either bound is null."""
    middle = lower / 2 + upper / 2
    return F.when(middle >= upper, lower).otherwise(middle)


def _step_function(cuts: np.ndarray, prices: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def lookup_price(durations: pa.Array) -> pa.Array:
        values = durations.to_numpy(zero_copy_only=False)
        return pa.array(prices[np.searchsorted(cuts, values)], mask=np.isnan(values))

    return lookup_price(DURATION)
