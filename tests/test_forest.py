"""Tests for random forest correctness and independence from partitioning and input size."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from sheetmart.functions.metrics import r2_score
from sheetmart.models.bootstrap import (
    ForestSettings,
    aggregate_cells,
    draw_bootstrap_counts,
    draws,
)
from sheetmart.models.forest import Forest, fit_forest, fit_trees
from sheetmart.schema import DURATION, PREDICTED_PRICE, PRICE, SEED
from sheetmart.sources.scratch import materialize
from tests.support.results import assert_same_rows


def make_examples_df(spark, durations, prices):
    columns = {
        DURATION: pa.array(durations, pa.float64()),
        PRICE: pa.array(prices, pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_bootstrap_samples(
    df, keys: list[str], num_trees: int
) -> list[pd.DataFrame]:
    """Return each tree's bootstrap sample, expanded to one row per draw."""
    cells = (
        aggregate_cells(df, keys, SEED)
        .withColumn("draws", draws(num_trees))
        .toArrow()
        .to_pandas()
    )
    return [cells.loc[cells.index.repeat(counts)] for counts in np.stack(cells.draws).T]


@pytest.mark.parametrize("rows", [1, 7, 10**9])
def test_bootstrap_counts_are_poisson_with_mean_equal_to_cell_size(rows):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    counts = draw_bootstrap_counts(hashes, np.full(500, rows), 100).ravel()
    assert abs(counts.mean() - rows) < 4 * (rows / len(counts)) ** 0.5
    assert counts.var() == pytest.approx(rows, rel=0.04)
    assert (counts == 0).mean() == pytest.approx(np.exp(-rows), abs=0.01)


def test_forest_depends_on_seed_but_not_on_partitioning_or_execution_plan(
    spark, configure
):
    rng = np.random.default_rng(0)
    df = make_examples_df(spark, rng.integers(0, 2000, 3000), rng.integers(0, 9, 3000))
    settings = ForestSettings(trees=5)
    leaves_df = materialize(fit_trees(df, settings))
    assert (
        leaves_df.groupBy("tree_no")
        .sum("leaf_price")
        .drop("tree_no")
        .distinct()
        .count()
        == 5
    )
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    assert_same_rows(fit_trees(df.repartition(7), settings), leaves_df)
    assert (
        not fit_trees(df, ForestSettings(trees=5, seed=1))
        .exceptAll(leaves_df)
        .isEmpty()
    )


def test_continuous_feature_gets_one_leaf_per_sampled_value(spark):
    rng = np.random.default_rng(0)
    x_train = rng.uniform(0, 10, 20_000)
    x_test = rng.uniform(0, 10, 1000)
    forest = fit_forest(
        make_examples_df(spark, x_train, np.sin(300 * x_train)),
        ForestSettings(trees=10),
    )
    assert forest.leaves.count() == pytest.approx(
        10 * len(x_train) * (1 - np.exp(-1)), rel=0.01
    )
    scored_df = forest.predict(
        make_examples_df(spark, x_test, np.sin(300 * x_test)), PRICE
    )
    assert scored_df.agg(r2_score(PRICE, PREDICTED_PRICE)).first()[0] > 0.98


@pytest.mark.parametrize("durations", [[5], [5, 5, 6], [0.3, 0.1 + 0.2]])
def test_tiny_input_fits_all_trees_and_predicts_constant_label_exactly(
    spark, durations
):
    df = make_examples_df(spark, durations, [0.1] * len(durations))
    forest = fit_forest(df)
    assert forest.leaves.where("leaf_no = 1").count() == 100
    assert forest.predict(df).where(F.col(PREDICTED_PRICE) != F.col(PRICE)).isEmpty()


def test_save_and_load_preserves_predictions(spark):
    rng = np.random.default_rng(0)
    df = make_examples_df(spark, rng.uniform(size=80), rng.uniform(size=80))
    forest = fit_forest(df)
    loaded_forest = Forest(materialize(forest.leaves.repartition(4)))
    assert loaded_forest.predict(df).collect() == forest.predict(df).collect()


@pytest.mark.parametrize(
    ("durations", "prices"), [([], []), ([np.inf], [1]), ([1], [np.nan])]
)
def test_rejects_empty_or_non_finite_input(spark, durations, prices):
    df = make_examples_df(spark, durations, prices)
    with pytest.raises(Exception, match="finite"):
        fit_forest(df).predict(df)


def test_r2_matches_mllib_and_per_duration_mean_baseline(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 30, 10_000)
    y = 20 * x + rng.uniform(0, 500, len(x))
    train_df = make_examples_df(spark, x[:8000], y[:8000])
    test_df = make_examples_df(spark, x[8000:], y[8000:])
    means_df = train_df.groupBy(DURATION).agg(F.avg(PRICE).alias("mean"))
    assembler = VectorAssembler(inputCols=[DURATION], outputCol="features")
    regressor = RandomForestRegressor(
        labelCol=PRICE, numTrees=100, maxDepth=30, seed=42
    )
    scored_df = regressor.fit(assembler.transform(train_df)).transform(
        assembler.transform(test_df)
    )
    scored_df = fit_forest(train_df).predict(scored_df.join(means_df, DURATION))
    r2_exprs = [
        r2_score(PRICE, name) for name in (PREDICTED_PRICE, "mean", "prediction")
    ]
    forest_r2, *reference_r2s = scored_df.agg(*r2_exprs).first()
    assert reference_r2s == pytest.approx([forest_r2, forest_r2], abs=0.001)
