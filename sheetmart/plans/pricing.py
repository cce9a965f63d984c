"""Price model pipeline: train/test split, training, persistence, prediction and evaluation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.functions.metrics import (
    exact_mean,
    mean_squared_error,
    r2_from_stats,
    r2_score,
    squared,
)
from sheetmart.models.bootstrap import ForestSettings
from sheetmart.models.forest import Forest, fit_forest, fit_trees
from sheetmart.operators.splits import train_test_split
from sheetmart.plans.master import Master
from sheetmart.schema import (
    ACTUAL_PRICE,
    DURATION,
    PREDICTED_PRICE,
    PRICE,
    SOURCE_ORDER_COLUMNS,
)
from sheetmart.sources.scratch import materialize
from sheetmart.sources.warehouse import Warehouse

MODEL_TABLE = "price_forest"


def build_examples(master: Master, *columns: str) -> DataFrame:
    """Materialize the row IDs, `columns`, feature and target so that the join runs only once."""
    return materialize(master.rows(*columns, DURATION, PRICE))


def split_examples(master: Master, *columns: str) -> DataFrame:
    """Build the examples and flag a random 20% as `is_holdout`, reproducibly across jobs."""
    return train_test_split(build_examples(master, *columns), SOURCE_ORDER_COLUMNS)


def get_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set."""
    return split_df.filter(~F.col("is_holdout")).drop("is_holdout")


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the holdout set used for evaluation."""
    return split_df.filter("is_holdout").drop("is_holdout")


def with_predictions(df: DataFrame, forest: Forest) -> DataFrame:
    """Rename the price column to `actual_price` and add the forest's `predicted_price`."""
    return forest.predict(df.withColumnRenamed(PRICE, ACTUAL_PRICE))


def train_and_predict_holdout(
    split_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest on the training set and return the holdout set with its predictions."""
    return with_predictions(
        get_holdout_rows(split_df), fit_forest(get_training_rows(split_df), settings)
    )


def evaluate_category_mean_baseline(master: Master) -> DataFrame:
    """Compute `mse` and `r2` for a baseline that predicts each master row's category mean price.

    The MSE within a category equals its variance, so a single rollup yields both metrics.
    """
    is_constant = (F.min(PRICE) == F.max(PRICE)).alias("is_constant")
    groups = master.rows("product_category", PRICE).rollup("product_category")
    groups = groups.agg(*price_moments(), is_constant)
    is_total = F.col("product_category").isNull()
    row_count, variance, is_constant = [
        F.max(F.when(is_total, F.col(name)))
        for name in ("rows", "variance", "is_constant")
    ]
    mse = F.sum(F.when(~is_total, F.col("rows") * F.col("variance"))) / row_count
    r2 = r2_from_stats(mse, variance, F.coalesce(row_count, F.lit(0)), is_constant)
    return groups.agg(mse.alias("mse"), r2.alias("r2"))


def price_mse() -> Column:
    """Return an aggregate for the mean squared error of the predictions, aliased `mse`."""
    return mean_squared_error(ACTUAL_PRICE, PREDICTED_PRICE).alias("mse")


def price_r2() -> Column:
    """Return an aggregate for the R squared of the predictions, aliased `r2`."""
    return r2_score(ACTUAL_PRICE, PREDICTED_PRICE).alias("r2")


def compute_model_metrics(split_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the training and holdout sizes and the holdout MSE and R squared."""
    train_count = (split_df.count() - F.count("*")).alias("train_rows")
    return predictions.agg(
        train_count, F.count("*").alias("holdout_rows"), price_mse(), price_r2()
    )


def summarize_errors_by(predictions: DataFrame, column: str) -> DataFrame:
    """Compute the row count, mean signed error, MSE and R squared for each value of `column`."""
    mean_error = F.avg(F.col(PREDICTED_PRICE) - F.col(ACTUAL_PRICE)).alias("mean_error")
    row_count = F.count("*").alias("holdout_rows")
    return predictions.groupBy(column).agg(
        row_count, mean_error, price_mse(), price_r2()
    )


def price_moments() -> list[Column]:
    """Return the count, mean and variance aggregates that `total_squared_error` needs per group."""
    mean = exact_mean(PRICE).alias("mean")
    variance = F.var_pop(PRICE).alias("variance")
    return [F.count("*").alias("rows"), mean, variance]


def total_squared_error(predicted: Column) -> Column:
    """Return an aggregate for the sum of squared errors over groups with `price_moments`."""
    return F.sum(
        F.col("rows") * (F.col("variance") + squared(F.col("mean") - predicted))
    )


def compute_error_by_tree_count(df: DataFrame, forest: Forest) -> DataFrame:
    """Compute the MSE on `df` of each individual tree and of the ensemble up to that tree."""
    duration_stats = materialize(df.groupBy(DURATION).agg(*price_moments()))
    running_mean = F.avg("vote").over(Window.partitionBy(DURATION).orderBy("tree_no"))
    tree_predictions = (
        forest.votes(duration_stats)
        .withColumn("running", running_mean)
        .join(duration_stats, DURATION)
    )
    return tree_predictions.groupBy(F.col("tree_no").alias("tree_count")).agg(
        (total_squared_error(F.col("running")) / F.sum("rows")).alias("mse"),
        (total_squared_error(F.col("vote")) / F.sum("rows")).alias("tree_mse"),
    )


def train_and_save(warehouse: Warehouse, master: Master) -> None:
    """Fit the forest on the training set and save its leaves to the warehouse."""
    with warehouse.transaction() as txn:
        txn.replace(MODEL_TABLE, fit_trees(get_training_rows(split_examples(master))))


def load_or_train_forest(warehouse: Warehouse, master: Master) -> Forest:
    """Load the saved forest, training and saving one first if none exists."""
    if MODEL_TABLE not in warehouse.tables:
        train_and_save(warehouse, master)
    return Forest(warehouse.read(MODEL_TABLE))
