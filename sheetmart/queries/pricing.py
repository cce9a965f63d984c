"""Jobs that train, apply and evaluate the price model."""

from pyspark.sql import DataFrame, SparkSession

from sheetmart.models.bands import fit_price_bands
from sheetmart.models.baseline import leave_one_out_scores
from sheetmart.models.forest import fit_forest
from sheetmart.operators.cleaning import impute_numeric
from sheetmart.operators.summaries import value_range
from sheetmart.plans import experiments, pricing
from sheetmart.plans.charts import with_identity_line
from sheetmart.plans.master import Master
from sheetmart.plans.pricing import get_holdout_rows, split_examples, get_training_rows
from sheetmart.schema import (
    ACTUAL_PRICE,
    DURATION,
    PREDICTED_PRICE,
    PRICE,
    SOURCE_ORDER_COLUMNS,
)
from sheetmart.sources.tables import read_sources
from sheetmart.sources.warehouse import Warehouse, publish


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model's feature and target for every master row, including imputed zeros."""
    return Master.read(spark, data_dir).rows(DURATION, PRICE)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the master rows, rounded up, to the holdout set."""
    return split_examples(Master.read(spark, data_dir))


def holdout_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum holdout price, used as the endpoints of the identity line."""
    return value_range(get_holdout_rows(train_test_split(spark, data_dir)), PRICE)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the leave-one-out mean price per duration as a baseline for the forest."""
    df = Master.read(spark, data_dir).rows("product_category", DURATION, PRICE)
    return leave_one_out_scores(df, "product_category")


def category_mean_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean squared error of predicting each master row's price as its category mean."""
    return pricing.evaluate_category_mean_baseline(Master.read(spark, data_dir)).select(
        "mse"
    )


def category_mean_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of price variance (R-squared) explained by product category alone."""
    return pricing.evaluate_category_mean_baseline(Master.read(spark, data_dir)).select(
        "r2"
    )


def regression_tree_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin session duration into at most 16 price bands using a single exact regression tree."""
    return fit_price_bands(
        Master.read(spark, data_dir).weighted(DURATION, PRICE), "copies"
    )


def price_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-tree forest to predict price from session duration; return holdout metrics."""
    split_df = train_test_split(spark, data_dir)
    return pricing.compute_model_metrics(
        split_df, pricing.train_and_predict_holdout(split_df)
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the forest, save it as `price_forest` and return its leaves as duration intervals."""
    warehouse = Warehouse(spark, output_dir)
    pricing.train_and_save(warehouse, Master.read(spark, data_dir))
    return warehouse.read(pricing.MODEL_TABLE)


def predict_holdout_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every holdout row with its duration, actual price and predicted price."""
    return pricing.train_and_predict_holdout(train_test_split(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the actual vs. predicted chart and its identity line endpoints."""
    predictions = predict_holdout_prices(spark, data_dir)
    return with_identity_line(
        predictions.select(*SOURCE_ORDER_COLUMNS, ACTUAL_PRICE, PREDICTED_PRICE)
    )


def predict_profile_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a price for every profile row with the saved forest, training one if none exists."""
    (revenue, profiles), warehouse = read_sources(spark, data_dir), Warehouse(
        spark, output_dir
    )
    forest = pricing.load_or_train_forest(warehouse, Master.of(revenue, profiles))
    features_df = impute_numeric(profiles.select("row_id", "user_id", DURATION))
    return publish(
        forest.predict(features_df, "row_id"), "profile_prices", warehouse.path
    )


def forest_errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize holdout error by category to show where the forest over- or underpredicts."""
    split_df = split_examples(Master.read(spark, data_dir), "product_category")
    return pricing.summarize_errors_by(
        pricing.train_and_predict_holdout(split_df), "product_category"
    )


def forest_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the holdout error converges as the number of trees increases from 1 to 100."""
    split_df = train_test_split(spark, data_dir)
    return pricing.compute_error_by_tree_count(
        get_holdout_rows(split_df), fit_forest(get_training_rows(split_df))
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation, predicting every master row out of fold."""
    return experiments.cross_validate(Master.read(spark, data_dir))


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's maximum depth on a validation set, then evaluate it on the holdout set."""
    return experiments.search_depth(Master.read(spark, data_dir))


def forest_unseen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest on unseen users; a row-level split leaks their durations to training."""
    return experiments.score_unseen_users(Master.read(spark, data_dir))


def forest_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on older purchases and evaluate it by month on the most recent 20%."""
    return experiments.score_newest_rows(Master.read(spark, data_dir))


def forest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest per large product category; small ones fall back to the global forest."""
    return experiments.score_category_forests(Master.read(spark, data_dir))


def forest_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout prices from session duration and the user and product attributes."""
    return experiments.predict_from_attributes(Master.read(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank session duration and the attributes by feature importance in the all-feature forest."""
    return experiments.feature_importance(Master.read(spark, data_dir))
