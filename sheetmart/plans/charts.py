"""Chart data for the report, plus aggregates and samples that can be plotted at any data volume."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.dates import month_start
from sheetmart.functions.metrics import exact_mean
from sheetmart.operators.cleaning import impute_categorical
from sheetmart.operators.columns import stacked
from sheetmart.operators.splits import sample_exactly
from sheetmart.operators.summaries import (
    BIN_COUNT,
    grid_counts,
    histogram,
    histogram_bounds,
    histogram_by,
    value_counts,
    value_range,
)
from sheetmart.plans.master import Master
from sheetmart.schema import (
    ACTUAL_PRICE,
    DURATION,
    MEASURES,
    PREDICTED_PRICE,
    PRICE,
    SOURCE_ORDER_COLUMNS,
    USER_ATTRIBUTES,
)
from sheetmart.session import run_in_parallel
from sheetmart.sources.scratch import materialize

SAMPLE_POINTS = 2000
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The rank error of an approximate percentile is at most the group size divided by this value.
SKETCH_SIZE = 1000


def price_histogram(master: Master, bins: int = BIN_COUNT) -> DataFrame:
    """Count master rows in equal-width price bins."""
    bounds = histogram_bounds(master.values(PRICE), PRICE)
    return histogram(master.weighted(PRICE), PRICE, bins, "copies", bounds)


def price_histogram_by(
    master: Master, group_col: str, bins: int = BIN_COUNT
) -> DataFrame:
    """Compute a price histogram per value of `group_col`, over that group's own price range."""
    ranges = value_range(master.values(group_col, PRICE), PRICE, [group_col])
    weighted_df = master.weighted(group_col, PRICE)
    return histogram_by(
        weighted_df, PRICE, group_col, ranges, "revenue_row_id", bins, "copies"
    )


def build_price_duration_grid(master: Master, bins: int = BIN_COUNT) -> DataFrame:
    """Compute a 2D histogram of price against session duration with equal-width bins."""
    points = (
        master.weighted(*MEASURES)
        .groupBy(*MEASURES)
        .agg(F.sum("copies").alias("copies"))
    )
    points = materialize(points)
    bounds_jobs = [
        partial(histogram_bounds, points, column) for column in (PRICE, DURATION)
    ]
    price_bounds, duration_bounds = run_in_parallel(points.sparkSession, *bounds_jobs)
    axes = {"price": (PRICE, price_bounds), "duration": (DURATION, duration_bounds)}
    return grid_counts(points, axes, bins, "copies")


def fit_price_duration_trend(master: Master) -> DataFrame:
    """Compute the least-squares fit and correlation of price on duration, by category and overall."""
    moments = (
        master.rows("product_category", *MEASURES)
        .rollup("product_category")
        .agg(
            F.count("*").alias("row_count"),
            F.covar_pop(DURATION, PRICE).alias("covariance"),
            F.avg(DURATION).alias("mean_x"),
            F.when(F.min(DURATION) < F.max(DURATION), F.var_pop(DURATION)).alias(
                "variance_x"
            ),
            exact_mean(PRICE).alias("mean_y"),
            F.when(F.min(PRICE) < F.max(PRICE), F.var_pop(PRICE)).alias("variance_y"),
        )
    )
    covariance = F.when(F.col("variance_y").isNull(), 0.0).otherwise(
        F.col("covariance")
    )
    slope = F.try_divide(covariance, "variance_x")
    return moments.select(
        "product_category",
        "row_count",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.try_divide(covariance, F.sqrt("variance_x") * F.sqrt("variance_y")).alias(
            "correlation"
        ),
    )


def sample_scatter_points(master: Master, size: int = SAMPLE_POINTS) -> DataFrame:
    """Return a deterministic uniform sample of prices and durations from the master rows."""
    points = master.rows(*MEASURES)
    return sample_exactly(
        points, SOURCE_ORDER_COLUMNS, size, at_least=master.purchases.count()
    )


def estimate_measure_quantiles(
    master: Master, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price and duration percentiles with mergeable sketches, by category and overall."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_aggs = [
        F.percentile_approx(name, probabilities, SKETCH_SIZE).alias(name)
        for name in MEASURES
    ]
    grouped = master.rows("product_category", *MEASURES).rollup("product_category")
    estimates = (
        grouped.agg(F.count("*").alias("row_count"), *quantile_aggs)
        .unpivot(
            ["product_category", "row_count"], list(MEASURES), "measure", "estimates"
        )
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
    )
    pct = F.get(F.lit(list(percentiles)), "place").alias("pct")
    return estimates.select("product_category", "measure", pct, "row_count", "estimate")


def users_by_age_group(users: DataFrame) -> DataFrame:
    """Count user dimension rows per age group, ranked by descending count in `bar_no`."""
    counts = value_counts(users, "age_group").withColumnRenamed(
        "row_count", "user_count"
    )
    return (
        counts.withColumn("bar_no", F.col("place").cast("int"))
        .drop("place")
        .orderBy("bar_no")
    )


def count_users_by_attribute(users: DataFrame) -> DataFrame:
    """Count user dimension rows per value of each attribute, with their share of all users."""
    unpivoted = users.unpivot(
        [], list(USER_ATTRIBUTES), "column_name", "attribute_value"
    )
    counts = unpivoted.groupBy("column_name", "attribute_value").agg(
        F.count("*").alias("user_count")
    )
    totals = F.broadcast(
        counts.groupBy("column_name").agg(F.sum("user_count").alias("users"))
    )
    joined = counts.join(totals, "column_name")
    return joined.withColumn("share", F.col("user_count") / F.col("users")).drop(
        "users"
    )


def count_monthly_users_by_age_group(master: Master) -> DataFrame:
    """Count distinct buyers per month and age group. A null month marks the all-time count."""
    user_months = master.purchases.select(master.key, month_start()).distinct()
    # Distinct months per user are bounded, so collecting them is safe. One row per user needs no sketch.
    buyers = user_months.groupBy(master.key).agg(
        F.collect_list("month_start").alias("months")
    )
    buyers = buyers.join(master.first_profiles("age_group"), master.key, "left")
    periods = F.explode(F.array_append("months", F.lit(None).cast("date"))).alias(
        "month_start"
    )
    buyer_periods = impute_categorical(buyers).select(periods, "age_group")
    return buyer_periods.groupBy("month_start", "age_group").agg(
        F.count("*").alias("user_estimate")
    )


def build_chart_tables(
    fact: DataFrame, users: DataFrame, scored: DataFrame
) -> dict[str, DataFrame]:
    """Build the four chart tables, keyed by name, from stored facts, users and holdout predictions."""
    builders = {
        "price_duration_points": partial(fact.select, PRICE, DURATION),
        "actual_vs_predicted": partial(with_identity_line, scored),
        "price_histogram": partial(histogram, fact, PRICE),
        "users_by_age_group": partial(users_by_age_group, users),
    }
    return dict(zip(builders, run_in_parallel(fact.sparkSession, *builders.values())))


def with_identity_line(scored: DataFrame) -> DataFrame:
    """Add the endpoints of the identity line (y = x), spanning the range of actual prices."""
    low, high = value_range(scored, ACTUAL_PRICE).first()
    return scored.withColumns({"line_min": F.lit(low), "line_max": F.lit(high)})


def union_chart_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the output of `build_chart_tables` in long format, one row per bar, point or line."""
    identity_line = value_range(tables["actual_vs_predicted"], ACTUAL_PRICE)
    column_mappings = {
        "price_histogram": {"lower_edge": "x", "upper_edge": "x_end", "row_count": "y"},
        "price_duration_points": {PRICE: "x", DURATION: "y"},
        "users_by_age_group": {"age_group": "label", "user_count": "y"},
        "actual_vs_predicted": {ACTUAL_PRICE: "x", PREDICTED_PRICE: "y"},
        "identity_line": {"low": "x", "high": "x_end"},
    }
    chart_dfs = [
        df.select(F.lit(chart), *column_mappings[chart]).toDF(
            "chart", *column_mappings[chart].values()
        )
        for chart, df in {**tables, "identity_line": identity_line}.items()
    ]
    return stacked(chart_dfs).select("chart", "label", "x", "x_end", "y")
