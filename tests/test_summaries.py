"""Test histograms, quantiles, metrics and price bands against NumPy and hand-computed results."""

from math import inf, isnan, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetmart.functions.metrics import mean_squared_error, r2_score
from sheetmart.models.bands import fit_price_bands
from sheetmart.models.baseline import leave_one_out_scores
from sheetmart.operators.summaries import histogram, histogram_by, value_range
from sheetmart.queries import reports
from sheetmart.schema import DURATION, PRICE
from tests.support.results import assert_same_rows, run_job_sql, collect_tuples


def make_values_df(spark, values):
    return spark.createDataFrame(
        [("a", value) for value in values], "kind string, x double"
    )


@pytest.mark.parametrize(
    "values",
    [
        [i / 100 for i in range(101)],
        [i * 0.35 for i in range(21)],
        [-0.1, 0.7, 0.3, 1e9],
        [5.0] * 3,
        [],
    ],
)
@pytest.mark.parametrize("bins", [1, 20])
def test_histogram_matches_numpy(spark, values, bins):
    counts, edges = np.histogram(values, bins)
    actual_df = histogram(
        make_values_df(spark, [*values, nan, None]), "x", bins
    ).orderBy("bin")
    assert collect_tuples(actual_df) == list(zip(range(bins), edges, edges[1:], counts))


@pytest.mark.parametrize("values", [[1e17], [0.3, 0.1 + 0.2]])
def test_histogram_counts_are_correct_with_duplicate_bin_edges(spark, values):
    for bin_index, lower, upper, count in histogram(
        make_values_df(spark, values), "x"
    ).collect():
        assert count == sum(
            lower <= x and (x < upper or bin_index == 19) for x in values
        )


@pytest.mark.parametrize("values", [[1.0, inf], [inf], [-inf, 1.0]])
def test_histogram_rejects_infinite_values(spark, values):
    df = make_values_df(spark, values)
    with pytest.raises(ValueError, match="infinite"):
        histogram(df, "x")
    with pytest.raises(Exception, match="infinite"):
        histogram_by(df, "x", "kind", value_range(df, "x", ["kind"]), "x").collect()


def test_age_groups_are_sorted_by_descending_user_count(spark, odd_dir):
    rows = reports.users_by_age_group(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda row: (-row.user_count, row.age_group))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    master_pdf = run_job_sql(data_dir, "master_table").to_pandas()
    groups = {None: master_pdf, **dict(list(master_pdf.groupby("product_category")))}
    estimates = reports.approx_measure_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == len(groups) * 12
    for category, measure, percentile, count, estimate in estimates:
        values = groups[category][measure]
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= count * (percentile + 0.5) / 100 + 1
        assert (values <= estimate).sum() >= count * (percentile - 0.5) / 100 - 1


def test_mse_and_r2(spark):
    def compute_metrics(*pairs):
        df = spark.createDataFrame(pairs, "y double, p double")
        return df.agg(mean_squared_error("y", "p"), r2_score("y", "p")).first()

    assert compute_metrics((1.0, 2.0), (2.0, 4.0), (3.0, 6.0)) == pytest.approx(
        (14 / 3, -6)
    )
    assert compute_metrics((0.1, 0.1), (0.1, 0.1), (0.1, 0.1)) == (0, 1)
    assert compute_metrics((1.0, 2.0), (1.0, 1.0)) == (0.5, 0)
    assert isnan(compute_metrics((1.0, 1.0))[1])


def test_baseline_is_exact_for_constant_prices_and_requires_two_rows(spark):
    prices = [("a", 1.0, 0.1)] * 3 + [("b", 2.0, 0.1)]
    prices = spark.createDataFrame(prices, ["kind", DURATION, PRICE])
    expected = [("a", 3, 0.0, 1.0), ("b", 1, 0.0, nan), (None, 4, 0.0, 1.0)]
    assert_same_rows(
        leave_one_out_scores(prices, "kind"), [(*row, 0.1, 0.1) for row in expected]
    )
    with pytest.raises(ValueError, match="two rows"):
        leave_one_out_scores(prices.limit(1), "kind")


def test_bands_break_ties_by_lowest_threshold_and_do_not_split_constant_prices(
    spark, any_size
):
    def fit_bands(price_groups, max_depth):
        samples = [
            (float(x), price) for x, group in enumerate(price_groups) for price in group
        ]
        samples = spark.createDataFrame(samples, [DURATION, PRICE]).withColumn(
            "copies", F.lit(1)
        )
        return fit_price_bands(samples, "copies", max_depth).drop("mean_price")

    assert_same_rows(
        fit_bands([[0.1], [0.7], [0.1]], 1), [(1, None, 0.5, 1), (2, 0.5, None, 2)]
    )
    assert_same_rows(
        fit_bands([[1.0, 3.0]] * 3, 1), [(1, None, 0.5, 2), (2, 0.5, None, 4)]
    )
    assert_same_rows(
        fit_bands([[0.1], [0.1], [0.3]], 4), [(1, None, 1.5, 2), (2, 1.5, None, 1)]
    )
