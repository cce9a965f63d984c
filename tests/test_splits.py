"""Tests that ranks, splits and samples have exact sizes and are independent of partitioning."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetmart.operators import ranking, splits
from sheetmart.queries import pricing, reports
from sheetmart.schema import SOURCE_ORDER_COLUMNS
from tests.support.results import assert_same_rows, run_job_sql, collect_tuples


def collect_holdout_ids(split_df) -> set[int]:
    return {row.id for row in split_df.where("is_holdout").collect()}


@pytest.mark.parametrize(
    ("count", "expected"), [(2, 1), (5, 1), (11, 3), (20_001, 4001)]
)
def test_holdout_is_20_percent_rounded_up_regardless_of_partitioning(
    spark, count, expected
):
    df = spark.range(count)
    holdout_ids = collect_holdout_ids(splits.train_test_split(df, ["id"]))
    assert len(holdout_ids) == expected
    assert (
        collect_holdout_ids(splits.train_test_split(df.repartition(5), ["id"]))
        == holdout_ids
    )


@pytest.mark.parametrize("count", [0, 1])
def test_splits_reject_too_few_rows(spark, count):
    with pytest.raises(ValueError, match="one side empty"):
        splits.train_test_split(spark.range(count), ["id"])
    with pytest.raises(ValueError, match="too few"):
        splits.assign_folds(spark.range(count + 3), ["id"], 5)


def test_rank_boundaries_refine_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SORTABLE_ROWS", 4)
    monkeypatch.setattr(ranking, "BUCKET_BITS", 4)
    df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 7, xxhash64(id % 50)) AS major"
    )
    sorted_ids = [row.id for row in df.orderBy("major", "id").collect()]
    counts = [1, 450, 900]
    conditions = ranking.RankBoundaries(df, [F.col("major"), F.col("id")]).among_first(
        *counts
    )
    for count, condition in zip(counts, conditions):
        assert {row.id for row in df.where(condition).collect()} == set(
            sorted_ids[:count]
        )


def test_time_split_orders_by_wall_clock_time_then_id(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        datetime(1969, 12, 31, 23),
        dst_gap_time + timedelta(minutes=40),
        dst_gap_time,
    ]
    timestamps += [dst_gap_time + timedelta(microseconds=1), dst_gap_time]
    df = spark.createDataFrame(
        list(enumerate(timestamps)), "id long, time timestamp_ntz"
    )
    for fraction, expected in [(0.2, {1}), (0.4, {1, 3}), (0.5, {1, 3, 4})]:
        assert (
            collect_holdout_ids(splits.time_split(df, "time", ["id"], fraction))
            == expected
        )


def test_group_split_holds_out_entire_groups(spark):
    df = spark.range(300).selectExpr("IF(id % 3 = 0, 0, id % 11) AS id")
    split_df = splits.group_split(df, "id")
    assert len(collect_holdout_ids(split_df)) == 3
    assert split_df.distinct().count() == 11


def test_fold_sizes_differ_by_at_most_one_row(spark):
    fold_sizes = dict(
        collect_tuples(
            splits.assign_folds(spark.range(1003), ["id"], 5).groupBy("fold").count()
        )
    )
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    assert sorted(fold_sizes.values()) == [200, 200, 201, 201, 201]


def test_row_numbers_follow_sort_order(spark, any_size):
    df = spark.range(500).selectExpr("id", "id % 3 AS rest")
    numbered_df = ranking.with_row_numbers(df, [F.desc("rest"), "id"], "place")
    sorted_ids = sorted(range(500), key=lambda i: (-(i % 3), i))
    assert_same_rows(
        numbered_df,
        [(i, i % 3, row_number) for row_number, i in enumerate(sorted_ids, 1)],
    )


def test_sample_is_identical_with_and_without_row_count_hint(spark):
    df = spark.range(50_000)
    sample_df = splits.sample_exactly(df, ["id"], 100, at_least=50_000)
    assert sample_df.count() == 100
    assert_same_rows(splits.sample_exactly(df.repartition(3), ["id"], 100), sample_df)
    assert splits.sample_exactly(spark.range(7), ["id"], 100, at_least=7).count() == 7


def test_holdout_of_sample_tables_is_unbiased_across_groups(spark, sample_dir):
    split_df = pricing.train_test_split(spark, sample_dir)
    assert_same_rows(
        split_df.drop("is_holdout"), run_job_sql(sample_dir, "select_features")
    )
    holdout_flags_pdf = split_df.select(*SOURCE_ORDER_COLUMNS, "is_holdout").toPandas()
    master_pdf = (
        run_job_sql(sample_dir, "master_table").to_pandas().merge(holdout_flags_pdf)
    )
    for group_key in (master_pdf.date.dt.to_period("M"), "product_category", "user_id"):
        counts = master_pdf.groupby(group_key).is_holdout.agg(["size", "sum"])
        assert (
            (counts["sum"] - counts["size"] / 5).abs() <= 2 * counts["size"] ** 0.5 + 2
        ).all()
    holdout_prices = master_pdf.price_pkr[master_pdf.is_holdout]
    assert pricing.holdout_price_range(spark, sample_dir).first() == (
        holdout_prices.min(),
        holdout_prices.max(),
    )


def test_scatter_sample_returns_all_rows_for_small_input(spark, odd_dir, any_size):
    sample_df = reports.scatter_sample(spark, odd_dir)
    expected = run_job_sql(odd_dir, "select_features")
    assert_same_rows(sample_df.select(*expected.column_names), expected)


def test_scatter_sample_matches_population_distribution(spark, sample_dir):
    sample_pdf = reports.scatter_sample(spark, sample_dir).toPandas()
    population_pdf = run_job_sql(sample_dir, "select_features").to_pandas()
    assert (
        len(sample_pdf)
        == len(sample_pdf.drop_duplicates().merge(population_pdf))
        == 2000
    )
    for name in ("price_pkr", "session_duration_min", "revenue_row_id"):
        values = population_pdf[name].unique()
        ecdfs = [
            np.sort(pdf[name]).searchsorted(values) / len(pdf)
            for pdf in (sample_pdf, population_pdf)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.06
