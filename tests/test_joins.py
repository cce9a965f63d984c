"""Tests that salted joins match plain joins and spread hot keys across partitions."""

from math import nan

import pytest
from pyspark.sql import functions as F

from sheetmart.operators.joins import skew_aware_join, left_join_suffixed
from tests.support.results import assert_same_rows


def make_skewed_df(spark, num_rows, hot_key, id_col):
    key_expr = (
        f"CAST(IF(id % 3 = 0, {hot_key}, nullif(id % 1000, 999)) AS BIGINT) AS key"
    )
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {id_col}")


def max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize(
    ("hot_left", "hot_right"), [(1, 2), (1, 1), ("NULL", "NULL"), (-1, -2)]
)
def test_skew_aware_join_matches_plain_join(
    spark, as_if_large, how, nulls_match, hot_left, hot_right
):
    left = make_skewed_df(spark, 120, hot_left, "a")
    right = make_skewed_df(spark, 20, hot_right, "b")
    join_condition = (
        left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key
    )
    options = {"left_id": "a", "right_id": "b", "nulls_match": nulls_match}
    joined_df = skew_aware_join(left, right, "key", how, **options)
    assert_same_rows(joined_df, left.join(right, join_condition, how).drop(right.key))


def test_small_left_side_prefilters_right_side(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    left = make_skewed_df(spark, 30, -1, "a")
    right = make_skewed_df(spark, 3000, 2, "b")
    joined_df = skew_aware_join(left, right, "key", left_id="a", right_id="b")
    assert_same_rows(joined_df, left.join(right, "key", "left"))


@pytest.mark.parametrize("hot", [1, "NULL"])
def test_left_hot_key_is_spread_across_partitions(spark, as_if_large, hot):
    left = make_skewed_df(spark, 60_000, hot, "a")
    right = spark.range(1000).selectExpr("id AS key", "id b")
    assert max_partition_share(left.join(right, "key", "left")) > 1 / 3
    assert max_partition_share(skew_aware_join(left, right, "key", left_id="a")) < 1 / 4


def test_right_hot_key_is_spread_across_partitions(spark, as_if_large):
    left = spark.range(1000).selectExpr("id AS key", "id a")
    right = make_skewed_df(spark, 60_000, 1, "b")
    assert (
        max_partition_share(
            skew_aware_join(left, right, "key", left_id="a", right_id="b")
        )
        < 1 / 4
    )


def test_left_join_suffixes_only_identical_names_and_matches_null_and_nan_keys(
    spark, any_size
):
    left = spark.createDataFrame(
        [(0, None, "a"), (1, nan, "b")], ["row_id", "User_ID", "Region"]
    )
    right = spark.createDataFrame(
        [(0, None, "c"), (1, 5, "d")], ["row_id", "user_id", "region"]
    )
    joined_df = left_join_suffixed(left, right, "User_ID", "user_id")
    expected_columns = [
        "row_id_revenue",
        "User_ID",
        "Region",
        "row_id_user",
        "user_id",
        "region",
    ]
    assert joined_df.columns == expected_columns
    assert_same_rows(
        joined_df, [(0, None, "a", 0, None, "c"), (1, nan, "b", 0, None, "c")]
    )
    with pytest.raises(TypeError, match="cannot join"):
        left_join_suffixed(left, right, "User_ID", "region")
