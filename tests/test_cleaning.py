"""Tests for column operations, imputation, key casting and the resulting master table."""

from math import inf, nan

import pytest

from sheetmart.operators import cleaning, columns
from sheetmart.plans.master import Master
from sheetmart.plans.star import build_star, validate_star, limit_master, build_previews
from sheetmart.schema import SOURCE_ORDER_COLUMNS
from tests.support.results import assert_same_rows, collect_tuples


@pytest.fixture
def revenue(spark):
    rows = [
        (0, 105.0, 1.0, "Jan 5", 500, "Video", "Subscription"),
        (1, 101.0, 2.0, "Jan 1", None, "Video", "Freemium"),
        (2, 102.0, 9.0, "Jan 2", 300, None, None),
        (3, nan, 1.0, "Jan 3", 100, "Notes", "One-time"),
        (4, 103.0, nan, "Jan 3", 100, "Notes", "One-time"),
        (5, 104.0, 3.0, None, 100, "Notes", "One-time"),
        (6, 106.9, 3.9, "Jan 6", 1000, "Notes", "Freemium"),
    ]
    headers = [
        "Transaction_ID",
        "User_ID",
        "Date",
        "Price PKR",
        "Product Category",
        "Revenue Model",
    ]
    return spark.createDataFrame(rows, ["row_id", *headers])


@pytest.fixture
def profiles(spark):
    rows = [
        (1.0, "13-15", 30),
        (2.0, None, None),
        (2.0, "16-18", 45),
        (3.0, "19-22", 60),
    ]
    rows += [(nan, "19-22", 5), (4.0, "13-15", 10)]
    headers = ["User ID", "Age Group", "Session Duration Min", "Gender", "Region"]
    headers += ["Educational Board", "Primary Subject", "Avg. Rank"]
    full_rows = [
        (i, *row, "F", "North", "Board", "Maths", 1) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(full_rows, ["row_id", *headers])


def test_column_operations_match_exact_names(spark):
    headers = ["User_ID", "user_id", "Price (PKR)", " A.B"]
    df = spark.createDataFrame([(1, 2, 3, 4)], headers)
    assert columns.drop_column_if_exists(df, "user_id").first() == (1, 3, 4)
    assert columns.drop_column_if_exists(df, "absent").columns == headers
    assert columns.rename_columns(df, {"User_ID": "id"}).columns == ["id", *headers[1:]]
    normalized_df = columns.drop_duplicate_columns(columns.normalize_column_names(df))
    assert normalized_df.first().asDict() == {"user_id": 1, "price_(pkr)": 3, "_a.b": 4}


def test_imputation_handles_nan_and_numeric_categories_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(nan, nan), (None, None), (1.5, 2.5)], ["price_pkr", "region"]
    )
    imputed_df = cleaning.impute_missing_values(df)
    assert collect_tuples(imputed_df) == [(0, "Unknown"), (0, "Unknown"), (1.5, "2.5")]
    assert_same_rows(cleaning.impute_missing_values(imputed_df), imputed_df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_keys_truncates_floats_and_rejects_invalid_or_overflowing_ids(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)

    def cast_id(value):
        return (
            cleaning.cast_keys(spark.createDataFrame([(value,)], ["id"]), ["id"])
            .first()
            .id
        )

    assert list(map(cast_id, [1.9, -1.9, " +012 ", nan, -(2.0**63)])) == [
        1,
        -1,
        12,
        None,
        -(2**63),
    ]
    for invalid_id in ("T1", "1.5", str(2**63), inf, 2.0**63):
        with pytest.raises(Exception, match="id is no 64-bit integer"):
            cast_id(invalid_id)


def test_builds_star_schema_from_raw_headers(revenue, profiles):
    star = build_star(Master.of(revenue, profiles))
    assert collect_tuples(star["fact"].orderBy(*SOURCE_ORDER_COLUMNS).drop("date")) == [
        (0, 0, 105, 500, 30, 1, "Video"),
        (1, 1, 101, 0, 0, 2, "Video"),
        (1, 2, 101, 0, 45, 2, "Video"),
        (2, -1, 102, 300, 0, 9, "Unknown"),
        (6, -1, 106, 1000, 0, 3, "Notes"),
    ]
    expected_ages = [(1, "13-15"), (2, "Unknown"), (9, "Unknown"), (3, "Unknown")]
    assert_same_rows(star["dim_user"].select("user_id", "age_group"), expected_ages)
    expected_products = [
        (0, "Video", "Subscription"),
        (2, "Unknown", "Unknown"),
        (6, "Notes", "Freemium"),
    ]
    assert_same_rows(star["dim_product"], expected_products)
    validate_star(star)


def test_columns_resolve_from_either_input_with_revenue_taking_precedence(
    revenue, profiles
):
    revenue = revenue.withColumnRenamed("Revenue Model", "Region")
    master = Master.of(
        revenue, profiles.selectExpr("*", "`Age Group` AS revenue_model")
    )
    star = build_star(master)
    expected_regions = [
        (1, "Subscription"),
        (2, "Freemium"),
        (9, "Unknown"),
        (3, "Freemium"),
    ]
    assert_same_rows(star["dim_user"].select("user_id", "region"), expected_regions)
    expected_products = [
        (0, "Video", "13-15"),
        (2, "Unknown", "Unknown"),
        (6, "Notes", "Unknown"),
    ]
    assert_same_rows(star["dim_product"], expected_products)
    assert_same_rows(
        build_previews(build_star(limit_master(master, count=2)), 2),
        build_previews(star, 2),
    )


def test_error_lists_all_missing_columns(revenue, profiles):
    with pytest.raises(
        ValueError, match="date in revenue; gender, region in either input"
    ):
        Master.of(revenue.drop("Date"), profiles.drop("Gender", "Region"))


def test_rejects_mismatched_join_key_types(revenue, profiles):
    with pytest.raises(TypeError, match="cannot join"):
        Master.of(
            revenue, profiles.withColumn("User ID", profiles["User ID"].cast("string"))
        )


def test_validation_detects_missing_and_duplicate_dimension_keys(revenue, profiles):
    star = build_star(Master.of(revenue, profiles))
    with pytest.raises(ValueError, match="dim_user has 0 rows for user_id 9"):
        validate_star({**star, "dim_user": star["dim_user"].filter("user_id < 9")})
    with pytest.raises(ValueError, match="dim_product has 2 rows"):
        validate_star(
            {**star, "dim_product": star["dim_product"].union(star["dim_product"])}
        )
