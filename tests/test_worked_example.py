"""Test audits and revenue reports against hand-computed results for a small example dataset."""

from datetime import date, datetime
from math import nan

import pytest

from sheetmart.cli import discover_jobs
from sheetmart.queries import star
from sheetmart.schema import REVENUE_CATEGORIES
from sheetmart.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows
from tests.support.tables import make_profile, make_purchase, write_tables

JAN = datetime(2024, 1, 29)
FEB = datetime(2024, 2, 10)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
ALL_NULL_COLUMNS = "gender", "educational_board", "primary_subject", "feature_usage"


def make_sale(
    row_id: int,
    transaction_id: float | None,
    user_id: int,
    sold_at: datetime,
    price: float,
    *categories
) -> dict:
    fields = dict(zip(REVENUE_CATEGORIES, categories))
    return make_purchase(
        row_id,
        user_id,
        price,
        transaction_id=transaction_id,
        date=sold_at,
        loaded_at=sold_at,
        **fields
    )


# User 2 has two profiles, user 3 has none, and the last sale has a null transaction ID,
# so the master table has seven rows.
EXAMPLE_TABLES = {
    "revenue_rows": [
        make_sale(1, 7.0, 1, JAN, 100.0, "Video", "Subscription", "Completed"),
        make_sale(2, 7.9, 1, JAN, 150.0, "Video", "One-time", "Completed"),
        make_sale(3, 8.0, 2, JAN, 40.0, "Notes", "One-time", "Failed"),
        make_sale(4, 9.0, 2, FEB, -10.0, "Video", "Subscription", "Refunded"),
        make_sale(5, 10.0, 3, FEB, nan, "Notes", "One-time"),
        make_sale(6, None, 5, FEB, 70.0, "Video"),
    ],
    "user_profiles": [
        make_profile(1, 1, 30.0, age_group="13-15", region="North"),
        make_profile(2, 2, 10.0, region="North"),
        make_profile(3, 2, 20.0, age_group="16-18", region="North"),
        make_profile(4, 4, None),
        make_profile(5, 5, 0.0),
    ],
}
EXPECTED = {
    "load_reconciliation": [
        (JAN.date(), 3, 290.0, 0, 0.0, 0, 1, 40.0, 4, 330.0),
        (FEB.date(), 3, 60.0, 1, 70.0, 1, 1, -10.0, 3, -20.0),
    ],
    "imputation_report": [
        *[(name, 7, 1, 0, 0, 1 / 7) for name in ("price_pkr", "payment_status")],
        *[(name, 7, 0, 0, 0, 0.0) for name in ("product_category", "revenue_model")],
        *[(name, 7, 0, 1, 0, 1 / 7) for name in ("session_duration_min", "region")],
        *[(name, 7, 6, 1, 0, 1.0) for name in ALL_NULL_COLUMNS],
        ("age_group", 7, 2, 1, 0, 3 / 7),
    ],
    "join_fanout_audit": [(2, 2, 2, 2, 30.0)],
    "unmatched_users": [
        (3, "no_profile", 0, 1, 0, 0.0),
        (4, "no_purchase", 1, 0, 0, 0.0),
        (5, "only_dropped", 1, 0, 1, 0.0),
    ],
    "repeated_transactions": [(7, 2, 1, 2, ["price_pkr", "revenue_model"])],
    "fact_without_repeats": [
        (JAN, 7, 100.0, 30.0, 1, "Video", 2),
        (JAN, 8, 40.0, 10.0, 2, "Notes", 2),
        (FEB, 9, -10.0, 10.0, 2, "Video", 2),
        (FEB, 10, 0.0, 0.0, 3, "Notes", 1),
    ],
    "dim_product_conflicts": [
        ("Video", "Subscription", 2, 2 / 3, 1, True),
        ("Video", "One-time", 1, 1 / 3, 2, False),
    ],
    "dim_user_conflicts": [(2, "age_group", 2, "Unknown", "16-18", "16-18")],
    "monthly_revenue_by_product": [
        (JANUARY, "Video", "Subscription", 2, 1, 1, 250.0),
        (JANUARY, "Notes", "One-time", 2, 1, 1, 80.0),
        (FEBRUARY, "Video", "Subscription", 2, 1, 1, -20.0),
        (FEBRUARY, "Notes", "One-time", 1, 1, 1, 0.0),
    ],
    "payment_status_mix": [
        ("Video", "Completed", 2, 250.0, 0.5),
        ("Video", "Refunded", 2, -20.0, 0.5),
        ("Notes", "Failed", 2, 80.0, 2 / 3),
        ("Notes", "Unknown", 1, 0.0, 1 / 3),
    ],
    "buyer_cohort_retention": [
        (JANUARY, 0, 2, 2, 1.0, 330.0, 165.0),
        (JANUARY, 1, 2, 1, 0.5, -20.0, 155.0),
        (FEBRUARY, 0, 1, 1, 1.0, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), EXAMPLE_TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, shop_dir, job):
    assert_same_rows(discover_jobs()[job](spark, shop_dir), EXPECTED[job])


def test_subtotals_over_all_age_groups(spark, shop_dir):
    actual_df = discover_jobs()["revenue_by_segment"](spark, shop_dir).filter(
        "age_group IS NULL"
    )
    expected = [
        (None, None, 7, 3, 310.0, 120 / 7),
        (None, "Subscription", 4, 2, 230.0, 22.5),
        (None, "One-time", 3, 2, 80.0, 10.0),
        ("North", None, 6, 2, 310.0, 20.0),
        ("North", "Subscription", 4, 2, 230.0, 22.5),
        ("North", "One-time", 2, 1, 80.0, 15.0),
        ("Unknown", None, 1, 1, 0.0, 0.0),
        ("Unknown", "One-time", 1, 1, 0.0, 0.0),
    ]
    assert_same_rows(actual_df.drop("age_group"), expected)


def test_user_history_tracks_profile_row_reassigned_to_another_user(spark, tmp_path):
    march = datetime(2024, 3, 1)
    april = datetime(2024, 4, 1)
    updates = [
        make_profile(1, 2, age_group="19-22", update_id=5, loaded_at=FEB),
        make_profile(1, 1, age_group="overtaken", update_id=4, loaded_at=march),
        make_profile(3, 2, age_group="never first", update_id=6, loaded_at=march),
        make_profile(1, None, None, update_id=7, loaded_at=april),
    ]
    data_dir = write_tables(
        tmp_path, {**EXAMPLE_TABLES, "profile_updates": updates + updates[:1]}
    )
    expected = [
        (1, 1, None, JAN, "Unknown", "Unknown", 0, 0.0),
        (1, 2, JAN, FEB, "13-15", "North", 2, 250.0),
        (1, 3, FEB, None, "Unknown", "Unknown", 0, 0.0),
        (2, 1, None, JAN, "Unknown", "Unknown", 0, 0.0),
        (2, 2, JAN, FEB, "Unknown", "North", 1, 40.0),
        (2, 3, FEB, april, "19-22", "Unknown", 1, -10.0),
        (2, 4, april, None, "Unknown", "North", 0, 0.0),
        (3, 1, None, None, "Unknown", "Unknown", 1, 0.0),
    ]
    for _ in range(2):
        actual_df = star.dim_user_history(spark, data_dir, tmp_path / "mart")
        assert_same_rows(actual_df.drop(*ALL_NULL_COLUMNS), expected)
    purchases_df = Warehouse(spark, tmp_path / "mart").read("versioned_purchases")
    assert [row.version for row in sorted(purchases_df.collect())] == [2, 2, 2, 3, 1]
