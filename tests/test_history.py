"""Tests for the user history dimension, which splits only hot user keys across tasks."""

from datetime import timedelta

from sheetmart.queries.star import dim_user_history
from tests.support.results import assert_same_rows, run_job_sql
from tests.support.tables import START_TIME, make_profile, make_purchase, write_tables


def test_only_hot_users_are_range_partitioned(
    spark, tmp_path, as_if_large, monkeypatch
):
    timestamps = [START_TIME + timedelta(hours=hour) for hour in range(300)]
    tables = {
        "revenue_rows": [
            make_purchase(n, n if n % 2 else 0, date=ts)
            for n, ts in enumerate(timestamps)
        ],
        "user_profiles": [
            make_profile(-n, 1 if n % 3 == 2 else n, region=str(n), loaded_at=ts)
            for n, ts in enumerate(timestamps)
        ],
        "profile_updates": [
            make_profile(0, 0, region="moved", update_id=1, loaded_at=timestamps[150])
        ],
    }
    dataframe_cls = type(spark.range(0))
    repartitioned_users = []
    original_repartition = dataframe_cls.repartitionByRange

    def repartition_spy(df, *columns):
        repartitioned_users.append({row.user_id for row in df.collect()})
        return original_repartition(df, *columns)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", repartition_spy)
    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        dim_user_history(spark, data_dir), run_job_sql(data_dir, "dim_user_history")
    )
    assert repartitioned_users == [{1}, {1}, {1}, {0, 1}]


def test_handles_duplicate_rows_and_null_keys(spark, tmp_path):
    tables = {
        "revenue_rows": [
            make_purchase(1, 1),
            make_purchase(2, None),
            make_purchase(3, 2, None),
        ]
        * 2,
        "user_profiles": [
            make_profile(1, 1, region="South"),
            make_profile(2, None),
            make_profile(3, 2),
        ]
        * 2,
        "profile_updates": [make_profile(3, None, update_id=1)] * 2,
    }
    history_df = dim_user_history(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        history_df.select("user_id", "version", "region", "purchases", "revenue_pkr"),
        [
            (1, 1, "Unknown", 0, 0.0),
            (1, 2, "South", 2, 200.0),
            (2, 1, "Unknown", 2, 0.0),
        ],
    )
