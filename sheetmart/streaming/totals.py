"""Streaming jobs that incrementally update stored counts and sums from each micro-batch.

Totals are kept in warehouse tables rather than operator state, so the join to profiles runs as a
batch job, where skewed user keys can be salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.dates import day_of
from sheetmart.operators.cleaning import drop_missing_keys, impute_categorical
from sheetmart.operators.columns import stacked
from sheetmart.operators.dedupe import first_values_by_key
from sheetmart.operators.edits import (
    get_unapplied_edits,
    with_null_update_id,
    distinct_users,
)
from sheetmart.operators.joins import matching
from sheetmart.operators.sizes import measured
from sheetmart.operators.summaries import BIN_COUNT, histogram
from sheetmart.plans.master import Master, join_profile_variants
from sheetmart.plans.revenue import fact_total_aggregates
from sheetmart.schema import PRICE
from sheetmart.sources.warehouse import Transaction
from sheetmart.streaming.sink import StreamSink

LATE_AFTER_DAYS = 2


def update_daily_revenue(
    sink: StreamSink, revenue: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Update `daily_revenue` by day and category. Late rows count toward their purchase day."""
    master = Master.of(revenue, profiles)
    profile_variants = master.profile_variants()
    delay_days = F.date_diff(day_of("loaded_at"), day_of("date"))
    late_rows = F.sum(
        F.when(delay_days >= LATE_AFTER_DAYS, F.col("copies")).otherwise(0)
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        joined_df = join_profile_variants(batch_df, profile_variants)
        grouped = joined_df.groupBy(
            day_of("date").alias("purchase_day"), "product_category"
        )
        totals = grouped.agg(*fact_total_aggregates(), late_rows.alias("late_rows"))
        _increment_totals(
            txn, "daily_revenue", totals, ["purchase_day", "product_category"]
        )

    return sink.run("daily_revenue", master.purchases, write_batch)


def update_price_histogram(
    sink: StreamSink, revenue: DataFrame, profiles: DataFrame, num_bins: int = BIN_COUNT
) -> DataFrame:
    """Rebuild `price_histogram` from exact per-price counts, as a new min or max shifts all bins."""
    master = Master.of(revenue, profiles)
    profile_variants = master.profile_variants()

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        by_price = join_profile_variants(batch_df, profile_variants).groupBy(PRICE)
        _increment_totals(
            txn,
            "price_counts",
            by_price.agg(F.sum("copies").alias("fact_rows")),
            [PRICE],
        )
        counts = txn.read("price_counts")
        txn.replace("price_histogram", histogram(counts, PRICE, num_bins, "fact_rows"))

    return sink.run("price_histogram", master.purchases, write_batch)


def update_age_groups(
    sink: StreamSink, profile_edits: DataFrame, revenue: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Update `users_by_age_group`, moving edited users from their old group to their new one."""
    warehouse = sink.warehouse
    if "profile_ages" not in warehouse.tables:
        with warehouse.transaction() as txn:
            ages = with_null_update_id(
                profiles.select("row_id", "user_id", "age_group")
            )
            txn.replace("profile_ages", ages)
            txn.replace("buyers", distinct_users(drop_missing_keys(revenue)))
            txn.replace(
                "users_by_age_group",
                _count_users_by_age_group(txn.read("buyers"), ages, 1),
            )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        previous_ages = warehouse.read("profile_ages")
        txn.merge(
            "profile_ages", get_unapplied_edits(batch_df, previous_ages), "row_id"
        )
        affected_users = distinct_users(*txn.before_and_after("profile_ages"))
        affected_users = measured(
            affected_users.join(warehouse.read("buyers"), "user_id", "left_semi")
        )
        deltas = [
            _count_users_by_age_group(
                affected_users, matching(ages, affected_users, "row_id"), sign
            )
            for ages, sign in ((previous_ages, -1), (txn.read("profile_ages"), 1))
        ]
        counts = _sum_by_keys(
            stacked([warehouse.read("users_by_age_group"), *deltas]), ["age_group"]
        )
        txn.replace("users_by_age_group", counts.filter(F.col("user_count") > 0))

    return sink.run("users_by_age_group", profile_edits, write_batch)


def _count_users_by_age_group(
    users: DataFrame, ages: DataFrame, sign: int
) -> DataFrame:
    users = users.join(
        first_values_by_key(ages, "user_id", ["age_group"], "row_id"), "user_id", "left"
    )
    grouped = impute_categorical(users).groupBy("age_group")
    return grouped.agg((F.count("*") * sign).alias("user_count"))


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def _increment_totals(
    txn: Transaction, table_name: str, totals: DataFrame, keys: Sequence[str]
) -> None:
    """Add `totals` to the stored totals, rewriting only rows that match on the first key column."""
    if table_name in txn.tables:
        totals = measured(totals)
        affected = txn.read(table_name).join(
            totals.select(keys[0]).distinct(), keys[0], "left_semi"
        )
        totals = _sum_by_keys(affected.unionByName(totals), keys)
    txn.merge(table_name, totals, keys[0])
