"""Audits of dropped rows, imputed values and join fan-out between the sources and the star schema.

No audit builds the master table: join fan-out is derived from per-user row counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.dates import day_of
from sheetmart.functions.values import is_present
from sheetmart.operators.cleaning import (
    drop_missing_keys,
    has_required_keys,
    impute_numeric,
    missing_key_names,
)
from sheetmart.operators.joins import skew_aware_join
from sheetmart.schema import (
    DURATION,
    MEASURES,
    PRICE,
    PROFILE_CATEGORIES,
    REVENUE_CATEGORIES,
    UNKNOWN,
)

HEAVY_USER_FRACTION = 0.005


def rejected_rows(revenue: DataFrame) -> DataFrame:
    """Return the original revenue rows that cleaning drops, with a `missing_keys` column."""
    return revenue.filter(~has_required_keys(revenue)).withColumn(
        "missing_keys", missing_key_names(revenue)
    )


def load_reconciliation(revenue: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reconcile row counts and PKR totals per load day: source - dropped + join fan-out = fact."""
    records = _with_kept_flag(revenue).select(
        "row_id", "user_id", "is_kept", PRICE, day_of("loaded_at").alias("load_day")
    )
    records = skew_aware_join(
        records, _profile_counts(profiles), "user_id", left_id="row_id"
    )
    is_kept, price = F.col("is_kept"), F.col(PRICE)
    fact_rows = F.when(is_kept, F.coalesce("profile_rows", F.lit(1)))

    def build_totals(prefix: str, weight: Column) -> list[Column]:
        return [
            _sum_or_zero(weight).alias(f"{prefix}_rows"),
            _sum_or_zero(weight * price).alias(f"{prefix}_pkr"),
        ]

    return records.groupBy("load_day").agg(
        *build_totals("source", F.lit(1)),
        *build_totals("dropped", F.when(~is_kept, 1)),
        F.count_if(is_kept & F.col("profile_rows").isNull()).alias("unmatched_rows"),
        *build_totals("added", F.when(fact_rows > 1, fact_rows - 1)),
        *build_totals("fact", fact_rows),
    )


def imputation_report(revenue: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per column, count master rows with a missing value, no profile, or already the fill value."""
    revenue_columns = (PRICE, *REVENUE_CATEGORIES)
    profile_columns = (DURATION, *PROFILE_CATEGORIES)
    user_counts = _count_missing_per_user(
        drop_missing_keys(revenue), revenue_columns, "kept_rows"
    ).join(
        _count_missing_per_user(profiles, profile_columns, "profile_rows"),
        "user_id",
        "left",
    )
    kept_rows = F.col("kept_rows")
    fanout = F.coalesce("profile_rows", F.lit(1))
    master_rows = _sum_or_zero(kept_rows * fanout)
    unmatched_rows = _sum_or_zero(F.when(F.col("profile_rows").isNull(), kept_rows))

    def build_column_stats(
        name: str, multiplier: Column, no_profile_count: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            master_rows.alias("master_rows"),
            _sum_or_zero(F.col(f"{name}_missing") * multiplier).alias(
                "missing_in_source"
            ),
            no_profile_count.alias("no_profile"),
            _sum_or_zero(F.col(f"{name}_default") * multiplier).alias(
                "already_default"
            ),
        )

    column_stats = [
        build_column_stats(name, fanout, F.lit(0)) for name in revenue_columns
    ]
    column_stats += [
        build_column_stats(name, kept_rows, unmatched_rows) for name in profile_columns
    ]
    report = user_counts.agg(F.array(*column_stats).alias("lines")).select(
        F.inline("lines")
    )
    imputed_rows = F.col("missing_in_source") + F.col("no_profile")
    return report.withColumn("filled_share", F.try_divide(imputed_rows, "master_rows"))


def join_fanout_audit(revenue: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return buyers with duplicate profiles, and the rows and PKR that join fan-out adds for each."""
    duplicate_users = _profile_counts(profiles).filter(F.col("profile_rows") > 1)
    extra_profiles = F.col("profile_rows") - 1
    return duplicate_users.join(
        _revenue_counts(drop_missing_keys(revenue)), "user_id"
    ).select(
        "user_id",
        "profile_rows",
        "kept_rows",
        (F.col("kept_rows") * extra_profiles).alias("added_rows"),
        (F.col("kept_pkr") * extra_profiles).alias("added_pkr"),
    )


def unmatched_users(revenue: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return buyers with no profile, and users with a profile but no valid purchase."""
    metric_cols = ["profile_rows", "kept_rows", "dropped_rows", "kept_pkr"]
    user_counts = _revenue_counts(revenue).join(
        _profile_counts(profiles), "user_id", "full"
    )
    has_purchase = F.col("kept_rows") > 0
    has_profile = F.col("profile_rows") > 0
    state = F.when(has_purchase, "no_profile").when(
        F.col("dropped_rows") > 0, "only_dropped"
    )
    unmatched = user_counts.fillna(0, metric_cols).filter(has_purchase != has_profile)
    return unmatched.select(
        "user_id", state.otherwise("no_purchase").alias("state"), *metric_cols
    )


def heavy_users(
    revenue: DataFrame, min_fraction: float = HEAVY_USER_FRACTION
) -> DataFrame:
    """Find users with at least `min_fraction` of the valid rows, with exact counts, in one scan."""
    counts = (
        drop_missing_keys(revenue)
        .rollup("user_id")
        .agg(F.count("*").alias("row_estimate"))
    )
    # The grand total sorts first, and at most 1 / min_fraction users can reach the threshold.
    top_counts = counts.orderBy(F.desc("row_estimate")).limit(int(1 / min_fraction) + 2)
    top_counts = top_counts.withColumn(
        "total_rows", F.expr("max(row_estimate) OVER ()")
    )
    is_heavy = F.col("row_estimate") / F.col("total_rows") >= min_fraction
    return top_counts.filter(F.col("user_id").isNotNull() & is_heavy)


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _with_kept_flag(revenue: DataFrame) -> DataFrame:
    return impute_numeric(revenue).withColumn("is_kept", has_required_keys(revenue))


def _profile_counts(profiles: DataFrame) -> DataFrame:
    with_user_id = profiles.filter(F.col("user_id").isNotNull())
    return with_user_id.groupBy("user_id").agg(F.count("*").alias("profile_rows"))


def _revenue_counts(revenue: DataFrame) -> DataFrame:
    is_kept = F.col("is_kept")
    with_user_id = _with_kept_flag(revenue).filter(F.col("user_id").isNotNull())
    return with_user_id.groupBy("user_id").agg(
        F.count_if(is_kept).alias("kept_rows"),
        F.count_if(~is_kept).alias("dropped_rows"),
        _sum_or_zero(F.when(is_kept, F.col(PRICE))).alias("kept_pkr"),
    )


def _count_missing_per_user(
    df: DataFrame, columns: tuple[str, ...], count_col: str
) -> DataFrame:
    aggs = [F.count("*").alias(count_col)]
    for name in columns:
        fill_value = 0 if name in MEASURES else UNKNOWN
        aggs.append(F.count_if(~is_present(df, name)).alias(f"{name}_missing"))
        aggs.append(F.count_if(F.col(name) == fill_value).alias(f"{name}_default"))
    return df.groupBy("user_id").agg(*aggs)
