"""Build the user dimension as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.operators.cleaning import impute_categorical
from sheetmart.operators.columns import stacked
from sheetmart.operators.dedupe import dedupe_first
from sheetmart.operators.edits import with_null_update_id, distinct_users
from sheetmart.operators.joins import HOT_KEY_FRACTION, skew_aware_join, find_hot_keys
from sheetmart.operators.sequences import with_window_columns
from sheetmart.schema import KEY_COLUMNS, PRICE, UNKNOWN, USER_ATTRIBUTES, USER_COLUMNS
from sheetmart.sources.scratch import materialize

PURCHASE_COLUMNS = ("revenue_row_id", *KEY_COLUMNS, PRICE, "product_category")


def count_purchases_by_user(purchases: DataFrame) -> DataFrame:
    """Materialize each user's purchase `count`, so one scan yields both buyers and hot keys."""
    return materialize(purchases.groupBy("user_id").count())


def build_user_versions(
    purchases: DataFrame, profiles: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return one row per buyer and maximal period with unchanged attributes.

    At any time, a user's attributes come from the first profile row that then has their ID, or are
    'Unknown' if there is none. `valid_from` is inclusive, `valid_to` is exclusive, and null means
    unbounded. `purchases` is only used to identify buyers, so the output of
    `count_purchases_by_user` can be passed instead.
    """
    buyers = materialize(distinct_users(purchases))
    periods = materialize(
        _build_profile_periods(profiles, edits).join(buyers, "user_id", "left_semi")
    )
    unknown_state = F.struct(*[F.lit(UNKNOWN).alias(name) for name in USER_ATTRIBUTES])
    # Each period adds at most two boundaries, so the same hot keys apply to every later step.
    hot_users = _find_hot_users(periods)
    states = stacked([buyers, _resolve_first_profile_states(periods, hot_users)])
    states = states.withColumn("state", F.coalesce("state", unknown_state))
    states = _apply_time_windows(states, hot_users, neighbours=["state"])
    changes = states.filter("previous_state IS DISTINCT FROM state")
    changes = changes.select(
        "user_id", "valid_from", "state", F.lit(1).alias("changes")
    )
    return _apply_time_windows(changes, hot_users, ["changes"], ["valid_from"]).select(
        "user_id",
        F.col("changes_so_far").cast("int").alias("version"),
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        "state.*",
    )


def assign_user_versions(
    purchases: DataFrame, versions: DataFrame, purchase_counts: DataFrame | None = None
) -> DataFrame:
    """Add the user `version` that was valid on each purchase date (an as-of join).

    Purchases are unioned with the version start dates and sorted instead of joined to every
    version. The cost per user is therefore the sum of the two row counts rather than their product,
    and hot users are spread across tasks. Pass `purchase_counts` to reuse the output of
    `count_purchases_by_user`.
    """
    version_starts = versions.filter("version > 1").select(
        "user_id", F.col("valid_from").alias("date"), "version", F.lit(0).alias("turn")
    )
    events = stacked(
        [purchases.select(*PURCHASE_COLUMNS, F.lit(1).alias("turn")), version_starts]
    )
    order_by = ["date", "turn", "revenue_row_id"]
    purchase_counts = (
        count_purchases_by_user(purchases)
        if purchase_counts is None
        else purchase_counts
    )
    is_hot = F.col("user_id").isin(
        _find_hot_users_from_counts(purchase_counts) + _find_hot_users(version_starts)
    )
    events = events.fillna(0, order_by[-1])
    windowed = with_window_columns(
        events, ["user_id"], order_by, neighbours=["version"], crowded=is_hot
    )
    version = F.coalesce("previous_version", F.lit(1)).alias("version")
    return windowed.filter("turn = 1").select(*PURCHASE_COLUMNS, version)


def aggregate_version_totals(
    versions: DataFrame, versioned_purchases: DataFrame
) -> DataFrame:
    """Add the purchase count and total revenue to each user version."""
    aggregates = F.count("*").alias("purchases"), F.sum(PRICE).alias("revenue_pkr")
    totals = versioned_purchases.groupBy("user_id", "version").agg(*aggregates)
    joined = versions.join(totals, ["user_id", "version"], "left")
    return joined.fillna(0, ["purchases", "revenue_pkr"])


def _find_hot_users(df: DataFrame) -> list[int]:
    """Return the users with too many rows for one task (at most a few per shuffle partition)."""
    return find_hot_keys(df, "user_id")["_hot_key"].to_pylist()


def _find_hot_users_from_counts(purchase_counts: DataFrame) -> list[int]:
    """Return the hot users from precomputed counts, without rescanning the purchases."""
    num_partitions = int(
        purchase_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total = purchase_counts.agg(F.sum("count")).first()[0] or 0
    hot_users = purchase_counts.filter(
        F.col("count") > total / num_partitions * HOT_KEY_FRACTION
    )
    return [row.user_id for row in hot_users.collect()]


def _apply_time_windows(
    df: DataFrame,
    hot_users: list[int],
    sum_columns: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and lag/lead columns per user, ordered by `valid_from`.

    If there are hot users, the input is read twice, so it is materialized first.
    """
    df = materialize(df) if hot_users else df
    is_hot = F.col("user_id").isin(hot_users)
    return with_window_columns(
        df, ["user_id"], ["valid_from"], sum_columns, neighbours, is_hot
    )


def _build_profile_periods(profiles: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each version of a profile row as a `state` valid from `since` to `until`.

    An out-of-order edit, which arrives after a newer edit of the same row, is ignored.
    """
    columns = ["row_id", "update_id", "loaded_at", *USER_COLUMNS]
    row_versions = (
        with_null_update_id(profiles).select(columns).union(edits.select(columns))
    )
    row_versions = dedupe_first(
        row_versions, ["row_id", "loaded_at"], [F.desc("update_id")]
    )
    row_window = Window.partitionBy("row_id").orderBy("loaded_at")
    with_latest = impute_categorical(row_versions).withColumn(
        "latest", F.max("update_id").over(row_window)
    )
    return with_latest.filter("update_id <=> latest").select(
        "user_id",
        "row_id",
        F.struct(*USER_ATTRIBUTES).alias("state"),
        F.col("loaded_at").alias("since"),
        F.lead("loaded_at").over(row_window).alias("until"),
    )


def _resolve_first_profile_states(
    profile_periods: DataFrame, hot_users: list[int]
) -> DataFrame:
    """Return the `state` of each user's first profile row, or null, at every period boundary.

    A user's boundaries are numbered and grouped into blocks of size 1, 2, 4 and so on, as in a
    segment tree. Each period updates at most two blocks per size and each boundary queries one,
    which avoids joining a period to every boundary it spans.
    """
    first_profile = F.min(F.struct("row_id", "state")).alias("line")
    periods = profile_periods.groupBy("user_id", "since", "until").agg(first_profile)
    boundaries = _number_period_boundaries(periods, hot_users)
    spans = periods.join(
        boundaries.toDF("user_id", "since", "first", "moments"), ["user_id", "since"]
    )
    ends = boundaries.drop("moments").toDF("user_id", "until", "end")
    spans = spans.join(ends, ["user_id", "until"], "left")
    spans = spans.withColumn("end", F.coalesce("end", "moments"))
    first_block = F.expr("(first + size - 1) div size")
    last_block = F.expr("end div size - 1")
    block_key = ["user_id", "size", "block"]
    block_minimums = (
        spans.withColumn("size", _explode_powers_of_two(F.col("end") - F.col("first")))
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy(block_key)
        .agg(F.min("line").alias("line"))
    )
    queries = boundaries.withColumn("size", _explode_powers_of_two(F.col("moments")))
    candidates = queries.withColumn("block", F.expr("number div size")).join(
        block_minimums, block_key, "left"
    )
    return candidates.groupBy("user_id", "valid_from").agg(
        F.min("line")["state"].alias("state")
    )


def _number_period_boundaries(periods: DataFrame, hot_users: list[int]) -> DataFrame:
    """Return each user's period boundaries with a zero-based `number` and count (`moments`)."""
    boundary = F.explode(F.array_compact(F.array("since", "until"))).alias("valid_from")
    boundaries = (
        periods.select("user_id", boundary).distinct().withColumn("seen", F.lit(1))
    )
    windowed = _apply_time_windows(boundaries, hot_users, ["seen"])
    numbered = materialize(
        windowed.selectExpr("user_id", "valid_from", "seen_so_far - 1 AS number")
    )
    counts = numbered.groupBy("user_id").agg(F.count("*").alias("moments"))
    return skew_aware_join(numbered, counts, "user_id", "inner", left_id="number")


def _explode_powers_of_two(limit: Column) -> Column:
    """Generate one row per power of two up to and including `limit`, which must be positive."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.explode(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("long"))
    )
