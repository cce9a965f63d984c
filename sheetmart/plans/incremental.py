"""Maintain the star schema incrementally from new and edited source rows.

Each step writes only the changed rows and commits all tables in one transaction. To support this,
the warehouse also stores the current `profiles`, the latest edit of each revenue row in
`revenue_edits`, and the IDs of all rows ever loaded in `loaded_lines`.

Facts are range-partitioned by `revenue_row_id` and include their revenue model and `update_id`.
Each user row holds its first profile's ID, its purchase count and a row ID range covering those
purchases. This lets a step read only the fact partitions it may change.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.changes import diff_rows
from sheetmart.operators.cleaning import impute_categorical
from sheetmart.operators.columns import stacked
from sheetmart.operators.edits import (
    get_unapplied_edits,
    with_null_update_id,
    distinct_users,
)
from sheetmart.operators.joins import skew_aware_join, matching
from sheetmart.operators.sizes import measured
from sheetmart.plans.master import Master, clean_purchases
from sheetmart.plans.star import DIMENSION_KEYS, build_product_dimension
from sheetmart.schema import (
    DURATION,
    FACT_COLUMNS,
    KEY_COLUMNS,
    NO_PROFILE_ID,
    PRICE,
    PRODUCT_COLUMNS,
    SOURCE_ORDER_COLUMNS,
    STAR_TABLES,
    USER_ATTRIBUTES,
    USER_COLUMNS,
)
from sheetmart.session import run_in_parallel
from sheetmart.sources.scratch import materialize
from sheetmart.sources.warehouse import Transaction, Warehouse

REVENUE_ROW_ID = "revenue_row_id"
PURCHASE_COLUMNS = (*KEY_COLUMNS, PRICE, *PRODUCT_COLUMNS, "update_id")
PROFILE_ROW_COLUMNS = ("row_id", *USER_COLUMNS, DURATION, "update_id")
SOURCE_NAMES = ("revenue", "profiles")
ROW_KEYS = {
    "fact": SOURCE_ORDER_COLUMNS,
    **{name: (key,) for name, key in DIMENSION_KEYS.items()},
}


def initialize_star(
    warehouse: Warehouse, revenue: DataFrame, profiles: DataFrame
) -> None:
    """Build the star schema from the unedited source rows, unless it is already initialized."""
    if "revenue_edits" not in warehouse.tables:
        with warehouse.transaction() as txn:
            _run_initial_load(txn, revenue, profiles)
            txn.progress["loaded_until"] = _format_watermark(
                *compute_load_cutoffs(revenue, profiles, 1)
            )


def compute_load_cutoffs(
    revenue: DataFrame, profiles: DataFrame, num_loads: int
) -> list[datetime]:
    """Return cutoffs that split the sources' `loaded_at` range into equal intervals."""
    load_times = revenue.select("loaded_at").union(profiles.select("loaded_at"))
    first, last = load_times.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return [datetime.min]
    return [first + (last - first) * i / num_loads for i in range(1, num_loads)] + [
        last
    ]


def load_increment(
    warehouse: Warehouse, revenue: DataFrame, profiles: DataFrame, cutoff: datetime
) -> None:
    """Load every row with `loaded_at` at or before `cutoff` that has not been loaded yet.

    This includes late-arriving rows whose `loaded_at` the watermark has already passed.
    """
    watermark = warehouse.progress.get("loaded_until", "")
    until = _format_watermark(cutoff)
    sources = dict(zip(SOURCE_NAMES, (revenue, profiles)))
    with warehouse.transaction() as txn:
        if "revenue_edits" not in warehouse.tables:
            new_rows = [df.filter(_is_loaded_by(until)) for df in sources.values()]
            _run_initial_load(txn, *_stage_sources(*new_rows))
        else:
            tasks = [
                partial(_find_late_rows, warehouse, *source, watermark)
                for source in sources.items()
            ]
            late_rows = run_in_parallel(warehouse.spark, *tasks)
            if until <= watermark and all(df.isEmpty() for df in late_rows):
                return
            new_rows = [
                df.filter(_is_loaded_by(until) & ~_is_loaded_by(watermark))
                for df in sources.values()
            ]
            _run_incremental_load(
                warehouse, txn, *_stage_sources(*map(stacked, zip(new_rows, late_rows)))
            )
        txn.progress["loaded_until"] = max(watermark, until)


def apply_edits(
    warehouse: Warehouse,
    revenue_edits: DataFrame | None = None,
    profile_edits: DataFrame | None = None,
    log_changes: Sequence[str] = (),
) -> None:
    """Merge updated, inserted and cleared rows into the star schema, ignoring stale edits.

    For each table in `log_changes`, the changed rows are written to `<table>_changes`.
    """
    feeds = {"revenue_edits": revenue_edits, "profiles": profile_edits}
    with warehouse.transaction() as txn:
        for name, edits in feeds.items():
            if edits is not None:
                applied = warehouse.read(name, near=edits.select("row_id"))
                txn.merge(name, get_unapplied_edits(edits, applied), "row_id")
        _, edited_revenue = txn.before_and_after("revenue_edits")
        old_profiles, new_profiles = txn.before_and_after("profiles")
        change_logs_exist = all(
            f"{name}_changes" in warehouse.tables for name in log_changes
        )
        if change_logs_exist and edited_revenue.isEmpty() and new_profiles.isEmpty():
            txn.discard()
            return
        batch = _EditBatch(
            warehouse, edited_revenue, measured(old_profiles), new_profiles
        )
        replaced = {"fact": batch.old_facts}
        merges = batch.merge_facts, batch.merge_users, batch.merge_products
        run_in_parallel(warehouse.spark, *[partial(merge, txn) for merge in merges])
        txn.progress["edited"] = True
        for name in log_changes:
            value_columns = [
                column for column in STAR_TABLES[name] if column not in ROW_KEYS[name]
            ]
            before, after = txn.before_and_after(name, replaced.get(name))
            txn.replace(
                f"{name}_changes",
                diff_rows(before, after, ROW_KEYS[name], value_columns),
            )


def _format_watermark(timestamp: datetime) -> str:
    return timestamp.isoformat(" ", "microseconds")


def _is_loaded_by(watermark: str) -> Column:
    return F.col("loaded_at") <= F.lit(watermark).cast("timestamp_ntz")


def _union_source_row_ids(*sources: DataFrame) -> DataFrame:
    named_sources = zip(SOURCE_NAMES, sources)
    return stacked(
        df.select(F.lit(name).alias("source"), "row_id") for name, df in named_sources
    )


def _find_late_rows(
    warehouse: Warehouse, source: str, lines: DataFrame, done: str
) -> DataFrame:
    """Return the rows at or before the `done` watermark that were never loaded.

    The anti join runs only if the row ID checksums differ.
    """
    expected = lines.filter(_is_loaded_by(done))
    loaded_ids = (
        warehouse.read("loaded_lines")
        .filter(F.col("source") == source)
        .select("row_id")
    )
    checksum_diff = (
        expected.select("row_id")
        .union(loaded_ids)
        .agg(F.bit_xor(F.xxhash64("row_id")))
        .first()
    )
    return (
        measured(expected.join(loaded_ids, "row_id", "left_anti"))
        if checksum_diff[0]
        else lines.limit(0)
    )


def _stage_sources(revenue: DataFrame, profiles: DataFrame) -> list[DataFrame]:
    """Materialize a load's input rows once so that later steps do not rescan the sources."""
    sources = _select_revenue_rows(revenue), _select_profile_rows(profiles)
    return run_in_parallel(
        revenue.sparkSession, *[partial(measured, df) for df in sources]
    )


def _run_initial_load(
    txn: Transaction, revenue: DataFrame, profiles: DataFrame
) -> None:
    revenue_rows = _select_revenue_rows(revenue)
    profiles = _select_profile_rows(profiles)
    purchases = clean_purchases(revenue_rows)
    txn.replace("fact", _build_facts(purchases, profiles), REVENUE_ROW_ID)
    txn.replace(
        "dim_user",
        _build_user_rows(
            _aggregate_buyer_deltas(_build_purchase_deltas(purchases)), profiles
        ),
    )
    txn.replace("dim_product", build_product_dimension(purchases))
    txn.replace("profiles", profiles, "row_id")
    txn.replace("revenue_edits", revenue_rows.limit(0), "row_id")
    txn.replace("loaded_lines", _union_source_row_ids(revenue, profiles))


def _run_incremental_load(
    warehouse: Warehouse, txn: Transaction, revenue: DataFrame, new_profiles: DataFrame
) -> None:
    txn.append("loaded_lines", _union_source_row_ids(revenue, new_profiles))
    if "edited" in warehouse.progress:
        # A row that arrives after one of its edits was merged is already stale, so skip it.
        revenue = revenue.join(warehouse.read("revenue_edits"), "row_id", "left_anti")
        new_profiles = new_profiles.join(
            warehouse.read("profiles"), "row_id", "left_anti"
        )
    purchases = clean_purchases(_select_revenue_rows(revenue))
    new_profiles = _select_profile_rows(new_profiles)
    profiles = warehouse.read("profiles").unionByName(new_profiles)
    txn.append("profiles", new_profiles)
    txn.append("fact", _build_facts(purchases, profiles))
    products = _build_product_rows(warehouse.read("dim_product"), purchases)
    txn.merge("dim_product", products, "product_category")

    existing_users = _read_stored_users(
        warehouse, distinct_users(purchases, new_profiles)
    )
    txn.merge(
        "dim_user",
        _build_user_rows(
            _aggregate_buyer_deltas(existing_users, _build_purchase_deltas(purchases)),
            profiles,
        ),
        "user_id",
    )
    stale_purchases = measured(
        _read_stored_purchases(warehouse, distinct_users(new_profiles))
    )
    txn.merge("fact", _build_facts(stale_purchases, profiles), REVENUE_ROW_ID)


@dataclass(frozen=True)
class _EditBatch:
    """A batch of new edits to merge into the star schema. `warehouse` holds the pre-edit state."""

    warehouse: Warehouse
    revenue_lines: DataFrame
    old_profiles: DataFrame
    new_profiles: DataFrame

    @cached_property
    def old_facts(self) -> DataFrame:
        """The stored facts that the edits replace, read once for the merges and the change log.

        `edited` flags the facts of edited revenue rows. `outdated` flags one fact per purchase that
        must be rejoined to its profiles. Facts depend only on a profile's user ID and duration.
        """
        profile_versions = stacked([self.old_profiles, self.new_profiles])
        changed_profiles = (
            profile_versions.groupBy("row_id", "user_id", DURATION)
            .count()
            .filter("count = 1")
        )
        profile_key = F.struct("user_id", "profile_row_id")
        stale_purchases = _read_stored_purchases(
            self.warehouse, distinct_users(changed_profiles)
        )
        flagged_ids = [
            stale_purchases.select(
                REVENUE_ROW_ID, profile_key.alias("copy"), F.lit(False).alias("edited")
            ),
            self._row_ids.withColumn("edited", F.lit(True)),
        ]
        # Aggregate to one row per ID so that duplicate row IDs do not fan out the join.
        aggregates = F.max("edited").alias("edited"), F.collect_set("copy").alias(
            "copies"
        )
        affected_ids = measured(
            stacked(flagged_ids).groupBy(REVENUE_ROW_ID).agg(*aggregates)
        )
        facts = self.warehouse.read(
            "fact",
            lambda df: df.join(affected_ids, REVENUE_ROW_ID),
            affected_ids.select(REVENUE_ROW_ID),
        )
        facts = facts.withColumn("outdated", F.array_contains("copies", profile_key))
        return materialize(facts.drop("copies"))

    def merge_facts(self, txn: Transaction) -> None:
        """Rebuild the facts of edited and stale purchases from the current profiles."""
        stale_purchases = self.old_facts.filter("outdated AND NOT edited").select(
            REVENUE_ROW_ID, *PURCHASE_COLUMNS
        )
        facts = _build_facts(
            self._purchases.unionByName(stale_purchases), txn.read("profiles")
        )
        txn.merge("fact", facts, REVENUE_ROW_ID, delete=self._row_ids)

    def merge_products(self, txn: Transaction) -> None:
        """Update `dim_product`, scanning later facts only if a category's first row was edited."""
        stored = self.warehouse.read("dim_product")
        edited_products = materialize(self._touched(stored))
        categories = edited_products.select("product_category")
        scan_ranges = edited_products.select(
            REVENUE_ROW_ID, F.lit(2**63 - 1).alias("last")
        )
        category_facts = self.warehouse.read(
            "fact",
            partial(matching, keys=categories, row_id=REVENUE_ROW_ID),
            near=scan_ranges,
        )
        products = _build_product_rows(
            self._untouched(stored), self._untouched(category_facts), self._purchases
        )
        txn.merge("dim_product", products, "product_category", delete=categories)

    def merge_users(self, txn: Transaction) -> None:
        """Upsert affected buyers from current profiles and delete users with no purchases left."""
        replaced = measured(
            self.old_facts.filter("edited").select(REVENUE_ROW_ID, "user_id").distinct()
        )
        affected_users = distinct_users(
            replaced, self._purchases, self.old_profiles, self.new_profiles
        )
        existing_users = _read_stored_users(self.warehouse, affected_users)
        buyers = _aggregate_buyer_deltas(
            existing_users,
            _build_purchase_deltas(replaced, -1),
            _build_purchase_deltas(self._purchases),
        )
        buyers = materialize(buyers)
        users = _build_user_rows(buyers.filter("purchases > 0"), txn.read("profiles"))
        txn.merge("dim_user", users, "user_id", delete=buyers.filter("purchases = 0"))

    @cached_property
    def _purchases(self) -> DataFrame:
        return clean_purchases(self.revenue_lines)

    @cached_property
    def _row_ids(self) -> DataFrame:
        return self.revenue_lines.select(F.col("row_id").alias(REVENUE_ROW_ID))

    def _touched(self, df: DataFrame) -> DataFrame:
        return df.join(self._row_ids, REVENUE_ROW_ID, "left_semi")

    def _untouched(self, df: DataFrame) -> DataFrame:
        return df.join(self._row_ids, REVENUE_ROW_ID, "left_anti")


def _select_revenue_rows(revenue: DataFrame) -> DataFrame:
    return with_null_update_id(revenue).select("row_id", *PURCHASE_COLUMNS)


def _select_profile_rows(profiles: DataFrame) -> DataFrame:
    return with_null_update_id(profiles).select(*PROFILE_ROW_COLUMNS)


def _build_purchase_deltas(purchases: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each purchase to a delta for its user's `purchases` count and row ID range."""
    id_range = F.col(REVENUE_ROW_ID).alias("first_line"), F.col(REVENUE_ROW_ID).alias(
        "last_line"
    )
    return purchases.select("user_id", F.lit(sign).alias("purchases"), *id_range)


def _aggregate_buyer_deltas(*deltas: DataFrame) -> DataFrame:
    """Sum the deltas per user. The row ID range never shrinks."""
    id_range = F.min("first_line").alias("first_line"), F.max("last_line").alias(
        "last_line"
    )
    return (
        stacked(deltas)
        .groupBy("user_id")
        .agg(F.sum("purchases").alias("purchases"), *id_range)
    )


def _read_stored_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Read the `dim_user` rows for `users`. Only users with facts have one."""
    return warehouse.read("dim_user", lambda df: df.join(users, "user_id", "left_semi"))


def _read_stored_purchases(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Read one fact per purchase of `users`: the one joined to the user's first profile."""
    users = _read_stored_users(warehouse, users).withColumnRenamed(
        "profile_row_id", "first_profile"
    )
    users = measured(
        users.select("user_id", "first_profile", "first_line", "last_line")
    )

    def filter_to_first_profile(facts: DataFrame) -> DataFrame:
        user_facts = skew_aware_join(
            facts, users, "user_id", "inner", left_id=REVENUE_ROW_ID
        )
        return user_facts.filter(F.col("profile_row_id") == F.col("first_profile"))

    facts = warehouse.read(
        "fact", filter_to_first_profile, near=users.select("first_line", "last_line")
    )
    return facts.select(*SOURCE_ORDER_COLUMNS, *PURCHASE_COLUMNS)


def _build_master(purchases: DataFrame, profiles: DataFrame) -> Master:
    profiles = profiles.drop("update_id").withColumnRenamed("row_id", "profile_row_id")
    return Master(purchases, profiles)


def _build_facts(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    return _build_master(purchases, profiles).rows(
        *FACT_COLUMNS, "revenue_model", "update_id"
    )


def _build_user_rows(buyers: DataFrame, profiles: DataFrame) -> DataFrame:
    attributes = _build_master(buyers, profiles).first_profiles(
        "profile_row_id", *USER_ATTRIBUTES
    )
    return impute_categorical(buyers.join(attributes, "user_id", "left")).fillna(
        NO_PROFILE_ID
    )


def _build_product_rows(*candidates: DataFrame) -> DataFrame:
    product_dfs = [df.select(REVENUE_ROW_ID, *PRODUCT_COLUMNS) for df in candidates]
    return build_product_dimension(stacked(product_dfs))
