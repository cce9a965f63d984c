"""Build the master table by joining cleaned transactions to every profile row of their user."""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.functions.values import quoted
from sheetmart.operators.cleaning import clean_revenue, impute_missing_values
from sheetmart.operators.columns import (
    drop_duplicate_columns,
    normalize_column_names,
    require_columns,
)
from sheetmart.operators.dedupe import dedupe_first
from sheetmart.operators.joins import (
    skew_aware_join,
    find_hot_keys,
    require_compatible_key_types,
)
from sheetmart.operators.sizes import fits_broadcast, measured
from sheetmart.schema import (
    KEY_COLUMNS,
    MASTER_COLUMNS,
    NO_PROFILE_ID,
    OPTIONAL_COLUMNS,
    SOURCE_ORDER_COLUMNS,
)
from sheetmart.sources.tables import read_sources


def clean_purchases(revenue: DataFrame) -> DataFrame:
    """Filter and clean the revenue rows, and rename `row_id` to `revenue_row_id`."""
    return clean_revenue(revenue).withColumnRenamed("row_id", "revenue_row_id")


def join_profile_variants(purchases: DataFrame, variants: DataFrame) -> DataFrame:
    """Join purchases to `Master.profile_variants`. Each row represents `copies` master rows."""
    key, *columns, _ = variants.columns
    salt_column = columns[0] if columns else None
    joined = skew_aware_join(
        purchases, variants, key, left_id="revenue_row_id", right_id=salt_column
    )
    return impute_missing_values(joined).fillna(1, ["copies"])


@dataclass(frozen=True)
class Master:
    """The two inputs of the master table, joined on demand for the requested columns.

    `purchases` is already cleaned. `profiles` is cleaned after the join, where null values and
    unmatched profiles are imputed the same way. The join key, `key`, is the only shared column.
    """

    purchases: DataFrame
    profiles: DataFrame
    key: str = "user_id"
    hot_profiles: pa.Table | None = None

    @classmethod
    def of(cls, revenue: DataFrame, profiles: DataFrame) -> "Master":
        """Create a `Master` from two source tables, each ordered by a unique `row_id`.

        Column names are case-insensitive. Non-key columns may come from either table, and revenue
        takes precedence if both have one. Missing columns are reported before any Spark job starts.
        """
        revenue = drop_duplicate_columns(normalize_column_names(revenue))
        profiles = drop_duplicate_columns(normalize_column_names(profiles))
        required = [
            name
            for name in MASTER_COLUMNS
            if name not in KEY_COLUMNS + OPTIONAL_COLUMNS
        ]
        require_columns(
            {
                "revenue": (revenue.columns, ["row_id", *KEY_COLUMNS]),
                "profiles": (profiles.columns, ["row_id", "user_id"]),
                "either input": (revenue.columns + profiles.columns, required),
            }
        )
        require_compatible_key_types(
            revenue.schema["user_id"], profiles.schema["user_id"]
        )
        key = "user_id"
        if dict(revenue.dtypes)[key] != "bigint":
            # Join on the raw ID: 3.9 does not match profile 3, although it is later cast to 3.
            key = "user_id_as_read"
            revenue = revenue.withColumn(key, F.col("user_id"))
        profile_columns = [
            name for name in profiles.columns if name not in revenue.columns
        ]
        profiles = profiles.select("row_id", "user_id", *map(quoted, profile_columns))
        return cls(
            clean_purchases(revenue),
            profiles.toDF("profile_row_id", key, *profile_columns),
            key,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Master":
        """Create a `Master` from the `revenue_rows` and `user_profiles` tables in `data_dir`."""
        return cls.of(*read_sources(spark, data_dir))

    @property
    def columns(self) -> list[str]:
        """The business columns available in either input."""
        available = self.purchases.columns + self.profiles.columns
        return [name for name in MASTER_COLUMNS if name in available]

    def for_many_batches(self) -> "Master":
        """Precompute the profiles' hot keys for reuse across joins, unless broadcasting applies."""
        if fits_broadcast(self.profiles):
            return self
        return replace(
            self,
            hot_profiles=find_hot_keys(self.profiles.dropna(subset=self.key), self.key),
        )

    def rows(self, *columns: str) -> DataFrame:
        """Return both row IDs and `columns` (default: all) per purchase and matching profile."""
        columns = columns or self.columns
        purchase_columns, profile_columns = self._by_side(columns)
        joined = skew_aware_join(
            self.purchases.select("revenue_row_id", self.key, *purchase_columns),
            self.profiles.select("profile_row_id", self.key, *profile_columns),
            self.key,
            left_id="revenue_row_id",
            right_id="profile_row_id",
            hot_right=self.hot_profiles,
        )
        joined = impute_missing_values(joined).fillna(NO_PROFILE_ID, ["profile_row_id"])
        return joined.select(*SOURCE_ORDER_COLUMNS, *columns)

    def weighted(self, *columns: str) -> DataFrame:
        """Like `rows`, but group each purchase's rows by `columns`, with the count in `copies`."""
        purchase_columns, profile_columns = self._by_side(columns)
        purchases = self.purchases.select("revenue_row_id", self.key, *purchase_columns)
        joined = join_profile_variants(
            purchases, self.profile_variants(*profile_columns)
        )
        return joined.select("revenue_row_id", *columns, "copies")

    def values(self, *columns: str) -> DataFrame:
        """Return each combination of `columns` at least once, joining only for profile columns."""
        _, profile_columns = self._by_side(columns)
        return (self.weighted(*columns) if profile_columns else self.purchases).select(
            *columns
        )

    def profile_variants(self, *columns: str) -> DataFrame:
        """Count profiles by join key and `columns`, as `copies`.

        Without `columns`, only the few users with multiple profiles are needed and returned.
        """
        variants = self.profiles.groupBy(self.key, *columns).agg(
            F.count("*").alias("copies")
        )
        return measured(variants if columns else variants.filter(F.col("copies") > 1))

    def first_profiles(self, *columns: str) -> DataFrame:
        """Return the first profile row per join key, with the profile columns among `columns`."""
        _, profile_columns = self._by_side(columns)
        return dedupe_first(self.profiles, [self.key], ["profile_row_id"]).select(
            self.key, *profile_columns
        )

    def _by_side(self, columns: tuple[str, ...]) -> tuple[list[str], list[str]]:
        non_key_columns = [name for name in columns if name != self.key]
        purchase_columns = [
            name for name in non_key_columns if name in self.purchases.columns
        ]
        return purchase_columns, [
            name for name in non_key_columns if name not in purchase_columns
        ]
