"""The star schema: a fact table, a user dimension and a product dimension.

In addition to its published columns, each table keeps its source row ids for lineage.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.cleaning import impute_categorical
from sheetmart.operators.columns import stacked
from sheetmart.operators.dedupe import dedupe_first, first_values_by_key
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.ranking import top_n
from sheetmart.operators.sizes import measured
from sheetmart.plans.master import Master
from sheetmart.schema import (
    FACT_COLUMNS,
    PRODUCT_COLUMNS,
    SOURCE_ORDER_COLUMNS,
    STAR_TABLES,
    USER_ATTRIBUTES,
    USER_COLUMNS,
)
from sheetmart.sources.scratch import materialize
from sheetmart.sources.warehouse import Transaction, Warehouse

DIMENSION_KEYS = {"dim_user": "user_id", "dim_product": "product_category"}
WIDE_COLUMNS = (*FACT_COLUMNS, *USER_ATTRIBUTES, "revenue_model")
PREVIEW_ROWS = 5

Star = Mapping[str, DataFrame]


def build_user_dimension(master: Master) -> DataFrame:
    """Build one row per buyer with the attributes of their first master row.

    Both sides are deduplicated to one row per user before the join to avoid key skew.
    """
    value_columns = [
        name for name in (master.key, *USER_ATTRIBUTES) if name != "user_id"
    ]
    value_columns = [name for name in value_columns if name in master.purchases.columns]
    buyers = first_values_by_key(
        master.purchases, "user_id", value_columns, "revenue_row_id"
    )
    users = buyers.join(master.first_profiles(*USER_ATTRIBUTES), master.key, "left")
    return impute_categorical(users).select("revenue_row_id", *USER_COLUMNS)


def build_product_dimension(purchases: DataFrame) -> DataFrame:
    """Build one row per category with its first purchase's revenue model, even if 'Unknown'."""
    products = first_values_by_key(
        purchases, "product_category", ["revenue_model"], "revenue_row_id"
    )
    return products.select("revenue_row_id", *PRODUCT_COLUMNS)


def build_star(master: Master) -> Star:
    """Build the three star tables, keyed by name. Only the fact table needs the full join."""
    purchases = master.purchases
    if not set(PRODUCT_COLUMNS) <= set(purchases.columns):
        purchases = dedupe_first(
            master.rows(*PRODUCT_COLUMNS), ["product_category"], SOURCE_ORDER_COLUMNS
        )
    return {
        "fact": master.rows(*FACT_COLUMNS),
        "dim_user": build_user_dimension(master),
        "dim_product": build_product_dimension(purchases),
    }


def write_star(txn: Transaction, master: Master) -> Star:
    """Write the three star tables and validate them before the transaction commits."""
    for name, df in build_star(master).items():
        txn.replace(name, df)
    star = read_star(txn)
    validate_star(star)
    return star


def read_star(store: Warehouse | Transaction) -> Star:
    """Read the stored star tables, keyed by name."""
    return {name: store.read(name) for name in STAR_TABLES}


def validate_star(star: Star) -> None:
    """Raise `ValueError` on duplicate dimension keys or fact keys missing from their dimension."""
    keys = list(DIMENSION_KEYS.values())
    dim_marker = F.lit(True).alias("entry")
    dim_key_dfs = [
        star[name].select(key, dim_marker) for name, key in DIMENSION_KEYS.items()
    ]
    all_keys_df = stacked([star["fact"].select(*keys), *dim_key_dfs])
    grouped_by_key = all_keys_df.groupingSets([[key] for key in keys], *keys)
    counts = grouped_by_key.agg(F.count("entry").alias("entries"))
    violations = counts.dropna("all", subset=keys).filter("entries != 1")
    if violation := violations.orderBy(*map(F.asc_nulls_last, keys)).first():
        name, key = next(
            item for item in DIMENSION_KEYS.items() if violation[item[1]] is not None
        )
        raise ValueError(
            f"{name} has {violation.entries} rows for {key} {violation[key]!r}"
        )


def join_dimensions(star: Star) -> DataFrame:
    """Join each fact row to its user's attributes and its product's revenue model."""
    wide_df = star["fact"]
    for dimension, key in DIMENSION_KEYS.items():
        dim_df = star[dimension].select(*STAR_TABLES[dimension])
        wide_df = skew_aware_join(
            wide_df, dim_df, key, "inner", left_id="revenue_row_id"
        )
    return wide_df.select(*WIDE_COLUMNS)


def build_previews(star: Star, count: int = PREVIEW_ROWS) -> DataFrame:
    """Union the first `count` rows of each table in source order, with null for missing columns."""
    previews = [
        top_n(
            df,
            [column for column in SOURCE_ORDER_COLUMNS if column in df.columns],
            count,
        ).withColumn("table_name", F.lit(name))
        for name, df in star.items()
    ]
    return stacked(previews).select("table_name", "line_no", *WIDE_COLUMNS)


def limit_master(
    master: Master,
    keys: Iterable[str] = DIMENSION_KEYS.values(),
    count: int = PREVIEW_ROWS,
) -> Master:
    """Limit the master to the purchases and matching profiles needed for a preview.

    Keeps the first `count` purchases overall, plus the first purchase for each of the first `count`
    distinct values of each key. These determine the first `count` rows of the fact table and of
    each key's dimension.
    """
    purchases = master.purchases
    if not set(keys) <= set(purchases.columns):
        return master
    order_column = "revenue_row_id"
    candidates = [
        purchases,
        *[first_values_by_key(purchases, key, [], order_column) for key in keys],
    ]
    row_ids = stacked(
        df.select(order_column).orderBy(order_column).limit(count) for df in candidates
    )
    first_purchases = materialize(
        purchases.join(F.broadcast(row_ids), order_column, "left_semi")
    )
    buyers = F.broadcast(first_purchases.select(master.key))
    profiles = measured(master.profiles.join(buyers, master.key, "left_semi"))
    return Master(first_purchases, profiles, master.key)
