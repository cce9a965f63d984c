"""Jobs that build the master table and the star schema from the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from sheetmart.operators.cleaning import drop_missing_keys, has_integer_ids
from sheetmart.plans import history, star
from sheetmart.plans.master import Master, clean_purchases
from sheetmart.schema import FACT_COLUMNS, PRODUCT_COLUMNS, USER_COLUMNS
from sheetmart.sources.tables import read_table, read_tables
from sheetmart.sources.warehouse import Warehouse, publish


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to all matching profiles, impute nulls, drop null-key rows and cast ids."""
    return Master.read(spark, data_dir).rows()


def outlet_master_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the outlet master table, where outlet region and duration override profile values.

    Outlet ids are entered manually; rows with non-integer ids are written to `refused_outlet_rows`.
    """
    outlets, profiles = read_tables(spark, data_dir, "outlet_revenue", "user_profiles")
    outlets = drop_missing_keys(outlets)
    master = Master.of(outlets.filter(has_integer_ids(outlets)), profiles)
    publish(
        outlets.filter(~has_integer_ids(outlets)), "refused_outlet_rows", output_dir
    )
    return master.rows()


def fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `fact`: two measures and two dimension keys for every master row."""
    facts = Master.read(spark, data_dir).rows(*FACT_COLUMNS)
    return publish(facts, "fact", output_dir).select(*FACT_COLUMNS)


def dim_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `dim_user`: each buyer with the attributes of their first profile."""
    users = star.build_user_dimension(Master.read(spark, data_dir))
    return publish(users, "dim_user", output_dir).select(*USER_COLUMNS)


def dim_user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish SCD Type 2 buyer history and join each purchase to the version valid on its date."""
    tables = read_tables(
        spark, data_dir, "revenue_rows", "user_profiles", "profile_updates"
    )
    purchases = clean_purchases(tables[0])
    warehouse = Warehouse(spark, output_dir)
    purchase_counts = history.count_purchases_by_user(purchases)
    with warehouse.transaction() as txn:
        txn.replace(
            "dim_user_history",
            history.build_user_versions(purchase_counts, *tables[1:]),
        )
        versioned_df = history.assign_user_versions(
            purchases, txn.read("dim_user_history"), purchase_counts
        )
        txn.replace("versioned_purchases", versioned_df)
    return history.aggregate_version_totals(
        *map(warehouse.read, ("dim_user_history", "versioned_purchases"))
    )


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `dim_product`: each category with the revenue model of its first purchase."""
    products = star.build_product_dimension(
        clean_purchases(read_table(spark, data_dir, "revenue_rows"))
    )
    return publish(products, "dim_product", output_dir).select(*PRODUCT_COLUMNS)


def star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and atomically publish all three tables; return facts joined to both dimensions."""
    master = Master.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as txn:
        star.write_star(txn, master)
    return star.join_dimensions(star.read_star(warehouse))


def star_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each star table in source order, without a full build."""
    return star.build_previews(
        star.build_star(star.limit_master(Master.read(spark, data_dir)))
    )
