"""Jobs that run the join and each cleaning step individually, to show their effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.functions.values import id_cast_status, parse_integer_id
from sheetmart.operators import cleaning, columns, dedupe, joins
from sheetmart.plans.audits import rejected_rows
from sheetmart.schema import KEY_COLUMNS, PRICE
from sheetmart.sources.tables import read_sources, read_table, read_tables
from sheetmart.sources.warehouse import Warehouse


def left_join_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw revenue to raw profiles on a null-safe key, suffixing shared column names."""
    return joins.left_join_suffixed(
        *read_sources(spark, data_dir), "user_id", "user_id"
    )


def drop_column_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw revenue to profiles with a non-null key, then drop the profile-side join key."""
    revenue, profiles = _read_with_keyed_profiles(spark, data_dir, "revenue_rows")
    joined = joins.left_join_suffixed(revenue, profiles, "user_id", "user_id")
    return columns.drop_column_if_exists(joined, "user_id_user")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw join with a single key column and the ids renamed as in the master table."""
    column_mapping = {
        "user_id_revenue": "user_id",
        "row_id_revenue": "revenue_row_id",
        "row_id_user": "profile_row_id",
    }
    return columns.rename_columns(
        drop_column_if_exists(spark, data_dir), column_mapping
    )


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw outlet rows to profiles without suffixes, keeping shared columns from the outlet."""
    outlets, profiles = _read_with_keyed_profiles(spark, data_dir, "outlet_revenue")
    joined = joins.left_join_suffixed(
        outlets, profiles, "user_id", "user_id", suffixes=("", "")
    )
    return columns.drop_duplicate_columns(joined)


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices in the revenue rows with 0, leaving other values unchanged."""
    return cleaning.impute_numeric(read_table(spark, data_dir, "revenue_rows"))


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing profile attributes with 'Unknown', leaving other values unchanged."""
    return cleaning.impute_categorical(read_table(spark, data_dir, "user_profiles"))


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures and categories in the outlet rows, casting till codes to strings."""
    return cleaning.impute_missing_values(read_table(spark, data_dir, "outlet_revenue"))


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop revenue rows missing a transaction id, user id or date, leaving the rest unchanged."""
    return cleaning.drop_missing_keys(read_table(spark, data_dir, "revenue_rows"))


def rejected_revenue_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split revenue into `kept_revenue` and `rejected_revenue`; return the rows missing a key."""
    revenue = read_table(spark, data_dir, "revenue_rows")
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as txn:
        txn.replace("kept_revenue", cleaning.drop_missing_keys(revenue))
        txn.replace("rejected_revenue", rejected_rows(revenue))
    output_columns = [
        "row_id",
        "missing_keys",
        *KEY_COLUMNS,
        PRICE,
        "product_category",
        "loaded_at",
    ]
    return warehouse.read("rejected_revenue").select(*output_columns)


def cast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric and string transaction ids to integers and report each row's cast status."""

    def cast_transaction_ids(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.select(
            F.lit(table).alias("source_table"),
            "row_id",
            parse_integer_id(df, "transaction_id").alias("transaction_id"),
            id_cast_status(df, "transaction_id").alias("outcome"),
        )

    return cast_transaction_ids("revenue_rows").union(
        cast_transaction_ids("outlet_revenue")
    )


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate profiles to each user's first row, so a join cannot fan out transactions."""
    profiles = read_table(spark, data_dir, "user_profiles")
    return dedupe.dedupe_first(profiles, ["user_id"], ["row_id"])


def _read_with_keyed_profiles(
    spark: SparkSession, data_dir: str, name: str
) -> list[DataFrame]:
    """Read a table and the profiles with a non-null `user_id`.

    Profiles with a null key would match every null-key row in a null-safe join.
    """
    df, profiles = read_tables(spark, data_dir, name, "user_profiles")
    return [df, profiles.dropna(subset="user_id")]
