"""Batch and streaming readers for the Parquet landing tables.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sheetmart.session import run_in_parallel
from sheetmart.sources.files import SharedPath

_REVENUE_SCHEMA = (
    "row_id bigint, transaction_id double, user_id bigint, date timestamp_ntz, price_pkr double, "
    "product_category string, revenue_model string, payment_status string, loaded_at timestamp_ntz"
)
_PROFILE_SCHEMA = (
    "row_id bigint, user_id bigint, age_group string, gender string, region string, "
    "educational_board string, primary_subject string, feature_usage string, "
    "session_duration_min double, loaded_at timestamp_ntz"
)

# Omit the free-text remarks: no job uses them, and column pruning does not apply to micro-batches.
STREAM_SCHEMAS = {
    "revenue_rows": _REVENUE_SCHEMA,
    "user_profiles": _PROFILE_SCHEMA,
    "revenue_updates": f"update_id bigint, {_REVENUE_SCHEMA}",
    "profile_updates": f"update_id bigint, {_PROFILE_SCHEMA}",
    "workbooks": "workbook_id bigint, path string, kind string, content binary",
}

BATCH_BYTES_PER_CORE = 512 * 2**20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table, inferring the schema from its files."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several landing tables, listing their files in parallel."""
    return run_in_parallel(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the revenue and user profile landing tables."""
    return read_tables(spark, data_dir, "revenue_rows", "user_profiles")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream with an explicit schema.

    Unless `files_per_batch` is set, the micro-batch size limit scales with the cluster's cores.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    path = get_table_path(data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = get_table_path(data_dir, "{" + name + "}")
    return reader.parquet(path)
