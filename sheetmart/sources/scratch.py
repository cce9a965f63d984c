"""Intermediate tables stored in the cluster's shared checkpoint directory."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from sheetmart.sources.files import TemporaryFolder

SCRATCH_DIR_ENV_VAR = "SHEETMART_SCRATCH_DIR"

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, deleted on scope or application exit."""
    folder = _scoped_folder.get() or _get_application_folder(
        spark, _get_scratch_root(spark)
    )
    return f"{folder.location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    Unlike a cache, the copy survives executor loss and gives Spark accurate size statistics.
    `partition_by` names a low-cardinality column of simple strings and enables partition pruning.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to another directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.startswith("local"):
        root = os.environ.get(SCRATCH_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root.rstrip("/")


@cache
def _get_application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)
