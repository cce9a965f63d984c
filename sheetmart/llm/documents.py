"""Helpers shared by the document operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.sources.scratch import materialize


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`. Null ids are dropped and null texts made empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return drop_null_ids(docs).select(F.col("doc_id").cast("long"), text, *extra_cols)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose id is not in `excluded`, preserving all columns.

    Materializing the ids gives Spark their actual size, so it can broadcast a small set of them
    instead of shuffling the texts.
    """
    ids = materialize(excluded.select("doc_id"))
    return drop_null_ids(docs).join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it differs from every column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
