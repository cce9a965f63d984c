"""Small synthetic test corpora and pure-Python reference implementations of shared steps."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two\twords\n",
    "ÉTÉ été İstanbul K no break em \x00\x1c\x85",
    "\U0001f4da ریاضی 数学 é it's <|endoftext|> 1,024.5",
]
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "spans start end count key node root bucket fingerprint component_id size copies slot owner "
    "hits phrase words host votes declared kind step length identity space draw _slot _spans"
).split()


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of `num_words` random words that are unlikely to repeat."""
    return " ".join(f"w{rng.randrange(10**9)}" for _ in range(num_words))


def make_document_table(
    texts: Iterable[str | None] | dict[int, str | None],
) -> pa.Table:
    """Build an Arrow table of documents. IDs start at 0 unless `texts` maps IDs to texts."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return pa.Table.from_pylist(
        [{"doc_id": i, "text": text} for i, text in pairs], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Build a DataFrame of documents spread across three partitions."""
    return spark.createDataFrame(make_document_table(texts)).repartition(3)


def add_noise_rows_and_columns(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-ID copy of every row, plus columns with conflicting names."""
    null_id_df = df.withColumn(id_column, F.lit(None).cast("long"))
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.union(df).union(null_id_df).withColumns(extra_columns)


def write_data_dir(folder: Path, **tables: pa.Table) -> str:
    """Write each table to `folder` as three Parquet files and return the directory path."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = table.take(pa.array(range(part, len(table), 3), pa.int64()))
            pq.write_table(rows, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def read_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in `data_dir` by ID, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in parents}
