"""Five-stage pipeline that turns raw documents into a sharded training mix.

Every stage processes texts of any length without truncation, returns empty output for empty input,
and passes extra columns through regardless of name. The first four drop rows with a null `doc_id`.
"""

from pyspark.sql import DataFrame, SparkSession

from sheetmart.llm import (
    decontamination,
    language_id,
    mixing,
    queries,
    sharding,
    simhash,
)
from sheetmart.llm.text_likelihood import TextModel
from sheetmart.sources.scratch import materialize
from sheetmart.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. A null `lang` or `source` does not
    cause a row to be dropped. Duplicate rows are either all kept or all dropped.
    """
    return language_id.filter_by_language(docs, TextModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linked by a Hamming distance of at most 3.

    Null and empty texts form a single cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source's documents to match its target weight.

    Texts that are null or have no words are dropped, a null source is treated as its own source,
    and duplicate rows count once. Rows are returned in mix order, with sources evenly interleaved.
    """
    return mixing.resample_documents(
        docs, mixing.build_mix_report(docs, queries.SOURCE_WEIGHTS)
    )


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a `shard` column and co-locate the rows of each shard, preserving their order.

    No rows are dropped. Rows with equal or null ids share a shard. An existing `shard` is replaced.
    """
    return sharding.shard_preserving_order(docs, queries.NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
