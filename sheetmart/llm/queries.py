"""Jobs that run each operator on the tables in a data directory and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    mixing,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    token_files,
)
from sheetmart.llm.chat_layouts import to_canonical_turns
from sheetmart.llm.chat_template import format_conversations
from sheetmart.llm.text_likelihood import TextModel
from sheetmart.llm.tokenizing import TextEncoder
from sheetmart.operators.columns import stacked
from sheetmart.sources.scratch import create_scratch_path
from sheetmart.sources.tables import read_table, read_tables

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 64


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations, stored as one row per turn, as training text with a loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    records = turns.select(
        "conv_id", F.col("turn").alias("position"), record.alias("record")
    )
    return format_conversations(to_canonical_turns(records))


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files and read back each document's offset, length and checksum."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    encoder = TextEncoder(vocab_path, EOS_TOKEN_ID, by_word=True)
    output_path = output_dir or create_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_path, encoder
    )
    tokenized = token_files.read_token_files(spark, output_path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document.

    `slots` lists the document's segments as `slot:offset:first_token:tokens`, in mix order.
    """
    report = mixing.build_mix_report(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    segments = F.transform(
        "pieces", lambda p: F.concat_ws(":", p.slot, p.offset, p.first_token, p.tokens)
    )
    return report.withColumn("slots", F.array_join(segments, ",")).drop("pieces")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label, linking pairs with cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining words."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r" [ \t-\r]+|[\t-\r][ \t-\r]*", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards and read them back with their shard assignments."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    return sharding.write_shards(
        sharded, output_dir or create_scratch_path(spark, "shards")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate credentials and random-looking tokens in each document."""
    findings = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    )

    def count_secrets(kind: str) -> Column:
        secrets = F.filter("secrets", lambda secret: secret.kind == kind)
        return F.size(secrets).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    pattern_matches = F.filter(
        "secrets", lambda secret: secret.kind != secret_scan.RANDOM_KIND
    )
    return findings.select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and the benchmark items matched."""
    documents, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    overlaps = decontamination.find_overlaps(documents, benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, keyed by `page_id` or `doc_id`."""
    documents, pages = read_tables(spark, data_dir, "documents", "pages")
    model = TextModel.fit(documents)
    page_languages = language_id.identify_page_languages(pages, model)
    combined = stacked(
        [page_languages, language_id.identify_document_languages(documents, model)]
    )
    return combined.select(
        "doc_id", "page_id", "language", "confidence", "text_language"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
