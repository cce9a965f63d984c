"""Mix sources according to target weights, using evenly interleaved fixed-size blocks.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks. A low-discrepancy schedule assigns each slot in the mix to a source, and the
source's n-th slot is joined to its n-th block. Planning the mix shuffles only ids and sizes.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.llm.batches import Batches, slice_by_text_bytes
from sheetmart.llm.documents import drop_null_ids, select_texts, unique_column_name
from sheetmart.llm.schedule import build_source_schedule
from sheetmart.llm.words import TokenizedTexts
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.ranking import with_row_numbers
from sheetmart.sources.scratch import materialize

BLOCK_TOKENS = 2048
MAX_EPOCHS = 3
SEED = 42
# Split each shuffled source into ranges of about this many documents, each summed in a single task.
DOCUMENTS_PER_RANGE = 256
MAX_RANGES = 2**16


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` in words, deduplicated by id. Null text has size 0."""

    def count_words(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            word_counts = pa.array(TokenizedTexts(batch["text"]).counts)
            yield batch.drop_columns("text").append_column("size", word_counts)

    texts = select_texts(docs, "source").withColumn(
        "source", F.col("source").cast("string")
    )
    sizes = texts.mapInArrow(count_words, "doc_id long, source string, size long")
    deduplicated = sizes.groupBy("doc_id").agg(
        F.max(F.struct("source", "size")).alias("row")
    )
    return materialize(deduplicated.select("doc_id", "row.*"))


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """Return `documents`, `source_size` and `source_no` for each `source`.

    Sources are numbered from 1 in code point order. Null is a regular source and sorts last.
    """
    aggs = F.count("*").alias("documents"), F.sum("size").alias("source_size")
    sources = sizes.groupBy("source").agg(*aggs)
    return materialize(
        with_row_numbers(sources, [F.asc_nulls_last("source")], "source_no")
    )


def with_token_targets(
    sources: DataFrame, budget: float | None = None, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add a `target` token count to `compute_source_sizes` output that has a `weight` column.

    The budget, which defaults to the corpus size, is allocated in proportion to weight. Each source
    is capped at `max_epochs` times its size and the excess is redistributed. If the caps leave part
    of the budget unallocated, the mix is smaller. A null or non-positive weight gives a target of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        aggs = F.sum(F.when(is_capped, cap).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        capped_tokens, uncapped_weight = sources.agg(*aggs).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def build_mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = SEED,
) -> DataFrame:
    """Build the mix, with one row per document segment in each block.

    A row places `tokens` tokens of `doc_id`, starting at `first_token`, at `offset` in block `slot`
    for the given `epoch`. Each source contributes its target rounded to a whole token, so only its
    last block can be partial. Empty documents are excluded. The result is independent of
    partitioning.
    """
    quotas = targets.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    num_blocks = F.expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    slots = build_source_schedule(quotas.withColumn("blocks", num_blocks))
    block_ranks = F.expr(
        f"sequence(start div {block_tokens}, (end - 1) div {block_tokens})"
    )
    segments = _compute_document_offsets(sizes, quotas, seed).withColumn(
        "rank", F.explode(block_ranks)
    )
    block_start = F.col("rank") * block_tokens
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + block_tokens)
    return segments.join(slots, ["source_no", "rank"]).select(
        "slot",
        (start - block_start).alias("offset"),
        "source_no",
        "doc_id",
        "epoch",
        (start - F.col("start")).alias("first_token"),
        (end - start).alias("tokens"),
    )


def with_sampled_tokens(sizes: DataFrame, segments: DataFrame) -> DataFrame:
    """Add `taken`, the number of tokens sampled from each document, including repeats.

    Also add `pieces`, the document's segments in mix order, as structs of `slot`, `offset`,
    `first_token` and `tokens`.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("slot", "offset", "first_token", "tokens"))
    )
    sampled = segments.groupBy("doc_id").agg(
        F.sum("tokens").alias("taken"), sorted_segments.alias("pieces")
    )
    joined = sizes.join(sampled, "doc_id", "left").fillna(0, "taken")
    return joined.withColumn("pieces", F.coalesce("pieces", F.array()))


def build_mix_report(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Report each document's sampled word count and source target for a corpus-sized mix.

    `weights` are assigned round-robin in source order. Duplicate rows count once. Ordering the
    `pieces` of all documents by slot and offset reconstructs the mix.
    """
    sizes = compute_document_sizes(docs)
    weight = F.lit(list(weights))[((F.col("source_no") - 1) % len(weights)).cast("int")]
    targets = with_token_targets(
        compute_source_sizes(sizes).withColumn("weight", weight)
    )
    sampled = with_sampled_tokens(sizes, build_mix(sizes, targets))
    report = skew_aware_join(
        sampled, targets, "source", "inner", left_id="doc_id", nulls_match=True
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def resample_documents(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, `taken / size` times, rounded half up.

    If `sampled` has a `pieces` column, copies are ordered by their start position in the mix.
    Otherwise they are ordered by epoch.
    """
    order_col = unique_column_name(docs, "place")
    num_copies = F.expr("(2 * taken + size) div (2 * size)").cast("int")
    if "pieces" in sampled.columns:
        positions = F.slice(
            F.filter("pieces", lambda segment: segment.first_token == 0), 1, num_copies
        )
    else:
        positions = F.sequence(F.lit(1), num_copies)
    copies = sampled.filter("size > 0 AND 2 * taken >= size").select(
        "doc_id", positions.alias(order_col)
    )
    unique_docs = drop_null_ids(docs).dropDuplicates(["doc_id"])
    selected = unique_docs.join(copies, unique_docs["doc_id"] == copies["doc_id"]).drop(
        copies["doc_id"]
    )
    return (
        selected.withColumn(order_col, F.explode(order_col))
        .orderBy(order_col)
        .drop(order_col)
    )


def _compute_document_offsets(
    sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's `start` and `end` token offsets in its source's shuffled epochs."""
    source_plans = quotas.select(
        "source",
        "source_no",
        "quota",
        F.expr("(quota - 1) div source_size").alias("last_epoch"),
        F.least(
            F.ceil(F.col("documents") / DOCUMENTS_PER_RANGE), F.lit(MAX_RANGES)
        ).alias("ranges"),
    )
    df = skew_aware_join(
        sizes.filter("size > 0"),
        source_plans,
        "source",
        "inner",
        left_id="doc_id",
        nulls_match=True,
    )
    df = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    df = df.withColumn("range", F.pmod("draw", "ranges"))
    keys = ["source_no", "epoch", "range"]
    running_total = F.sum("tokens").over(
        Window.partitionBy("source_no").orderBy("epoch", "range")
    )
    offsets = df.groupBy(keys).agg(F.sum("size").alias("tokens"))
    offsets = offsets.select(*keys, (running_total - F.col("tokens")).alias("before"))
    end = F.col("before") + F.sum("size").over(
        Window.partitionBy(keys).orderBy("draw", "doc_id")
    )
    bounds = {"start": end - F.col("size"), "end": F.least(end, "quota")}
    return df.join(offsets, keys).withColumns(bounds).filter("start < end")
