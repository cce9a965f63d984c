"""Detect and remove benchmark contamination in a training corpus.

The hashes of the benchmark's normalized word n-grams are broadcast as a set. A single scan looks up
every n-gram of every document in that set, and candidate hits are then verified by exact match.
"""

import math
import string
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm import spans
from sheetmart.llm.batches import (
    Batches,
    to_list_array,
    concat_ranges,
    slice_by_text_bytes,
)
from sheetmart.llm.documents import (
    drop_null_ids,
    select_texts,
    unique_column_name,
    exclude_documents,
)
from sheetmart.llm.words import (
    RollingHasher,
    TokenizedTexts,
    ascii_except,
    make_word_rule,
)
from sheetmart.operators.columns import stacked
from sheetmart.operators.joins import skew_aware_join
from sheetmart.session import broadcast_with_code
from sheetmart.sources.scratch import materialize

WINDOW_WORDS = 10
# Maximum hashes per broadcast set (80 MB). Larger benchmarks need one corpus scan per set.
MAX_HASH_SET_SIZE = 8_000_000
_WORD_RULE = make_word_rule(
    ascii_except(string.ascii_letters + string.digits), lower=True
)
_SCAN_SCHEMA = (
    "doc_id long, n_words long, hits array<struct<start: int, phrase: string>>"
)


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = np.sort(hashes.view(np.uint64))
        self._bits = np.zeros(2 ** max(16, (2 * len(hashes)).bit_length()), np.uint8)
        np.bitwise_or.at(self._bits, *self._places(self._hashes))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that are in the set."""
        byte_indices, bit_masks = self._places(hashes)
        candidates = np.flatnonzero(self._bits[byte_indices] & bit_masks)
        nearest = self._hashes.take(
            np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes.view(np.int64) & len(self._bits) - 1, 1 << (hashes >> 61).astype(
            np.uint8
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    set_size: int = MAX_HASH_SET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched `spans`, `n_hit` word count and `item_ids`.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Every n-gram of `window` words in an item is searched for, and
    shorter items are matched in full. Texts that are null or have no words match nothing. Duplicate
    items count once, and items with a null id are matched but omitted from `item_ids`. Duplicate
    documents get the same result.
    """
    if window < 1:
        raise ValueError(f"a window cannot have {window} words")
    ngrams = materialize(_benchmark_ngrams(benchmark, window))
    scans = _scan_documents(select_texts(docs), ngrams, set_size)
    hits = reduce(DataFrame.unionAll, scans).select("doc_id", F.inline("hits"))
    verified = _verify_hits(hits, ngrams)
    array_cols = {
        name: F.sort_array(F.coalesce(name, F.array()))
        for name in ("spans", "item_ids")
    }
    overlaps = (
        scans[0].drop("hits").join(verified, "doc_id", "left").withColumns(array_cols)
    )
    return overlaps.withColumn("n_hit", spans.count_covered_words(F.col("spans")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns."""
    return exclude_documents(
        docs, find_overlaps(docs, benchmark, window).filter("n_hit > 0")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove benchmark n-grams from `text`, preserving all documents and columns."""
    spans_col = unique_column_name(docs, "spans")
    overlaps = find_overlaps(docs, benchmark, window).filter("n_hit > 0")
    overlaps = materialize(
        overlaps.select("doc_id", F.col("spans").alias(spans_col)).distinct()
    )
    joined = (
        drop_null_ids(docs)
        .join(overlaps, docs["doc_id"] == overlaps["doc_id"], "left")
        .drop(overlaps["doc_id"])
    )
    return joined.withColumn(
        "text", spans.cut(F.col("text"), F.col(spans_col), _WORD_RULE).text
    ).drop(spans_col)


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams: `item_id`, `phrase`, `words` (length) and `hash`."""

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            words = TokenizedTexts(batch["text"], _WORD_RULE)
            lengths = np.minimum(words.counts, window)
            starts = concat_ranges(
                words.bounds[:-1], np.where(lengths > 0, words.counts - lengths + 1, 0)
            )
            item_indices = words.text_of(starts)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "phrase": pa.array(
                        words.runs(starts, lengths[item_indices]), pa.string()
                    ),
                    "words": lengths[item_indices],
                    "hash": RollingHasher(words)
                    .at(starts, lengths[item_indices])
                    .view(np.int64),
                }
            )

    items = benchmark.select("item_id", F.col("text").cast("string")).filter(
        "text IS NOT NULL"
    )
    schema = (
        f"item_id {dict(items.dtypes)['item_id']}, phrase string, words long, hash long"
    )
    return items.mapInArrow(extract_ngrams, schema).distinct()


def _verify_hits(hits: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the `spans` and `item_ids` of each document's hits that exactly match an n-gram.

    Spans and item ids are joined separately to avoid row explosion. For a phrase that repeats
    throughout a document and occurs in every item, the cost is then additive, not multiplicative.
    """
    distinct_ngrams = materialize(ngrams.select("phrase", "words").distinct())
    span_matches = skew_aware_join(
        hits, distinct_ngrams, "phrase", "inner", left_id="doc_id"
    )
    span = spans.make_span(F.col("start"), F.col("start") + F.col("words")).alias(
        "span"
    )
    doc_phrases = hits.select("doc_id", "phrase").distinct()
    item_phrases = ngrams.select("phrase", "item_id")
    item_matches = skew_aware_join(
        doc_phrases,
        item_phrases,
        "phrase",
        "inner",
        left_id="doc_id",
        right_id="item_id",
    )
    by_doc = stacked(
        [span_matches.select("doc_id", span), item_matches.drop("phrase")]
    ).groupBy("doc_id")
    aggregates = F.collect_set("span").alias("spans"), F.collect_set("item_id").alias(
        "item_ids"
    )
    return by_doc.agg(*aggregates)


def _scan_documents(
    texts: DataFrame, ngrams: DataFrame, set_size: int
) -> list[DataFrame]:
    """Scan the documents for unverified hits, returning one DataFrame per broadcast hash set."""
    counts_by_length = dict(ngrams.groupBy("words").count().collect())
    num_sets = max(1, math.ceil(sum(counts_by_length.values()) / set_size))
    scans = []
    for set_index in range(num_sets):
        hashes = (
            ngrams.filter(F.pmod("hash", F.lit(num_sets)) == set_index)
            .select("hash")
            .toArrow()
        )
        broadcast_hashes = broadcast_with_code(
            texts.sparkSession, HashSet(hashes["hash"].to_numpy())
        )
        scan_fn = partial(
            _scan_batches,
            known=broadcast_hashes,
            lengths=sorted(counts_by_length) or [1],
        )
        scans.append(materialize(texts.mapInArrow(scan_fn, _SCAN_SCHEMA)))
        broadcast_hashes.unpersist()
    return scans


def _scan_batches(
    batches: Batches, known: Broadcast, lengths: Sequence[int]
) -> Batches:
    for batch in slice_by_text_bytes(batches):
        words = TokenizedTexts(batch["text"], _WORD_RULE)
        hasher, hit_starts = RollingHasher(words), []
        for length in lengths:
            starts = words.run_starts(length)
            hit_starts.append(starts[known.value.find(hasher.at(starts, length))])
        starts = np.concatenate(hit_starts)
        hit_lengths = np.repeat(lengths, list(map(len, hit_starts)))
        order = np.argsort(starts)
        starts = starts[order]
        hit_lengths = hit_lengths[order]
        word_offsets = pa.array(
            starts - words.bounds[words.text_of(starts)], pa.int32()
        )
        phrases = pa.array(words.runs(starts, hit_lengths), pa.string())
        hits = pa.StructArray.from_arrays([word_offsets, phrases], ["start", "phrase"])
        hits = to_list_array(hits, np.searchsorted(starts, words.bounds))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": words.counts, "hits": hits}
        )
