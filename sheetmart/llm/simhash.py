"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (LSH).

The bit masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): any two
fingerprints within the Hamming radius collide under at least one mask, so no pair is missed.
"""

import string
from collections.abc import Sequence
from functools import partial
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.batches import (
    Batches,
    group_bounds,
    concat_ranges,
    slice_by_text_bytes,
    rebatch_by_key,
)
from sheetmart.llm.components import EDGE_SCHEMA, connected_components, union_edges
from sheetmart.llm.documents import select_texts, exclude_documents
from sheetmart.llm.words import TokenizedTexts, make_word_rule
from sheetmart.operators.joins import skew_aware_join
from sheetmart.sources.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42
MAX_BUCKET_SIZE = 1024
_WORD_RULE = make_word_rule(string.whitespace, lower=True)
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and a 64-bit `fingerprint`, the bitwise strict majority of shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its cluster.

    Documents are connected if their fingerprints differ in at most `radius` bits. All texts that
    are null or have no words therefore share a cluster, and duplicate rows get the same result.
    """
    return cluster_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), radius
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id, with all columns."""
    clusters = find_near_duplicates(docs, shingle_words, radius)
    return exclude_documents(
        docs, clusters.filter("doc_id != component_id")
    ).dropDuplicates(["doc_id"])


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search. Each bucket emits a spanning forest of its
    edges instead of all matching pairs.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    buckets = _buckets(nodes, radius, bucket_limit).repartition("bucket")
    # Sort so that the spanning forest is deterministic across task retries.
    buckets = buckets.sortWithinPartitions("bucket", "node")
    edges = buckets.mapInArrow(partial(_find_edges, radius=radius), EDGE_SCHEMA)
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return skew_aware_join(
        fingerprints, components, "fingerprint", "inner", left_id="doc_id"
    )


def covering_masks(radius: int, bits: Sequence[int] = range(64)) -> list[int]:
    """Return `2^(radius + 1) - 1` masks over `bits`; any `radius` bits are excluded by some mask.

    Each bit gets a non-zero label of `radius + 1` binary digits, and the mask for vector v selects
    the bits whose label is not orthogonal to v. For any `radius` labels, some v is orthogonal to all.
    """
    if radius < 0:
        raise ValueError(f"the radius cannot be {radius}")
    vectors = range(1, 2 ** (radius + 1))
    bit_labels = list(zip(bits, cycle(vectors)))
    return [
        sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def refine_mask(mask: int, radius: int) -> list[int]:
    """Extend `mask` with each mask of a second covering family over its unset bits."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | extension for extension in covering_masks(radius, unset_bits)]


def _buckets(nodes: DataFrame, radius: int, limit: int) -> DataFrame:
    """Assign each fingerprint one bucket per mask, splitting oversized buckets by refined masks.

    At radius 3 the refined masks leave at most 16 bits unset, which bounds bucket size on any input.
    """
    masks = covering_masks(radius)
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    entries = nodes.select(
        "*", F.posexplode(_mask_literals(masks)).alias("table", "mask")
    )
    entries = entries.select("*", bucket)
    oversized_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > limit)
    )
    refined_masks = F.array(
        *[_mask_literals(refine_mask(mask, radius)) for mask in masks]
    )[F.col("table")]
    selected_masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        refined_masks
    )
    return (
        skew_aware_join(entries, oversized_buckets, "bucket", left_id="node")
        .select("node", "fingerprint", F.explode(selected_masks).alias("mask"))
        .select(bucket, "node", "fingerprint")
    )


def _mask_literals(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_by_text_bytes(batches):
        words = TokenizedTexts(batch["text"], _WORD_RULE)
        shingle_lengths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(
            shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
        )
        shingles = words.runs(
            concat_ranges(words.bounds[:-1], shingle_counts),
            np.repeat(shingle_lengths, shingle_counts),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        # A per-text histogram of byte values takes an eighth of the work of counting bits.
        histogram_offsets = np.repeat(np.arange(len(batch)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(histogram_offsets + byte, minlength=len(batch) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": majority_bits.view("<i8")}
        )


def _find_edges(batches: Batches, radius: int) -> Batches:
    for batch in rebatch_by_key(batches, "bucket"):
        nodes = batch["node"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        bounds = group_bounds(batch["bucket"])
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        rows = np.arange(len(batch))
        roots = np.arange(len(batch))
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            if not len(rows):
                break
            matched_rows = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= radius
            ]
            union_edges(roots, matched_rows, matched_rows + offset)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )
