"""Exact substring deduplication across documents, with a count-min sketch as a prefilter.

The first pass counts all windows in the sketch. The second pass groups only the windows estimated
to be duplicates, keyed by a 128-bit digest of their words.

The sketch keys each window by its *minimizer*, the half-window n-gram with the smallest hash. Equal
windows have equal minimizers, so the sketch still never undercounts and no duplicate is missed. A
*segment* of consecutive windows shares one minimizer, which makes the sketch 13 times smaller.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.llm import spans
from sheetmart.llm.batches import Batches, rebatch, concat_ranges, slice_by_text_bytes
from sheetmart.llm.count_min import CountMin
from sheetmart.llm.documents import select_texts
from sheetmart.llm.words import WHITESPACE_RULE, RollingHasher, TokenizedTexts
from sheetmart.sources.scratch import materialize

WINDOW_WORDS = 50
_ROWS_PER_BATCH = 400_000
_SEGMENT_SCHEMA = "doc_id long, start int, windows int, key long, seen_twice boolean"
_WINDOW_SCHEMA = "high long, low long, doc_id long, start int, words int"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, sketch: CountMin | None = None
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, remaining `text`, original `n_words`, `n_removed` and removed
    `spans`. Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input. Nothing is removed from null, empty or short texts, or for repeats within one
    text or between rows with the same id. The sketch is sized for the corpus unless provided, and
    never affects the result.
    """
    if window < 1:
        raise ValueError(f"a window cannot have {window} words")
    candidates = find_candidate_spans(docs, window, sketch).groupBy("doc_id")
    candidates = candidates.agg(
        F.collect_list(spans.make_span(F.col("start"), F.col("end"))).alias("spans")
    )
    # Repartition once so that both joins reuse the same shuffle of the texts.
    texts = select_texts(docs).repartition("doc_id")
    # Sort so that windows are combined deterministically across task retries.
    candidates = texts.join(candidates, "doc_id").sortWithinPartitions("doc_id")
    windows = candidates.mapInArrow(
        partial(_combine_candidate_windows, window=window), _WINDOW_SCHEMA
    )
    # Shuffle each span as the start positions of the fewest windows that cover it.
    offsets = F.explode(F.sequence(F.lit(0), F.col("words") - 1, F.lit(window)))
    window_spans = F.transform(
        F.collect_list("start"), lambda start: spans.make_span(start, start + window)
    )
    duplicates = (
        windows.withColumn(
            "first_doc", F.min("doc_id").over(Window.partitionBy("high", "low"))
        )
        .filter("low IS NULL OR doc_id > first_doc")
        .withColumn("offset", offsets)
        .withColumn(
            "start", F.col("start") + F.least("offset", F.col("words") - window)
        )
        .groupBy("doc_id")
        .agg(window_spans.alias("spans"))
    )
    texts_with_spans = texts.join(duplicates, "doc_id", "left")
    removal_result = spans.cut(F.col("text"), F.col("spans"), WHITESPACE_RULE)
    return texts_with_spans.select("doc_id", removal_result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def find_candidate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, sketch: CountMin | None = None
) -> DataFrame:
    """Return `doc_id`, `start` and `end` of spans covering all windows estimated to be duplicates."""
    segment_fn = partial(_minimizer_segments, window=window)
    segments = materialize(select_texts(docs).mapInArrow(segment_fn, _SEGMENT_SCHEMA))
    # Keys already seen twice within a task skip the sketch lookup, so hot keys cannot skew a shard.
    queries = segments.filter("NOT seen_twice").drop("seen_twice")
    estimates = (sketch or CountMin.sized_for(segments)).estimate(segments, queries)
    columns = [
        "doc_id",
        "start",
        (F.col("start") + F.col("windows") + window - 1).alias("end"),
    ]
    local_duplicates = segments.filter("seen_twice").select(*columns)
    return local_duplicates.union(estimates.filter("estimate > 1").select(*columns))


def _minimizer_segments(batches: Batches, window: int) -> Batches:
    segment_batches = (
        _segment_batch(batch, window) for batch in slice_by_text_bytes(batches)
    )
    for batch in rebatch(segment_batches, _ROWS_PER_BATCH):
        _, key_indices, counts = np.unique(
            batch["key"], return_inverse=True, return_counts=True
        )
        yield batch.append_column("seen_twice", pa.array(counts[key_indices] > 1))


def _segment_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    minimizer_length = (window + 1) // 2
    hashes = RollingHasher(words).at(
        np.arange(len(words) - minimizer_length + 1), minimizer_length
    )
    starts = words.run_starts(window)
    minimizer_positions = _sliding_argmin(hashes, window - minimizer_length + 1)[starts]
    segment_offsets = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
    text_indices = words.text_of(starts[segment_offsets])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(text_indices),
            "start": (starts[segment_offsets] - words.bounds[text_indices]).astype(
                np.int32
            ),
            "windows": np.diff(segment_offsets, append=len(starts)).astype(np.int32),
            "key": hashes[minimizer_positions[segment_offsets]].view(np.int64),
        }
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    packed_minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & 0xFFFFFFFF).astype(np.int64)


def _combine_candidate_windows(batches: Batches, window: int) -> Batches:
    """Combine candidate windows into spans map-side, before the shuffle.

    For each window, only the smallest `doc_id` still needs to be compared across tasks. The others
    are known duplicates and are emitted with their `doc_id` as `high` and a null `low`.
    """
    hashed_batches = (
        _hash_windows(batch, window) for batch in slice_by_text_bytes(batches)
    )
    for batch in rebatch(hashed_batches, _ROWS_PER_BATCH):
        sorted_batch = batch.sort_by(
            [(name, "ascending") for name in ("high", "low", "doc_id")]
        )
        high, low, doc_ids, starts = [
            column.to_numpy() for column in sorted_batch.columns
        ]
        is_group_start = np.append(True, (np.diff(high) != 0) | (np.diff(low) != 0))
        group_ids = np.cumsum(is_group_start) - 1
        is_first_doc = doc_ids == doc_ids[is_group_start][group_ids]
        span_keys, span_starts, span_ends = spans.merge(
            group_ids[is_first_doc], starts[is_first_doc], starts[is_first_doc] + window
        )
        rows = np.flatnonzero(is_group_start)[span_keys]
        yield _build_window_batch(
            high[rows], low[rows], doc_ids[rows], span_starts, span_ends
        )
        span_keys, span_starts, span_ends = spans.merge(
            doc_ids[~is_first_doc],
            starts[~is_first_doc],
            starts[~is_first_doc] + window,
        )
        yield _build_window_batch(
            span_keys,
            pa.nulls(len(span_keys), pa.int64()),
            span_keys,
            span_starts,
            span_ends,
        )


def _hash_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    span_starts, span_ends = spans.merge_spans(words, batch["spans"])
    starts = concat_ranges(
        span_starts, np.maximum(span_ends - span_starts - window + 1, 0)
    )
    digests = b"".join(map(xxhash.xxh3_128_digest, words.runs(starts, window)))
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    text_indices = words.text_of(starts)
    doc_ids = batch["doc_id"].take(text_indices)
    starts = starts - words.bounds[text_indices]
    return pa.record_batch(
        {"high": high, "low": low, "doc_id": doc_ids, "start": starts}
    )


def _build_window_batch(
    high: np.ndarray,
    low: ArrayLike,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    span_columns = {
        "start": starts.astype(np.int32),
        "words": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(
        {"high": high, "low": low, "doc_id": doc_ids, **span_columns}
    )
