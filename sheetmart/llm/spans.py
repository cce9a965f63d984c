"""Build, merge and remove word spans: zero-based `[start, end)` intervals within a document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmart.llm.batches import to_list_array, slice_by_text_bytes
from sheetmart.llm.words import TokenizedTexts

SPANS_TYPE = "array<struct<start: int, end: int>>"


def make_span(start: Column, end: Column) -> Column:
    """Build a span struct from two word positions."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    initial = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial, add_span)["words"]


def cut(text: Column, spans: Column, word_rule: bytes) -> Column:
    """Remove spans from a text, returning a struct of `text`, `n_words`, `n_removed` and `spans`.

    Input spans may be null, unsorted or overlapping, and are returned merged. Text outside the
    spans is unchanged.
    """

    @F.arrow_udf(f"text string, n_words long, n_removed long, spans {SPANS_TYPE}")
    def cut_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "spans": span_lists})
        return pa.concat_arrays(
            [
                _remove_batch_spans(chunk, word_rule)
                for chunk in slice_by_text_bytes([batch])
            ]
        )

    return cut_batch(F.coalesce(text, F.lit("")), spans)


def merge_spans(
    words: TokenizedTexts, span_lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's spans into sorted, disjoint ranges of batch-wide indices into `words`."""
    spans = span_lists.flatten()
    text_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    starts = spans.field("start").to_numpy()
    ends = np.minimum(spans.field("end").to_numpy(), words.counts[text_indices])
    is_nonempty = starts < ends
    text_indices, starts, ends = merge(
        text_indices[is_nonempty], starts[is_nonempty], ends[is_nonempty]
    )
    return words.bounds[text_indices] + starts, words.bounds[text_indices] + ends


def merge(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each group, sorted by group id and start."""
    group_ids = np.tile(group_ids, 2)
    positions = np.concatenate([starts, ends])
    deltas = np.repeat([1, -1], len(starts))
    order = np.lexsort((positions, group_ids))
    depths = np.cumsum(deltas[order])
    start_indices = order[(depths == 1) & (deltas[order] == 1)]
    end_indices = order[depths == 0]
    return group_ids[start_indices], positions[start_indices], positions[end_indices]


def _remove_batch_spans(batch: pa.RecordBatch, word_rule: bytes) -> pa.StructArray:
    words = TokenizedTexts(batch["text"], word_rule)
    starts, ends = merge_spans(words, batch["spans"])
    text_indices = words.text_of(starts)
    endpoints = [
        pa.array(positions - words.bounds[text_indices], pa.int32())
        for positions in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    columns = {
        "text": words.texts_without(starts, ends),
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, ends - starts, len(batch)).astype(
            np.int64
        ),
        "spans": to_list_array(spans, np.searchsorted(starts, words.bounds)),
    }
    return pa.record_batch(columns).to_struct_array()
