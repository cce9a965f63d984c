"""Helpers that reshape Arrow batches to keep task memory bounded regardless of input size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**19


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about `limit` bytes of `text`, never splitting a text."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(ends // limit)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Batches:
    """Regroup rows into batches of `batch_size` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.concat_batches(
                [*buffer, batch.slice(0, batch_size - buffered_rows)]
            )
            batch = batch.slice(batch_size - buffered_rows)
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Regroup batches sorted by `key` so that no group spans two. Group size must be bounded."""
    buffer = []
    for batch in filter(len, batches):
        last_group_start = group_bounds(batch[key])[-2]
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def group_bounds(keys: pa.Array) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys)]])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split the values into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
