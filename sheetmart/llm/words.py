"""Vectorized word splitting for batches of text, without allocating a Python object per word.

A *word rule* is a `bytes.translate` table that maps every separator to a space. Separators are
ASCII, so operating on UTF-8 bytes never splits a multi-byte character.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetmart.llm.batches import lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def make_word_rule(separators: str, lower: bool = False) -> bytes:
    """Build a word rule that splits on the given ASCII characters and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode("ascii"), b" " * len(separators))
    return table.lower() if lower else table


def ascii_except(excluded: str) -> str:
    """Return all ASCII characters that are not in `excluded`."""
    return "".join(chr(code) for code in range(128) if chr(code) not in excluded)


WHITESPACE_RULE = make_word_rule(string.whitespace)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Text `t` spans word indices `bounds[t]` to `bounds[t + 1] - 1`. `joined` contains all words,
    each followed by one space, and `offsets[w]` is the byte offset of word `w` in `joined`.
    """

    def __init__(self, texts: pa.Array, rule: bytes = WHITESPACE_RULE) -> None:
        self._source = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        self._text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        data = np.frombuffer(self._source.translate(rule), np.uint8)
        in_word = data != _SPACE
        after_word = np.roll(in_word, 1)
        joined = data[in_word | after_word]
        self._source_ends = np.flatnonzero(after_word & ~in_word)
        self.joined = joined.tobytes()
        self.offsets = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        self.bounds = np.searchsorted(self._source_ends, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, words, side="right") - 1

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def runs(self, starts: np.ndarray, length: int | np.ndarray) -> Iterator[bytes]:
        """Return the space-joined n-grams of `length` words at the given start indices."""
        begins = self.offsets[starts].tolist()
        ends = (self.offsets[starts + length] - 1).tolist()
        return map(self.joined.__getitem__, map(slice, begins, ends))

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the original texts with the disjoint word ranges `[start, end)` removed.

        Separators inside a range are removed along with its words.
        """
        data = np.frombuffer(self._source, np.uint8)
        byte_starts = self._source_ends[starts] - (np.diff(self.offsets)[starts] - 1)
        lengths = self._source_ends[ends - 1] - byte_starts
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(byte_starts, lengths)] = keep_mask[
            self._text_starts[1:] - 1
        ] = False
        sizes = np.diff(self._text_starts) - 1
        np.subtract.at(sizes, self.text_of(starts), lengths)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(sizes)),
            pa.py_buffer(data[keep_mask]),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers).cast(
            pa.string()
        )


class RollingHasher:
    """Computes a 64-bit rolling hash of any word n-gram in constant time.

    Equal n-grams have equal hashes across batches. Collisions are possible, so use the hash only
    as a prefilter.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        data = np.frombuffer(words.joined, np.uint8)
        powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[:-1], out=prefix_sums[1:])
        self._sums = prefix_sums[words.offsets]
        inverse = np.uint64(pow(_HASH_BASE, -len(data), 2**64))
        self._inverse_powers = powers[len(data) - words.offsets] * inverse

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the n-grams of `length` words at the given start indices."""
        hashes = (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]
        return scrambled(hashes)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
