"""Encode text as token ids using a tokenizer from the `tokenizers` library."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# About 200 MB per Python worker.
WORD_CACHE_SIZE = 1_300_000
_MAX_CACHED_WORD_LENGTH = 48
_WORD_SEPARATOR = b" ~ "
_WORDS_PER_CALL = 48
# Normalizers that process each printable character below the combining marks independently.
_PER_CHARACTER_NORMALIZERS = [
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_FIRST_COMBINING_MARK = 0x300


class TextEncoder:
    """Encodes texts without special tokens and appends `end_id` to each.

    The vocabulary is serialized with the encoder, so executors do not need access to its file. Set
    `by_word` if the tokenizer discards whitespace and never uses context across it. Each distinct
    word is then tokenized once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._stable = _stable_characters(self._tokenizer)
        self._unnormalised = Tokenizer.from_str(self._tokenizer.to_str())
        self._unnormalised.normalizer = None
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array(end_id, self.id_type).tobytes()
        self._by_word = by_word
        separator_ids = self._ids(_WORD_SEPARATOR, self._tokenizer).tolist()
        self._divider_id = separator_ids[0] if len(separator_ids) == 1 else -1
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as `id_type`. Fastest on batches of a few MB."""
        if not self._by_word:
            encoded = (self._ids(text, self._tokenizer) for text in _as_bytes(texts))
            return [ids.tobytes() + self._end for ids in encoded]
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        packed = pa.array(
            self._looked_up(_as_bytes(dict_array.dictionary)), pa.large_binary()
        )
        _, offsets, ids = packed.take(dict_array.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offsets].tolist()
        return [
            ids[start:end].to_pybytes() + self._end for start, end in pairwise(bounds)
        ]

    def _looked_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        packed = list(map(cache.get, words))
        misses = [idx for idx, ids in enumerate(packed) if ids is None]
        # Normalization is half the cost and leaves most words unchanged, so skip it where possible.
        stable, to_normalize = [], []
        for idx in misses:
            is_stable = self._stable.issuperset(words[idx].decode(errors="replace"))
            (stable if is_stable else to_normalize).append(idx)
        for tokenizer, group in [
            (self._unnormalised, stable),
            (self._tokenizer, to_normalize),
        ]:
            for start in range(0, len(group), _WORDS_PER_CALL):
                indices = group[start : start + _WORDS_PER_CALL]
                for idx, ids in zip(
                    indices, self._each([words[i] for i in indices], tokenizer)
                ):
                    packed[idx] = ids
        to_cache = misses[: WORD_CACHE_SIZE - len(cache)]
        cache.update(
            (words[i], packed[i])
            for i in to_cache
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return packed

    def _each(self, words: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
        """Return each word's packed ids, using one call unless a word contains the separator."""
        ids = self._ids(_WORD_SEPARATOR.join([*words, b""]), tokenizer)
        ends = np.flatnonzero(ids == self._divider_id) * ids.itemsize
        if len(ends) != len(words):
            return [self._ids(word, tokenizer).tobytes() for word in words]
        starts = [0, *(ends + ids.itemsize).tolist()]
        return list(map(ids.tobytes().__getitem__, map(slice, starts, ends.tolist())))

    def _ids(self, text: bytes, tokenizer: Tokenizer) -> np.ndarray:
        # Spark allocates one core per task, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = [text.decode(errors="replace")]
        (encoding,) = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)


def _stable_characters(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the characters that normalization never changes in any word, or none if unknown."""
    config = json.loads(tokenizer.to_str())["normalizer"] or {}
    if any(
        step not in _PER_CHARACTER_NORMALIZERS
        for step in config.get("normalizers", [config])
    ):
        return frozenset()
    printable = filter(
        str.isprintable, map(chr, range(ord("!"), _FIRST_COMBINING_MARK))
    )
    return frozenset(
        char for char in printable if tokenizer.normalizer.normalize_str(char) == char
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
