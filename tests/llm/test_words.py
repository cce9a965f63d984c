"""Tests for vectorized word, span and batch operations, checked against plain Python."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmart.llm import spans
from sheetmart.llm.batches import rebatch, slice_by_text_bytes, rebatch_by_key
from sheetmart.llm.words import RollingHasher, TokenizedTexts
from tests.llm.corpora import split_words

TEXTS_STRATEGY = st.lists(
    st.text("ab \n\té\U0001f4da\x00", max_size=20), min_size=1, max_size=6
)
no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_ngrams_stay_within_each_text_and_hash_consistently_across_batches(
    texts, ngram_size
):
    tokenized = TokenizedTexts(pa.array(texts))
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        " ".join(words[i : i + ngram_size])
        for words in word_lists
        for i in range(len(words) - ngram_size + 1)
    ]
    starts = tokenized.run_starts(ngram_size)
    assert tokenized.counts.tolist() == list(map(len, word_lists))
    assert [ngram.decode() for ngram in tokenized.runs(starts, ngram_size)] == ngrams
    tokenized_ngrams = TokenizedTexts(pa.array(["", *ngrams]))
    expected = RollingHasher(tokenized_ngrams).at(
        tokenized_ngrams.run_starts(ngram_size), ngram_size
    )
    assert RollingHasher(tokenized).at(starts, ngram_size).tolist() == expected.tolist()
    assert len(set(expected)) == len(set(ngrams))


@no_deadline
@given(TEXTS_STRATEGY)
def test_removing_first_word_preserves_remaining_text(texts):
    tokenized = TokenizedTexts(pa.array(texts))
    first_word_indices = tokenized.bounds[:-1][tokenized.counts > 0]
    expected = [re.sub(r"[^ \n\t]+", "", text, count=1) for text in texts]
    assert (
        tokenized.texts_without(first_word_indices, first_word_indices + 1).to_pylist()
        == expected
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_do_not_touch_and_cover_same_positions(input_spans):
    doc_indices, starts, sizes = np.array(input_spans, int).reshape(-1, 3).T
    merged = list(zip(*spans.merge(doc_indices, starts, starts + sizes)))
    covered = {
        (doc_index, start + i)
        for doc_index, start, size in input_spans
        for i in range(size)
    }
    positions = [
        (doc_index, position)
        for doc_index, start, end in merged
        for position in range(start, end)
    ]
    assert positions == sorted(covered)
    assert not any((doc_index, end) in covered for doc_index, _, end in merged)


@no_deadline
@given(st.lists(st.text("ab", max_size=3), max_size=30).map(sorted), st.integers(1, 7))
def test_rebatching_preserves_rows_and_order(texts, batch_size):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(batch_size)
    by_bytes, by_row_count, by_key = [
        [batch["text"].to_pylist() for batch in result]
        for result in (
            slice_by_text_bytes(batches, 4),
            rebatch(batches, 5),
            rebatch_by_key(batches, "text"),
        )
    ]
    assert (
        list(chain(*by_bytes))
        == list(chain(*by_row_count))
        == list(chain(*by_key))
        == texts
    )
    assert all(len(batch) == 5 for batch in by_row_count[:-1])
    assert all(by_key) and sum(len(set(batch)) for batch in by_key) == len(set(texts))
