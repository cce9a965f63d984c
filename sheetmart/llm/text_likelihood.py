"""Per-language text likelihoods from a naive Bayes model over hashed byte 4-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
)
from sheetmart.llm.documents import select_texts
from sheetmart.llm.words import TokenizedTexts, ascii_except, make_word_rule

SAMPLES_PER_LANGUAGE = 1000
_NGRAM_BYTES = 4
_BUCKET_BITS = 17
# Expected fraction of a language's n-grams that come from noise, names or quotations.
_FOREIGN_FRACTION = 0.05
_WORD_RULE = make_word_rule(ascii_except(string.ascii_lowercase))


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against random text, per language and n-gram hash bucket.

    The weights take 0.5 MB per language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, samples_per_language: int = SAMPLES_PER_LANGUAGE
    ) -> "TextModel":
        """Fit the model to documents labelled by `lang`, skipping rows with a null label.

        Uses a stratified sample of up to `samples_per_language` documents from every language,
        however rare, selected by a hash of `doc_id`. With no labelled rows the model has no
        languages.
        """
        df = select_texts(labelled_docs, "lang").filter("lang IS NOT NULL")
        df = df.withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
        )
        thresholds = _sampling_thresholds(df, samples_per_language)
        languages = tuple(sorted(thresholds))
        weights = np.full(
            (len(languages), 2**_BUCKET_BITS), np.log(_FOREIGN_FRACTION), np.float32
        )
        if languages:
            lang_index = (
                F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
            )
            threshold = F.get(
                F.lit([thresholds[lang] for lang in languages]), lang_index
            )
            sample = df.filter(F.col("draw") <= threshold).select(
                "text", lang_index.alias("number")
            )
            cells = sample.mapInArrow(_count_ngrams, "cell long, count long")
            cells, counts = map(
                np.asarray, cells.groupBy("cell").sum("count").toArrow().columns
            )
            lang_indices = cells >> _BUCKET_BITS
            ratios = (
                counts
                * 2**_BUCKET_BITS
                / np.bincount(lang_indices, counts)[lang_indices]
            )
            weights.flat[cells] = np.log(
                (1 - _FOREIGN_FRACTION) * ratios + _FOREIGN_FRACTION
            )
        # Each byte appears in four overlapping n-grams; rescale so that it counts only once.
        weights /= _NGRAM_BYTES
        return cls(languages, weights)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's log-likelihood per language and its n-gram count.

        The scores have an extra last column, always 0, that represents an unknown language.
        """
        buckets, counts = _hash_ngrams(texts)
        start_offsets = lengths_to_offsets(counts)[:-1][counts > 0]
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for lang_index, weights in enumerate(self.weights):
            scores[counts > 0, lang_index] = np.add.reduceat(
                weights.take(buckets), start_offsets, dtype=float
            )
        return scores, counts


def _sampling_thresholds(df: DataFrame, samples_per_language: int) -> dict[str, float]:
    """Return, per language, the maximum of its `samples_per_language` smallest `draw` values.

    The values are uniformly distributed, so only about twice that many rows need to be ranked.
    """
    with_counts = df.join(F.broadcast(df.groupBy("lang").count()), "lang")
    candidates = with_counts.filter(
        F.col("draw") * F.col("count") <= 2 * samples_per_language + 30
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = candidates.withColumn("place", rank).filter(
        F.col("place") <= samples_per_language
    )
    return dict(sample.groupBy("lang").max("draw").collect())


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each n-gram of the lowercased words, and n-gram counts per text."""
    words = TokenizedTexts(pc.utf8_lower(texts), _WORD_RULE)
    padded = b" " + words.joined + b" " * _NGRAM_BYTES
    ngrams = np.ndarray(len(words.joined), "<u4", padded, strides=1)
    text_starts = words.offsets[words.bounds]
    counts = np.maximum(np.diff(text_starts) + 2 - _NGRAM_BYTES, 0)
    hashes = ngrams[concat_ranges(text_starts[:-1], counts)] * np.uint32(0x9E3779B1)
    return (hashes >> (32 - _BUCKET_BITS)).astype(np.intp), counts


def _count_ngrams(batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches):
        buckets, counts = _hash_ngrams(batch["text"])
        cells = np.repeat(batch["number"].to_numpy() << _BUCKET_BITS, counts) + buckets
        yield pa.record_batch(
            list(np.unique(cells, return_counts=True)), ["cell", "count"]
        )
