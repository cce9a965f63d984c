"""Language identification that combines text, markup and URL evidence using Bayes' rule.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

Each text's normalized likelihoods serve as soft votes. Aggregating the votes over all rows
estimates the reliability of declared languages and gives each host a prior, which is smoothed
hierarchically: host towards domain, domain towards suffix, and suffix towards the whole corpus.
"""

from collections.abc import Collection
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm import markup
from sheetmart.llm.batches import (
    Batches,
    matrix_to_list_array,
    slice_by_text_bytes,
    list_array_to_matrix,
)
from sheetmart.llm.documents import select_texts, exclude_documents
from sheetmart.llm.text_likelihood import TextModel
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.sizes import measured
from sheetmart.session import broadcast_with_code
from sheetmart.sources.scratch import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
# Pseudo-count: each level of the host hierarchy weights its parent's prior as this many texts.
SMOOTHING = 5.0
_HOST_LEVELS = ("suffix", "domain", "host")
_SCORED_SCHEMA = (
    "doc_id long, host string, declared long, has_text boolean, "
    "likelihoods array<double>, votes array<double>"
)
_IDENTIFIED_SCHEMA = (
    "doc_id long, language string, confidence double, text_language string"
)


def identify_languages(
    df: DataFrame, model: TextModel, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return `doc_id`, `language`, its posterior `confidence` and `text_language` for each row.

    `df` must have `doc_id`, `text`, `declared` and `host`. `text_language` is predicted from the
    text alone. A text is `UNDETERMINED` if it matches no known language, is null or has fewer than
    two letters. Null hosts are grouped as one separate host. Ties are broken by language name, and
    duplicate rows get the same result.
    """
    names = [*model.languages, UNDETERMINED]
    declared_pos = F.array_position(F.lit(names), F.col("declared").cast("string"))
    features = select_texts(df, "host", "declared").withColumns(
        {
            "host": F.coalesce(F.col("host").cast("string"), F.lit("")),
            # Encode a missing declaration as 0 and any unknown language as the last index.
            "declared": F.when(declared_pos == 0, len(names)).otherwise(
                F.coalesce(declared_pos, F.lit(0))
            ),
        }
    )
    score_fn = partial(
        _score_batches, model=broadcast_with_code(df.sparkSession, model)
    )
    scored = materialize(features.mapInArrow(score_fn, _SCORED_SCHEMA))
    vote_sums = F.array(*[F.sum(F.col("votes")[i]) for i in range(len(names))])
    by_declared = np.zeros((len(names) + 1, len(names)))
    for declared_index, totals in scored.groupBy("declared").agg(vote_sums).collect():
        by_declared[declared_index] = totals
    host_cols = {
        "suffix": markup.extract_suffix(F.col("host")),
        "domain": markup.extract_domain(F.col("host")),
    }
    host_votes = materialize(
        scored.groupBy("host").agg(vote_sums.alias("votes")).withColumns(host_cols)
    )
    joined = scored.withColumns(host_cols)
    for level in _HOST_LEVELS:
        totals = measured(
            host_votes.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        )
        joined = skew_aware_join(joined, totals, level, "inner", left_id="doc_id")
    posterior_fn = partial(
        _compute_posteriors, names=names, by_declared=by_declared, smoothing=smoothing
    )
    return joined.drop(*_HOST_LEVELS).mapInArrow(posterior_fn, _IDENTIFIED_SCHEMA)


def identify_page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Identify the language of raw web pages (`page_id`, `url`, `html`), allowing missing values."""
    df = pages.select(
        F.col("page_id").alias("doc_id"),
        markup.extract_visible_text(F.col("html")).alias("text"),
        markup.extract_declared_language(F.col("html")).alias("declared"),
        markup.extract_host(F.col("url")).alias("host"),
    )
    return identify_languages(df, model).withColumnRenamed("doc_id", "page_id")


def identify_document_languages(docs: DataFrame, model: TextModel) -> DataFrame:
    """Identify the language of plain documents, with no declared language and `source` as host."""
    df = docs.select("doc_id", "text", F.col("source").alias("host"))
    return identify_languages(df.withColumn("declared", F.lit(None)), model)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep documents in `languages` (default: all known languages) that meet `min_confidence`."""
    is_target_language = F.col("language").isin(
        *(model.languages if languages is None else languages)
    )
    is_accepted = is_target_language & (F.col("confidence") >= min_confidence)
    return exclude_documents(
        docs, identify_document_languages(docs, model).filter(~is_accepted)
    )


def _score_batches(batches: Batches, model: Broadcast) -> Batches:
    for batch in slice_by_text_bytes(batches):
        log_likelihoods, ngram_counts = model.value.log_likelihoods(batch["text"])
        columns = {name: batch[name] for name in ("doc_id", "host", "declared")}
        votes = matrix_to_list_array(
            _softmax(log_likelihoods) * (ngram_counts > 0)[:, None]
        )
        columns |= {
            "has_text": ngram_counts > 0,
            "likelihoods": matrix_to_list_array(log_likelihoods),
            "votes": votes,
        }
        yield pa.record_batch(columns)


def _compute_posteriors(
    batches: Batches, names: list[str], by_declared: np.ndarray, smoothing: float
) -> Batches:
    # For languages with few votes, back off to the corpus-wide distribution of declarations.
    marginal = (by_declared.sum(axis=1, keepdims=True) + 1) / (
        by_declared.sum() + len(by_declared)
    )
    declared_probs = (by_declared + smoothing * marginal) / (
        by_declared.sum(axis=0) + smoothing
    )
    for batch in filter(len, batches):
        level_votes = [
            by_declared.sum(axis=0),
            *[list_array_to_matrix(batch[f"{level}_votes"]) for level in _HOST_LEVELS],
        ]
        prior = _host_prior(
            [*level_votes, list_array_to_matrix(batch["votes"])], smoothing
        )
        log_likelihoods = list_array_to_matrix(batch["likelihoods"])
        posterior = _softmax(
            log_likelihoods + np.log(declared_probs[batch["declared"]] * prior)
        )
        has_text = batch["has_text"].to_numpy(zero_copy_only=False)
        predictions = [
            np.where(has_text, scores.argmax(axis=1), -1)
            for scores in (posterior, log_likelihoods)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "language": np.array(names)[predictions[0]],
                "confidence": np.where(has_text, posterior.max(axis=1), 0.0),
                "text_language": np.array(names)[predictions[1]],
            }
        )


def _host_prior(level_votes: list[np.ndarray], smoothing: float) -> np.ndarray:
    """Compute a hierarchically smoothed prior from vote sums ordered from corpus to single text.

    Each level excludes its child's votes, so every text is counted once and none contributes to
    its own prior.
    """
    prior = 1 / level_votes[0].shape[-1]
    for parent, child in pairwise(level_votes):
        votes = np.maximum(parent - child, 0)
        prior = (votes + smoothing * prior) / (
            votes.sum(axis=1, keepdims=True) + smoothing
        )
    return prior


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)
