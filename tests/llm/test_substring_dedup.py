"""Tests for substring deduplication, checked against brute force, and its count-min prefilter."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetmart.llm import queries, statements
from sheetmart.llm.count_min import MAX_COUNT, CountMin
from sheetmart.llm.substring_dedup import remove_repeated_passages, find_candidate_spans
from tests.llm import corpora
from tests.support.results import assert_same_rows, run_statement


def reference_kept_words(texts: dict[int, str], window: int) -> dict[int, list[str]]:
    seen, kept_words = set(), {}
    for doc_id in sorted(texts):
        words = corpora.split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        seen.update(ngrams)
    return kept_words


def assert_agrees_with_sql(spark, data_dir: str) -> None:
    expected = run_statement(data_dir, statements.REPEATED_PASSAGES_SQL)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_sample_documents_match_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir)


def test_edge_case_texts_and_passages_near_window_size_match_sql(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    passages = [corpora.generate_random_text(rng, size) for size in (49, 50, 51, 75)]
    padded_passages = [
        f"{corpora.generate_random_text(rng, i % 7)}\n{passage} \t{corpora.generate_random_text(rng, i % 3 * 30)}"
        for i, passage in enumerate(passages * 10)
    ]
    long_text = corpora.generate_random_text(rng, 60_000)
    repeated_text = corpora.generate_random_text(rng, 60)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *padded_passages,
        long_text,
        f"x {long_text}",
        "a " * 300,
        "a " * 70,
        f"{repeated_text} {repeated_text}",
    ]
    texts += [passages[1].upper(), passages[1].replace(" ", "\r\n")]
    table = corpora.make_document_table(
        dict(zip(rng.sample(range(-50, 50), len(texts)), texts))
    )
    assert_agrees_with_sql(spark, corpora.write_data_dir(tmp_path, documents=table))


@pytest.mark.parametrize(
    ("window", "sketch"), [(1, None), (12, None), (9, CountMin(2, 3))]
)
def test_result_is_exact_for_any_window_size_or_saturated_sketch(spark, window, sketch):
    rng = random.Random(window)
    texts = {i: " ".join(rng.choices("ab", k=rng.randrange(60))) for i in range(80)}
    actual = remove_repeated_passages(
        corpora.make_documents_df(spark, texts), window, sketch
    ).collect()
    assert {row.doc_id: row.text.split() for row in actual} == reference_kept_words(
        texts, window
    )
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in actual
    )


def test_duplicate_rows_do_not_match_each_other_and_whitespace_is_preserved(spark):
    docs_df = corpora.add_noise_rows_and_columns(
        corpora.make_documents_df(spark, ["a b c", "x\n\na  b c\ty"])
    )
    actual_df = remove_repeated_passages(docs_df, 3).select("doc_id", "text")
    assert_same_rows(actual_df, [(0, "a b c"), (1, "x\n\n\ty")] * 2)


def test_sketch_has_low_false_positive_rate(spark):
    rng = random.Random(0)
    docs_df = corpora.make_documents_df(
        spark, [corpora.generate_random_text(rng, 1049) for _ in range(100)]
    )
    (num_candidate_windows,) = (
        find_candidate_spans(docs_df)
        .agg(F.sum(F.col("end") - F.col("start") - 49))
        .first()
    )
    assert num_candidate_windows < 0.03 * 100 * 1000


def test_count_min_never_underestimates(spark):
    rng = random.Random(0)
    keys = [rng.randrange(-1000, 1000) * 2**40 + 1 for _ in range(2000)] + [7] * 1000
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    query_df = keys_df.distinct().withColumn("name", F.col("key"))
    estimates = dict(CountMin(3, 500).estimate(keys_df, query_df).collect())
    assert all(
        estimates[key] >= min(count, MAX_COUNT) for key, count in Counter(keys).items()
    )
