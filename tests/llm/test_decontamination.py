"""Tests for benchmark overlap, checked against SQL, and for document- and span-level removal."""

import random

import pyarrow as pa
import pytest

from sheetmart.llm import decontamination, queries, statements, words
from tests.llm import corpora
from tests.support.results import assert_same_rows, run_statement

TWELVE_WORD_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, TWELVE_WORD_TEXT),
    (10, TWELVE_WORD_TEXT),
    (10, TWELVE_WORD_TEXT),
    (3, "Été, SHORT item"),
    (4, "lone"),
    (5, None),
]
BENCHMARK_ITEMS += [(6, "?!"), (None, "no name")]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def assert_agrees_with_sql(spark, data_dir: str) -> None:
    expected = run_statement(data_dir, statements.BENCHMARK_OVERLAP_SQL)
    assert set(expected["contaminated"].to_pylist()) == {True, False}
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_sample_documents_match_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir)


def test_edge_case_texts_and_items_match_sql(spark, tmp_path, as_if_large):
    long_text = corpora.generate_random_text(random.Random(0), 60_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        TWELVE_WORD_TEXT.upper().replace(" ", "_\n"),
        f"{long_text} {TWELVE_WORD_TEXT[4:]} lone",
    ]
    texts += [
        TWELVE_WORD_TEXT[14:],
        "Été short-item",
        "été short item",
        "alone",
        "no name",
        "lone " * 40,
    ]
    texts += [f"{TWELVE_WORD_TEXT} {i}" for i in range(30)]
    items = pa.table(dict(zip(["item_id", "text"], map(list, zip(*BENCHMARK_ITEMS)))))
    tables = {"documents": corpora.make_document_table(texts), "benchmark": items}
    assert_agrees_with_sql(spark, corpora.write_data_dir(tmp_path, **tables))


def test_split_benchmark_and_hash_collisions_do_not_affect_result(
    spark, benchmark, monkeypatch
):
    docs_df = corpora.make_documents_df(
        spark, [f"x {TWELVE_WORD_TEXT} lone", "a b c d e f g h i j k l", None]
    )
    monkeypatch.setattr(words, "scrambled", lambda values: values % 2)
    overlaps_df = decontamination.find_overlaps(docs_df, benchmark, set_size=5)
    expected = [(0, 13, [2, 4, 10]), (1, 0, []), (2, 0, [])]
    assert_same_rows(overlaps_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_handles_ngram_repeated_in_document_and_shared_by_all_items(spark):
    items = [(i, f"{TWELVE_WORD_TEXT} {i}") for i in range(20_000)]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    docs_df = corpora.make_documents_df(spark, [f"{TWELVE_WORD_TEXT} " * 20_000])
    (row,) = (
        decontamination.find_overlaps(docs_df, benchmark_df).drop("spans").collect()
    )
    assert (row.n_hit, row.item_ids) == (240_000, list(range(20_000)))


def test_document_and_span_removal_preserve_all_columns(spark, benchmark):
    docs_df = corpora.add_noise_rows_and_columns(
        corpora.make_documents_df(
            spark, ["Clean, text.", f"(A: {TWELVE_WORD_TEXT}!) lone z"]
        )
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark),
        docs_df.filter("doc_id = 0"),
    )
    cleaned_df = decontamination.remove_contaminated_spans(docs_df, benchmark)
    assert cleaned_df.columns == docs_df.columns
    expected = [("Clean, text.", "mine"), ("(A:  z", "mine")] * 2
    assert_same_rows(cleaned_df.select("text", "spans"), expected)


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    docs_df = corpora.make_documents_df(spark, [TWELVE_WORD_TEXT])
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark.limit(0)), docs_df
    )
