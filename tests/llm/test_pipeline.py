"""Tests for each stage of the corpus pipeline, and for every job on empty input tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheetmart.llm import mixing, queries
from sheetmart.sources.scratch import materialize
from sheetmart.sources.tables import read_table
from tests.llm import corpora
from tests.support.results import assert_same_rows


@pytest.fixture(scope="module")
def nothing_dir(tiny_dir, tmp_path_factory):
    table_names = "documents", "embeddings", "pages", "benchmark", "conversations"
    tables = {
        name: pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        for name in table_names
    }
    return corpora.write_data_dir(tmp_path_factory.mktemp("nothing"), **tables)


def test_each_stage_processes_previous_stage_output(spark, tiny_dir, tmp_path):
    input_table = pq.read_table(f"{tiny_dir}/documents.parquet")
    benchmark = pq.read_table(f"{tiny_dir}/benchmark.parquet")
    first_doc = input_table.to_pylist()[0]
    injected_texts = {
        9001: "12 345 !!!",
        9002: first_doc["text"],
        9003: benchmark["text"][0].as_py(),
    }
    rows = [
        {**first_doc, "doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    documents = pa.concat_tables(
        [input_table, pa.Table.from_pylist(rows, input_table.schema)]
    )
    data_dir = corpora.write_data_dir(
        tmp_path, documents=documents, benchmark=benchmark
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_table.column_names
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_counts.append(Counter(docs_df.toArrow()["doc_id"].to_pylist()))
    *filtered, mixed, sharded = stage_counts
    assert [sorted(injected_texts.keys() & doc_ids) for doc_ids in filtered] == [
        [9002, 9003],
        [9003],
        [],
    ]
    assert len(filtered[0]) >= 0.98 * len(input_table) and len(
        filtered[-1]
    ) >= 0.7 * len(input_table)
    assert set(mixed) < set(filtered[-1]) and 1 < max(mixed.values()) <= 3
    assert sharded == mixed and docs_df.columns == [*input_table.column_names, "shard"]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), docs_df)


def test_mixed_and_sharded_rows_preserve_mix_order(
    spark, tiny_dir, tmp_path, as_if_large
):
    docs_df = read_table(spark, tiny_dir, "documents")
    sizes_df = mixing.compute_document_sizes(docs_df)
    sources_df = mixing.compute_source_sizes(sizes_df).withColumn(
        "weight", (F.col("source_no") - 1) % 3 + 1
    )
    segments_df = mixing.build_mix(
        sizes_df, mixing.with_token_targets(sources_df)
    ).join(sizes_df, "doc_id")
    sampled_tokens = Counter()
    for segment in segments_df.orderBy("slot", "offset").collect():
        sampled_tokens[segment.doc_id, segment.epoch, segment["size"]] += segment.tokens
    expected = [
        doc_id
        for (doc_id, _, size), tokens in sampled_tokens.items()
        if 2 * tokens >= size
    ]

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, tiny_dir)
    output_dir = str(tmp_path / "mixed")
    mixed_df.write.parquet(output_dir)
    assert pq.read_table(output_dir)["doc_id"].to_pylist() == expected
    for df in (spark.read.parquet(output_dir), mixed_df):
        sharded_rows = corpus_pipeline.place_on_shards(spark, df, tiny_dir).collect()
        shard_by_doc_id = {row.doc_id: row.shard for row in sharded_rows}
        assert [row.doc_id for row in sharded_rows] == sorted(
            expected, key=shard_by_doc_id.get
        )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.keep_known_languages, {0: 2, 1: 2, 4: 2}),
        (corpus_pipeline.drop_near_duplicates, {0: 1, 2: 1, 4: 1}),
        (corpus_pipeline.drop_benchmark_leaks, dict.fromkeys(range(5), 2)),
        (corpus_pipeline.mix_sources, {0: 3, 1: 3, 4: 1}),
        (corpus_pipeline.place_on_shards, {**dict.fromkeys(range(5), 2), None: 5}),
    ],
)
def test_stage_handles_edge_case_rows(spark, tiny_dir, stage, expected):
    rows = [
        (0, "Some words", "en", None),
        (1, "some  words", None, "a"),
        (2, None, "en", "a"),
    ]
    rows += [(3, "", None, None), (4, "other long words " * 100_000, "en", "b")]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    docs_df = corpora.add_noise_rows_and_columns(docs_df)
    actual = stage(spark, docs_df, tiny_dir).drop("shard").toArrow()
    assert Counter(actual["doc_id"].to_pylist()) == expected
    assert actual.column_names == docs_df.columns
    assert {
        value
        for name in corpora.CONFLICTING_COLUMNS
        for value in actual[name].to_pylist()
    } == {"mine"}


@pytest.mark.parametrize(
    "job",
    [
        queries.chat_texts,
        queries.tokenized_documents,
        queries.source_mix,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.document_shards,
        queries.secret_spans,
        queries.benchmark_overlap,
        queries.corpus_languages,
        queries.simhash_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_result(spark, nothing_dir, job):
    assert job(spark, nothing_dir).collect() == []
