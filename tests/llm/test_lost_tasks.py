"""Tests that job results are unchanged when every Python task fails once after partial output."""

import uuid
from itertools import islice

import pytest
from pyspark import TaskContext

from sheetmart.llm import queries
from tests.support.results import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        queries.tokenized_documents,
        queries.source_mix,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.simhash_groups,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    if "," not in spark.sparkContext.master:
        pytest.skip("this session gives a task only one attempt")
    baseline_df = spark.createDataFrame(job(spark, tiny_dir).toArrow())
    original_map_in_arrow = type(baseline_df).mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            if TaskContext.get().attemptNumber() == 0:
                yield from islice(func(batches), 1)
                (tmp_path / uuid.uuid4().hex).touch()
                raise RuntimeError("lost on purpose")
            yield from func(batches)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", map_and_fail_once)
    assert_same_rows(job(spark, tiny_dir), baseline_df)
    assert any(tmp_path.iterdir())
