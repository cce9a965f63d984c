"""Tests for the balance and stability of the shard lookup table, and for shard assignment."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sheetmart.llm import queries
from sheetmart.llm.sharding import TABLE_SIZE, assign_shards, build_lookup_table
from tests.llm import corpora
from tests.support.results import assert_same_rows


def test_shards_claim_first_free_preferred_slot_in_round_robin_order():
    size, preferences = 13, {}
    for shard in (2, 5, 9):
        offset = xxhash.xxh64_intdigest(b"offset %d" % shard) % size
        stride = xxhash.xxh64_intdigest(b"stride %d" % shard) % (size - 1) + 1
        preferences[shard] = [(offset + step * stride) % size for step in range(size)]
    shard_by_slot = {}
    for shard in ([2, 5, 9] * size)[:size]:
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    assert build_lookup_table([9, 2, 5, 2], size).tolist() == [
        shard_by_slot[slot] for slot in range(size)
    ]


@pytest.mark.parametrize("shards", [1, 7, 64, 1000])
def test_slot_counts_per_shard_differ_by_at_most_one(shards):
    assert np.ptp(np.bincount(build_lookup_table(shards), minlength=shards)) <= 1


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(64)
    after = build_lookup_table(set(range(64)) - {17})
    assert ((before != after) & (before != 17)).mean() < 0.01


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), ([-1], 7), (2, 9), (2, 2**31 - 1)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_writes_each_document_to_its_assigned_shard(spark, tmp_path):
    texts = [*corpora.EDGE_CASE_TEXTS * 3, "long " * 500_000]
    data_dir = corpora.write_data_dir(
        tmp_path, documents=corpora.make_document_table(texts)
    )
    sharded_df = queries.document_shards(spark, data_dir, str(tmp_path / "shards"))
    hashes = [
        xxhash.xxh64_intdigest(i.to_bytes(8, "little"), 42) for i in range(len(texts))
    ]
    shards = build_lookup_table(queries.NUM_SHARDS)[
        np.array(hashes, np.uint64).view(np.int64) % TABLE_SIZE
    ]
    expected = list(zip(range(len(texts)), texts, shards.tolist()))
    assert_same_rows(sharded_df.select("doc_id", "text", "shard"), expected)
    assert len(list(tmp_path.glob("shards/shard=*"))) == len(set(shards))


def test_assign_shards_avoids_shuffle_and_preserves_rows_and_columns(
    spark, as_if_large
):
    input_df = corpora.add_noise_rows_and_columns(
        spark.range(50).toDF("doc_id")
    ).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(input_df, 4)
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(sharded_df.drop("shard"), input_df.drop("shard"))
    assert (
        sharded_df.select("doc_id", "shard").filter("shard < 4").distinct().count()
        == 51
    )
