"""Tests for source mixing, checked against reference token targets and a reference schedule."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetmart.llm import mixing, queries
from sheetmart.llm.schedule import build_source_schedule
from tests.llm import corpora
from tests.support.results import assert_same_rows, collect_tuples


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        tokens_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if weights[name] * tokens_per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * tokens_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3.0 * sizes[name]
            del weights[name]


def reference_schedule(block_counts: list[int]) -> list[tuple[int, int, int]]:
    ends = list(accumulate(block_counts))
    num_bits = (sum(block_counts) - 1).bit_length()
    points = [int(f"{index:0{num_bits}b}"[::-1], 2) for index in range(2**num_bits)]
    slots, scheduled_counts = [], Counter()
    for source in (bisect_right(ends, point) for point in points if point < ends[-1]):
        slots.append((len(slots), source, scheduled_counts[source]))
        scheduled_counts[source] += 1
    return slots


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(0)
    sources = ["hot"] * 700 + ["small"] * 30 + ["unwanted"] * 20 + [None] * 150
    rows = [
        (i, source, rng.choice([0, 5, 5, 40, 300])) for i, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


@pytest.fixture(scope="module")
def targets(sizes):
    weight = F.when(~F.col("source").eqNullSafe("unwanted"), 1)
    return mixing.with_token_targets(
        mixing.compute_source_sizes(sizes).withColumn("weight", weight), 50_000
    )


@pytest.mark.parametrize("blocks", [[1], [9000, 0, 3, 1, 4200, 77]])
def test_schedule_follows_van_der_corput_order_and_interleaves_sources_evenly(
    spark, blocks
):
    sources_df = spark.createDataFrame(
        list(enumerate(blocks)), "source_no int, blocks long"
    )
    slots = sorted(collect_tuples(build_source_schedule(sources_df)))
    assert slots == reference_schedule(blocks)
    assert all(
        abs(rank - slot * blocks[source_no] / sum(blocks)) < 6
        for slot, source_no, rank in slots
    )


def test_report_handles_edge_case_texts_and_sources(spark, tmp_path, any_size):
    rng = random.Random(0)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 9,
        *[corpora.generate_random_text(rng, i % 90) for i in range(400)],
    ]
    source_names = (
        ["hot"] * 30 + ["a", "B", "", None, "é", "￿", "\U0001f4da"] + ["mid"] * 9
    )
    rows = [{"text": text, "source": rng.choice(source_names)} for text in texts]
    rows += [
        {"text": "x " * 30_000, "source": "long"},
        {"text": None, "source": "empty"},
    ]
    rows = [{"doc_id": i, **row} for i, row in enumerate(rows)]
    table = pa.Table.from_pylist(rows, corpora.DOCUMENT_SCHEMA)
    data_dir = corpora.write_data_dir(tmp_path, documents=table)
    actual = sorted(queries.source_mix(spark, data_dir).collect())
    assert [row["size"] for row in actual] == [
        len(corpora.split_words(row["text"])) for row in rows
    ]
    total_tokens = Counter()
    sampled_tokens = Counter()
    for row in actual:
        total_tokens[row.source] += row["size"]
        sampled_tokens[row.source] += row.taken
    expected = reference_targets(total_tokens)
    for row in actual:
        assert row.source_size == total_tokens[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert (
            row.taken <= 3 * row["size"]
            and abs(sampled_tokens[row.source] - row.target) <= 0.5
        )


def test_report_slot_assignments_match_schedule(spark, tiny_dir):
    source_by_slot = {}
    for row in queries.source_mix(spark, tiny_dir).collect():
        segments = [
            tuple(map(int, segment.split(":")))
            for segment in row.slots.split(",")
            if segment
        ]
        assert sum(tokens for *_, tokens in segments) == row.taken
        assert all(
            source_by_slot.setdefault(slot, row.source) == row.source
            for slot, *_ in segments
        )
    source_names, block_counts = zip(*sorted(Counter(source_by_slot.values()).items()))
    assert len(source_names) > 1
    assert source_by_slot == {
        slot: source_names[source_no]
        for slot, source_no, _ in reference_schedule(block_counts)
    }


def test_blocks_are_full_and_tokens_are_not_repeated_within_epoch(sizes, targets):
    segments = (
        mixing.build_mix(sizes, targets, 64).join(sizes, "doc_id").toArrow().to_pandas()
    )
    segments = segments.sort_values(["slot", "offset"])
    blocks = segments.groupby("slot").agg({"tokens": "sum", "source_no": "unique"})
    assert blocks.index.tolist() == list(range(len(blocks)))
    assert segments.offset.equals(
        segments.groupby("slot").tokens.cumsum() - segments.tokens
    )
    quotas = dict(
        targets.where("target > 0").select("source_no", F.round("target")).collect()
    )
    tokens_by_source = blocks.tokens.groupby(
        [source_no for (source_no,) in blocks.source_no]
    )
    assert tokens_by_source.sum().to_dict() == quotas and len(quotas) == 3
    assert all(
        (block_sizes.iloc[:-1] == 64).all() for _, block_sizes in tokens_by_source
    )
    end_offsets = segments.groupby(["doc_id", "epoch"]).tokens.cumsum()
    assert (
        segments.first_token.equals(end_offsets - segments.tokens)
        and (end_offsets <= segments["size"]).all()
    )


def test_mix_depends_on_seed_but_not_partitioning(sizes, targets):
    segments = mixing.build_mix(sizes, targets).toArrow()
    assert_same_rows(mixing.build_mix(sizes.repartition(5), targets), segments)
    assert set(mixing.build_mix(sizes, targets, seed=1).toArrow()["doc_id"]) != set(
        segments["doc_id"]
    )


def test_resampling_repeats_documents_in_proportion_to_sampled_tokens(spark):
    docs_df = corpora.add_noise_rows_and_columns(
        corpora.make_documents_df(spark, ["a b c d"] * 4 + [None])
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    assert_same_rows(sizes_df, [(i, None, 4 * (i < 4)) for i in range(5)])
    sampled_tokens_df = sizes_df.withColumn(
        "taken", F.lit([0, 1, 6, 12, 0])[F.col("doc_id").cast("int")]
    )
    resampled_df = mixing.resample_documents(docs_df, sampled_tokens_df)
    assert resampled_df.columns == docs_df.columns
    assert_same_rows(
        resampled_df.select("doc_id", "copies"), [(i, "mine") for i in (2, 2, 3, 3, 3)]
    )
