"""Tests for SimHash clustering, checked against brute force, and for covering mask guarantees."""

import random
from itertools import combinations

import pytest
import xxhash

from sheetmart.llm import queries, simhash
from tests.llm import corpora
from tests.support.results import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in corpora.split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return corpora.find_connected_components(fingerprints, edges)


def assert_matches_reference(spark, data_dir: str) -> None:
    fingerprints = {
        i: reference_fingerprint(text)
        for i, text in corpora.read_texts(data_dir).items()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in reference_groups(fingerprints).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = simhash.covering_masks(radius)
    refined_masks = {mask: simhash.refine_mask(mask, radius) for mask in masks}
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        disjoint_masks = [mask for mask in masks if not mask & difference]
        assert disjoint_masks
        assert all(
            any(not refined & difference for refined in refined_masks[mask])
            for mask in disjoint_masks
        )


def test_refined_masks_bound_bucket_size():
    masks = [
        refined
        for mask in simhash.covering_masks(3)
        for refined in simhash.refine_mask(mask, 3)
    ]
    assert min(mask.bit_count() for mask in masks) >= 48


def test_sample_documents_match_reference(spark, sample_dir):
    assert_matches_reference(spark, sample_dir)


def test_edge_case_long_and_tied_texts_match_reference(spark, tmp_path):
    long_text = corpora.generate_random_text(random.Random(0), 120_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a b c d",
        "A  B\nC d",
        "ONE",
        long_text,
        long_text.replace("w1234", "x"),
    ]
    table = corpora.make_document_table(texts)
    assert_matches_reference(spark, corpora.write_data_dir(tmp_path, documents=table))


def test_oversized_buckets_do_not_lose_edges(spark, as_if_large):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(63)
    bit_flips = [
        rng.sample(range(0, 63, 2), rng.choice([0, 0, 4, 5, 6, 7])) for _ in range(700)
    ]
    fingerprints = {
        i: base_fingerprint ^ sum(1 << bit for bit in bits)
        for i, bits in enumerate(bit_flips)
    }
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    actual_df = simhash.cluster_fingerprints(fingerprints_df, bucket_limit=4).select(
        "doc_id", "component_id"
    )
    expected = reference_groups(fingerprints)
    assert 50 < len(set(expected.values())) < len(set(fingerprints.values())) - 50
    assert_same_rows(actual_df, list(expected.items()))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = corpora.add_noise_rows_and_columns(
        corpora.make_documents_df(spark, ["a b c", "x y z", "A b  c", None, ""])
    )
    expected_df = docs_df.filter("doc_id IN (0, 1, 3)").distinct()
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected_df)
