"""Tests for the pivot index, checked against a brute-force all-pairs comparison."""

from math import comb, inf, nan
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from sheetmart.llm import embedding_dedup
from sheetmart.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from tests.llm import corpora
from tests.support.results import assert_same_rows

# Group size -> cosine similarity to a shared center. The first group forms a clique;
# the second is an outer ring that is only partly connected.
COSINE_BY_GROUP_SIZE = {1500: 0.998, 60: 0.982}


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly this cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def run_duplicate_search(
    spark, vectors: np.ndarray, labels: np.ndarray, index=PivotIndex()
):
    """Return the search result sorted by vec_id and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32)
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    result = find_near_duplicate_vectors(
        spark.createDataFrame(table), index=index
    ).toArrow()
    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    return result.sort_by("vec_id").to_pandas(), adjacency & ~np.eye(
        len(labels), dtype=bool
    )


@pytest.mark.parametrize("length", [3, 8, 64, 384])
def test_finds_pairs_just_above_threshold_but_not_below(spark, length):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(600, length)))
    neighbors = [
        rotate_to_cosine(base[:400], 0.9801, rng),
        rotate_to_cosine(base[400:], 0.9799, rng),
    ]
    result, adjacency = run_duplicate_search(
        spark, np.vstack([base, *neighbors]), np.arange(1200) % 3
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.96 * adjacency.sum() >= 0.96 * 800


def test_counts_each_edge_once_in_dense_cluster_and_chain(spark, as_if_large):
    rng = np.random.default_rng(0)
    center = normalize_vectors(rng.normal(size=(1, 64)))
    cluster = rotate_to_cosine(center.repeat(200, axis=0), 0.9995, rng)
    chain = [normalize_vectors(rng.normal(size=(1, 64)))]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.988, rng))
    vectors = np.vstack(
        [rng.normal(size=(300, 64)), cluster, center.repeat(100, axis=0), *chain]
    )
    order = rng.permutation(len(vectors))
    result, adjacency = run_duplicate_search(
        spark, vectors[order], np.zeros(len(order), int), PivotIndex(block=50)
    )
    components = corpora.find_connected_components(
        range(len(order)), zip(*np.nonzero(adjacency))
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.tolist() == list(components.values())
    assert result.kept.equals(result.vec_id == result.component_id)


@pytest.mark.parametrize(("block", "rim_blocks"), [(100, 1), (25, 3)])
def test_clique_members_are_compared_only_with_vectors_outside_clique(
    spark, monkeypatch, block, rim_blocks
):
    rng = np.random.default_rng(0)
    center = normalize_vectors(rng.normal(size=(1, 64)))
    rings = [
        rotate_to_cosine(center.repeat(size, 0), cosine, rng)
        for size, cosine in COSINE_BY_GROUP_SIZE.items()
    ]
    monkeypatch.setattr(
        embedding_dedup, "_tiles", tiles_spy := Mock(wraps=embedding_dedup._tiles)
    )
    index = PivotIndex(posted=8, block=block)
    result, adjacency = run_duplicate_search(
        spark, np.vstack(rings), np.zeros(sum(COSINE_BY_GROUP_SIZE), int), index
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    num_postings = comb(index.posted, 2) * sum(COSINE_BY_GROUP_SIZE)
    assert tiles_spy(*tiles_spy.call_args.args).count() < 2 * rim_blocks * num_postings


@pytest.mark.parametrize("columns", [12, 16, 100, 8192])
def test_nearest_pivots_match_stable_sort_with_ties(columns):
    distances = np.random.default_rng(0).normal(size=(50, columns)).round(1)
    expected = np.argsort(distances, kind="stable")[:, :12]
    assert (embedding_dedup._argsort_smallest_k(distances, 12) == expected).all()


def test_fetches_embeddings_only_for_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(3000, 256)))
    monkeypatch.setattr(
        embedding_dedup, "_by_tile", by_tile_spy := Mock(wraps=embedding_dedup._by_tile)
    )
    result, _ = run_duplicate_search(
        spark,
        np.vstack([base, rotate_to_cosine(base[:100], 0.999, rng)]),
        np.zeros(3100),
    )
    postings_df, fetched_df = [call.args[0] for call in by_tile_spy.call_args_list]
    assert "embedding" not in postings_df.columns and postings_df.count() > 1500
    assert result.n_links.sum() == 200 <= fetched_df.count() < 220


def test_invalid_and_mismatched_vectors_have_no_duplicates(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(vector, "a") for vector in invalid_vectors * 2] + [([1.0, 2.0], None)] * 2
    rows += [([1.0, 2.0], "b"), ([1.0, 2.0, 0.0], "a"), ([-1.0, -2.0], "a")]
    num_singletons = len(rows)
    rows += [([scale, 2 * scale], "a") for scale in (1.0, 1.0, 1e300, 1e-300)]
    schema = "vec_id long, embedding array<double>, label string"
    vectors_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], schema
    )
    expected = [(i, 0, i, True) for i in range(num_singletons)]
    expected += [
        (i, 3, num_singletons, i == num_singletons)
        for i in range(num_singletons, len(rows))
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            corpora.add_noise_rows_and_columns(vectors_df, "vec_id")
        ),
        expected,
    )
