"""Near-duplicate vector detection using a pivot-permutation index.

Each vector is represented by its nearest pivots, ordered by distance, and added to one posting list
for each pair of its top pivots. Vectors that share a posting list and enough pivots are candidates,
and a candidate pair is linked if its double-precision cosine similarity meets the threshold.
Posting lists store only permutations; embeddings are joined in only for postings with a candidate.

Cost is linear in the size of a large duplicate group. Identical vectors are indexed once. Vectors
within half the threshold angle of an oversized list's centroid form a *clique*: the triangle
inequality guarantees they are all linked, so they are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.batches import (
    Batches,
    matrix_to_list_array,
    group_bounds,
    list_array_to_matrix,
    rebatch_by_key,
)
from sheetmart.llm.components import connected_components, union_edges
from sheetmart.operators.joins import skew_aware_join
from sheetmart.sources.scratch import materialize

COSINE_THRESHOLD = 0.98
_SCORES_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. The defaults give about 99% recall at a cosine similarity of 0.98.

    Pivots are seeded random directions, so the chance of finding a pair depends only on its angle,
    and pivots cannot concentrate in a dense cluster and separate its members. Increasing `pivots`
    shortens posting lists; increasing `posted` and decreasing `min_shared` improves recall at
    lower similarities.
    """

    pivots: int = 8192
    nearest: int = 12
    posted: int = 5
    min_shared: int = 4
    block: int = 512
    seed: int = 42

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of the `nearest` pivots for each row, ordered by distance.

        Low-dimensional vectors use fewer pivots, since the pivots would otherwise be closer to
        each other than linked vectors are.
        """
        dim = vectors.shape[1]
        shape = max(self.nearest, min(self.pivots, 8 << dim // 2)), dim
        pivots = _l2_normalize(
            np.random.default_rng(self.seed).standard_normal(shape)
        ).astype(np.float32)
        chunks = np.array_split(
            vectors, len(vectors) * self.pivots // _SCORES_PER_BATCH + 1
        )
        distances = (
            -_l2_normalize(rows).astype(np.float32) @ pivots.T for rows in chunks
        )
        return np.concatenate(
            [_argsort_smallest_k(chunk, self.nearest) for chunk in distances]
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` (first in its component) for each `vec_id`.

    `vectors` must have `vec_id`, `embedding` and `label` columns. Only vectors with the same label
    and dimension are compared. A row is never linked if its label is null or its vector is null,
    empty, all zeros or contains a null or non-finite element. Identical vectors are always linked
    and are indexed once. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    rows = _with_space_and_digest(vectors)
    members = materialize(
        rows.groupBy("vec_id").agg(F.max("identity").alias("identity"))
    )
    nodes = _with_cliques(
        materialize(_build_nodes(rows, members, index)), threshold, index
    )
    tiles = _by_tile(_tiles(nodes, index))
    candidates = materialize(
        tiles.mapInArrow(partial(_filter_candidate_postings, index=index), tiles.schema)
    )
    embeddings = nodes.select("node", "copies", "embedding")
    candidate_vectors = _by_tile(candidates.join(embeddings, "node"))
    verify = partial(_verify_candidates, threshold=threshold, index=index)
    matches = materialize(
        candidate_vectors.mapInArrow(verify, "node long, root long, links long")
    )
    edges = matches.select("node", "root").union(nodes.select("node", "clique"))
    node_results = (
        nodes.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "identity",
            (F.coalesce("links", F.lit(0)) + F.col("surely_linked") - 1).alias(
                "n_links"
            ),
            F.coalesce("root", "node").alias("root"),
        )
    )
    component_id = F.coalesce("root", "vec_id")
    return skew_aware_join(members, node_results, "identity", left_id="vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _with_space_and_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key `space` and the content hash `identity` (null for invalid rows)."""
    vector = F.col("embedding").cast("array<double>")
    space = F.concat(
        F.size(vector).cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = space.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    hashes = [F.xxhash64(F.lit(salt), space, "embedding") for salt in ("high", "low")]
    digest = F.unhex(F.format_string("%016x%016x", *hashes))
    return vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        "embedding",
        space.alias("space"),
        F.when(is_valid, digest).alias("identity"),
    )


def _build_nodes(rows: DataFrame, members: DataFrame, index: PivotIndex) -> DataFrame:
    """Deduplicate vectors, adding `node` (minimum id), `copies` (count) and `permutation`."""

    @F.arrow_udf("array<int>")
    def compute_permutations(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        permutations = np.empty((len(embeddings), index.nearest), np.int32)
        for dim in np.unique(dims):
            mask = dims == dim
            permutations[mask] = index.permutations(
                list_array_to_matrix(embeddings.filter(mask))
            )
        return matrix_to_list_array(permutations)

    duplicate_groups = members.groupBy("identity").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    deduplicated = (
        rows.drop("vec_id")
        .dropDuplicates(["identity"])
        .join(duplicate_groups, "identity")
    )
    return deduplicated.withColumn("permutation", compute_permutations("embedding"))


def _build_postings(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Explode each node into one row per posting `list`; `second` is the list's higher pivot."""
    posted_pivots = F.sort_array(F.slice("permutation", 1, index.posted))
    pivot_pairs = [
        F.struct(posted_pivots[i].alias("first"), posted_pivots[j].alias("second"))
        for i, j in combinations(range(index.posted), 2)
    ]
    postings = nodes.select("*", F.inline(F.array(*pivot_pairs)))
    return postings.withColumn("list", _key("first", "second", "space"))


def _with_cliques(nodes: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Add `clique` (the minimum node id in the node's clique, or null) and `surely_linked`.

    `surely_linked` is the number of vectors in the clique, or `copies` for a node without one.
    """

    @F.arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [_l2_normalize(row.values.to_numpy()[None])[0] for row in embeddings]
        )

    postings = _build_postings(nodes, index)
    oversized_lists = materialize(
        postings.groupBy("list").count().filter(F.col("count") > index.block)
    )
    if oversized_lists.isEmpty():
        return nodes.selectExpr(
            "*", "bigint(NULL) AS clique", "copies AS surely_linked"
        )
    longest_list = F.max_by("list", F.struct("count", "list")).alias("home")
    oversized_postings = skew_aware_join(
        postings, oversized_lists, "list", "inner", left_id="node"
    )
    assigned = oversized_postings.groupBy("node").agg(longest_list).join(nodes, "node")
    assigned = materialize(
        assigned.select("node", "copies", "home", normalize("embedding").alias("unit"))
    )
    dim_sums = (
        assigned.select("home", F.posexplode("unit"))
        .groupBy("home", "pos")
        .agg(F.sum("col"))
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "sum(col)")))["sum(col)"]
    centroids = materialize(dim_sums.groupBy("home").agg(centroid.alias("centre")))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    is_near_centroid = _dot("unit", "centre") > half_angle_cosine * F.sqrt(
        _dot("centre", "centre")
    )
    members = skew_aware_join(
        assigned, centroids, "home", "inner", left_id="node"
    ).filter(is_near_centroid)
    clique_aggs = F.min("node").alias("clique"), F.sum("copies").alias("surely_linked")
    cliques = materialize(members.groupBy("home").agg(*clique_aggs))
    members = skew_aware_join(
        members.select("node", "home"), cliques, "home", "inner", left_id="node"
    )
    joined = nodes.join(members.drop("home"), "node", "left")
    return materialize(
        joined.withColumn("surely_linked", F.coalesce("surely_linked", "copies"))
    )


def _tiles(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Assign postings to tiles of up to about two blocks, skipping lists with nothing to compare.

    Long lists are hash-partitioned into blocks, and each pair of blocks forms a tile, so no
    candidate pair is missed. A list's largest oversized clique gets dedicated blocks, which are
    paired with all other blocks but not with each other.
    """
    posting_cols = ["second", "node", "clique", "permutation"]
    postings = _build_postings(nodes, index).select("list", *posting_cols)
    clique_size = F.when(
        F.col("clique").isNotNull() & (F.col("count") > index.block), F.col("count")
    )
    list_stats = (
        postings.groupBy("list", "clique")
        .count()
        .groupBy("list")
        .agg(
            F.max_by("clique", clique_size).alias("largest"),
            F.coalesce(F.max(clique_size), F.lit(0)).alias("in_largest"),
            F.sum("count").alias("length"),
        )
    )
    list_stats = materialize(list_stats.filter("length > greatest(1, in_largest)"))
    n_regular_blocks = F.ceil((F.col("length") - F.col("in_largest")) / index.block)
    n_clique_blocks = F.ceil(F.col("in_largest") / index.block)
    in_largest_clique = F.col("clique") == F.col("largest")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_largest_clique, n_regular_blocks + F.pmod(node_hash, n_clique_blocks)
    )
    block = block.otherwise(F.pmod(node_hash, n_regular_blocks))
    other_block = F.col("other")
    n_paired_blocks = n_regular_blocks + F.when(in_largest_clique, 0).otherwise(
        n_clique_blocks
    )
    tile_key = _key(F.least(block, other_block), F.greatest(block, other_block), "list")
    return (
        skew_aware_join(postings, list_stats, "list", "inner", left_id="node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            tile_key.alias("tile"),
            F.signum(block - other_block).alias("side"),
            *posting_cols
        )
    )


def _by_tile(postings: DataFrame) -> DataFrame:
    return postings.repartition("tile").sortWithinPartitions("tile", "side", "node")


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _key(*parts: Column | str) -> Column:
    return F.concat_ws(":", *parts)


def _argsort_smallest_k(distances: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` smallest values, ordered by value.

    The minima of disjoint row segments give an upper bound, so only a few values need sorting.
    """
    n_cols = distances.shape[1]
    segment_starts = np.arange(0, n_cols, max(1, n_cols // (4 * count)))
    upper_bound = np.sort(np.minimum.reduceat(distances, segment_starts, axis=1))[
        :, count - 1, None
    ]
    rows, cols = np.divmod(np.flatnonzero(distances <= upper_bound), n_cols)
    cols = cols[np.lexsort((distances[rows, cols], rows))]
    return cols[
        np.searchsorted(rows, np.arange(len(distances)))[:, None] + np.arange(count)
    ]


def _filter_candidate_postings(batches: Batches, index: PivotIndex) -> Batches:
    """Keep only postings that belong to a candidate pair within their tile."""
    for batch in rebatch_by_key(batches, "tile"):
        has_candidate = np.zeros(len(batch), bool)
        for tile, left, right in _iter_cross_clique_pairs(batch, index):
            has_candidate[tile.start + left] = has_candidate[tile.start + right] = True
        yield batch.filter(has_candidate)


def _verify_candidates(
    batches: Batches, threshold: float, index: PivotIndex
) -> Batches:
    """Check candidates' cosine similarity and yield each linked node's root and link count per tile."""
    for batch in rebatch_by_key(batches, "tile"):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for tile, left, right in _iter_cross_clique_pairs(batch, index):
            unit_vectors = _l2_normalize(list_array_to_matrix(batch["embedding"][tile]))
            is_match = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
            left = left[is_match]
            right = right[is_match]
            tile_roots = np.arange(len(unit_vectors))
            union_edges(tile_roots, left, right)
            roots[tile] = tile.start + tile_roots
            np.add.at(link_counts[tile], left, copies[tile][right])
            np.add.at(link_counts[tile], right, copies[tile][left])
        result = pa.record_batch(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        )
        yield result.filter(link_counts > 0)


def _iter_cross_clique_pairs(
    batch: pa.RecordBatch, index: PivotIndex
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice and tile-relative pair indices of each tile with cross-clique candidates."""
    cliques = batch["clique"].fill_null(batch["node"]).to_numpy()
    sides = batch["side"].to_numpy()
    second_pivots = batch["second"].to_numpy()
    permutations = list_array_to_matrix(batch["permutation"])
    for start, end in pairwise(group_bounds(batch["tile"])):
        tile = slice(start, end)
        left, right = _candidate_pairs(
            permutations[tile], sides[tile], second_pivots[start], index
        )
        is_cross_clique = cliques[start + left] != cliques[start + right]
        if is_cross_clique.any():
            yield tile, left[is_cross_clique], right[is_cross_clique]


def _candidate_pairs(
    permutations: np.ndarray, sides: np.ndarray, second_pivot: int, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in a tile that share at least `min_shared` pivots, deduplicated across tiles.

    A pair can appear in several posting lists, so it is emitted only for the list keyed by its two
    lowest shared posted pivots. That is the current list if the pair shares exactly two posted
    pivots up to and including `second_pivot`.
    """
    rows = np.arange(len(permutations))
    pivots, local_ids = np.unique(permutations, return_inverse=True)
    local_ids = local_ids.reshape(permutations.shape)
    posted_ids = local_ids[:, : index.posted]
    inverted_index = np.zeros((2, len(pivots), len(rows)), np.uint8)
    inverted_index[0, local_ids, rows[:, None]] = 1
    inverted_index[1, posted_ids, rows[:, None]] = pivots[posted_ids] <= second_pivot
    n_shared = inverted_index[0, local_ids].sum(axis=1, dtype=np.uint8)
    n_shared_prefix = inverted_index[1, posted_ids].sum(axis=1, dtype=np.uint8)
    order = sides if sides.any() else rows
    return np.nonzero(
        (n_shared >= index.min_shared)
        & (n_shared_prefix == 2)
        & (order[:, None] < order)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
