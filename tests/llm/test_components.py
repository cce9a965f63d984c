"""Tests for connected components, checked against a reference union-find."""

import random
from itertools import chain, pairwise

import pytest

from sheetmart.llm.components import EDGE_SCHEMA, EDGES_PER_TASK, connected_components
from tests.llm.corpora import find_connected_components
from tests.support.results import assert_same_rows


@pytest.mark.parametrize("links_per_task", [EDGES_PER_TASK, 150])
def test_handles_path_star_and_duplicate_edges(spark, links_per_task):
    path = random.Random(0).sample(range(-100, 1000), 120)
    star_edges = [(2**62, leaf) for leaf in range(2000, 2200)]
    edges = [
        *pairwise(path),
        *star_edges,
        (5000, 5001),
        (5001, 5000),
        (5000, 5001),
        (6000, 6000),
    ]
    expected = find_connected_components(chain(*edges), edges)
    actual_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(spark.createDataFrame([], EDGE_SCHEMA)).isEmpty()
