"""Tests for vector search and connected components, validated against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rolesift.kernels import vector_blocks
from rolesift.kernels.ceiling_tree import Tree
from rolesift.kernels.vector_blocks import Tile
from rolesift.operators import tiles, vector_search
from rolesift.operators.approximate_search import LeaderTreeConfig, approximate_matches
from rolesift.operators.components import connected_components
from rolesift.operators.vector_search import best_matches, spanning_links
from tests import brute_force
from tests.support import assert_tables_equal, measured


def vectors(spark, matrix: np.ndarray):
    rows = [
        (vector_id, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for vector_id, row in enumerate(matrix)
    ]
    return spark.createDataFrame(
        rows, "id bigint, term_ids array<int>, values array<int>"
    )


def make_sparse_vector_table(matrix: np.ndarray, id_col: str) -> pa.Table:
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1)).astype(np.int32)
    term_ids, values = (
        pa.ListArray.from_arrays(offsets, flat_values)
        for flat_values in (columns, matrix[rows, columns])
    )
    return pa.table(
        {id_col: np.arange(len(matrix)), "term_ids": term_ids, "values": values}
    )


def make_text_vectors(seed: int, size: int, n_topics: int) -> np.ndarray:
    """Generate L2-normalized word counts over a 400-word vocabulary, each drawn from one of `n_topics` job topics."""
    topic_word_probs = np.random.default_rng(0).dirichlet([0.03] * 400, n_topics)
    rng = np.random.default_rng(seed)
    counts = rng.multinomial(150, topic_word_probs[rng.integers(0, n_topics, size)])
    return counts / np.linalg.norm(counts, axis=1, keepdims=True)


@pytest.fixture
def products(monkeypatch) -> list[int]:
    """Record the number of dot products computed at each search step, for both items and bounds."""
    counts = []
    original_leaf_products = Tile.leaf_products
    original_bound_products = Tree._products

    def leaf_products_spy(self, probes, rows, leaf):
        counts.append(len(rows) * len(leaf.members))
        return original_leaf_products(self, probes, rows, leaf)

    def bound_products_spy(self, probes, rows):
        counts.append(2 * len(rows) * len(self.children))
        return original_bound_products(self, probes, rows)

    monkeypatch.setattr(Tile, "leaf_products", leaf_products_spy)
    monkeypatch.setattr(Tree, "_products", bound_products_spy)
    return counts


def make_topic_word_counts(seed: int, size: int) -> np.ndarray:
    """Generate word counts sampled from 12 synthetic topics."""
    topic_word_probs = np.random.default_rng(0).dirichlet([0.1] * 60, 12)
    rng = np.random.default_rng(seed)
    return np.array(
        [
            rng.multinomial(20, topic_word_probs[topic])
            for topic in rng.integers(0, 12, size)
        ]
    )


@pytest.fixture(params=["shared", "tiled"])
def small_blocks(request, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_CELLS", 200)
    monkeypatch.setattr(vector_blocks, "LEAF_ITEMS", 3)
    monkeypatch.setattr(tiles, "TILE_ROWS", 25)
    monkeypatch.setattr(vector_search, "CELL_ITEMS", 40)
    if request.param == "tiled":
        request.getfixturevalue("no_broadcasts")


def test_best_matches_are_exact_and_break_ties_by_lowest_id(spark, small_blocks):
    rng = np.random.default_rng(1)
    probes = rng.integers(0, 2, (70, 5))
    items = rng.integers(-2, 2, (60, 5))
    expected = {
        (probe, item, float(dot_products[item]), ranking)
        for probe, dot_products in enumerate(probes @ items.T)
        for ranking, item in enumerate(np.argsort(-dot_products, kind="stable")[:8], 1)
        if dot_products[item] > 0
    }
    actual = best_matches(vectors(spark, probes), vectors(spark, items), 8)
    assert sorted(actual.collect()) == sorted(expected)


def test_search_stays_exact_while_pruning_most_cells(spark, monkeypatch, no_broadcasts):
    probes = make_topic_word_counts(3, 60)
    items = make_topic_word_counts(4, 600)
    original_within_cells = tiles.within_cells
    probes_per_cell = []

    def within_cells_spy(probes_df, items_df, reducer):
        probes_per_cell.append(
            probes_df.count() / items_df.select("cell").distinct().count()
        )
        return original_within_cells(probes_df, items_df, reducer)

    monkeypatch.setattr(tiles, "within_cells", within_cells_spy)
    monkeypatch.setattr(vector_search, "CELL_ITEMS", 50)
    monkeypatch.setattr(vector_search, "SAMPLE_PER_CELL", 20)
    actual = (
        best_matches(vectors(spark, probes), vectors(spark, items), 3)
        .orderBy("id", "ranking")
        .collect()
    )

    assert [row.match_id for row in actual] == list(
        np.argsort(-probes @ items.T, kind="stable")[:, :3].flat
    )
    assert probes_per_cell[-1] < len(probes) / 2


def test_best_matches_dot_product_ratio_is_low_and_decreases_with_size(products):
    product_ratios = []
    for size in (5000, 20_000):
        probes = make_text_vectors(1, 400, size // 50)
        items = make_text_vectors(2, size, size // 50)
        actual = Tile(make_sparse_vector_table(items, "match_id")).best_matches(
            make_sparse_vector_table(probes, "id"), 5, ["id"], ["match_id"]
        )
        expected = np.argsort(-(probes @ items.T).round(9), kind="stable")[:, :5]
        assert actual["match_id"].to_pylist() == list(expected.flat)
        product_ratios.append(sum(products) / len(probes) / size)
        products.clear()
    assert product_ratios[1] < min(0.1, product_ratios[0])


def test_spanning_links_dot_product_ratio_is_low_and_decreases_with_size(products):
    product_ratios = []
    for size in (5000, 20_000):
        weights = make_text_vectors(3, size, 100)
        keywords = (weights > np.sort(weights)[:, [-21]]).astype(float)
        edges = Tile(make_sparse_vector_table(keywords, "match_id")).spanning_links(
            make_sparse_vector_table(keywords[:300], "id"), 10
        )
        all_pairs = [
            (int(a), int(b))
            for a, b in zip(*np.nonzero(keywords[:300] @ keywords.T >= 10))
        ]
        spanning_pairs = list(
            zip(edges["node"].to_pylist(), edges["anchor"].to_pylist())
        )
        assert brute_force.min_component_ids(
            spanning_pairs
        ) == brute_force.min_component_ids(all_pairs)
        product_ratios.append(sum(products) / 300 / size)
        products.clear()
    assert product_ratios[1] < min(0.1, product_ratios[0])


def test_duplicate_vectors_add_no_extra_dot_products(products):
    duplicates = np.repeat(make_text_vectors(4, 1, 1), 20_000, axis=0)
    actual = Tile(make_sparse_vector_table(duplicates, "match_id")).best_matches(
        make_sparse_vector_table(duplicates[:500], "id"), 2, ["id"], ["match_id"]
    )
    assert actual["match_id"].to_pylist() == [0, 1] * 500 and sum(products) < 1000


def test_spanning_links_preserve_connected_components(spark, small_blocks):
    binary_vectors = (np.random.default_rng(2).random((150, 40)) < 0.1).astype(int)
    all_pairs = [
        (int(a), int(b))
        for a, b in zip(*np.nonzero(binary_vectors @ binary_vectors[:60].T >= 3))
    ]
    roots = connected_components(
        spanning_links(
            vectors(spark, binary_vectors), vectors(spark, binary_vectors[:60]), 3
        )
    )
    expected = [
        (node, root)
        for node, root in brute_force.min_component_ids(all_pairs).items()
        if node != root
    ]
    assert sorted(roots.collect()) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 600)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node bigint, anchor bigint")
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in brute_force.min_component_ids(edges).items()
        if node != root
    }


@pytest.mark.parametrize(
    ("items", "levels"), [(1000, 0), (10**6, 1), (10**9, 2), (10**12, 3)]
)
def test_tree_depth_grows_to_limit_cell_size(items, levels):
    sizes = LeaderTreeConfig().level_sizes(items)
    assert len(sizes) == levels and items / max(sizes, default=1) <= 4000


@pytest.mark.parametrize("fan_out", [1024, 6])
def test_cluster_pruning_is_nearly_exact_with_one_third_duplicates(spark, fan_out):
    items = make_topic_word_counts(1, 3000)
    probes = make_topic_word_counts(2, 100)
    items[::3], probes[0], probes[1], items[1] = items[0], items[0], 0, 0
    idf = np.linspace(0, 2, 60)
    unit_vectors = [
        counts
        * idf
        / np.maximum(np.linalg.norm(counts * idf, axis=1, keepdims=True), 1e-9)
        for counts in (probes, items)
    ]
    cosines = unit_vectors[0] @ unit_vectors[1].T

    matches = approximate_matches(
        vectors(spark, probes),
        vectors(spark, items),
        10,
        list(idf),
        LeaderTreeConfig(20, fan_out),
    )
    actual = matches.orderBy("id", "ranking").toPandas()
    assert list(actual["product"]) == pytest.approx(cosines[actual.id, actual.match_id])
    assert list(actual.match_id[actual.id == 0]) == list(range(0, 30, 3))
    assert 1 not in set(actual.id) and not actual.duplicated(["id", "match_id"]).any()
    assert actual["product"].sum() >= 0.97 * np.sort(cosines)[:, -10:].sum()


def test_deep_tree_traversal_avoids_shuffles_and_matches_non_broadcast_result(
    spark, request
):
    probes = vectors(spark, make_topic_word_counts(2, 50))
    items = vectors(spark, make_topic_word_counts(1, 3000))
    idf = list(np.linspace(0, 2, 60))
    tree_config = LeaderTreeConfig(20, 6)
    assert len(tree_config.level_sizes(3000)) == 2
    with measured(spark) as metrics:
        broadcast_result = approximate_matches(
            probes, items, 3, idf, tree_config
        ).toArrow()
    # Items are shuffled twice: once for deduplication and once to co-locate them with the probes.
    assert 2 * 3000 <= metrics.rows_shuffled < 4 * 3000
    request.getfixturevalue("no_broadcasts")
    assert_tables_equal(
        approximate_matches(probes, items, 3, idf, tree_config), broadcast_result
    )


def test_ranks_only_candidates_that_can_improve_top_k(monkeypatch, products):
    ranked_block_sizes = []
    original_highest = vector_blocks._highest
    monkeypatch.setattr(
        vector_blocks,
        "_highest",
        lambda block, k: ranked_block_sizes.append(block.size)
        or original_highest(block, k),
    )
    rng = np.random.default_rng(5)
    probes = rng.integers(0, 2, (200, 60))
    items = rng.random((4000, 60)) * (rng.random((4000, 60)) < 0.3)
    actual = Tile(make_sparse_vector_table(items, "match_id")).best_matches(
        make_sparse_vector_table(probes, "id"), 5, ["id"], ["match_id"]
    )
    assert actual["match_id"].to_pylist() == list(
        np.argsort(-(probes @ items.T).round(9), kind="stable")[:, :5].flat
    )
    assert sum(ranked_block_sizes) < sum(products) / 4
