"""Tests for the vector index, checked against brute-force nearest neighbour search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from rolesift.llm import neighbours
from rolesift.llm.kernels.dimension_scan import Scanner, Vectors
from rolesift.llm.neighbours import IndexSettings, VectorIndex
from rolesift.runtime import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.llm.plain_versions import cosines, validate_and_compute_recall

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_clustered_vectors_need_few_probes_despite_many_duplicates(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(neighbours, "TASK_VALUES", 40 * 100)
    rng = np.random.default_rng(0)
    matrix = 3 * rng.normal(size=(60, 40))[rng.integers(0, 60, 3000)] + rng.normal(
        size=(3000, 40)
    )
    matrix[::3] = matrix[0]
    vectors_df = create_local_df(
        spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA
    )
    index = VectorIndex.build(vectors_df)
    rows = index.search(vectors_df.filter("vec_id % 4 = 0")).collect()

    assert validate_and_compute_recall(rows, cosines(matrix), range(0, 3000, 4)) >= 0.95
    assert [row.vec_id for row in sorted(rows) if row.query_id == 12] == [
        0,
        3,
        6,
        9,
        15,
    ]
    assert index.sizes.sum() == 3000 and index.probes < len(index.sizes) / 5
    assert index.measure_recall(vectors_df) >= 0.95


@pytest.mark.parametrize("count", [0, 500])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, count):
    vectors_df = create_local_df(
        spark,
        list(enumerate(np.random.default_rng(2).normal(size=(count, 24)).tolist())),
        VECTORS_SCHEMA,
    )
    index = VectorIndex.build(vectors_df, IndexSettings(k=3, seed=7))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    index.save(str(tmp_path))
    loaded_index = VectorIndex.load(spark, str(tmp_path))
    actual = sorted(loaded_index.search(queries_df).collect())
    assert (loaded_index.probes, loaded_index.settings) == (
        index.probes,
        index.settings,
    )
    assert len(actual) == count // 10 * 3 and actual == sorted(
        index.search(queries_df).collect()
    )


def test_prunes_most_candidates_early_with_minimal_recall_loss():
    matrix = np.random.default_rng(1).normal(size=(2000, 256))
    matrix[:, 32:] *= 0.1
    scanner = Scanner(256, 32, caution=2.1, seed=0)
    exact_scores = cosines(matrix)[:100]
    blocks = scanner.blocks(Vectors(pa.array(matrix.tolist()), 256))
    kth_scores = np.sort(exact_scores)[:, -5]

    halfway_candidates, _ = scanner.survivors(
        [block[:100] for block in blocks[:4]], blocks[:4], 2 - 2 * kth_scores
    )
    query_indices, candidate_indices = scanner.survivors(
        [block[:100] for block in blocks], blocks, 2 - 2 * kth_scores
    )
    assert len(halfway_candidates) < 0.1 * exact_scores.size
    assert (
        np.count_nonzero(
            exact_scores[query_indices, candidate_indices] >= kth_scores[query_indices]
        )
        >= 495
    )


def test_returns_k_neighbours_when_nearest_vectors_share_query_id():
    matrix = np.random.default_rng(3).normal(size=(300, 48))
    matrix[:20] = matrix[0] + 0.01 * matrix[:20]
    indexed_vectors = pa.table(
        {
            "vec_id": [0] * 20 + list(range(20, 300)),
            "list": [0] * 300,
            "embedding": matrix.tolist(),
        }
    )
    queries = pa.table(
        {"query_id": [0], "lists": [[0]], "embedding": matrix[:1].tolist()}
    )
    result = Scanner(48, 16, caution=2.1, seed=0).scan(indexed_vectors, queries, 5)
    assert (
        result["vec_id"].to_pylist()
        == (20 + np.argsort(-cosines(matrix)[0, 20:])[:5]).tolist()
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [0.0, 1e300]),
        (11, [0.0, 1e-300]),
        (13, [-2.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(
            spark,
            [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors)],
            VECTORS_SCHEMA,
        )
    )
    result_df = VectorIndex.build(vectors_df).search(vectors_df.filter("vec_id <= 11"))
    assert sorted(result_df.collect()) == [
        (10, 1, 11, 0.0),
        (10, 2, 12, 0.0),
        (10, 3, 13, -1.0),
        (11, 1, 12, 1.0),
        (11, 2, 10, 0.0),
        (11, 3, 10, 0.0),
        (11, 4, 13, 0.0),
    ]
