"""Tests for SimHash fingerprints and vantage-point trees, checked against brute-force reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rolesift.llm import near_copies
from rolesift.llm.kernels import vantage_trees
from rolesift.llm.kernels.fingerprints import fingerprint
from rolesift.llm.kernels.vantage_trees import ShardForest, leaves, build_band_metrics
from rolesift.llm.near_copies import SimHash
from rolesift.runtime import create_local_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, prose, with_conflicting_columns
from tests.llm.plain_versions import reference_components, reference_fingerprint
from tests.support import collect_sorted_tuples


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate random fingerprints, including chains a few bits apart, a dense cluster and many that share a band."""
    rng, fingerprints = random.Random(seed), [0, (1 << 64) - 1, 1 << 63]

    def flip_bits(bits: int, max_flips: int, bit_width: int = 64) -> int:
        return bits ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), rng.randint(0, max_flips))
        )

    while len(fingerprints) < count:
        fingerprints += [
            rng.getrandbits(64),
            flip_bits(rng.choice(fingerprints), 6),
            flip_bits(fingerprints[-1], 6),
            rng.getrandbits(40),
        ]
    return fingerprints + [
        flip_bits(fingerprints[3], 5, bit_width=20) for _ in range(count // 10)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aA bÉé\t\n\x0b\x0c\r\x1c\x85\xa0🚀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = (
        prose(random.Random(0), 200_000)
        + " " * 2_000_000
        + "x" * 2_000_000
        + " the end"
    )
    assert fingerprint(text.encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_every_pair_within_max_distance_shares_a_leaf(monkeypatch, max_distance):
    monkeypatch.setattr(vantage_trees, "LEAF_POINTS", 24)
    points = np.unique(
        np.array(make_clustered_fingerprints(max_distance, 1000), np.uint64)
    )
    forest = ShardForest(
        points[::5], max_distance, shard_points=20, most_points=40, most_nodes=200
    )
    trees, shards, routed_points = map(np.concatenate, zip(*forest.route(points)))
    shares_leaf = np.zeros((len(points), len(points)), bool)
    for tree, shard in set(zip(trees, shards)):
        points_in_shard = routed_points[shards == shard]
        for leaf in leaves(
            points_in_shard, build_band_metrics(max_distance)[tree], max_distance
        ):
            indices = np.searchsorted(points, points_in_shard[leaf])
            shares_leaf[np.ix_(indices, indices)] = True
    assert shares_leaf[np.bitwise_count(points[:, None] ^ points) <= max_distance].all()
    assert len(set(shards)) > 10


def test_candidate_pair_fraction_decreases_with_more_points():
    def compute_candidate_fraction(count: int) -> float:
        points = np.random.default_rng(0).integers(0, 1 << 64, count, np.uint64)
        return (
            sum(
                len(leaf) ** 2
                for metric in build_band_metrics(4)
                for leaf in leaves(points, metric, 4)
            )
            / count**2
        )

    assert (
        compute_candidate_fraction(100_000)
        < 0.04
        < compute_candidate_fraction(10_000) / 3
    )


def test_connected_components_across_shards_match_brute_force(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_copies, "SMALLEST_SHARD", 50)
    fingerprints = make_clustered_fingerprints(1, 2000)
    fingerprints += [fingerprints[10]] * 300
    rows = list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    components_df = SimHash().components(
        create_local_df(spark, rows, "doc_id bigint, fingerprint bigint")
    )
    assert sorted(components_df["doc_id", "component_id"].collect()) == list(
        enumerate(reference_components(fingerprints))
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(2)
    text, other_text, null_id_text = (prose(rng, 4000) for _ in range(3))
    rows = [
        (5, text + " postscript"),
        (8, text),
        (8, text),
        (None, text),
        (2, None),
        (1, " \n"),
        (3, ""),
    ]
    rows += [(9, other_text), (9, other_text), (None, null_id_text)]
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    expected = list(
        zip([doc_id for doc_id, _ in rows], [5, 5, 5, 5, 1, 1, 1, 9, 9, None])
    )
    assert collect_sorted_tuples(SimHash().find(docs).drop("fingerprint")) == sorted(
        expected, key=repr
    )

    deduplicated_df = SimHash().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df["doc_id", "text"]) == sorted(
        [rows[0], rows[5], rows[7], rows[9]], key=repr
    )
