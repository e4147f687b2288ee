"""Test that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from rolesift.operators.approximate_search import LeaderTreeConfig, approximate_matches
from rolesift.plans import keywords, scoring, similarity, words
from tests import brute_force


def test_term_spread(spark, tables):
    exact = (
        tables.table("title_counts")
        .to_pandas()
        .groupby("term")
        .tf.agg(["sum", "count"])
    )
    result = (
        keywords.approx_term_spread(spark, tables.folder)
        .toPandas()
        .set_index("term")
        .sort_index()
    )
    assert result.total_count.to_dict() == exact["sum"].to_dict()
    is_close = (result.approx_titles - exact["count"]).abs() <= np.maximum(
        1, exact["count"] / 10
    )
    assert (
        is_close.mean() >= 0.999
        and is_close[exact["count"] >= 100].all()
        and result.approx_titles.min() >= 1
    )


def test_score_quantiles(spark, tables):
    scores = tables.table("resume_role_scores").to_pandas()
    result = (
        scoring.approx_role_score_quantiles(spark, tables.folder)
        .orderBy("pct")
        .toPandas()
    )
    assert set(result.role_name) == set(scores.role_name)
    for role, rows in result.groupby("role_name"):
        values = scores.probability[scores.role_name == role].round(12)
        assert list(rows.pct) == [25, 50, 75, 90, 99] and set(rows.n_requests) == {
            len(values)
        }
        assert rows.probability.is_monotonic_increasing
        for pct, quantile in zip(rows.pct, rows.probability.round(12)):
            assert (values == quantile).any()
            assert (values < quantile).sum() <= (pct + 0.5) / 100 * len(values) + 1
            assert (values <= quantile).sum() >= (pct - 0.5) / 100 * len(values) - 1


@pytest.mark.parametrize(
    ("fan_out", "least_share"),
    [(LeaderTreeConfig.fan_out, 0.97), (7, 0.9)],
    ids=["flat", "deep"],
)
def test_approximate_search_scores_are_close_to_exact_top_k(
    spark, tables, monkeypatch, fan_out, least_share
):
    if fan_out != LeaderTreeConfig.fan_out:
        monkeypatch.setattr("rolesift.operators.approximate_search.CELL_GROWTH", 1)
        deep_search = partial(
            approximate_matches, tree=LeaderTreeConfig(fan_out=fan_out)
        )
        monkeypatch.setattr(
            "rolesift.operators.similarity.approximate_matches", deep_search
        )
    idf = tables.mapping("title_vocabulary", "term", "idf")
    requests = tables.mapping("segment_resumes", "request_id", "tokens")
    postings = tables.mapping("posting_words", "posting_id", "words")
    posting_vectors = brute_force.normalized_tfidf_matrix(list(postings.values()), idf)
    posting_indices = {key: i for i, key in enumerate(postings)}
    result = (
        similarity.approx_postings_for_resumes(spark, tables.folder)
        .orderBy("ranking")
        .toPandas()
    )
    matches_by_request = dict(list(result.groupby("request_id")))
    score_ratios = []
    assert (
        not result.duplicated(["request_id", "posting_id"]).any()
        and (result.similarity > 0).all()
    )
    for request_id, vector in zip(
        requests, brute_force.normalized_tfidf_matrix(list(requests.values()), idf)
    ):
        cosines = posting_vectors @ vector
        assert (request_id in matches_by_request) == (cosines.max() > 0)
        if request_id in matches_by_request:
            rows = matches_by_request[request_id]
            sort_keys = list(zip(-rows.similarity.round(9), rows.posting_id))
            assert (
                sort_keys == sorted(sort_keys)
                and list(rows.ranking) == list(range(1, 11))[: len(rows)]
            )
            assert list(rows.similarity) == pytest.approx(
                [cosines[posting_indices[key]] for key in rows.posting_id]
            )
            score_ratios.append(
                rows.similarity.sum() / np.partition(cosines, -10)[-10:].sum()
            )
    assert np.mean(score_ratios) >= least_share


def test_title_clusters(spark, tables):
    weights = tables.table("unit_title_weights").to_pandas()
    weights = weights.pivot(index="title", columns="term", values="weight").fillna(0)
    result = (
        similarity.cluster_titles(spark, tables.folder)
        .toPandas()
        .set_index("title")
        .sort_index()
    )
    assert (
        list(result.index) == list(weights.index)
        and result.cluster_id.between(0, 19).all()
    )
    vectors = weights.to_numpy()
    centroids = weights.groupby(result.cluster_id).mean()
    assigned_sq_dist = (
        (vectors - centroids.loc[result.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids.to_numpy()],
        axis=0,
    )
    assert result.squared_distance.to_numpy() == pytest.approx(
        assigned_sq_dist, abs=1e-9
    )
    assert (
        assigned_sq_dist.sum() <= 0.88 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.97


def test_oov_segmentation_preserves_text_and_reduces_single_char_tokens(spark, tables):
    lexicon = tables.mapping("base_words", "word", "freq")
    result = dict(words.segment_unlisted_words(spark, tables.folder).collect())

    def count_oov_chars(token_lists) -> int:
        chars = [
            token
            for tokens in token_lists
            for token in tokens
            if len(token) == 1 and token not in lexicon
        ]
        return sum("\u4e00" <= char <= "\u9fff" for char in chars)

    descriptions = tables.mapping("clean_postings", "posting_id", "description")
    assert {key: "".join(tokens) for key, tokens in result.items()} == descriptions
    assert (
        count_oov_chars(result.values())
        <= count_oov_chars(row["tokens"] for row in tables.rows("segment_postings")) / 2
    )


def test_merged_oov_tokens_appear_in_reference_segmentation(spark, given):
    lexicon = given.mapping("base_words", "word", "freq")
    reference_words = {
        token for row in given.rows("role_samples") for token in row["tokens"] or []
    }
    tokens = [
        token
        for row in words.segment_unlisted_words(spark, given.folder).collect()
        for token in row.tokens
    ]
    merged_tokens = [
        token
        for token in tokens
        if len(token) > 1 and not token.isascii() and token not in lexicon
    ]
    assert np.mean([token in reference_words for token in merged_tokens]) > 0.9
