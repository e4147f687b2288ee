"""Tests for token budgets against hand-computed values, and for sampling against a sequential pass over epochs."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit

from rolesift.functions.values import deterministic_uniform
from rolesift.llm.mixing import Recipe, compute_token_budgets, build_mixture, word_count
from rolesift.runtime import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_tuples

SIZES_SCHEMA = "doc_id bigint, lang string, source string, n_tokens bigint"
RECIPE = Recipe(
    domains={"novels": "books"},
    domain_weights={"web": 3, "books": 1},
    language_weights={"en": 2},
    source_weights={"spam": 0},
    max_epochs=1.0,
)
LEAVES = [
    ("en", "blogs", 100),
    ("en", "crawl", 1000),
    ("de", "crawl", 700),
    ("en", "novels", 5000),
    ("fr", "spam", 900),
]


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        (400, [100, 100, 100, 100, 0]),
        # The 100-token shortfall in blogs is reallocated to the English crawl only.
        (800, [100, 300, 200, 200, 0]),
        # The overall 100-token shortfall in English is reallocated to German, not to the books domain.
        (2400, [100, 1000, 700, 600, 0]),
        (4000, [100, 1000, 700, 2200, 0]),
        (10**12, [100, 1000, 700, 5000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_parent_level(
    spark, tokens, budgets
):
    docs = create_local_df(
        spark, [(doc_id, *leaf) for doc_id, leaf in enumerate(LEAVES)], SIZES_SCHEMA
    )
    budgets_df = compute_token_budgets(
        docs, replace(RECIPE, tokens=tokens), col("n_tokens")
    )
    assert {
        (row.lang, row.source, row.tokens): row.budget for row in budgets_df.collect()
    } == dict(zip(LEAVES, budgets))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_selects_shortest_epoch_prefix_that_fills_each_leaf_budget(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    config = replace(RECIPE, max_epochs=2.5, seed=7)
    sources = rng.choices(["crawl", "blogs", "novels", "spam"], [20, 1, 3, 2], k=1500)
    rows = [
        (doc_id, rng.choice(["en", "en", "de"]), source, rng.randint(1, 99))
        for doc_id, source in enumerate(sources)
    ]
    docs = create_local_df(spark, rows, SIZES_SCHEMA).repartition(3 + broadcasts)

    remaining_budgets = {
        (row.lang, row.source): row.budget
        for row in compute_token_budgets(docs, config, col("n_tokens")).collect()
    }
    assert sum(remaining_budgets.values()) == sum(row[3] for row in rows)
    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    expected = []
    for row in epochs_df.orderBy(
        "epoch", deterministic_uniform(config.seed, "epoch", "epoch", "doc_id")
    ).collect():
        if remaining_budgets[row.lang, row.source] > 0:
            remaining_budgets[row.lang, row.source] -= row.n_tokens
            expected.append((row.doc_id, row.epoch))

    mixture_df = build_mixture(docs, config, col("n_tokens"))["doc_id", "epoch"]
    assert sorted(mixture_df.collect()) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert "Python" not in get_executed_plan(mixture_df)


def test_mixture_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, None, "a b"),
        (1, None, None, "a b"),
        (None, "", "", "c\td e"),
        (2, "", None, None),
    ]
    rows += [(3, "en", "crawl", long_text), (4, "de", "crawl", " ")]
    docs = with_conflicting_columns(
        create_local_df(
            spark, rows, "doc_id bigint, lang string, source string, text string"
        )
    )
    mixture_df = build_mixture(
        docs.withColumn("epoch", lit("mine")), Recipe(tokens=1000), word_count()
    )
    assert mixture_df.columns == [*docs.columns, "domain", "leaf_budget", "epoch"]

    epochs_by_doc = defaultdict(list)
    for doc_id, text, epoch in collect_sorted_tuples(
        mixture_df["doc_id", "text", "epoch"]
    ):
        epochs_by_doc[doc_id, text].append(epoch)
    assert epochs_by_doc == {
        (1, "a b"): [0, 0, 1, 1],
        (None, "c\td e"): [0, 1],
        (2, None): [0, 1],
        (3, long_text): [0],
    }


@pytest.mark.parametrize(
    "settings",
    [{"tokens": -1}, {"max_epochs": float("inf")}, {"source_weights": {"a": -1}}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)
