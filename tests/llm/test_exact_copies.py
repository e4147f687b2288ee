"""Tests for exact deduplication, checked against grouping by full text in Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rolesift.llm import exact_copies
from rolesift.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from rolesift.runtime import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_tuples

LONG_TEXT = "Long é " * 300_000
TEXTS = ["Ab", "aB", "ab ", "É", "é", "Éa", "ÉA", "K", "\N{KELVIN SIGN}", None, "", " "]
TEXTS += [LONG_TEXT + "x", LONG_TEXT + "y", LONG_TEXT.lower() + "X"]
ROWS = [*enumerate(TEXTS), (0, "Ab"), (3, "É"), (None, "ab"), (None, "nameless")]
ROWS += [
    (doc_id, "a third" if doc_id % 3 else f"only {doc_id}")
    for doc_id in range(100, 400)
]


def groups() -> list[list[tuple]]:
    rows_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        rows_by_text[(text or "").encode().lower()].append((doc_id, text))
    return [
        sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
        for rows in rows_by_text.values()
    ]


@pytest.fixture(
    params=[exact_copies.BITMAP_WORDS, 1], ids=["sparse bitmap", "full bitmap"]
)
def docs(spark, request, monkeypatch):
    monkeypatch.setattr(exact_copies, "BITMAP_WORDS", request.param)
    return with_conflicting_columns(
        create_local_df(spark, ROWS, DOCUMENTS_SCHEMA).repartition(3)
    )


def test_find_duplicates_assigns_keep_id_to_every_row(docs):
    expected = [
        (doc_id, rows[-1][0], len(rows), doc_id == rows[-1][0], "mine")
        for rows in groups()
        for doc_id, _ in rows
    ]
    result_df = find_exact_duplicates(docs)
    assert collect_sorted_tuples(
        result_df["doc_id", "keep_id", "group_size", "kept", "digest"]
    ) == sorted(expected, key=repr)
    assert set(result_df.columns) == {"doc_id", "keep_id", "kept", *CONFLICTING_COLUMNS}


def test_drop_duplicates_keeps_one_complete_row_per_text(docs):
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df) == sorted(
        (rows[-1] + ("mine",) * len(CONFLICTING_COLUMNS) for rows in groups()), key=repr
    )
    assert "Python" not in get_executed_plan(deduplicated_df)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    prefix = "s" * exact_copies.PREFIX_CHARACTERS
    texts = ["own length", "abc", "xyz", prefix + "1", prefix + "2"]
    hashed_df = exact_copies._add_candidate_digests(
        make_documents_df(spark, texts), "digest"
    ).filter("digest IS NOT NULL")
    assert collect_sorted_tuples(hashed_df.select("doc_id")) == [(3,), (4,)]
