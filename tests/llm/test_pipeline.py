"""Tests for the corpus pipeline on synthetic documents with injected toxic text and duplicates."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from rolesift.runtime import create_local_df
from tests.llm.corpora import (
    insulting,
    prose,
    with_conflicting_columns,
    write_data_folder,
)
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(0)
CLEAN_TEXTS = {doc_id: prose(RNG, 3000 if doc_id < 10 else 60) for doc_id in range(200)}
TOXIC_TEXTS = {doc_id: insulting(RNG, 60) for doc_id in range(200, 260)}
DUPLICATE_TEXTS = {
    300: CLEAN_TEXTS[0].upper(),
    301: CLEAN_TEXTS[1] + " postscript",
    302: TOXIC_TEXTS[200],
}
LONG_TEXT = prose(RNG, 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, CLEAN_TEXTS[20]),
    (4, CLEAN_TEXTS[20]),
    (None, CLEAN_TEXTS[21]),
]


def make_document_rows(id_text_pairs) -> list[tuple]:
    return [(doc_id, text, None, None, None) for doc_id, text in id_text_pairs]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    labels = [(doc_id, 1, int(doc_id in TOXIC_TEXTS)) for doc_id in range(250)]
    documents = make_document_rows(
        (CLEAN_TEXTS | TOXIC_TEXTS | DUPLICATE_TEXTS).items()
    )
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


def test_drops_toxic_and_duplicate_documents_and_encodes_the_rest(spark, folder):
    # With one source and a budget as large as the corpus, the mixture uses each document once.
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == [*range(1, 200), 300]
    assert all(row.n_tokens == len(row.ids) > 60 for row in rows)


def test_mixing_upsamples_small_source_and_downsamples_large_source(spark, folder):
    rows = [
        (doc_id, CLEAN_TEXTS[doc_id], "en", "src1" if doc_id < 30 else "src2", 0)
        for doc_id in range(10, 110)
    ]
    mixture_rows = corpus_pipeline.mixed(
        spark, create_local_df(spark, rows, DOCUMENTS_SCHEMA), folder
    ).collect()
    assert Counter(row.source for row in mixture_rows) == {"src1": 40, "src2": 60}
    assert set(map(tuple, mixture_rows)) <= set(rows)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [1, 2, 3, 4, 4, None]),
        ("exact_dedup", [2, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("mix_sources", [1, 2, 3, 4, 4, None]),
        ("sentencepiece", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, folder, name, kept):
    docs = with_conflicting_columns(
        create_local_df(spark, make_document_rows(EDGE_CASE_ROWS), DOCUMENTS_SCHEMA)
    )
    docs = docs.selectExpr(
        "*", "'mine' AS epoch", "'mine' AS domain", "'mine' AS document"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name == "sentencepiece":
        assert [
            doc_id
            for doc_id, _ in collect_sorted_tuples(result_df["doc_id", "n_tokens"])
        ] == kept
    else:
        rows_by_id = {row.doc_id: tuple(row) for row in docs.collect()}
        assert result_df.dtypes == docs.dtypes and collect_sorted_tuples(result_df) == [
            rows_by_id[doc_id] for doc_id in kept
        ]


def test_run_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch):
    calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            calls.append(condition)
            return docs.filter(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id < 5"))
    failing_condition = "assert_true(doc_id < 3, 'stopped for the test') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_condition))],
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run(spark, folder, f"{tmp_path}/out")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id > 1"))],
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, folder, f"{tmp_path}/out").collect()
    ) == [2, 3, 4]
    assert calls == ["doc_id < 5", failing_condition, "doc_id > 1"]
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, write_data_folder(tmp_path), f"{tmp_path}/out")


def test_run_does_not_resume_after_labels_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    for labels in ([(1, 1, 0), (2, 1, 1)], [(2, 1, 1), (1, 1, 0)]):
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, labels=labels), f"{tmp_path}/out"
        )
    with pytest.raises(ValueError, match="labels"):
        corpus_pipeline.run(
            spark,
            write_data_folder(tmp_path, labels=[(1, 1, 1), (2, 1, 0)]),
            f"{tmp_path}/out",
        )


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).collect() == []
