"""Tests for the corpus queries on the shared dataset, edge-case tables and empty tables."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from rolesift.llm import queries
from rolesift.llm.__main__ import main
from rolesift.sources.tables import read_table
from tests import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, read_parquet_rows, write_data_folder
from tests.llm.plain_versions import (
    cosines,
    reference_components,
    reference_fingerprint,
    validate_and_compute_recall,
)
from tests.support import assert_tables_equal


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_reference_sql(folder: str, table: str, sql: str):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection.sql(sql).arrow().read_all()


def test_archived_pages_match_reference_sql(spark, given, tmp_path):
    pages = [tuple(row.values()) for row in read_parquet_rows(given.folder, "pages")]
    truncated_copies = [
        (-1 - i, url, text[: i * 99])
        for i, (_, url, text) in enumerate(pages[:40])
        if text
    ]
    folder = write_data_folder(
        tmp_path, pages=[*pages, *truncated_copies, (-100, None, None)]
    )
    expected = run_reference_sql(folder, "pages", queries.ARCHIVED_PAGES_SQL)
    assert "revisit" in expected["record_type"].to_pylist()
    assert_tables_equal(
        queries.archive_pages(spark, folder).drop("record_bytes"), expected
    )


def test_exact_duplicates_match_reference_sql(spark, given):
    expected = run_reference_sql(given.folder, "documents", queries.EXACT_COPIES_SQL)
    assert_tables_equal(queries.group_exact_copies(spark, given.folder), expected)


def test_main_text_matches_article_element_content(spark, given):
    def extract_article(page: str | None) -> str:
        blocks = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        ).split("<p>")
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    texts = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_parquet_rows(given.folder, "pages")
    ]
    expected = sorted((*row, len(row[2])) for row in texts)
    assert sorted(queries.extract_main_text(spark, given.folder).collect()) == expected


def test_near_duplicates_match_brute_force(spark, given):
    docs = sorted(
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_parquet_rows(given.folder, "documents")
    )
    component_roots = reference_components([fingerprint for _, fingerprint in docs])
    expected = [
        (doc_id, f"{fingerprint:016x}", docs[root][0])
        for (doc_id, fingerprint), root in zip(docs, component_roots)
    ]
    assert sorted(queries.group_near_copies(spark, given.folder).collect()) == expected


def test_token_digests_match_sentencepiece(spark, given):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = []
    for row in read_parquet_rows(given.folder, "documents"):
        ids = reference_tokenizer.encode(row["text"] or "", add_bos=True, add_eos=True)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference_tokenizer.decode(ids).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.encode_documents(spark, given.folder).collect()) == sorted(
        expected
    )


def test_mixture_fills_budgets_proportional_to_domain_weights(spark, given):
    mixture_pdf = queries.mix_sources(spark, given.folder).toPandas().fillna("")
    leaf_stats = mixture_pdf.groupby(["domain", "lang", "source"]).agg(
        budget=("leaf_budget", "max"),
        tokens=("n_tokens", "sum"),
        longest=("n_tokens", "max"),
    )
    total_tokens = sum(
        len((row["text"] or "").encode().split())
        for row in read_parquet_rows(given.folder, "documents")
    )
    assert leaf_stats.budget.sum() == total_tokens
    assert (
        (leaf_stats.tokens - leaf_stats.budget)
        .between(0, leaf_stats.longest, inclusive="left")
        .all()
    )
    domain_fractions = leaf_stats.groupby("domain").budget.sum() / total_tokens
    assert dict(domain_fractions) == pytest.approx(
        queries.MIXTURE_CONFIG.domain_weights, abs=1e-4
    )
    assert not mixture_pdf.duplicated(["doc_id", "epoch"]).any() and set(
        mixture_pdf.epoch
    ) == {0, 1}


@pytest.mark.parametrize(
    ("query", "label", "folds", "held", "threshold"),
    [
        (queries.score_toxicity, "toxic", 4, 2, 0.3),
        (queries.score_quality, "quality", 3, 1, 0.5),
    ],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, given, tmp_path, query, label, folds, held, threshold
):
    docs = read_parquet_rows(given.folder, "documents")
    labels = read_parquet_rows(given.folder, "labels")
    scored_pdf = query(spark, given.folder).orderBy("doc_id").toPandas()
    assert list(scored_pdf.doc_id) == sorted(row["doc_id"] for row in docs)
    assert list(scored_pdf.held_out) == [
        assign_fold(doc_id, folds) == held for doc_id in scored_pdf.doc_id
    ]
    assert scored_pdf.score.between(0, 1).all() and list(scored_pdf.predicted) == list(
        scored_pdf.score >= threshold
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.DataFrame(labels).dropna(subset=label)
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= 0.95
    assert (
        brute_force.roc_auc(
            held_out_pdf[label].to_numpy(), held_out_pdf.score.to_numpy()
        )
        >= 0.95
    )

    corrupted_labels = [
        (
            (row["doc_id"], 0, 1)
            if assign_fold(row["doc_id"], folds) == held
            else tuple(row.values())
        )
        for row in labels
    ]
    folder = write_data_folder(
        tmp_path,
        documents=[(row["doc_id"], row["text"]) for row in docs[::-1]],
        labels=corrupted_labels,
    )
    assert list(
        query(spark, folder).orderBy("doc_id").toPandas().score
    ) == pytest.approx(list(scored_pdf.score))


def test_identifies_languages_of_held_out_documents(spark, given, tmp_path):
    docs = pd.DataFrame(read_parquet_rows(given.folder, "documents"))
    masked_rows = [
        (
            row.doc_id,
            row.text,
            "hidden" if assign_fold(row.doc_id, 3) == 1 else row.lang,
        )
        for row in docs.itertuples()
    ]
    scored_pdf = queries.identify_languages(
        spark, write_data_folder(tmp_path, documents=masked_rows)
    ).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(docs.dropna())
    assert len(scored_pdf) == len(docs) and scored_pdf.score.between(0, 1).all()
    assert set(scored_pdf.lang_pred) <= {"und", *docs.lang}
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.97


def test_nearest_vectors_recall_is_at_least_90_percent(spark, given):
    vectors = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(given.folder, "embeddings")
    )
    exact_scores = cosines(np.array([vector for _, vector in vectors]))
    assert (
        validate_and_compute_recall(
            queries.nearest_vectors(spark, given.folder).collect(),
            exact_scores,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory) -> str:
    """Write six synthetic rows per table, with nulls in every column, a duplicate row and conflicting column names."""
    ids = [0, 0, 50, -100, 150, None]
    long_text = "word " * 400_000
    texts = ["Twice told.", "Twice told.", None, "", long_text, "No id."]
    folder = tmp_path_factory.mktemp("odd")
    write_data_folder(
        folder,
        documents=list(
            zip(
                ids,
                texts,
                ["en", "en", None, "de", "en", None],
                ["src1", "src1", None, "", "src0", None],
            )
        ),
        labels=list(zip(ids, [1, 1, None, 0, 0, 1], [0, 0, 1, None, 0, 1])),
        pages=list(zip(ids, ["a", "a", None, "", "b", "c"], texts)),
        embeddings=list(zip(ids, [[1, 0], [1, 0], None, [1, 1], [0, 0], [0, 1]])),
    )
    for file in folder.iterdir():
        table = pq.read_table(file)
        for name in {
            *CONFLICTING_COLUMNS,
            *"label lot held_out text toxic n_tokens domain epoch".split(),
        } - {*table.column_names}:
            table = table.append_column(name, pa.array(["mine"] * len(table)))
        pq.write_table(table, file)
    return str(folder)


@pytest.mark.parametrize("query", queries.QUERIES.values())
def test_queries_handle_edge_case_rows(spark, odd_folder, query):
    result = query(spark, odd_folder).toArrow()
    ids = sorted(result[0].to_pylist(), key=repr)
    assert "mine" not in [value for row in result.to_pylist() for value in row.values()]
    if query is queries.nearest_vectors:
        assert ids == [-100, -100, 0]
    elif query is queries.mix_sources:
        assert ids == [0] * 4 + [150] + [50] * 2 + [None] * 2
    else:
        assert ids == [-100, 0, 0, 150, 50, None]


@pytest.mark.parametrize("query", queries.QUERIES.values())
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_data_folder(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, tmp_path):
    folder = write_data_folder(tmp_path, documents=[(1, "Twice"), (2, "twice")])
    main(["group_exact_copies", "--data", folder, "--output", f"{tmp_path}/out"])
    assert dict(read_table(spark, f"{tmp_path}/out")["doc_id", "kept"].collect()) == {
        1: False,
        2: True,
    }
