"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import re

import pytest

from rolesift import cli
from rolesift.sources.dictionaries import restore_dictionaries
from rolesift.sources.tables import read_table
from tests.made_up import CSV_HEADER, WORDS_BY_DOMAIN
from tests.support import assert_tables_equal, collect_sorted_tuples


def run_cli(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and f"rolesift {command}" in capsys.readouterr().out


def test_pipeline_from_crawler_export_to_verdicts(spark, tmp_path):
    # Synthetic inputs: a crawler export, a dictionary and two resumes.
    postings = ["产品经理,3y,[产品需求分析", "后端开发,1y,[Java数据库开发"] * 120
    records = [f"{i},{posting}" for i, posting in enumerate(postings)]
    (tmp_path / "postings.csv").write_text("\n".join([CSV_HEADER, *records]))
    (tmp_path / "terms.dict").write_text("数据库 \t 9\n")
    words = [(word, 9) for word in ("产品", "需求", "分析", "开发")]
    spark.createDataFrame(words, "word string, freq bigint").write.parquet(
        f"{tmp_path}/base"
    )
    resumes = [(1, "我做产品需求分析"), (2, "我做Java数据库开发")]
    spark.createDataFrame(
        resumes, "request_id bigint, resume_text string"
    ).write.parquet(f"{tmp_path}/resumes")
    lexicon_dir = tmp_path / "lexicon"
    train_dir = tmp_path / "trained"

    run_cli(
        "extend-lexicon",
        lexicon=tmp_path / "base",
        dictionaries=tmp_path / "terms.dict",
        output=lexicon_dir,
    )
    source = {"postings": tmp_path / "postings.csv", "format": "crawler-csv"}
    run_cli(
        "train-title",
        **source,
        lexicon=lexicon_dir,
        output=train_dir,
        place=1,
        min_documents=1,
        keywords=3,
        penalty=0.01,
    )
    run_cli(
        "screen",
        resumes=tmp_path / "resumes",
        lexicon=lexicon_dir,
        model=train_dir / "model",
        output=tmp_path / "verdicts",
    )
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/verdicts")["request_id", "role_name", "verdict"]
    ) == [
        (1, "后端开发", "not suitable"),
        (2, "后端开发", "suitable"),
    ]


def test_vectors_are_scored_with_deployed_models(spark, awkward, tmp_path):
    run_cli(
        "deploy-models",
        role_models=awkward.path("role_models"),
        model=tmp_path / "model",
        kind="screen",
    )
    run_cli(
        "score-vectors",
        vectors=awkward.path("feature_vectors"),
        model=tmp_path / "model",
        output=tmp_path / "out",
    )
    assert_tables_equal(
        read_table(spark, f"{tmp_path}/out"), awkward.table("score_feature_vectors")
    )


def test_try_text_prints_verdict_for_each_role(spark, awkward, tmp_path, capsys):
    run_cli(
        "deploy-models",
        role_models=awkward.path("role_models"),
        model=tmp_path,
        kind="bank",
    )
    run_cli(
        "try-text",
        text="，".join(WORDS_BY_DOMAIN["backend"][:3]),
        lexicon=awkward.path("base_lexicon"),
        model=tmp_path,
    )
    verdicts = re.findall(
        r"(\w+)\|.*\| *((?:not )?suitable)\|", capsys.readouterr().out
    )
    assert [role for role, verdict in verdicts if verdict == "suitable"] == [
        "backend"
    ] and len(verdicts) == 4


@pytest.mark.parametrize(
    ("report", "query"),
    [("shortlists", "shortlist_candidates"), ("overlap", "role_overlap")],
)
def test_report_from_saved_model_matches_reference_query(
    spark, awkward, tmp_path, report, query
):
    folders = {name: tmp_path / name for name in ("model", "dictionaries", "output")}
    restore_dictionaries(
        spark.read.parquet(awkward.path("domain_dict_lines")),
        str(folders["dictionaries"]),
    )
    run_cli(
        "deploy-models", role_models=awkward.path("role_models"), model=folders["model"]
    )
    inputs = {
        "resumes": awkward.path("resumes"),
        "lexicon": awkward.path("base_lexicon"),
    }
    run_cli("report-matches", report=report, **inputs, **folders)
    assert_tables_equal(read_table(spark, str(folders["output"])), awkward.table(query))


def test_evaluates_model_bank_with_unfitted_role(spark, awkward, tmp_path):
    samples_path = awkward.path("role_samples")
    cli.main(
        [
            "train-bank",
            f"--samples={samples_path}",
            f"--output={tmp_path}",
            "--roles",
            "backend",
            "unheard of",
        ]
    )
    run_cli(
        "evaluate-models",
        samples=samples_path,
        model=tmp_path / "model",
        output=tmp_path,
    )

    outcomes = {
        row.role_name: row
        for row in read_table(spark, f"{tmp_path}/outcomes").collect()
    }
    decision_threshold_row = (
        read_table(spark, f"{tmp_path}/curves")
        .filter("cutoff > 0")
        .orderBy("cutoff")
        .first()
    )
    assert outcomes["unheard of"].n_total == 0
    assert (
        decision_threshold_row.n_accepted
        == outcomes["backend"].true_pos + outcomes["backend"].false_pos
    )


def test_query_command_writes_result(spark, awkward, tmp_path):
    run_cli("query", name="index_titles", data=awkward.folder, output=tmp_path)
    assert_tables_equal(read_table(spark, str(tmp_path)), awkward.table("index_titles"))


def test_deploying_over_existing_model_exits_with_error(
    spark, awkward, tmp_path, capsys
):
    run_cli("deploy-models", role_models=awkward.path("role_models"), model=tmp_path)
    with pytest.raises(SystemExit) as exc_info:
        run_cli(
            "deploy-models", role_models=awkward.path("role_models"), model=tmp_path
        )
    assert (
        exc_info.value.code == 1
        and "already holds a saved model" in capsys.readouterr().err
    )
