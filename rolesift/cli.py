"""Command-line interface. Each command maps to a job function, with options derived from its parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rolesift.jobs import (
    exports,
    ingest,
    keywords,
    lexicons,
    reports,
    role_banks,
    scoring,
    title_classifiers,
    watch,
)
from rolesift.operators.encoding import ENCODINGS
from rolesift.plans.catalog import QUERIES
from rolesift.runtime import start_session
from rolesift.sources.inputs import POSTING_FORMATS
from rolesift.sources.tables import superseded_folders, write_table
from rolesift.streaming.postings import publish_keywords


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a data directory, and write its result if an output path is given."""
    result = QUERIES[name](spark, data)
    return write_table(result, output) if output else result


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the directories of a table's old versions, which can be deleted once no running job reads them."""
    for version_dir in superseded_folders(spark, table):
        print(version_dir)


COMMANDS: dict[str, Callable] = {
    "load-exports": ingest.load_exports,
    "clean-postings": ingest.write_clean_postings,
    "create-store": ingest.create_store,
    "merge-recrawls": ingest.merge_recrawls,
    "load-dictionaries": lexicons.load_dictionaries,
    "extend-lexicon": lexicons.extend_lexicon,
    "refit-lexicon": lexicons.refit_lexicon,
    "grow-lexicon": lexicons.grow_lexicon,
    "build-keywords": keywords.build_keywords,
    "build-keyword-state": keywords.build_keyword_state,
    "refresh-keywords": keywords.refresh_keywords,
    "train-title": title_classifiers.train_title,
    "train-titles": title_classifiers.train_titles,
    "publish-titles": title_classifiers.publish_titles,
    "train-bank": role_banks.train_bank,
    "train-mllib-bank": role_banks.train_mllib_bank,
    "deploy-models": role_banks.deploy_models,
    "deploy-titles": role_banks.deploy_titles,
    "import-classifier": role_banks.import_classifier,
    "screen": scoring.screen,
    "match": scoring.match,
    "try-text": scoring.try_text,
    "match-supplied": scoring.match_supplied,
    "match-titles": scoring.match_titles,
    "score-vectors": scoring.score_vectors,
    "report-matches": reports.report_matches,
    "evaluate-models": reports.evaluate_models,
    "export-postings": exports.export_postings,
    "export-title-counts": exports.export_title_counts,
    "export-keywords": exports.export_keywords,
    "export-examples": exports.export_examples,
    "watch-resumes": watch.watch_resumes,
    "watch-exports": watch.watch_exports,
    "watch-postings": watch.watch_postings,
    "publish-keywords": publish_keywords,
    "query": run_query,
    "list-superseded": list_superseded,
}

OPTIONS: dict[str, dict[str, Any]] = {
    "best": {"help": "most titles per request"},
    "class_id": {"help": "class number of the title, 0 for the most frequent"},
    "classifiers": {"help": "output folder of train-titles"},
    "compact": {"help": "write the whole store anew instead of only its changes"},
    "data": {"help": "folder with the input tables as <name>.parquet"},
    "dictionaries": {"help": "folder of word-and-count text files"},
    "encoding": {
        "help": "whose keywords encode an example: the target's or its own title's",
        "choices": ENCODINGS,
    },
    "every": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "exports": {"help": "folder of the crawler's export files"},
    "files_per_batch": {"help": "most files in one batch"},
    "format": {"help": "how the postings are stored", "choices": POSTING_FORMATS},
    "frequent_above": {"help": "a frequent title has more postings than this"},
    "id_column": {"help": "the column that identifies a text"},
    "keywords": {"help": "keywords per title"},
    "kind": {"help": "which kind of file or model to take"},
    "l1_share": {"help": "L1 part of the penalty"},
    "lexicon": {"help": "table of word and freq"},
    "max_iterations": {"help": "most steps of the optimiser"},
    "min_documents": {"help": "documents that must hold a vocabulary word"},
    "model": {"help": "model folder"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(QUERIES),
        "metavar": "QUERY",
    },
    "negative_share": {
        "help": "negatives per positive, at most 1 (default: drawn for each title)",
        "type": float,
    },
    "output": {"help": "folder for the results"},
    "passes": {"help": "how often to segment and recount"},
    "penalty": {"help": "strength of the elastic net"},
    "place": {"help": "which frequent title to train for, 0 for the largest"},
    "postings": {"help": "table or folder of raw postings"},
    "recrawls": {"help": "table of later visits to adverts"},
    "replace": {"help": "supersede a model that is already saved"},
    "report": {"help": "which report to write", "choices": list(reports.MATCH_REPORTS)},
    "result": {"help": "what to keep", "choices": list(watch.RESUME_STREAMS)},
    "resumes": {"help": "table or drop folder of résumés"},
    "role": {"help": "name of the role that the model recognises"},
    "role_models": {"help": "table of keyword models"},
    "roles": {"help": "role names in bank order", "nargs": "+"},
    "samples": {"help": "table of labelled token lists"},
    "seed": {"help": "fixes all draws"},
    "slots": {"help": "the model's keywords in slot order", "nargs": "+"},
    "source": {"help": "folder of a saved MLlib logistic regression"},
    "state": {"help": "folder of a keyword build that can be refreshed"},
    "store": {"help": "folder of the stored postings"},
    "table": {"help": "a table, store or model folder written by another command"},
    "targets_per_wave": {"help": "models that are fitted and saved together"},
    "text": {"help": "the text of a résumé"},
    "text_column": {"help": "the column that holds the text"},
    "titles": {"help": "titles in bank order", "nargs": "+"},
    "token_column": {"help": "the column that the supplied models read"},
    "train_share": {"help": "share of the examples used for fitting"},
    "vectors": {"help": "table of vector_id and features"},
    "vocabulary": {"help": "most words in the vocabulary"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options["command"]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rolesift").setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_arguments(COMMANDS[command], options)
        result = COMMANDS[command](start_session(command), **job_kwargs)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"rolesift {command}: {error}\n")
    for df in result if isinstance(result, tuple) else [result]:
        if df is not None:
            df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters such as ``Limits`` get one option per field."""
    parser = argparse.ArgumentParser(
        prog="rolesift",
        description="Keyword profiles of job titles and résumé matching.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            is_dataclass = dataclasses.is_dataclass(parameter.default)
            defaults = (
                vars(parameter.default)
                if is_dataclass
                else {parameter.name: parameter.default}
            )
            for option, default in defaults.items():
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    **_build_option_spec(option, default),
                )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _build_job_arguments(job: Callable, options: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(config := parameter.default):
            kwargs[parameter.name] = dataclasses.replace(
                config, **{field: options[field] for field in vars(config)}
            )
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _build_option_spec(name: str, default: Any) -> dict[str, Any]:
    spec = OPTIONS[name]
    if default is inspect.Parameter.empty:
        return {**spec, "required": True}
    if default is None:
        return spec
    if default is False:
        return {**spec, "action": "store_true"}
    return {
        **spec,
        "type": type(default),
        "default": default,
        "help": f"{spec['help']} (default: {default})",
    }
