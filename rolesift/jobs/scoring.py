"""Jobs that score stored résumés and vectors with saved models.

Résumés are segmented using ``lexicon``, extended with the words in the optional ``dictionaries`` directory.
Requests that were delivered more than once are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rolesift.jobs.title_classifiers import saved_classifiers
from rolesift.operators import matching, mllib_bank
from rolesift.operators.similarity import find_top_classifiers
from rolesift.runtime import create_local_df
from rolesift.settings import RequestColumns
from rolesift.sources.inputs import (
    load_any_matcher,
    load_matcher,
    load_segmenter,
    read_requests,
)
from rolesift.sources.models import load_bank
from rolesift.sources.tables import read_table, write_table


def screen(
    spark: SparkSession,
    resumes: str,
    lexicon: str,
    model: str,
    output: str,
    dictionaries: str | None = None,
    columns: RequestColumns = RequestColumns(),
) -> DataFrame:
    """Write each request's margin, probability and verdict for every model in a directory to the table ``output``."""
    matcher = load_matcher(spark, lexicon, model, dictionaries)
    return write_table(matcher.screen(read_requests(spark, resumes, columns)), output)


def match(
    spark: SparkSession,
    resumes: str,
    lexicon: str,
    model: str,
    output: str,
    dictionaries: str | None = None,
    columns: RequestColumns = RequestColumns(),
) -> DataFrame:
    """Write each request's probabilities and matched roles, in bank order, to the table ``output``."""
    matcher = load_matcher(spark, lexicon, model, dictionaries)
    return write_table(matcher.match(read_requests(spark, resumes, columns)), output)


def try_text(
    spark: SparkSession,
    text: str,
    lexicon: str,
    model: str,
    dictionaries: str | None = None,
    roles: Sequence[str] | None = None,
) -> DataFrame:
    """Return the verdict of every model in a directory for a single résumé, for manual testing.

    The directory can contain this library's models, or MLlib models as described in ``match_supplied``.
    """
    request_df = create_local_df(
        spark, [(0, text)], "request_id bigint, resume_text string"
    )
    return (
        load_any_matcher(spark, lexicon, model, dictionaries, roles)
        .verdicts(request_df)
        .drop("request_id")
    )


def match_supplied(
    spark: SparkSession,
    resumes: str,
    lexicon: str,
    model: str,
    output: str,
    dictionaries: str | None = None,
    roles: Sequence[str] | None = None,
    token_column: str = mllib_bank.TOKEN_COLUMN,
    columns: RequestColumns = RequestColumns(),
) -> DataFrame:
    """Write each request's matched roles using a directory of saved MLlib models with arbitrary pipeline stages.

    Each model must read ``token_column`` and output a ``prediction``. Pass ``roles`` if the directory has
    no manifest; each model is then loaded from the subdirectory named after its role.
    """
    matcher = load_any_matcher(spark, lexicon, model, dictionaries, roles, token_column)
    df = matcher.add_roles(read_requests(spark, resumes, columns))
    return write_table(
        matching.deduplicate_requests(
            df.select("request_id", "candidate_id", "matched_roles")
        ),
        output,
    )


def match_titles(
    spark: SparkSession,
    resumes: str,
    lexicon: str,
    classifiers: str,
    output: str,
    best: int = 5,
    columns: RequestColumns = RequestColumns(),
) -> DataFrame:
    """Write the top matching titles for each request, using the classifiers saved by ``train_titles``.

    Each classifier is adjusted to a balanced class prior, so that scores are comparable across classifiers.
    """
    models = saved_classifiers(spark, classifiers)
    segmenter = load_segmenter(spark, lexicon)
    return write_table(
        find_top_classifiers(
            read_requests(spark, resumes, columns), segmenter, models, best
        ),
        output,
    )


def score_vectors(
    spark: SparkSession, vectors: str, model: str, output: str
) -> DataFrame:
    """Write the scores of precomputed keyword vectors to ``output``, flagging those incompatible with every model."""
    return write_table(
        matching.score_vectors(read_table(spark, vectors), load_bank(spark, model)),
        output,
    )
