"""Scoring of texts and precomputed feature vectors with a model bank.

A request is one resume submitted for scoring: ``request_id``, ``candidate_id`` and ``resume_text``. It may
be delivered more than once, in which case its rows are exact duplicates.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    forall,
    lit,
    size,
    transform,
    when,
)

from rolesift.functions import linear
from rolesift.operators.bank import Bank
from rolesift.operators.encoding import add_keyword_features
from rolesift.operators.segmentation import Segmenter
from rolesift.operators.skew import deduplicate_by_key, first_row_per_group
from rolesift.settings import RequestColumns


def to_requests(
    rows: DataFrame, columns: RequestColumns = RequestColumns()
) -> DataFrame:
    """Convert a table of keyed texts to the request schema. ``candidate_id`` is null if the input lacks it."""
    candidate_id = (
        col("candidate_id")
        if "candidate_id" in rows.columns
        else lit(None).cast("bigint")
    )
    return rows.select(
        col(columns.id_column).alias("request_id"),
        candidate_id.alias("candidate_id"),
        col(columns.text_column).alias("resume_text"),
    )


def deduplicate_requests(rows: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Call this after scoring to shuffle a few numbers per row instead of the text."""
    return deduplicate_by_key(rows, "request_id")


def latest_requests(rows: DataFrame) -> DataFrame:
    """Return the latest row for each non-null ``candidate_id``, breaking ties by highest ``request_id``."""
    identified = rows.filter(col("candidate_id").isNotNull())
    return first_row_per_group(
        identified, ["candidate_id"], [desc("received_at"), desc("request_id")]
    )


class RoleMatcher(Protocol):
    """The scoring interface required by streaming jobs, independent of the bank's model type."""

    @property
    def names(self) -> list[str]:
        """The role names in bank order."""

    def add_roles(self, resumes: DataFrame) -> DataFrame:
        """Add each row's ``matched_roles``, in bank order."""

    def verdicts(self, resumes: DataFrame) -> DataFrame:
        """Return ``request_id``, ``probability``, ``prediction`` and ``verdict`` per input row and ``role_name``."""


class Matcher:
    """Tokenises texts with a segmenter and scores them with a model bank. Texts are not cleaned first."""

    def __init__(self, segmenter: Segmenter, bank: Bank):
        self.segmenter = segmenter
        self.bank = bank

    @property
    def names(self) -> list[str]:
        """The role names in bank order."""
        return self.bank.names

    def add_roles(self, resumes: DataFrame) -> DataFrame:
        """Add each row's ``matched_roles``, in bank order."""
        return self.add_margins(resumes).select("*", self.bank.matched_roles())

    def verdicts(self, resumes: DataFrame) -> DataFrame:
        """Return the same output as ``screen``, assuming the requests are already deduplicated."""
        return _with_verdict(
            self.bank.scores(self.add_margins(resumes), ["request_id"])
        )

    def add_margins(
        self, rows: DataFrame, text_column: str = "resume_text"
    ) -> DataFrame:
        """Tokenise the text column and apply ``Bank.add_margins``. For null text, the margins are the intercepts."""
        return self.bank.add_margins(self._keyword_tokens(rows, text_column))

    def requests(self, resumes: DataFrame, *keep_columns: str) -> DataFrame:
        """Return one row per request, with its ``margins`` and the columns in ``keep_columns``."""
        return deduplicate_requests(
            self.add_margins(resumes).select("request_id", *keep_columns, "margins")
        )

    def scores(self, resumes: DataFrame) -> DataFrame:
        """Return ``margin``, ``probability`` and ``prediction`` per request and ``role_name``."""
        return self.bank.scores(self.requests(resumes), ["request_id"])

    def screen(self, resumes: DataFrame) -> DataFrame:
        """Return ``scores`` with a human-readable ``verdict``."""
        return _with_verdict(self.scores(resumes))

    def match(self, resumes: DataFrame) -> DataFrame:
        """Return each request's ``probabilities`` for all roles and its ``matched_roles``, both in bank order."""
        probabilities = transform("margins", linear.probability).alias("probabilities")
        scored = self.requests(resumes, "candidate_id")
        return scored.select(
            "request_id", "candidate_id", probabilities, self.bank.matched_roles()
        )

    def features(self, resumes: DataFrame) -> DataFrame:
        """Return binary keyword features per request and ``role_name``, in the format ``score_vectors`` expects."""
        tokens = self._keyword_tokens(resumes, "resume_text")
        requests = deduplicate_requests(
            tokens.select("request_id", array_distinct("tokens").alias("tokens"))
        )
        request_roles = self.bank.per_role(
            requests,
            requests.columns,
            keywords=self.bank.each(lambda model: model.keywords, "array<string>"),
            width=self.bank.each(lambda model: len(model.coefficients), "int"),
        )
        features = (
            F.slice("features", 1, col("width")).cast("array<double>").alias("features")
        )
        return add_keyword_features(
            request_roles, "tokens", _max_num_features(self.bank)
        ).select("request_id", "role_name", features)

    def _keyword_tokens(self, rows: DataFrame, text_column: str) -> DataFrame:
        return self.segmenter.tokens(rows, text_column, among=self.bank.terms)


def score_vectors(vectors: DataFrame, bank: Bank, key: str = "vector_id") -> DataFrame:
    """Score precomputed ``features`` with each model.

    A vector ``is_valid`` if it matches the model's dimension and has only finite elements. Others get null scores.
    """
    vector_roles = bank.per_role(
        vectors,
        [key, "features"],
        coefficients=bank.each(lambda model: model.coefficients, "array<double>"),
        intercept=bank.each(lambda model: model.intercept, "double"),
    )
    has_expected_size = size("features") == size("coefficients")
    is_finite = forall("features", lambda value: F.abs(value) < float("inf"))
    validated = vector_roles.withColumn(
        "is_valid", coalesce(has_expected_size & is_finite, lit(False))
    )
    scored = validated.withColumn(
        "margin", when(col("is_valid"), linear.margin(_max_num_features(bank)))
    )
    return scored.select(key, "role_name", "is_valid", "margin").withColumns(
        {
            "probability": linear.probability(col("margin")),
            "prediction": linear.prediction(col("margin")),
        }
    )


def _with_verdict(scores: DataFrame) -> DataFrame:
    return scores.withColumn("verdict", linear.verdict(col("prediction")))


def _max_num_features(bank: Bank) -> int:
    return max((len(model.coefficients) for model in bank.models), default=0)
