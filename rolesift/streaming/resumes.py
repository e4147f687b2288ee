"""Streaming jobs for scoring resumes.

Each micro-batch is scored as a static table, so streams support the same lexicons and model banks as batch jobs.
Late data is always processed, so none of these streams uses a watermark. The two that deduplicate requests
keep only the request IDs in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, lit

from rolesift.functions.values import array_literal, to_utc_date
from rolesift.operators.matching import (
    RoleMatcher,
    latest_requests,
    deduplicate_requests,
)
from rolesift.streaming.sinks import AppendOnlyTable, MergeOnReadTable

VERDICTS_SCHEMA = "request_id bigint, role_name string, probability double, prediction int, verdict string"
ANSWERS_SCHEMA = "request_id bigint, candidate_id bigint, received_at timestamp, matched_roles array<string>"
DAILY_COUNTS_SCHEMA = (
    "received_on date, role_name string, n_requests bigint, n_matched bigint"
)
CANDIDATES_SCHEMA = "candidate_id bigint, request_id bigint, received_at timestamp, matched_roles array<string>"


def screen_arrivals(
    resumes: DataFrame, matcher: RoleMatcher, output: str, every: str | None = None
) -> DataFrame:
    """Write verdicts exactly once per request, regardless of duplicate or late deliveries."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return matcher.verdicts(batch_df).drop("margin")

    return _verdicts_table(output).follow(
        deduplicate_requests(resumes.select("request_id", "resume_text")),
        score_batch,
        output,
        every,
    )


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read the verdicts written so far by ``screen_arrivals``."""
    return _verdicts_table(output).read(spark)


def answer_arrivals(
    resumes: DataFrame, matcher: RoleMatcher, output: str, every: str | None = None
) -> DataFrame:
    """Write the matched roles for every incoming request, including duplicates. This stream is stateless."""
    return _answers_table(output).follow(
        resumes, lambda batch_df: _match_requests(batch_df, matcher), output, every
    )


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the role matches written so far by ``answer_arrivals``."""
    return _answers_table(output).read(spark)


def count_daily_matches(
    resumes: DataFrame, matcher: RoleMatcher, output: str, every: str | None = None
) -> DataFrame:
    """Maintain counts of distinct requests and matched requests per UTC day and role."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        per_role = matcher.add_roles(batch_df).withColumn(
            "role_name", explode(array_literal(matcher.names, "string"))
        )
        is_matched = array_contains("matched_roles", col("role_name"))
        return _sum_daily_counts(
            per_role.withColumns(
                {"n_requests": lit(1), "n_matched": is_matched.cast("int")}
            )
        )

    requests = deduplicate_requests(
        resumes.select(
            "request_id", to_utc_date("received_at").alias("received_on"), "resume_text"
        )
    )
    return _daily_counts_table(output).follow(requests, aggregate_batch, output, every)


def read_daily_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts maintained by ``count_daily_matches``."""
    return _daily_counts_table(output).read(spark)


def track_candidates(
    resumes: DataFrame, matcher: RoleMatcher, output: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest request and its matched roles for each non-null ``candidate_id``."""
    identified = resumes.filter("candidate_id IS NOT NULL")
    return _candidates_table(output).follow(
        identified,
        lambda batch_df: latest_requests(_match_requests(batch_df, matcher)),
        output,
        every,
    )


def read_candidates(spark: SparkSession, output: str) -> DataFrame:
    """Read the current candidate table maintained by ``track_candidates``."""
    return _candidates_table(output).read(spark)


def _verdicts_table(output: str) -> AppendOnlyTable:
    return AppendOnlyTable(f"{output}/verdicts", VERDICTS_SCHEMA)


def _answers_table(output: str) -> AppendOnlyTable:
    return AppendOnlyTable(f"{output}/answers", ANSWERS_SCHEMA)


def _daily_counts_table(output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        f"{output}/daily_counts", DAILY_COUNTS_SCHEMA, _sum_daily_counts
    )


def _candidates_table(output: str) -> MergeOnReadTable:
    return MergeOnReadTable(f"{output}/candidates", CANDIDATES_SCHEMA, latest_requests)


def _match_requests(resumes: DataFrame, matcher: RoleMatcher) -> DataFrame:
    return matcher.add_roles(resumes).select(
        "request_id", "candidate_id", "received_at", "matched_roles"
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_requests", "n_matched")]
    return counts.groupBy("received_on", "role_name").agg(*sums)
