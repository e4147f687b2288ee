"""Backfill queries that replay stored tables through the streaming jobs in micro-batches and return the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolesift.jobs.role_banks import train_mllib_bank
from rolesift.plans.context import QueryContext
from rolesift.runtime import run_concurrently
from rolesift.sources import crawler
from rolesift.sources.data_folder import SCHEMAS
from rolesift.sources.deliveries import restore_deliveries, restored_file_id
from rolesift.sources.inputs import load_any_matcher
from rolesift.streaming import postings, resumes
from rolesift.streaming.arrivals import backfill_batch_size, replay_table


def stream_screen_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a screening prediction exactly once for each incoming request."""
    ctx = QueryContext(spark, data_dir)
    return resumes.screen_arrivals(
        _replay_input(ctx, "resumes"), ctx.screen_matcher(), ctx.scratch("stream")
    )


def stream_match_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matching roles for every incoming request, including duplicate deliveries."""
    ctx = QueryContext(spark, data_dir)
    return resumes.answer_arrivals(
        _replay_input(ctx, "resumes"), ctx.bank_matcher(), ctx.scratch("stream")
    )


def stream_match_with_saved_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload MLlib models, then use them to find the matching roles for every incoming record."""
    ctx = QueryContext(spark, data_dir)
    bank_dir = ctx.scratch("bank")
    samples_path = ctx.path("role_samples")
    roles = ctx.bank("bank").names
    dictionary_dir, _ = run_concurrently(
        spark,
        ctx.dictionary_folder,
        lambda: train_mllib_bank(spark, samples_path, bank_dir, roles),
    )
    matcher = load_any_matcher(
        spark, ctx.path("base_lexicon"), f"{bank_dir}/model", dictionary_dir
    )
    return resumes.answer_arrivals(
        _replay_input(ctx, "resumes"), matcher, ctx.scratch("stream")
    )


def stream_daily_role_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of total and matching requests per UTC day and role.

    Requests are deduplicated and counted by event date, regardless of how late they arrive.
    """
    ctx = QueryContext(spark, data_dir)
    return resumes.count_daily_matches(
        _replay_input(ctx, "resumes"), ctx.bank_matcher(), ctx.scratch("stream")
    )


def stream_candidate_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each candidate's current matching roles as their resumes arrive.

    Only a candidate's latest request is used, so late-arriving older requests are ignored.
    """
    ctx = QueryContext(spark, data_dir)
    return resumes.track_candidates(
        _replay_input(ctx, "resumes"), ctx.bank_matcher(), ctx.scratch("stream")
    )


def stream_ingest_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports from the landing folder and return the cleaned postings with their source file id."""
    ctx = QueryContext(spark, data_dir)
    landing_dir = ctx.scratch("exports")
    file_count = restore_deliveries(ctx.texts("posting_files"), landing_dir, "csv")
    exports = crawler.read_export_stream(
        spark, landing_dir, backfill_batch_size(file_count)
    )
    return postings.ingest_export_stream(exports, ctx.scratch("stream")).select(
        restored_file_id(), *crawler.FIELDS
    )


def stream_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keywords for all titles from word counts that are updated incrementally as postings arrive.

    The result matches ``build_title_keywords``, with each keyword's count added.
    """
    ctx = QueryContext(spark, data_dir)
    output_dir = ctx.scratch("stream")
    postings.count_streaming_words(
        _replay_input(ctx, "postings"), ctx.segmenter, output_dir
    )
    return postings.publish_keywords(spark, output_dir)


def _replay_input(data: QueryContext, name: str) -> DataFrame:
    return replay_table(data.spark, data.path(name), SCHEMAS[name])
