"""Run streaming jobs on landing directories.

With a trigger interval in ``every``, such as ``"1 minute"``, a job runs until it is stopped. Otherwise it
processes the available files and exits, which suits scheduled runs. In both modes, the next run with the same
output folder resumes where the previous one stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rolesift.settings import Limits
from rolesift.sources.crawler import read_export_stream
from rolesift.sources.data_folder import SCHEMAS
from rolesift.sources.inputs import load_any_matcher, load_segmenter
from rolesift.streaming.arrivals import FILES_PER_BATCH, read_parquet_stream
from rolesift.streaming.postings import (
    count_streaming_words,
    ingest_export_stream,
    publish_keywords,
)
from rolesift.streaming.resumes import (
    answer_arrivals,
    count_daily_matches,
    screen_arrivals,
    track_candidates,
)

RESUME_STREAMS = {
    "verdicts": screen_arrivals,
    "answers": answer_arrivals,
    "daily-counts": count_daily_matches,
    "candidates": track_candidates,
}


def watch_resumes(
    spark: SparkSession,
    resumes: str,
    lexicon: str,
    model: str,
    output: str,
    result: str = "answers",
    dictionaries: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    roles: Sequence[str] | None = None,
) -> DataFrame:
    """Score a Parquet stream of resumes and write verdicts, answers, daily counts or candidates.

    The model folder may contain this library's models or MLlib models, as accepted by ``match_supplied``.
    """
    stream_df = read_parquet_stream(spark, resumes, SCHEMAS["resumes"], files_per_batch)
    return RESUME_STREAMS[result](
        stream_df,
        load_any_matcher(spark, lexicon, model, dictionaries, roles),
        output,
        every,
    )


def watch_exports(
    spark: SparkSession,
    exports: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV exports from the crawler's landing directory and quarantine invalid records."""
    return ingest_export_stream(
        read_export_stream(spark, exports, files_per_batch), output, every
    )


def watch_postings(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Count words in a Parquet stream of postings and publish the keywords once the backlog is processed."""
    stream_df = read_parquet_stream(
        spark, postings, SCHEMAS["postings"], files_per_batch
    )
    count_streaming_words(stream_df, load_segmenter(spark, lexicon), output, every)
    return publish_keywords(spark, output, limits)
