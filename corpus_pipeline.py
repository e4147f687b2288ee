"""Turn raw documents into token ids for training: filter, deduplicate, mix and tokenize.

Each stage takes the session, the output of the previous stage, and the data directory. All stages except the last
preserve the input schema. Null and empty texts are treated as non-toxic and as duplicates of each other, add no
words to a budget, and encode to only the BOS and EOS ids. Duplicate rows are reduced to one, long texts are not
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from rolesift.llm import queries
from rolesift.llm.exact_copies import drop_exact_duplicates
from rolesift.llm.mixing import build_mixture, word_count
from rolesift.runtime import new_scratch_folder, start_session
from rolesift.sources import files
from rolesift.sources.tables import (
    current_folder,
    latest_version,
    new_version,
    read_table,
    write_table,
)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more, using a model trained on the labels in ``sf_dir``."""
    return queries.build_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return queries.SIMHASH.drop(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture weights. A document used in two epochs appears twice."""
    mixture_input = docs.select(
        "doc_id", "lang", "source", "text", struct("*").alias("document")
    )
    return build_mixture(mixture_input, queries.MIXTURE_CONFIG, word_count()).select(
        "document.*"
    )


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning ``doc_id``, ``n_tokens``, the digests of both results, and ``ids``."""
    return queries.encode_with_round_trip_check(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("sentencepiece", tokenized),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is written to the Parquet table ``<output>/<stage>`` and read back. ``output`` defaults to the
    session's shared scratch space. Rerunning with the same output resumes from the first unfinished stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    if output:
        _claim_output_dir(spark, output, sf_dir)
    else:
        output = new_scratch_folder(spark, "corpus")
    for stage_name, stage in STAGES:
        table_path = f"{output}/{stage_name}"
        if not latest_version(spark, table_path):
            write_table(stage(spark, docs, sf_dir), table_path)
        docs = read_table(spark, table_path)
    return docs


def _claim_output_dir(spark: SparkSession, output: str, sf_dir: str) -> None:
    """Record or validate the run metadata in ``output``, so stage results are never reused for different inputs."""
    documents_path = files.qualify_path(spark, f"{sf_dir}/documents.parquet")
    checksum = F.sum(xxhash64("doc_id", "toxic").cast("decimal(38)")).cast("string")
    run_metadata = {
        "documents": [
            documents_path,
            *files.get_file_count_and_size(spark, documents_path),
        ],
        "labels": spark.read.parquet(f"{sf_dir}/labels.parquet")
        .agg(checksum)
        .first()[0],
        "settings": [
            repr(queries.SIMHASH),
            repr(queries.MIXTURE_CONFIG),
            queries.TOKENIZER_FILE,
        ],
    }
    if not latest_version(spark, f"{output}/run"):
        with new_version(spark, f"{output}/run") as version_dir:
            files.write_json(spark, f"{version_dir}/run.json", run_metadata)
    elif (
        files.read_json(spark, current_folder(spark, f"{output}/run") + "/run.json")
        != run_metadata
    ):
        raise ValueError(
            f"{output} holds a run with other documents, labels or settings; choose a new output folder."
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output",
        help="folder for the result of each stage; name it again to resume a stopped run",
    )
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.data, options.output)
