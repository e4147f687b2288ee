"""Queries that run each corpus operator over its full input table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from rolesift.llm.exact_copies import find_exact_duplicates, text_digest
from rolesift.llm.frames import null_to_empty
from rolesift.llm.language import LanguageModel
from rolesift.llm.main_text import MainTextModel
from rolesift.llm.mixing import Recipe, build_mixture, word_count
from rolesift.llm.near_copies import SimHash
from rolesift.llm.neighbours import IndexSettings, VectorIndex
from rolesift.llm.quality import QualityModel
from rolesift.llm.tokenizer import Tokenizer
from rolesift.llm.toxicity import ToxicityModel
from rolesift.llm.warc import Archive, extract_header_field, parse_page_id
from rolesift.runtime import checkpoint, new_scratch_folder
from rolesift.sources.splits import repartition_table_if_skewed

TOKENIZER_FILE = "piece_bpe_32k.model"
SIMHASH = SimHash(shingle_words=4, max_distance=4)
MIXTURE_CONFIG = Recipe(
    domains={
        **dict.fromkeys(["src1", "src2", "src3", "src4"], "news"),
        **dict.fromkeys(["src5", "src6", "src7", "src8"], "books"),
        **dict.fromkeys(["src9", "src10"], "encyclopedia"),
    },
    domain_weights={"web": 0.5, "news": 0.15, "books": 0.22, "encyclopedia": 0.13},
    language_weights={"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0},
    source_weights={"src0": 5.0},
    max_epochs=2.0,
)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each payload's size and digest, plus the original page id for revisits."""
    records = Archive.of_pages(
        _read_table(spark, sf_dir, "pages"), new_scratch_folder(spark, "archive")
    ).records()
    return records.select(
        parse_page_id(extract_header_field("WARC-Record-ID")).alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        extract_header_field("WARC-Type").alias("record_type"),
        parse_page_id(extract_header_field("WARC-Refers-To")).alias("refers_to"),
        octet_length("record").cast("bigint").alias("record_bytes"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = MainTextModel.fit(_read_table(spark, sf_dir, "pages")).extract(
        _read_text_table(spark, sf_dir, "pages")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    clusters = SIMHASH.find(_read_text_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    return encode_with_round_trip_check(
        _read_text_table(spark, sf_dir, "documents")
    ).drop("ids")


def encode_with_round_trip_check(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return token ``ids`` with digests to verify the round trip. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2("trip.packed_ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized mixture weighted by ``MIXTURE_CONFIG``, with one row per document occurrence."""
    docs = _read_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "source", word_count().alias("n_tokens")
    )
    return build_mixture(checkpoint(docs), MIXTURE_CONFIG, col("n_tokens"))


def group_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the id to keep and the group size for each document's exact-duplicate group."""
    docs = _read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", text_digest(null_to_empty()).alias("text_sha256")
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_COPIES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, digest AS text_sha256
FROM digests
WINDOW copies AS (PARTITION BY digest)
"""


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A quarter of the labels are held out of training."""
    scored = build_toxicity_model(spark, sf_dir).score(
        _read_text_table(spark, sf_dir, "documents")
    )
    return scored.select("doc_id", _is_held_out(4, 2), "score", "predicted", "spans")


def build_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the model used by ``score_toxicity``."""
    labels = (
        _read_table(spark, sf_dir, "labels")
        .filter(~_is_held_out(4, 2))
        .select("doc_id", col("toxic").alias("label"))
    )
    return ToxicityModel.fit(
        _read_table(spark, sf_dir, "documents"), labels, threshold=0.3
    )


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels are held out of training."""
    labels = (
        _read_table(spark, sf_dir, "labels")
        .filter(~_is_held_out(3, 1))
        .select("doc_id", col("quality").alias("label"))
    )
    model = QualityModel.from_labels(_read_table(spark, sf_dir, "documents"), labels)
    scored = model.score(
        _read_text_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return scored.select("doc_id", _is_held_out(3, 1), "score", "predicted", "strength")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin results. A third of the data is held out of training."""
    model = LanguageModel.fit(
        _read_table(spark, sf_dir, "documents").filter(~_is_held_out(3, 1))
    )
    return model.identify(_read_text_table(spark, sf_dir, "documents")).select(
        "doc_id",
        _is_held_out(3, 1),
        col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (col("detected_lang") != col("best_lang")).alias("rejected"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    return VectorIndex.build(vectors, IndexSettings(k=5)).search(
        vectors.filter("vec_id % 50 = 0")
    )


QUERIES = {
    query.__name__: query
    for query in (
        archive_pages,
        extract_main_text,
        group_near_copies,
        encode_documents,
        mix_sources,
        group_exact_copies,
        score_toxicity,
        score_quality,
        identify_languages,
        nearest_vectors,
    )
}


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_table_if_skewed(
        _read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )
